"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``component_id``.

    ``links`` has the columns ``a`` and ``b``. Links are rewired towards the smallest neighbour, first
    from above and then from below, until every component is a star around its smallest id. That
    takes a number of rounds that grows with the logarithm of the longest path. Each round works on minima
    computed before the shuffle, is written to shared storage, and sends only two numbers to the driver.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = (upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
                 .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = written(lower, "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id"))
        state = now
