"""URL filtering with host rules and a tree of path templates per host."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import written

# (verdict, host, path): a rule fits its host and all subdomains where the path starts with its path.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LITERAL_SHARE = 0.02
SMOOTHING = 10.0
REJECT_PURITY = 0.8
SINGLE_LEVELS = 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null when none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
                        for v, h, p in ordered])


def templates(pages: DataFrame, literal_share: float) -> DataFrame:
    """Add each page's ``template`` from its ``host`` and ``_segments``, one level of all paths at a time.

    Below SINGLE_LEVELS segments each level takes as many segments as lie above it, as one literal or as
    wildcards, so a path of n segments needs about SINGLE_LEVELS + log2(n) levels. A page that is alone in its
    node has no siblings further down, so the rest of its path is ``*`` at once. Where all pages of a node
    have the same rest, it is literal at once.
    """
    node, finished, depth = ["host", "template"], [], 0
    active = pages.withColumn("template", F.lit(""))
    while True:
        longer = F.size("_segments") > depth
        finished.append(active.filter(~longer))
        if active.filter(longer).isEmpty():
            return reduce(DataFrame.unionByName, finished).drop("_segments")
        width = 1 if depth < SINGLE_LEVELS else depth
        taken, left = F.slice("_segments", depth + 1, width), F.slice("_segments", depth + 1, 2**31 - 1)
        segment, rest = F.when(longer, F.array_join(taken, "/")), F.xxhash64(left)
        counts = active.groupBy(*node, segment.alias("_segment")).agg(
            F.count(F.lit(1)).alias("_n"), F.min(rest).alias("_least"), F.max(rest).alias("_most"))
        totals = counts.groupBy(*node).agg(
            F.sum("_n").alias("_all"), (F.min("_least") == F.max("_most")).alias("_same")).filter("_all > 1")
        literal = (counts.filter("_n > 1 AND _segment IS NOT NULL").join(totals, node)
                   .filter(F.col("_n") >= F.col("_all") * literal_share).groupBy(*node).agg(F.collect_list("_segment").alias("_literal")))
        step = (F.when(F.col("_all").isNull(), F.repeat(F.lit("/*"), F.size(left)))
                .when(F.col("_same"), F.concat(F.lit("/"), F.array_join(left, "/")))
                .when(F.array_contains("_literal", segment), F.concat(F.lit("/"), segment))
                .otherwise(F.repeat(F.lit("/*"), F.size(taken))))
        moved = written(active.filter(longer).join(totals.join(literal, node, "left"), node, "left")
                        .withColumn("template", F.concat("template", step))
                        .withColumn("_whole", F.col("_all").isNull() | F.col("_same")).drop("_all", "_same", "_literal"), "url-filter")
        finished.append(moved.filter("_whole").drop("_whole"))
        active, depth = moved.filter("NOT _whole").drop("_whole"), depth + width


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str, str], ...] = HOST_RULES,
               literal_share: float = LITERAL_SHARE, smoothing: float = SMOOTHING,
               reject_purity: float = REJECT_PURITY) -> DataFrame:
    """Judge each URL by the longest rule that fits it, else by its path template.

    Pages that a rule decides are the labels. Level by level below each host, down to the end of
    every path, a segment stays literal when it holds at least ``literal_share`` of its parent's pages
    (so a parent keeps at most 1 / literal_share literal children) and becomes ``*``
    otherwise; from the 17th segment on, runs of segments are judged as one. Sibling templates whose share of blocked labels does not differ from their
    parent's by two standard errors are merged and judged together. A template is blocked
    when its share of blocked labels reaches ``reject_purity``. That share is smoothed with ``smoothing``
    labels at the rate of its parent, the parent's at the rate of the node above and so on up to the
    host, the host's at the rate of the same template on other hosts, and that at the rate of all pages.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``template``. URLs that are null or have no ``://`` have an empty host and path. One row per
    input row; an empty table gives no rows.
    """
    host, path = url_parts(F.col(url_col))
    read = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    read = read.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    read = written(read.select("_id", "host", "path", "_rule.rule", F.col("_rule.verdict").alias("_ruled"),
                               segments.alias("_segments")), "url-filter")
    rows = templates(read, literal_share).withColumn("_parent", F.regexp_replace("template", "/[^/]*$", ""))

    blocked = F.sum(F.when(F.col("_ruled") == "block", 1).otherwise(0))
    leaves = rows.groupBy("host", "_parent", "template").agg(blocked.alias("_b"), F.count("_ruled").alias("_n"))
    parents = leaves.groupBy("host", "_parent").agg(F.sum("_b").alias("_pb"), F.sum("_n").alias("_pn"))
    rate = F.try_divide("_pb", "_pn")
    error = F.sqrt(rate * (1 - rate) / F.col("_n"))
    similar = (F.col("_n") > 0) & (F.abs(F.try_divide("_b", "_n") - rate) <= 2 * error)
    leaves = leaves.join(parents, ["host", "_parent"]).withColumn("_branch", F.when(similar, "").otherwise(F.col("template")))
    merged = leaves.groupBy("host", "_parent", "_branch").agg(F.sum("_b").alias("_mb"), F.sum("_n").alias("_mn"))
    prior = read.select(F.coalesce(F.avg(F.when(F.col("_ruled") == "block", 1.0)
                                         .when(F.col("_ruled").isNotNull(), 0.0)), F.lit(0.0))).first()[0]
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(F.split("template", "/")) - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(F.split("template", "/"), 1, i), "/"))
    below = leaves.select("host", "template", "_b", "_n", F.posexplode(above).alias("_level", "_node"))
    nodes = below.groupBy("host", "_node").agg(F.sum("_b").alias("_nb"), F.sum("_n").alias("_nn")).filter("_nn > 0")
    chains = (below.select("host", "template", "_level", "_node").join(nodes, ["host", "_node"]).groupBy("host", "template")
              .agg(F.sort_array(F.collect_list(F.struct("_level", "_nb", "_nn"))).alias("_chain")))
    everywhere = leaves.groupBy("template").agg(F.sum("_b").alias("_eb"), F.sum("_n").alias("_en")).filter("_en > 0")

    smoothed = lambda b, n, rate: (b + smoothing * rate) / (n + smoothing)
    elsewhere = smoothed(F.coalesce(F.col("_eb") - F.col("_b"), F.lit(0)), F.coalesce(F.col("_en") - F.col("_n"), F.lit(0)), F.lit(prior))
    inherited = F.coalesce(F.aggregate("_chain", elsewhere, lambda rate, node: smoothed(node["_nb"], node["_nn"], rate)), elsewhere)
    judged = (leaves.join(merged, ["host", "_parent", "_branch"]).join(chains, ["host", "template"], "left")
              .join(everywhere, "template", "left").withColumn("_inherited", inherited)
              .select("host", "template", F.when(smoothed(F.col("_mb"), F.col("_mn"), F.col("_inherited")) >= reject_purity, "block")
                      .otherwise("allow").alias("_judged")))
    return rows.join(judged, ["host", "template"]).select(
        F.col("_id").alias(id_col), "host", "path", "rule",
        F.coalesce("_ruled", "_judged").alias("verdict"), "template")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with its host, path, deciding rule and verdict."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"))
