"""The bitmap of hashed keys: it finds every match, few others, and keeps ids of any kind apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm import common
from tillroll.llm.common import possible_matches, rows_with_ids, rows_without_ids, written


def test_every_match_and_few_others(spark):
    rows = spark.range(200_000)
    keys = written(spark.range(0, 200_000, 20).withColumnRenamed("id", "key"), "test")
    near = possible_matches(rows, ("id",), keys, ("key",))
    assert near.filter("id % 20 = 0").count() == 10_000
    assert near.filter("id % 20 <> 0").count() < 190_000 * 0.08
    assert near.columns == ["id"]


def test_a_full_bitmap_still_gives_exact_rows(spark, monkeypatch):
    monkeypatch.setattr(common, "MOST_SLOTS", common.PAGE)
    keys = written(spark.range(0, 200_000, 2), "test")
    rows = spark.range(1000).unionByName(spark.createDataFrame([(None,)], "id long"))
    assert rows_with_ids(rows, "id", keys, "id").count() == 500
    left = rows_without_ids(rows, "id", keys, "id")
    assert left.filter("id % 2 = 1").count() == 500 and left.filter("id IS NULL").count() == 1 and left.count() == 501


def test_no_keys(spark):
    none = written(spark.range(0), "test")
    rows = spark.range(5).withColumn("text", F.col("id").cast("string"))
    assert rows_with_ids(rows, "text", none.select(F.col("id").cast("string")), "id").count() == 0
    assert rows_without_ids(rows, "id", none, "id").count() == 5
