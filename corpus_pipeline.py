"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents the stage before it kept and the folder of tables,
and returns what the next one starts from. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import rows_with_ids, rows_without_ids, written
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.jaccard_join import Similarity, near_duplicates
from tillroll.llm.mixing import mixing_plan, with_copies, with_word_count
from tillroll.llm.packing import pack_documents
from tillroll.llm.toxicity import score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the tagger, fitted on the labelled ones, finds toxic."""
    names = {column: f"_column_{i}" for i, column in enumerate(docs.columns)}
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(F.col("doc_id").alias(names["doc_id"]), "toxic")
    others = tuple(name for column, name in names.items() if column != "doc_id")
    scored = score_toxicity(docs.toDF(*names.values()), labels, names["doc_id"], names["text"], carry=others)
    return scored.filter("predicted = 0").select(*[F.col(name).alias(column) for column, name in names.items()])


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; of a repeated row, one.

    A null text counts as empty; of equal texts, one without an id stays only if none has an id.
    """
    key = "_row" + "_" * max(map(len, docs.columns))  # longer than any column's name, so it clashes with none
    row = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.sha2(F.coalesce("text", F.lit("")), 256))
    keyed = docs.withColumn(key, row)
    verdicts = exact_duplicates(keyed, carry=(key,))
    repeated = verdicts.filter("kept").groupBy(key).count().filter("count > 1").select(key)
    leave = written(verdicts.filter("NOT kept").select(key, F.lit(False).alias("again"))
                    .unionByName(repeated.withColumn("again", F.lit(True))), "pipeline")
    return rows_without_ids(keyed, key, leave, key).unionByName(
        rows_with_ids(keyed, key, leave.filter("again"), key).dropDuplicates([key])).drop(key)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs, the one with the smallest id."""
    groups = near_duplicates(docs, Similarity(words=5, percent=80))
    return rows_without_ids(docs, "doc_id", written(groups.filter("doc_id <> component_id").select("doc_id"), "pipeline"), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target sizes: documents are left out or repeated, up to three times."""
    whole_rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    taken = with_copies(whole_rows, mixing_plan(with_word_count(docs.select("doc_id", "source", "text"))))
    return taken.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in training sequences; copies of one text never share one."""
    sized = with_word_count(docs.select("doc_id", "source", "text"))
    return pack_documents(sized.withColumn("cluster", F.xxhash64(F.coalesce("text", F.lit("")))))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_copies),
    ("near-duplicate join", remove_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "pipeline")
    return docs
