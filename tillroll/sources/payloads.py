"""Flattening JSON payloads landed from the sales API into typed sale records.

A body is an array of records, an object whose ``items`` holds them, a single
record, or something unusable (invalid JSON, empty text, NULL). The shape is
decided per row from the body's top-level keys, all fields are parsed as text, and
the text is then cast to the declared types, so a number sent as a string still
arrives as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.sources.schemas import SALES_TRANSACTIONS

RECORD_FIELDS = (
    "id", "transaction_id", "product_id", "region_id", "quantity", "unit_price", "discount_pct",
    "total_amount", "transaction_date", "channel", "customer_segment",
)
_TEXT_RECORD = StructType([StructField(f, StringType(), True) for f in RECORD_FIELDS])
_TEXTS = ArrayType(StringType())
_ITEMS_OBJECT = StructType([StructField("items", _TEXTS, True)])
_TYPES = {f.name: f.dataType for f in SALES_TRANSACTIONS.fields}


def _records(body):
    """The records of a body as an array; NULL unless the whole body is one JSON array or object.

    Inside brackets of its own, a body followed by anything else is no longer valid JSON.
    """
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _TEXTS)
    value = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
    has_items = F.array_contains(F.json_object_keys(value), "items")
    parts = (F.when(value.startswith("["), F.from_json(value, _TEXTS))
             .when(value.startswith("{") & has_items, F.from_json(value, _ITEMS_OBJECT).getField("items"))
             .when(value.startswith("{"), F.array(value)))
    return F.transform(parts, lambda part: F.when(part.startswith("{"), F.from_json(part, _TEXT_RECORD)))


def _typed(field: str):
    raw = F.col("r").getField(field)
    target = _TYPES[field]
    if isinstance(target, StringType):
        return raw.alias(field)
    if isinstance(target, (IntegerType, LongType)):
        number = raw.try_cast("decimal(38,6)")  # 5.0 is the whole number 5
        return F.coalesce(raw.try_cast(target), F.when(number == F.floor(number), number.try_cast(target))).alias(field)
    return raw.try_cast(target).alias(field)


def accepted(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("http_status").between(200, 299))


def ingest_api_payloads(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per sale record of every successful payload, with its 1-based position.

    ``keep`` names further payload columns to carry to each record.
    """
    parsed = accepted(payloads).select("payload_id", *keep, _records(F.col("body")).alias("records"))
    exploded = parsed.select("payload_id", *keep, F.posexplode("records").alias("pos", "r"))
    return exploded.where(F.col("r").isNotNull()).select(
        "payload_id", (F.col("pos") + 1).cast("int").alias("position"),
        *[_typed(f) for f in RECORD_FIELDS], *keep,
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that gave no records, and why: an unsuccessful status or an unusable body."""
    status_ok = F.col("http_status").between(200, 299)
    records = _records(F.col("body"))
    reason = (
        F.when(~F.coalesce(status_ok, F.lit(False)), F.lit("status"))
        .when(records.isNull(), F.lit("invalid_json"))
        .when(F.size(records) == 0, F.lit("empty"))
    )
    return payloads.select("payload_id", "endpoint", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def payload_quality_report(payloads: DataFrame) -> DataFrame:
    """Health of the API landing per endpoint: statuses, unusable bodies, records, repeats.

    ``repeated_bodies`` counts payloads whose body is a copy of another payload's body
    on the same endpoint.
    """
    status_ok = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    records = _records(F.col("body"))
    per_payload = payloads.select(
        "endpoint", "body", status_ok.alias("_ok"),
        F.when(status_ok, F.coalesce(F.size(records), F.lit(0))).otherwise(F.lit(0)).alias("_records"),
        (status_ok & records.isNull()).alias("_invalid"),
    )
    per_endpoint = per_payload.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if("_ok").alias("accepted"),
        F.count_if(~F.col("_ok")).alias("failed_status"),
        F.count_if("_invalid").alias("unusable_bodies"),
        F.sum("_records").cast("bigint").alias("records"),
    )
    repeats = payloads.where(F.col("body").isNotNull()).groupBy("endpoint", "body").agg(
        F.count(F.lit(1)).alias("_copies")
    ).groupBy("endpoint").agg(F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_bodies"))
    return per_endpoint.join(repeats, "endpoint", "left").select(
        "endpoint", "payloads", "accepted", "failed_status", "unusable_bodies", "records",
        F.coalesce(F.col("repeated_bodies"), F.lit(0).cast("bigint")).alias("repeated_bodies"),
    )
