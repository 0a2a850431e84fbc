"""Counting violations of the store's declared keys, not-null, foreign-key and length rules.

A database rejects such rows at write time; landed files cannot, so the audit
reports them instead. Each table is checked in one aggregate pass for row-level
rules, one grouped count per key rule, and one grouped count for all foreign keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rules as declared for each table.
PRIMARY_KEY = "id"
UNIQUE = {
    "categories": ("name",),
    "regions": ("name",),
    "products": ("sku",),
    "daily_product_metrics": ("product_id", "region_id", "metric_date"),
    "kpi_summary": ("kpi_name", "period_type", "period_start", "dimension_type", "dimension_value"),
}
NOT_NULL = {
    "categories": ("name",),
    "regions": ("name", "country"),
    "products": ("sku", "name", "price", "cost"),
    "sales_transactions": ("quantity", "unit_price", "total_amount", "transaction_date"),
    "daily_product_metrics": ("metric_date",),
    "kpi_summary": ("kpi_name", "period_type", "period_start", "period_end"),
}
FOREIGN_KEYS = {
    "products": (("category_id", "categories"),),
    "sales_transactions": (("product_id", "products"), ("region_id", "regions")),
    "daily_product_metrics": (("product_id", "products"), ("region_id", "regions")),
}
MAX_LENGTH = {
    "categories": (("name", 100),),
    "regions": (("name", 100), ("country", 100), ("timezone", 50)),
    "products": (("sku", 50), ("name", 255)),
    "sales_transactions": (("channel", 50), ("customer_segment", 50)),
    "kpi_summary": (("kpi_name", 100), ("kpi_unit", 20), ("period_type", 20),
                    ("dimension_type", 50), ("dimension_value", 100)),
}
UUID_COLUMNS = {"sales_transactions": ("transaction_id",)}
UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z"

AUDITED = ("categories", "regions", "products", "sales_transactions", "daily_product_metrics",
           "kpi_summary")


def _violations(name: str, df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """One ``(table_name, rule, violations)`` row per counter, all from one pass over ``df``."""
    counted = df.agg(*[F.coalesce(count, F.lit(0)).cast("bigint").alias(f"c{i}")
                       for i, count in enumerate(counts.values())])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
        for i, rule in enumerate(counts)
    ])))


def _row_rules(name: str) -> dict[str, Column]:
    rules = {f"not_null({col})": F.col(col).isNull() for col in NOT_NULL.get(name, ())}
    for col, limit in MAX_LENGTH.get(name, ()):
        rules[f"max_length({col},{limit})"] = F.length(F.col(col)) > limit
    for col in UUID_COLUMNS.get(name, ()):
        rules[f"uuid({col})"] = ~F.col(col).rlike(UUID_PATTERN)
    return {rule: F.count_if(broken) for rule, broken in rules.items()}


def audit_table(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, violations)`` rows for one table.

    Key rules count rows per key value first, so a hot value (the best-selling product)
    is combined on every task and joins see each value once.
    """
    rows = F.count(F.lit(1)).alias("_n")
    n = F.col("_n")
    repeated = F.sum(F.when(F.col(PRIMARY_KEY).isNull() | (n > 1), n))
    out = _violations(name, df.groupBy(PRIMARY_KEY).agg(rows), {f"primary_key({PRIMARY_KEY})": repeated})
    if name in UNIQUE:
        cols = UNIQUE[name]
        keyed = df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)).groupBy(*cols).agg(rows)
        out = out.unionByName(_violations(name, keyed, {f"unique({','.join(cols)})": F.sum(F.when(n > 1, n))}))
    if _row_rules(name):
        out = out.unionByName(_violations(name, df, _row_rules(name)))
    if name in FOREIGN_KEYS:
        per_value, orphans = df.groupBy(*[col for col, _ in FOREIGN_KEYS[name]]).agg(rows), {}
        for col, parent in FOREIGN_KEYS[name]:
            known = tables[parent].select(F.col("id").alias(f"_known_{col}")).distinct()
            per_value = per_value.join(known, F.col(col) == F.col(f"_known_{col}"), "left")
            unknown = F.col(col).isNotNull() & F.col(f"_known_{col}").isNull()
            orphans[f"foreign_key({col})"] = F.sum(F.when(unknown, n))
        out = out.unionByName(_violations(name, per_value, orphans))
    return out


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared rule, table by table, zeros included."""
    out = None
    for name in AUDITED:
        part = audit_table(name, tables[name], tables)
        out = part if out is None else out.unionByName(part)
    return out
