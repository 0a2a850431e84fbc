"""A small made-up store whose answers were worked out by hand.

Three categories (one without products), three regions (one idle), three products
(one inactive and unsold) and ten sales lines covering duplicates, invalid lines,
defaults, clamping and amount repair.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from tillroll.sources import schemas

T0 = dt.datetime(2024, 12, 1)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


CATEGORIES = [
    (1, " home & kitchen ", "Kitchen things", T0),
    (2, "e-books", None, T0),
    (3, "Empty", "", T0),
]
REGIONS = [
    (1, "North", "Norland", "UTC", T0),
    (2, "South", "Southland", None, T0),
    (3, "Idle", "Norland", "utc", T0),
]
PRODUCTS = [
    (1, "SKU-1", "Kettle", 1, D("100.00"), D("40.00"), 10, True, dt.date(2024, 1, 1), "A kettle", T0, T0),
    (2, "SKU-2", "Novel", 2, D("20.00"), D("15.00"), 5, True, dt.date(2024, 1, 1), None, T0, T0),
    (3, "SKU-3", "Spare", 1, D("10.00"), D("5.00"), 0, False, dt.date(2024, 1, 1), "", T0, T0),
]
# id, txn, product, region, qty, price, discount, total, time, channel, segment
SALES = [
    (1, "a", 1, 1, 2, "100", "0", "200", "2025-01-05 10:00", "online", "consumer"),
    (2, "a", 1, 1, 3, "100", "0", "300", "2025-01-05 11:00", "online", "consumer"),
    (3, "b", 1, 1, 1, "100", "10", "100", "2025-01-05 12:00", "RETAIL", None),
    (4, "c", 2, 2, 5, "20", "1", "100", "2025-01-31 21:00", None, "student"),
    (5, "d", 2, 2, 0, "20", "0", "20", "2025-02-01 09:00", "online", "business"),
    (6, "d", 2, 2, 1, "20", "0", "20", "2025-02-01 10:00", "online", "business"),
    (7, "e", 1, 2, 1, "100", None, "100", "2025-02-10 08:00", " retail", "premium"),
    (8, "f", 2, 1, 1, "20", "120", "20", "2025-02-27 08:00", "phone", "consumer"),
    (9, "g", 1, 1, 3, "100", "-5", "300", "2025-04-01 06:00", "wholesale", "business"),
    (10, "h", 1, None, 1, "100", "5", "95", "2025-04-02 06:00", "marketplace", ""),
]


def sales_rows():
    out = []
    for i, txn, p, r, q, price, disc, total, when, channel, segment in SALES:
        ts = _ts(when)
        out.append((i, txn, p, r, q, D(price), None if disc is None else D(disc), D(total), ts, channel,
                    segment, ts + dt.timedelta(minutes=5)))
    return out


def write_fixture(spark: SparkSession, folder: str, daily_rows=None, kpi_rows=None) -> str:
    """Write the fixture as one Parquet file per table under ``folder``."""
    data = {
        "categories": CATEGORIES,
        "regions": REGIONS,
        "products": PRODUCTS,
        "sales_transactions": sales_rows(),
        "daily_product_metrics": daily_rows or [],
        "kpi_summary": kpi_rows or [],
        "api_payloads": [],
        "sync_payloads": [],
    }
    for name, rows in data.items():
        df = spark.createDataFrame(rows, schemas.LANDED[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
