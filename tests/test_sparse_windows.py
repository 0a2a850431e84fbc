"""Running and rolling measures per product, against plain Python over every calendar day."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillroll.operators import measures

DAYS = [(1, "2024-01-30", 10), (1, "2024-02-01", 5), (1, "2024-02-01", 2), (1, "2024-02-08", 4), (1, "2024-03-20", 8), (2, "2024-02-07", None),
        (2, "2024-02-29", 3), (None, "2024-01-28", 7), (3, "2024-03-31", 1), (3, "2023-12-30", 6)]


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(p, dt.date.fromisoformat(d), None if r is None else Decimal(r)) for p, d, r in DAYS]
    return spark.createDataFrame(rows, "product_id long, metric_date date, total_revenue decimal(18,2)")


def expected(group, value):
    """``value(sales, day)`` for each group and day; ``sales`` holds the group's revenue by day."""
    sold = {}
    for product, day, revenue in DAYS:
        held = sold.setdefault(product if group else None, {})
        day = dt.date.fromisoformat(day)
        held[day] = held.get(day) if revenue is None else (held.get(day) or 0) + revenue
    start, end = dt.date(2023, 12, 30), dt.date(2024, 3, 31)
    span = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    return {(*([p] if group else []), day, sales.get(day), value({d: r for d, r in sales.items() if r is not None}, day))
            for p, sales in sold.items() for day in span}


def to_date(period):
    def value(sales, day):
        held = [r for d, r in sales.items() if d <= day and d.timetuple()[:period] == day.timetuple()[:period]]
        return sum(held) if held else None
    return value


def rolling(length):
    def value(sales, day):
        held = [r for d, r in sales.items() if 0 <= (day - d).days < length]
        return (Decimal(sum(held)) / len(held)).quantize(Decimal("0.0001"), ROUND_HALF_UP) if held else None
    return value


@pytest.mark.parametrize("by", [(), ("product_id",)])
@pytest.mark.parametrize("name,value", [("revenue_mtd", to_date(2)), ("revenue_ytd", to_date(1)),
                                        ("revenue_7d_avg", rolling(7)), ("revenue_30d_avg", rolling(30))])
def test_every_day_of_every_group(daily, by, name, value):
    rows = [tuple(r) for r in getattr(measures, name)(daily, by).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(bool(by), value)


def test_a_company_without_matching_rows_keeps_its_calendar(daily):
    rows = measures.revenue_7d_avg(daily, (), {"product_id": 99}).collect()
    assert len(rows) == 93 and {r.revenue_7d_avg for r in rows} == {None}


def test_windows_come_before_the_gaps_are_filled(daily):
    plan = measures.revenue_30d_avg(daily, ("product_id",))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Window [")
