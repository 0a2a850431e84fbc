"""Every read query against its SQL equivalent, evaluated by DuckDB over the same tables."""

from __future__ import annotations

from importlib import resources

import pytest

from tillroll.plans import reads

from compare import assert_same_rows
from conftest import duck_for, tables_dir

SQL_NAMES = sorted(
    item.name[:-4] for item in resources.files("tillroll.operators").iterdir() if item.name.endswith(".sql")
)
# Queries whose SQL equivalent fixes the row order.
ORDERED = {"list_sales", "list_daily_metrics", "list_kpis", "top_products", "regional_ranking",
           "discount_ladder", "category_performance", "list_products", "sales_by_period",
           "monthly_trends", "revenue_trends"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    connection = duck_for(scale)
    yield connection
    connection.close()


@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_matches_its_sql(spark, scale, con, name):
    sql = resources.files("tillroll.operators").joinpath(f"{name}.sql").read_text()
    df = getattr(reads, name)(spark, tables_dir(scale))
    assert_same_rows(df, con, sql, ordered=name in ORDERED)
