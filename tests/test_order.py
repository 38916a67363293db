"""Dashboard outputs come back in their documented order."""

from __future__ import annotations

import os

from skuflow.plans import jobs
from skuflow.plans.duckdb_sql import (
    INVENTORY_HEALTH_SQL,
    MONTHLY_REVENUE_SQL,
    REVENUE_BY_CATEGORY_SQL,
    REVENUE_BY_REGION_SQL,
    TOP_PRODUCTS_SQL,
)
from tests import compare


def test_ordered_outputs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = compare.duck(data_dir)
    for job, sql in [
        (jobs.revenue_by_category, REVENUE_BY_CATEGORY_SQL),
        (jobs.top_products, TOP_PRODUCTS_SQL),
        (jobs.monthly_revenue, MONTHLY_REVENUE_SQL),
        (jobs.revenue_by_region, REVENUE_BY_REGION_SQL),
        (jobs.inventory_health, INVENTORY_HEALTH_SQL),
    ]:
        assert compare.rows_of_spark(job(spark, data_dir)) == compare.rows_of_duck(con, sql), job.__name__


def test_rank_is_dense_and_ordered(spark, data_root):
    rows = jobs.revenue_by_category(spark, os.path.join(data_root, "sf0.01")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    revenue = [r["net_revenue"] for r in rows if r["net_revenue"] is not None]
    assert revenue == sorted(revenue, reverse=True)
