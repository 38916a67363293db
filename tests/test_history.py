"""Month-end snapshots, refreshed tables and forecasts against plain versions. All values are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skuflow.functions import file_date
from skuflow.operators import cleaning, forecast, history, products
from skuflow.sources.tables import RawSources, load_sources
from tests import builders


def sale(file, row, number, code="SKU-1", date="2024-01-05", units="2", net="10"):
    return (file, row, number, code, date, "North", "Ann", units, "5", "0", net, net, "USD")


def stock(file, line, on_hand, code="SKU-1", site="DC-A"):
    return (file, line, code, site, on_hand, "0", "3", "10", None, None, None, None, "7")


def sources(spark, sales, counts, costs=(2.5, 1.0)):
    catalog = [builders.product(f"SKU-{i}", "Clamp", cost, True) for i, cost in enumerate(costs, 1)]
    return RawSources(
        builders.catalog_objects(spark, catalog), builders.sales_rows(spark, sales), builders.stock_rows(spark, counts)
    )


def merged(raw):
    return products.merge_all(
        cleaning.clean_catalog(raw.catalog), cleaning.clean_sales(raw.sales, keep_position=True), cleaning.clean_inventory(raw.inventory)
    )


def test_repeated_months_stay_where_their_product_is(spark):
    raw = sources(spark, [sale("b_20240131_1.xlsx", 2, "SL-1")], [stock("s_20240201_1.csv", 2, "4")])
    plan = history.month_end_products(raw, ["2024-01", "2024-02"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_code" in plan and "hashpartitioning(as_of_month" not in plan


def test_no_dated_file_gives_no_snapshot(spark, tmp_path):
    raw = sources(spark, [sale("undated.xlsx", 2, "SL-1")], [])
    snapshots = history.month_end_products(raw, history.snapshot_months(raw.sales))
    path = str(tmp_path / "ends")
    history.write_month_ends(snapshots, path)
    assert history.read_month_ends(spark, path, snapshots.schema).count() == 0


def counts(report):
    return {r["table_name"]: tuple(r)[1:] for r in report.collect()}


def test_forecast_shares_out_the_latest_sales(spark):
    start, day = dt.date(2024, 3, 25), dt.timedelta(days=1)
    rows = [
        ("SKU-1", start - day, 10.0), ("SKU-1", start - 29 * day, 20.0), ("SKU-1", start, 99.0), ("SKU-1", None, 99.0),
        ("SKU-2", start - 28 * day, 6.0), ("SKU-2", start - day, None), (None, start - day, 5.0), ("SKU-2", start + 28 * day, 1.0),
    ]
    sales = spark.createDataFrame(rows, "product_code string, sale_date date, units_sold double")
    catalog = spark.createDataFrame([("SKU-1",), ("SKU-2",), ("SKU-3",), (None,)], "product_code string")
    found = {r[0]: r[1] for r in forecast.forecast_units(sales, catalog, start, fading=0.5).collect()}
    # 21 units were sold in the latest 28 days. With older sales at half weight, the shares are 20, 6 and 5 of 31.
    assert found == {"SKU-1": pytest.approx(21 * 20 / 31), "SKU-2": pytest.approx(21 * 6 / 31), "SKU-3": 0.0, None: 0.0}
    nothing = forecast.forecast_units(sales.limit(0), catalog, start)
    assert {r["forecast_units"] for r in nothing.collect()} == {0.0}
    tested = forecast.tested_forecast(sales, catalog, start + 28 * day, [start])
    actual = {(r["product_code"], r["period_start"]): r["actual_units"] for r in tested.collect()}
    assert actual[("SKU-1", start)] == 99.0 and actual[("SKU-2", start)] == 0.0 and actual[("SKU-1", start + 28 * day)] is None
    assert len(actual) == 8
