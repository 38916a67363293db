"""A hand-worked end-to-end case: three products, six sales rows, three stock rows.

All rows are made up for this test; the expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from skuflow.plans.pipeline import clean_and_merge
from skuflow.sources.tables import bind_sources
from tests.builders import catalog_objects, product, sales_rows, stock_rows

F1 = "sales_export_20240601_000001.xlsx"
F2 = "sales_export_20240602_000002.xlsx"


@pytest.fixture(scope="module")
def outputs(spark):
    catalog = catalog_objects(spark, [
        product("SKU-1000", "Alpha", "10.00", True),
        product("sku.1000", "Alpha (dup)", "99.00", True),
        product("SKU-1001", "Beta", "5.00", "no"),
        product("SKU-1002", "Gamma", "7 USD", "YES"),
    ])
    sales = sales_rows(spark, [
        (F1, 2, "T1", "SKU_1000", "2024-01-15", "Europe", "Rep A", "2", "20", "0.10", "40.00 USD", "36", "USD"),
        (F1, 3, "T2", "SKU-1000", "2024-02-01", "Europe", "Rep A", "-1", "20", "0", "20", "20", "USD"),
        (F1, 4, "T2", "sku.1000", "2024-04-02", " Asia Pacific ", "Rep B", "3", "30", None, None, None, "USD"),
        (F2, 2, "T1", "SKU-1000", "2024-05-01", "Asia Pacific", "Rep B", "9", "1", "0", "9", "9", "USD"),
        (F2, 3, "T3", "SKU-1001", "2024-03-31", "NA", "Rep C", "0", "8", "0", "0", "0", "USD"),
        (F2, 4, "T4", "SKU-9999", "2024-03-01", "Europe", "Rep C", "1", "50", "0.20", "50", None, "USD"),
    ])
    stock = stock_rows(spark, [
        ("stock_a_20240601_000.csv", 2, "SKU-1000", "WH-B", "10", "4", "20", "40", "2024-06-01", "1", "A", "False", "100"),
        ("stock_a_20240601_000.csv", 3, "sku.1000", "WH-A", None, "3", None, "0", "2024-06-01", "1", "A", "False", "50"),
        ("stock_a_20240601_000.csv", 4, "SKU-1002", "WH-A", "30", "0", "30", "60", "2024-06-01", "1", "B", "True", "210"),
    ])
    out = clean_and_merge(bind_sources(catalog, sales, stock))
    return {name: df.collect() for name, df in out.items()}


def _by_code(rows):
    return {r["product_code"]: r.asDict() for r in rows}


def test_row_counts(outputs):
    assert len(outputs["catalog"]) == 3
    assert len(outputs["sales_clean"]) == 4
    assert len(outputs["inventory_clean"]) == 3
    assert len(outputs["unified_products"]) == 3
    assert len(outputs["unified_transactions"]) == 4


def test_unified_products(outputs):
    p = _by_code(outputs["unified_products"])
    a, b, g = p["SKU-1000"], p["SKU-1001"], p["SKU-1002"]
    assert (a["product_name"], a["unit_cost"], a["is_active"]) == ("Alpha", 10.0, True)
    assert (b["product_name"], b["unit_cost"], b["is_active"]) == ("Beta", 5.0, False)
    assert (g["product_name"], g["unit_cost"], g["is_active"]) == ("Gamma", None, True)
    assert (a["total_transactions"], a["total_units_sold"]) == (2, 5.0)
    assert (a["total_gross_revenue"], a["total_net_revenue"]) == (130.0, 126.0)
    assert (a["avg_unit_price"], a["avg_discount_pct"]) == (25.0, 0.1)
    assert (a["first_sale_date"], a["last_sale_date"]) == (dt.date(2024, 1, 15), dt.date(2024, 4, 2))
    assert (a["regions_sold_in"], a["top_region"]) == ("Asia Pacific|Europe", "Europe")
    assert (a["total_stock_on_hand"], a["total_reserved_stock"], a["total_available_stock"]) == (10.0, 7.0, 6.0)
    assert (a["total_stock_value_usd"], a["warehouse_count"], a["warehouses"]) == (150.0, 2, "WH-A|WH-B")
    assert (a["any_below_reorder"], a["any_stock_out"]) == (True, True)
    assert (a["revenue_per_unit"], a["gross_margin_usd"], a["gross_margin_pct"]) == (25.2, 76.0, 60.32)
    assert a["inventory_turnover"] == 0.5
    assert (a["has_sales"], a["has_inventory"]) == (True, True)

    assert (b["total_transactions"], b["total_units_sold"], b["total_net_revenue"]) == (1, 0.0, 0.0)
    assert (b["regions_sold_in"], b["top_region"]) == ("Unknown", "Unknown")
    assert (b["revenue_per_unit"], b["gross_margin_usd"], b["gross_margin_pct"]) == (None, 0.0, None)
    assert (b["total_stock_on_hand"], b["any_stock_out"], b["has_sales"], b["has_inventory"]) == (None, None, True, False)

    assert (g["total_transactions"], g["has_sales"], g["has_inventory"]) == (None, False, True)
    assert (g["total_stock_on_hand"], g["total_available_stock"], g["any_below_reorder"]) == (30.0, 30.0, False)
    assert g["inventory_turnover"] is None


def test_repairs_and_orphans(outputs):
    t = {r["transaction_id"]: r.asDict() for r in outputs["unified_transactions"]}
    assert (t["T2"]["gross_revenue"], t["T2"]["net_revenue"], t["T2"]["discount_pct"]) == (90.0, 90.0, None)
    assert t["T2"]["region"] == "Asia Pacific"
    assert t["T1"]["sale_date"] == dt.date(2024, 1, 15)
    assert (t["T4"]["net_revenue"], t["T4"]["product_name"]) == (40.0, None)
    assert t["T2"]["sale_quarter"] == "Q2 2024"
