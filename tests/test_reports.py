"""Hand-worked results of stock plans, quarantine, table changes and revenue reports. All values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skuflow.operators import cleaning, dashboard, purchasing, quality, quarantine
from tests import builders

HUGE = "1" + "0" * 20


def sale(row, code="SKU-1", date="2024-01-05", units="2", price="5", discount="0", gross="10", net="10", file="sales_export_20240131_000001.xlsx", number=None, rep="Ann"):
    return (file, row, number or f"SL-{row}", code, date, "North", rep, units, price, discount, gross, net, "USD")


def stock(file, line, site, on_hand, point, quantity="10", code="SKU-1", reserved="0"):
    return (file, line, code, site, on_hand, reserved, point, quantity, None, None, None, None, None)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [builders.product("SKU-1", "Clamp", 2.5, True), builders.product("SKU-2", "Saw", None, True, category="Saws")]
    return cleaning.clean_catalog(builders.catalog_objects(spark, rows))


def test_every_fault_gets_its_reason_and_every_row_one_table(spark, catalog, tmp_path):
    rows = [
        sale(2), sale(2), sale(3, units="-1"), sale(4, code="###"), sale(5, date="2024-02-30"), sale(6, units="abc"),
        sale(7, discount="15%", net=None), sale(8, gross="10.02", net="10.02"), sale(9, gross="10.01", net=None), sale(10, price=None),
        sale(11, code="SKU-9", date=None, units="1.2.3", discount="-0.5", gross="10", net="1"),
    ]
    quarantine.write_checked(quarantine.check_sales(builders.sales_rows(spark, rows), catalog), str(tmp_path / "checked"))
    faulty = quarantine.read_checked(spark, str(tmp_path / "checked"), "faulty")
    assert {r["sheet_row"]: r["reasons"] for r in faulty.collect()} == {
        4: "product", 5: "date", 6: "number", 7: "discount", 8: "revenue", 11: "product|date|number|discount|revenue",
    }
    fit = quarantine.read_checked(spark, str(tmp_path / "checked"), "fit")
    assert sorted(r["sheet_row"] for r in fit.collect()) == [2, 9, 10]


def test_recounts_replace_and_repeated_files_order_once(spark, catalog):
    rows = [
        stock("stock_a_20240101_001.csv", 2, "A", "1", "5"), stock("stock_a_20240102_001.csv", 2, "A", "9", "5"),
        stock("stock_b_20240101_001.csv", 2, "B", "1", "5"), stock("stock_b_20240101_001.csv", 2, "B", "1", "5"),
        stock("stock_c_20240101_001.csv", 2, None, "1", "5", None), stock("stock_c_20240101_001.csv", 3, "C", "0", "5", code="SKU-2"),
        stock("stock_c_20240101_001.csv", 4, "C", "0", "5", code="SKU-9"),
    ]
    plan = purchasing.purchase_plan(cleaning.clean_inventory(builders.stock_rows(spark, rows), keep_position=True), catalog)
    assert {r["product_code"]: (r["sites"], r["order_qty"], r["order_cost"]) for r in plan.collect()} == {
        "SKU-1": (2, 10.0, 25.0), "SKU-2": (1, 10.0, None),
    }


def test_transfers_follow_both_queues(spark):
    sites = [("A", 0, 30), ("B", 0, 20), ("C", 0, 5), ("D", 100, 60), ("E", 20, 5), ("F", 7, 7), (None, 900, 1)]
    rows = [stock("stock_a_20240101_001.csv", i, name, str(on_hand), str(point)) for i, (name, on_hand, point) in enumerate(sites)]
    plan = purchasing.transfer_plan(cleaning.clean_inventory(builders.stock_rows(spark, rows), keep_position=True))
    moved = {(r["from_warehouse"], r["to_warehouse"]): r["quantity"] for r in plan.collect()}
    need, spare, expected = {"A": 30, "B": 20, "C": 5}, {"D": 40, "E": 15}, {}
    while need and spare:
        giver, taker = next(iter(spare)), next(iter(need))
        expected[giver, taker] = n = min(spare[giver], need[taker])
        for queue, name in ((spare, giver), (need, taker)):
            queue[name] -= n
            if not queue[name]:
                del queue[name]
    assert moved == expected


def test_margins_count_only_sales_of_known_cost(spark, catalog):
    rows = [sale(2), sale(3, units=None), sale(4, code="SKU-2"), sale(5, code="SKU-9"), sale(6, date=None, net=HUGE)]
    sales = cleaning.clean_sales(builders.sales_rows(spark, rows))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in dashboard.monthly_category_margin(sales, catalog).collect()}
    assert found == {
        ("2024-01", "Tools"): (20.0, 10.0, 5.0, 5.0, 50.0), ("2024-01", "Saws"): (10.0, 0.0, 0.0, 0.0, None),
        ("2024-01", None): (10.0, 0.0, 0.0, 0.0, None), (None, "Tools"): (1e20, 1e20, 5.0, 1e20, 100.0),
    }


def test_late_sales_count_in_the_export_that_was_kept(spark):
    late = "sales_export_20240305_000002.xlsx"
    rows = [sale(2), sale(3, file=late, number="SL-2"), sale(4, file=late), sale(5, file=late, date="2023-12-31", net=None), sale(6, file=late, date=None), sale(7, file="sales_export_20249905_1.xlsx")]
    sales = cleaning.clean_sales(builders.sales_rows(spark, rows), keep_position=True)
    found = {r["export_month"]: tuple(r)[1:] for r in quality.late_sales_by_export(sales).collect()}
    assert found == {"2024-01": (1, 0, 0.0, 0, None), "2024-03": (3, 2, 20.0, 2, "2023-12"), None: (1, 0, 0.0, 0, None)}


def test_returns_beside_sales(spark):
    rows = [sale(2), sale(3, units="-1", net="-5"), sale(4, units="-1", net="5"), sale(4, units="-1", net="5"), sale(5, code="SKU-9", units="-2", net=None, gross="-10")]
    raw = builders.sales_rows(spark, rows)
    found = {r["product_code"]: tuple(r)[1:] for r in quality.returns_by_product(cleaning.clean_returns(raw), cleaning.clean_sales(raw)).collect()}
    assert found == {"SKU-1": (2, 2.0, 10.0, 1.0, 0.0), "SKU-9": (1, 2.0, 10.0, None, -10.0)}


def test_representatives_are_ranked(spark):
    sales = cleaning.clean_sales(builders.sales_rows(spark, [sale(2), sale(3, rep=None, discount="0.5"), sale(4, rep="ann", net="11")]))
    assert [tuple(r) for r in dashboard.sales_rep_performance(sales).collect()] == [
        (1, "ann", 11.0, 1, 0.0), (2, "Ann", 10.0, 1, 0.0), (3, None, 10.0, 1, 0.5),
    ]


def test_revenues_too_large_for_exact_sums_are_not_lost(spark, catalog):
    raw = builders.sales_rows(spark, [sale(2, code="SKU-9", net=HUGE), sale(3), sale(4, gross="-0.0", net="-0")])
    sales = cleaning.clean_sales(raw)
    assert quality.orphan_sales(sales, catalog).first()["net_revenue"] == 1e20
    assert tuple(quality.revenue_reconciliation(sales, catalog).first()) == (10.0, 1e20, 1e20, 0.0)
    margins = spark.createDataFrame([("a", 1e19), ("a", 2.0), ("a", None)], "subcategory string, gross_margin_pct double")
    assert dashboard.margin_by_subcategory(margins).first()["avg_gross_margin_pct"] == (1e19 + 2) / 2
    repaired = sales.where(F.col("transaction_id") == "SL-4").first()
    assert str(repaired["gross_revenue"]) == str(repaired["net_revenue"]) == "0.0"
