"""Input that must not lose data silently: odd numbers, broken responses, late files, returns only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skuflow.operators import cleaning, rollups
from skuflow.sources.rpc import scan_rpc_responses
from skuflow.sources.tables import SALES_CELLS

SALES_COLUMNS = ["source_file", "sheet_row", *SALES_CELLS]
SALES_TYPES = ", ".join(f"{c} {'bigint' if c == 'sheet_row' else 'string'}" for c in SALES_COLUMNS)


def sales(spark, *rows):
    """Made-up export rows: file, row, id, units and net revenue; the rest is the same."""
    return spark.createDataFrame(
        [(f, n, i, "SKU-1", "2024-01-05", "North", "Ann", units, "1.00", "0", net, net, "USD") for f, n, i, units, net in rows], SALES_TYPES
    )


def pages(spark, body):
    return spark.createDataFrame([(0, 1, body)], "req_offset long, page_id long, body string").withColumn("fetched_at", F.current_timestamp())


@pytest.mark.parametrize("body", [
    '{"jsonrpc":"2.0","id":1,"result":[{"product_code":"SKU-1"', "<html>busy</html>", '{"jsonrpc":"2.0","id":1}', '{"id":1,"error":"boom"}', None,
])
def test_a_response_without_a_result_fails(spark, body):
    with pytest.raises(Exception, match="catalog service error at offset 0"):
        scan_rpc_responses(pages(spark, body)).collect()


def test_numbers_in_responses_stay_as_written(spark):
    items = ",".join(f'{{"product_code":"SKU-{i}","unit_cost":{n}}}' for i, n in enumerate(["12.50", "12345678.90", "1e-4", "null"]))
    found = scan_rpc_responses(pages(spark, f'{{"id":1,"result":[{items}]}}')).orderBy("position").collect()
    assert [row["unit_cost"] for row in found] == ["12.50", "12345678.90", "1e-4", None]


def test_a_number_of_thirty_digits_neither_fails_nor_vanishes(spark):
    huge = "9" * 30
    clean = cleaning.clean_sales(sales(spark, ("a", 2, "SL-1", "1", huge), ("a", 3, "SL-2", "1", "5")), keep_position=True)
    row = rollups.aggregate_sales(clean).first()
    assert row["total_net_revenue"] == pytest.approx(1e30)
    assert row["total_units_sold"] == 2
