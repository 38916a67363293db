"""Small made-up raw inputs for tests (every value is invented for the test)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from skuflow.sources.tables import CATALOG_FIELDS, SALES_CELLS, STOCK_CELLS

PAGE_COLUMNS = "page_id bigint, req_offset bigint, req_limit int, method string, fetched_at timestamp, body string"


def page_body(page_id: int, products: list[dict] | None = None, error: str | None = None) -> str:
    if error is not None:
        return json.dumps({"jsonrpc": "2.0", "id": page_id, "error": {"code": -32000, "message": error}})
    return json.dumps({"jsonrpc": "2.0", "id": page_id, "result": products})


def product(code, name, unit_cost, is_active, category="Tools", subcategory="Hand Tools",
            supplier="Made-up Supplier", launch_date="2022-01-01") -> dict:
    return {"product_code": code, "product_name": name, "category": category, "subcategory": subcategory,
            "unit_cost": unit_cost, "supplier": supplier, "launch_date": launch_date, "is_active": is_active}


def catalog_objects(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Catalog objects as a JSON reader gives them: (req_offset, position) and text fields."""
    data = [(0, i, *[None if r.get(f) is None else str(r[f]) for f in CATALOG_FIELDS]) for i, r in enumerate(rows)]
    schema = "req_offset bigint, position int, " + ", ".join(f"{f} string" for f in CATALOG_FIELDS)
    return spark.createDataFrame(data, schema)


def sales_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (source_file, sheet_row, then the 11 sales cells as text)."""
    schema = "source_file string, sheet_row bigint, " + ", ".join(f"{c} string" for c in SALES_CELLS)
    return spark.createDataFrame(rows, schema)


def stock_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (source_file, line_no, then the 11 stock cells as text)."""
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in STOCK_CELLS)
    return spark.createDataFrame(rows, schema)
