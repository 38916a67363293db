"""Readers: landed JSON-RPC responses, paged fetch, CSV count files, XLSX workbooks.

Every file and response here is made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest
from skuflow.sources import rpc
from skuflow.sources.tables import STOCK_CELLS, bind_sources
from tests.builders import PAGE_COLUMNS, page_body, product

T0 = dt.datetime(2026, 1, 5, 7, 0, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_COLUMNS)


def test_latest_response_wins_and_fields_are_text(spark):
    pages = _pages(spark, [
        (1, 0, 100, "catalog.getProducts", T0, page_body(1, [product("SKU-1", "A", 12.5, True)])),
        (2, 100, 100, "catalog.getProducts", T0, page_body(2, error="upstream timeout")),
        (3, 100, 100, "catalog.getProducts", T0 + dt.timedelta(seconds=30),
         page_body(3, [product(" sku-2 ", "B", "n/a", "yes"), {"product_code": "SKU-3", "is_active": None}])),
    ])
    rows = [tuple(r) for r in rpc.scan_rpc_responses(pages).orderBy("req_offset", "position").collect()]
    assert rows[0] == (0, 0, "SKU-1", "A", "Tools", "Hand Tools", "12.5", "Made-up Supplier", "2022-01-01", "true")
    assert rows[1][:4] == (100, 0, " sku-2 ", "B") and rows[1][6] == "n/a" and rows[1][9] == "yes"
    assert rows[2] == (100, 1, "SKU-3", None, None, None, None, None, None, None)


def test_error_response_fails_the_job(spark):
    pages = _pages(spark, [(1, 0, 100, "catalog.getProducts", T0, page_body(1, error="quota exceeded"))])
    with pytest.raises(Exception, match="quota exceeded"):
        rpc.scan_rpc_responses(pages).select("req_offset").collect()


class ListTransport:
    """An in-process catalog service over a made-up product list; page 1 fails once."""

    def __init__(self, products):
        self.products = products

    def __call__(self, method, params, request_id):
        offset, limit = params["offset"], params["limit"]
        if offset == limit and request_id % 3 == 0:
            return {"jsonrpc": "2.0", "id": request_id, "error": {"code": -32000, "message": "retry later"}}
        return {"jsonrpc": "2.0", "id": request_id, "result": self.products[offset:offset + limit]}


def test_paged_scan_reads_every_page(spark):
    products = [product(f"SKU-{i}", f"P{i}", i + 0.5, i % 2 == 0) for i in range(23)]
    pages = rpc.scan_rpc_paged(spark, ListTransport(products), max_pages=5, page_limit=5, pages_per_task=2)
    rows = rpc.scan_rpc_responses(pages).orderBy("req_offset", "position").collect()
    assert [r["product_code"] for r in rows] == [f"SKU-{i}" for i in range(23)]


def test_paged_scan_fails_when_the_bound_is_too_small(spark):
    products = [product(f"SKU-{i}", f"P{i}", 1.0, True) for i in range(30)]
    pages = rpc.scan_rpc_paged(spark, ListTransport(products), max_pages=3, page_limit=5)
    with pytest.raises(Exception, match="more than 3 pages"):
        pages.collect()


def test_required_columns_are_checked_before_reading(spark):
    catalog = spark.createDataFrame([(0, 0, "x")], "req_offset bigint, position int, product_code string")
    with pytest.raises(ValueError, match="product_name"):
        bind_sources(catalog, catalog, catalog)


def _write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(STOCK_CELLS)
        for r in rows:
            out.writerow(r)


def _shared_string_workbook(sheet, rows) -> bytes:
    """A made-up workbook using shared strings, a number cell, a boolean and a skipped cell."""
    strings, index = [], {}

    def sid(text):
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    xml_rows = []
    for number, cells in rows:
        parts = []
        for col, value in cells:
            ref = f"{col}{number}"
            if isinstance(value, bool):
                parts.append(f'<c r="{ref}" t="b"><v>{int(value)}</v></c>')
            elif isinstance(value, (int, float)):
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                parts.append(f'<c r="{ref}" t="s"><v>{sid(value)}</v></c>')
        xml_rows.append(f'<row r="{number}">{"".join(parts)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sst = "".join(f"<si><r><t>{s[:1]}</t></r><r><t>{s[1:]}</t></r></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="{sheet}" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    return buf.getvalue()
