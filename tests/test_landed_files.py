"""Landed files by header name, and why a run on bad catalog responses failed. All values are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from skuflow.sources.rpc import failed_responses
from tests import builders

FETCHED = dt.datetime(2026, 1, 5, 6, tzinfo=dt.timezone.utc)
RUN = dt.datetime(2026, 1, 5, 7, tzinfo=dt.timezone.utc)


def pages(spark, *bodies):
    rows = [(i, 100 * i, 100, "catalog.getProducts", FETCHED, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, builders.PAGE_COLUMNS)


def test_responses_without_products_are_reported(spark):
    good = builders.page_body(0, [builders.product("SKU-1", "Clamp", 1, True)])
    bad = [good[:-5], '{"id": 2}', '{"result": {"product_code": "x"}}', None, builders.page_body(5, error='say "later"')]
    failed = {r["req_offset"]: r["message"] for r in failed_responses(pages(spark, good, *bad)).collect()}
    assert failed == {100: None, 200: None, 300: None, 400: None, 500: 'say "later"'}
