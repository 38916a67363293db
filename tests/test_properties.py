"""Properties: scalar rules against plain-Python statements of them, and results that do
not depend on how the input is partitioned."""

from __future__ import annotations

import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skuflow import functions as fx
from skuflow.operators import cleaning, products
from skuflow.sources.tables import bind_sources, read_table

CODE_ALPHABET = st.sampled_from(list("SKUsku0123456789_.- /#\t") + [" ", " ", "ß", "é"])
SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))


def _python_code(text):
    if text is None:
        return None
    s = text.strip().upper()
    s = re.sub(r"[_.\s]+", "-", s)
    return re.sub(r"[^A-Z0-9\-]", "", s)


def _python_dirty(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.\-]", "", text)
    if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", kept):
        return float(kept)
    return None


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(CODE_ALPHABET, max_size=14)), min_size=1, max_size=40))
def test_normalise_code_matches_rule_and_is_idempotent(spark, texts):
    got = _apply(spark, fx.normalise_code, texts)
    assert got == [_python_code(t) for t in texts]
    assert _apply(spark, fx.normalise_code, got) == got
    assert _apply(spark, fx.normalise_code, [t.lower() if t else t for t in texts]) == got


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("0123456789.-,$% USDe()")), max_size=12)),
                min_size=1, max_size=40))
def test_parse_dirty_number_matches_rule(spark, texts):
    assert _apply(spark, fx.parse_dirty_number, texts) == [_python_dirty(t) for t in texts]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_half_even_on_binary_value(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r[1] for r in df.select("i", fx.round_half_even("v")).orderBy("i").collect()]
    want = [(round(v * 100) / 100) + 0.0 for v in values]
    assert all(math.copysign(1, g) == 1 or g != 0 for g in got)
    assert got == want


def test_results_ignore_partitioning(spark, data_root):
    data = os.path.join(data_root, "odd")
    from skuflow.sources.rpc import scan_rpc_responses

    objects = scan_rpc_responses(read_table(spark, data, "catalog_pages"))
    sales = read_table(spark, data, "sales_sheet_rows")
    stock = read_table(spark, data, "stock_counts")

    def unified(n):
        raw = bind_sources(objects.repartition(n), sales.repartition(n), stock.repartition(n))
        catalog = cleaning.clean_catalog(raw.catalog)
        return products.merge_all(catalog, cleaning.clean_sales(raw.sales, keep_position=True),
                                  cleaning.clean_inventory(raw.inventory))

    one = sorted(map(tuple, unified(1).collect()), key=repr)
    many = sorted(map(tuple, unified(13).collect()), key=repr)
    assert one == many
