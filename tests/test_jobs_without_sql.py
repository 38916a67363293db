"""Jobs without a DuckDB statement, checked against exact versions of themselves."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skuflow.plans import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_scorecards_stay_within_five_percent(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    approx = jobs.kpi_scorecards_approx(spark, data).first()
    exact = jobs.kpi_scorecards(spark, data).first()
    assert abs(approx["total_products"] - exact["total_products"]) <= 0.05 * exact["total_products"]
    for c in ("total_revenue", "avg_gross_margin_pct", "products_below_reorder"):
        assert approx[c] == exact[c]


def test_render_strings_reads_back_every_value(spark, data_root):
    data = os.path.join(data_root, "odd")
    typed = {r["product_code"]: r for r in jobs.merge_all(spark, data).collect()}
    schema = {f.name: f.dataType.simpleString() for f in jobs.merge_all(spark, data).schema.fields}
    rendered = jobs.render_strings(spark, data).collect()
    assert len(rendered) == len(typed)
    for row in rendered:
        code = row["product_code"] or None
        original = typed[code]
        for name, kind in schema.items():
            text, value = row[name], original[name]
            assert text is not None
            if value is None:
                assert text == ""
            elif kind == "double":
                assert "e" not in text.lower() and float(text) == value
            elif kind == "boolean":
                assert text == ("True" if value else "False")
            elif kind == "date":
                assert dt.date.fromisoformat(text) == value
            elif kind == "bigint":
                assert text.isdigit() and int(text) == value
            else:
                assert text == value
