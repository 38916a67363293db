"""Physical plans: no Python in the batch jobs, partial keep-first before shuffles, pruned
scans, and no unbounded single-partition window."""

from __future__ import annotations

import os
import re

import pytest

from skuflow.plans import jobs

BATCH_JOBS = ["clean_sales", "clean_catalog", "clean_inventory", "merge_all", "enrich_transactions",
              "revenue_by_category", "top_products", "monthly_revenue", "kpi_scorecards", "orphan_sales",
              "lookup_product", "run_log_daily"]


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, data_root, name):
    plan = _executed(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_keep_first_is_limited_before_the_shuffle(spark, data_root):
    plan = _executed(jobs.clean_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.calendar_columns(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sale_date:string>" in plan


def test_rank_has_no_unbounded_single_partition_window(spark, data_root):
    plan = _executed(jobs.revenue_by_category(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line and "WindowGroupLimit" not in line]
    # A window spec without partition keys starts with its ordering.
    specs = [re.search(r"windowspecdefinition\(([^,]+),", line).group(1) for line in windows]
    unpartitioned = [line for line, first in zip(windows, specs) if " ASC " in first + " " or " DESC " in first + " "]
    # The only window without a partition spec runs over one row per partition (offsets).
    assert len(unpartitioned) == 1 and "_part" in unpartitioned[0]


def test_enriching_sales_repeats_no_catalog_row(spark, data_root):
    plan = _executed(jobs.enrich_transactions(spark, os.path.join(data_root, "sf0.001")))
    assert "explode(sequence" not in plan and "_salt" not in plan
