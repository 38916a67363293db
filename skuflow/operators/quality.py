"""Data-quality and operations reports: token counts, row counts, coverage, reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions import (
    exact,
    file_date,
    is_missing_token,
    money_total,
    null_missing_tokens,
    parse_dirty_number,
    round_decimal_to_double,
    safe_divide,
    utc_date,
    year_month,
)
from skuflow.functions.numbers import beyond_exact, exact_total, rounded_total


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_token_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per column: cells holding a missing-value token, and null cells once they are nulled.

    One aggregate pass over the table, then the single wide row is unpivoted.
    """
    aggs = []
    for c in columns:
        token = F.coalesce(is_missing_token(c), F.lit(False))
        aggs.append(F.count_if(token).alias(f"_nulled_{c}"))
        aggs.append(F.count_if(token | F.col(c).isNull()).alias(f"_after_{c}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"{_sql_text(c)}, `_nulled_{c}`, `_after_{c}`" for c in columns)
    return wide.selectExpr(
        f"{_sql_text(table_name)} AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, nulled, null_after)",
    )


def row_counts(frames: Mapping[str, DataFrame], name_col: str = "dataset") -> DataFrame:
    """One row per named frame with its row count, as one plan (shared inputs are reused)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cleaning_report(
    catalog_objects: DataFrame, catalog: DataFrame,
    sales_raw: DataFrame, sales_clean: DataFrame,
    stock_raw: DataFrame, inventory_clean: DataFrame,
) -> DataFrame:
    """Rows before and after cleaning per source, and sales returns dropped."""
    units = parse_dirty_number(null_missing_tokens("units_sold"))
    none = F.lit(None).cast("bigint")

    def part(source: str, df: DataFrame, before: bool, returns=None) -> DataFrame:
        n = F.count(F.lit(1))
        dropped = F.count_if(returns) if returns is not None else F.lit(0).cast("bigint")
        return df.agg(
            F.lit(source).alias("source"),
            (n if before else none).alias("rows_before"),
            (none if before else n).alias("rows_after"),
            dropped.alias("returns_dropped"),
        )

    parts = [
        part("catalog", catalog_objects, True), part("catalog", catalog, False),
        part("sales", sales_raw, True, units < 0), part("sales", sales_clean, False),
        part("inventory", stock_raw, True), part("inventory", inventory_clean, False),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # Six single-row counts folded into one row per source.
    return stacked.groupBy("source").agg(
        F.max("rows_before").alias("rows_before"),
        F.max("rows_after").alias("rows_after"),
        F.sum("returns_dropped").cast("bigint").alias("returns_dropped"),
    )


def match_coverage(products: DataFrame) -> DataFrame:
    """Catalog products in total, with sales, and catalog-only."""
    return products.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("has_sales")).alias("with_sales"),
        F.count_if(~F.col("has_sales")).alias("catalog_only"),
    )


def _sales_per_code(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum(exact("net_revenue")).alias("_net"),
        F.sum(beyond_exact("net_revenue")).alias("_beyond"),
    )


def orphan_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean sales whose code is in no catalog product, summed per code (null is one group).

    Sales are aggregated per code before the anti join, so the join sees one row per code.
    """
    per_code = _sales_per_code(sales)
    orphans = per_code.join(catalog.select("product_code"), "product_code", "left_anti")
    return orphans.select(
        "product_code", "sales_rows", rounded_total(exact_total("_net"), F.col("_beyond")).alias("net_revenue")
    )


def revenue_reconciliation(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog-product revenue + orphan revenue versus total transaction revenue.

    Per code, revenue is rounded to cents as the product table and the orphan report
    round it; only that rounding separates the two sides, so |difference| is at most half
    a cent per rollup group. Revenues too large for exact sums are added as they are.
    """
    per_code = _sales_per_code(sales)
    known = catalog.select("product_code", F.lit(True).alias("_in_catalog"))
    flagged = per_code.join(known, "product_code", "left")
    cents = F.bround(exact_total("_net"), 2)
    sides = {"p": F.col("_in_catalog").isNotNull(), "o": F.col("_in_catalog").isNull()}
    sums = flagged.agg(
        *[exact_total(F.sum(F.when(own, cents))).alias(side) for side, own in sides.items()],
        *[F.sum(F.when(own, F.col("_beyond"))).alias(f"{side}_beyond") for side, own in sides.items()],
        F.bround(exact_total(F.sum("_net")), 2).alias("t"),
    )
    beyond = F.when(
        F.coalesce("p_beyond", "o_beyond").isNotNull(),
        F.coalesce("p_beyond", F.lit(0.0)) + F.coalesce("o_beyond", F.lit(0.0)),
    )
    return sums.select(
        rounded_total(F.col("p"), F.col("p_beyond")).alias("product_net_revenue"),
        rounded_total(F.col("o"), F.col("o_beyond")).alias("orphan_net_revenue"),
        rounded_total(F.col("t"), beyond).alias("transaction_net_revenue"),
        round_decimal_to_double(F.col("p") + F.col("o") - F.col("t")).alias("difference"),
    )


def returns_by_product(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Units and revenue returned per product code, beside its clean sales; a null code is one group.

    `returns` are cleaned like sales. Sheets write refunds with or without a minus sign, so
    signs are ignored.
    """
    returned = returns.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("return_rows"),
        money_total(F.abs("units_sold"), places=None).alias("returned_units"),
        exact_total(F.sum(exact(F.abs("net_revenue")))).alias("_refunded"),
        F.sum(beyond_exact(F.abs("net_revenue"))).alias("_refunded_beyond"),
    )
    sold = sales.groupBy(F.col("product_code").alias("_code")).agg(
        money_total("units_sold", places=None).alias("_units"), F.sum(exact("net_revenue")).alias("_net"),
        F.sum(beyond_exact("net_revenue")).alias("_net_beyond"),
    )
    left_beyond = F.when(
        F.coalesce("_net_beyond", "_refunded_beyond").isNotNull(),
        F.coalesce("_net_beyond", F.lit(0.0)) - F.coalesce("_refunded_beyond", F.lit(0.0)),
    )
    return returned.join(sold, F.col("product_code").eqNullSafe(F.col("_code")), "left").select(
        "product_code", "return_rows", "returned_units",
        rounded_total(F.col("_refunded"), F.col("_refunded_beyond")).alias("refunded_revenue"),
        safe_divide(F.col("returned_units"), F.col("_units")).alias("return_rate"),
        rounded_total(exact_total("_net") - F.col("_refunded"), left_beyond).alias("revenue_after_returns"),
    )


def late_sales_by_export(sales: DataFrame) -> DataFrame:
    """How much the exports of each month restate earlier months: rows, revenue and months of late sales.

    `sales` are clean sales rows with the file they were kept from. A sale is late when its
    month is before that of its file.
    """
    months = sales.select("sale_year_month", "net_revenue", year_month(file_date("source_file")).alias("export_month"))
    late = F.coalesce(F.col("sale_year_month") < F.col("export_month"), F.lit(False))
    # Rows of one export and sale month are late together, so few rows are left for the second step.
    per_month = months.groupBy("export_month", "sale_year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(exact("net_revenue")).alias("net"),
        F.sum(beyond_exact("net_revenue")).alias("beyond"),
    )
    return per_month.groupBy("export_month").agg(
        F.sum("rows").alias("sales_rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_rows"),
        rounded_total(exact_total(F.sum(F.when(late, F.col("net")))), F.sum(F.when(late, F.col("beyond")))).alias("late_net_revenue"),
        F.count_if(late).alias("restated_months"),
        F.min(F.when(late, F.col("sale_year_month"))).alias("earliest_month"),
    )


def reorder_alerts(inventory: DataFrame) -> DataFrame:
    """Warehouse-level stock rows below their reorder point, with the quantity to reorder."""
    return inventory.where(F.col("below_reorder")).select(
        "product_code", "warehouse", "stock_on_hand", "available_stock", "reorder_point", "reorder_qty"
    )


def run_log_daily(run_log: DataFrame) -> DataFrame:
    """Per UTC day of the run log: attempts, failures, and the latest attempt's outcome."""
    distinct_runs = run_log.dropDuplicates()
    return (
        distinct_runs.groupBy(utc_date("run_timestamp").alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == "error").alias("failures"),
            F.max_by("status", "run_timestamp").alias("last_status"),
            F.max_by("sales_rows", "run_timestamp").cast("bigint").alias("last_sales_rows"),
        )
        .orderBy("run_date")
    )


def resent_transactions(kept_rows: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one sales row after returns are dropped.

    Audits keep-first deduplication: how many rows and export files share the id, how
    many distinct unit counts they disagree on, and which row was kept. `kept_rows` are
    typed sales rows with their (source_file, sheet_row) position; null ids are skipped.
    """
    return (
        kept_rows.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "source_file", "units_sold")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("sheet_row").alias("sheet_row"))
        .groupBy("transaction_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.size(F.collect_set("source_file")).cast("long").alias("export_files"),
            F.size(F.collect_set("units_sold")).cast("long").alias("unit_versions"),
            F.min(F.struct("source_file", "sheet_row")).alias("_first"),
        )
        .where(F.col("rows") > 1)
        .select(
            "transaction_id", "rows", "export_files", "unit_versions",
            F.col("_first.source_file").alias("kept_source_file"),
            F.col("_first.sheet_row").alias("kept_sheet_row"),
        )
    )
