"""Batch jobs over a folder of landed tables.

Each function takes ``(spark, data_dir)``, reads the landed Parquet tables of that folder
(``catalog_pages``, ``sales_sheet_rows``, ``stock_counts``, ``product_lookups``,
``run_history``) and returns a lazy DataFrame. Nothing is collected to the driver; the
caller decides the action (display, write, count).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow import functions as fx
from skuflow.operators import changes, cleaning, dashboard, forecast, lookup, purchasing, quality, rollups
from skuflow.operators import products as product_ops
from skuflow.plans import pipeline
from skuflow.sources import tables
from skuflow.sources.rpc import scan_rpc_responses as parse_responses
from skuflow.sources.tables import SALES_CELLS, STOCK_CELLS, read_table

# --- sources ---------------------------------------------------------------------------


def scan_rpc_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog product objects of the landed JSON-RPC responses (fails on an error reply)."""
    return parse_responses(read_table(spark, data_dir, tables.PAGES_TABLE))


def extract_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the three raw sources (columns checked up front) and count their rows."""
    raw = tables.load_sources(spark, data_dir)
    return quality.row_counts(raw.as_dict(), name_col="source")


def missing_value_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells of each sales and stock column hold a missing-value token."""
    sales = read_table(spark, data_dir, tables.SALES_TABLE)
    stock = read_table(spark, data_dir, tables.STOCK_TABLE)
    return quality.missing_token_counts(sales, "sales_sheet_rows", SALES_CELLS).unionByName(
        quality.missing_token_counts(stock, "stock_counts", STOCK_CELLS)
    )


# --- scalar rules over distinct raw texts -----------------------------------------------


def _distinct_texts(frames: Iterable[DataFrame], column: str, tokens: bool = True) -> DataFrame:
    parts = [df.select((fx.null_missing_tokens(column) if tokens else F.col(column)).alias("raw_text")) for df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _sales_and_stock(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, tables.SALES_TABLE), read_table(spark, data_dir, tables.STOCK_TABLE)


def normalise_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw product code spelling of sales and stock with its canonical code."""
    sales, stock = _sales_and_stock(spark, data_dir)
    texts = _distinct_texts([sales, stock], "product_code")
    return texts.select(F.col("raw_text").alias("raw_code"), fx.normalise_code("raw_text").alias("product_code"))


def parse_dirty_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct numeric text of sales and stock with its lossy parsed value."""
    sales, stock = _sales_and_stock(spark, data_dir)
    frames = [sales.select(F.col(c).alias("v")) for c in cleaning.SALES_NUMBERS]
    frames += [stock.select(F.col(c).alias("v")) for c in cleaning.STOCK_NUMBERS]
    texts = _distinct_texts(frames, "v")
    return texts.select("raw_text", fx.parse_dirty_number("raw_text").alias("value"))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog unit_cost text with its strict parsed value."""
    objects = scan_rpc_responses(spark, data_dir)
    texts = objects.select(F.col("unit_cost").alias("raw_text")).distinct()
    return texts.select("raw_text", fx.parse_number("raw_text").alias("value"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sale and count date text with its parsed date."""
    sales, stock = _sales_and_stock(spark, data_dir)
    texts = _distinct_texts(
        [sales.select(F.col("sale_date").alias("d")), stock.select(F.col("last_counted_date").alias("d"))], "d"
    )
    return texts.select("raw_text", fx.parse_date("raw_text").alias("value"))


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog is_active text with its boolean."""
    objects = scan_rpc_responses(spark, data_dir)
    texts = objects.select(F.col("is_active").alias("raw_text")).distinct()
    return texts.select("raw_text", fx.parse_flag("raw_text").alias("value"))


def fill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sales region text with its filled, stripped label."""
    sales = read_table(spark, data_dir, tables.SALES_TABLE)
    texts = _distinct_texts([sales], "region")
    return texts.select("raw_text", fx.fill_label("raw_text").alias("region"))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, year and quarter labels of every distinct parsed sale date."""
    sales = read_table(spark, data_dir, tables.SALES_TABLE)
    dates = sales.select(fx.parse_date(fx.null_missing_tokens("sale_date")).alias("sale_date")).distinct()
    return dates.select("sale_date", *[c.alias(n) for n, c in fx.calendar_columns("sale_date").items()])


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted unit price rounded to cents half to even, per distinct (price, discount)."""
    sales = read_table(spark, data_dir, tables.SALES_TABLE)
    pairs = sales.select(
        fx.parse_dirty_number(fx.null_missing_tokens("unit_price")).alias("unit_price"),
        fx.parse_dirty_number(fx.null_missing_tokens("discount_pct")).alias("discount_pct"),
    ).where("unit_price IS NOT NULL AND discount_pct IS NOT NULL").distinct()
    x = F.col("unit_price") * (F.lit(1.0) - F.col("discount_pct"))
    return pairs.select("unit_price", "discount_pct", fx.round_half_even(x).alias("rounded"))


# --- row-level cleaning steps ----------------------------------------------------------


def _typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_sales(read_table(spark, data_dir, tables.SALES_TABLE))


def _typed_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stock_flags(cleaning.parse_stock(read_table(spark, data_dir, tables.STOCK_TABLE)))


def drop_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows without returns (negative units), repeats kept."""
    kept = cleaning.drop_returns(_typed_sales(spark, data_dir))
    return kept.select("source_file", "sheet_row", "transaction_id", "units_sold")


def repair_gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per kept sales row, filled from units x price where missing."""
    kept = cleaning.drop_returns(_typed_sales(spark, data_dir))
    return kept.select("source_file", "sheet_row", cleaning.repaired_gross().alias("gross_revenue"))


def repair_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per kept sales row, filled from repaired gross and discount where missing."""
    kept = cleaning.repair_revenues(cleaning.drop_returns(_typed_sales(spark, data_dir)))
    return kept.select("source_file", "sheet_row", "net_revenue")


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first kept sales row of each raw transaction id (null ids form one group)."""
    kept = drop_returns(spark, data_dir)
    first = cleaning.keep_first(kept, ["transaction_id"], ["source_file", "sheet_row"])
    return first.select("transaction_id", "source_file", "sheet_row")


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand and reserved stock per count row, missing values as 0."""
    return _typed_stock(spark, data_dir).select("source_file", "line_no", "stock_on_hand", "reserved_stock")


def available_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available stock per count row: on hand minus reserved, floored at 0."""
    return _typed_stock(spark, data_dir).select("source_file", "line_no", "available_stock")


def below_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed below-reorder flag per count row."""
    return _typed_stock(spark, data_dir).select("source_file", "line_no", "below_reorder")


def stock_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out flag per count row (missing stock counts as 0)."""
    return _typed_stock(spark, data_dir).select("source_file", "line_no", "stock_out")


def dedup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first catalog object of each canonical code, with its listing position."""
    return lookup.dedup_catalog(scan_rpc_responses(spark, data_dir))


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every product lookup request from the catalog listing (exact raw code)."""
    requests = read_table(spark, data_dir, tables.LOOKUPS_TABLE)
    return lookup.lookup_product(requests, scan_rpc_responses(spark, data_dir))


# --- clean tables ----------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> tables.RawSources:
    return tables.load_sources(spark, data_dir)


def _catalog_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = scan_rpc_responses(spark, data_dir)
    return tables.require_columns(objects, tables.CATALOG_POSITION + tables.CATALOG_FIELDS, "catalog")


def _sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, tables.SALES_TABLE)
    return tables.require_columns(sales, tables.SALES_POSITION + SALES_CELLS, "sales")


def _stock_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = read_table(spark, data_dir, tables.STOCK_TABLE)
    return tables.require_columns(stock, tables.STOCK_POSITION + STOCK_CELLS, "inventory")


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog: one row per canonical product code."""
    return cleaning.clean_catalog(_catalog_objects(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales: one row per transaction id."""
    return cleaning.clean_sales(_sales_raw(spark, data_dir))


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stock rows, one per count row."""
    return cleaning.clean_inventory(_stock_raw(spark, data_dir))


def _sales_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(_sales_raw(spark, data_dir), keep_position=True)


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_inventory(_stock_raw(spark, data_dir))


# --- rollups ---------------------------------------------------------------------------


def aggregate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rollup per product code (orphans and the null code included)."""
    return rollups.aggregate_sales(_sales_with_position(spark, data_dir))


def aggregate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rollup per product code across warehouses."""
    return rollups.aggregate_inventory(_inventory(spark, data_dir))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, units and rounded revenue totals per product code."""
    return aggregate_sales(spark, data_dir).select(
        "product_code", "total_transactions", "total_units_sold", "total_gross_revenue", "total_net_revenue"
    )


def sales_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price and mean discount per product code."""
    return aggregate_sales(spark, data_dir).select("product_code", "avg_unit_price", "avg_discount_pct")


def sales_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale date per product code."""
    return aggregate_sales(spark, data_dir).select("product_code", "first_sale_date", "last_sale_date")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, pipe-joined regions per product code."""
    return aggregate_sales(spark, data_dir).select("product_code", "regions_sold_in")


def top_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region with the most clean sales rows per product code."""
    return aggregate_sales(spark, data_dir).select("product_code", "top_region")


def inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock totals and rounded stock value per product code."""
    return aggregate_inventory(spark, data_dir).select(
        "product_code", "total_stock_on_hand", "total_reserved_stock", "total_available_stock",
        "total_stock_value_usd",
    )


def warehouse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warehouses per product code, counted and listed."""
    return aggregate_inventory(spark, data_dir).select("product_code", "warehouse_count", "warehouses")


def inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any warehouse row of a product is below reorder or out of stock."""
    return aggregate_inventory(spark, data_dir).select("product_code", "any_below_reorder", "any_stock_out")


# --- merged tables and KPIs ------------------------------------------------------------


def outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five lazy outputs of a run over a data folder."""
    return pipeline.clean_and_merge(_raw(spark, data_dir))


def merge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified products: one row per catalog product with rollups and KPIs."""
    return product_ops.merge_all(
        clean_catalog(spark, data_dir), _sales_with_position(spark, data_dir), _inventory(spark, data_dir)
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sale with catalog attributes (orphans kept)."""
    return product_ops.enrich_transactions(clean_sales(spark, data_dir), clean_catalog(spark, data_dir))


def join_catalog_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products with their sales rollup."""
    sales = rollups.aggregate_sales(_sales_with_position(spark, data_dir))
    return product_ops.join_catalog_sales(clean_catalog(spark, data_dir), sales)


def join_catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products with their sales and inventory rollups."""
    inventory = rollups.aggregate_inventory(_inventory(spark, data_dir))
    return product_ops.join_catalog_inventory(join_catalog_sales(spark, data_dir), inventory)


def _kpi(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return merge_all(spark, data_dir).select("product_code", column)


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per unit sold, per catalog product."""
    return _kpi(spark, data_dir, "revenue_per_unit")


def gross_margin_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin in dollars per catalog product."""
    return _kpi(spark, data_dir, "gross_margin_usd")


def gross_margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin as a percentage of net revenue per catalog product."""
    return _kpi(spark, data_dir, "gross_margin_pct")


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per unit of stock on hand per catalog product."""
    return _kpi(spark, data_dir, "inventory_turnover")


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each catalog product has clean sales and stock rows."""
    return merge_all(spark, data_dir).select("product_code", "has_sales", "has_inventory")


def render_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified products rendered as all-text rows."""
    return fx.render_strings(merge_all(spark, data_dir))


# --- dashboard -------------------------------------------------------------------------


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per category, ranked."""
    return dashboard.revenue_by_category(merge_all(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten product names by net revenue."""
    return dashboard.top_products(merge_all(spark, data_dir))


def margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gross margin % per subcategory."""
    return dashboard.margin_by_subcategory(merge_all(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per sale month over all clean transactions."""
    revenue = dashboard.revenue_by_label(clean_sales(spark, data_dir), clean_catalog(spark, data_dir), "sale_year_month")
    return revenue.orderBy(F.asc_nulls_last("sale_year_month"))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per region over all clean transactions."""
    revenue = dashboard.revenue_by_label(clean_sales(spark, data_dir), clean_catalog(spark, data_dir), "region")
    return revenue.orderBy(F.desc("net_revenue"), F.asc_nulls_last("region"))


def monthly_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, cost and gross margin per sale month and product category."""
    return dashboard.monthly_category_margin(clean_sales(spark, data_dir), clean_catalog(spark, data_dir))


def sales_rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales representatives ranked by net revenue."""
    return dashboard.sales_rep_performance(clean_sales(spark, data_dir))


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory health table, stock-outs first."""
    return dashboard.inventory_health(merge_all(spark, data_dir))


def kpi_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard header KPIs."""
    return dashboard.kpi_scorecards(merge_all(spark, data_dir))


def kpi_scorecards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard header KPIs with a sketch-based distinct product count."""
    return dashboard.kpi_scorecards_approx(merge_all(spark, data_dir))


# The dashboard's saved filter selection: two categories, active products only.
SAVED_CATEGORIES = ("Hardware", "Tools")
SAVED_IS_ACTIVE = True


def dashboard_filters(
    spark: SparkSession, data_dir: str,
    categories: Iterable[str] | None = SAVED_CATEGORIES,
    suppliers: Iterable[str] | None = None,
    is_active: bool | None = SAVED_IS_ACTIVE,
) -> DataFrame:
    """Scorecards over the products left by the category, supplier and active filters."""
    chosen = dashboard.dashboard_filters(merge_all(spark, data_dir), categories, suppliers, is_active)
    return dashboard.kpi_scorecards(chosen)


# --- reports ---------------------------------------------------------------------------


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three raw sources and the five outputs."""
    raw = _raw(spark, data_dir)
    out = pipeline.clean_and_merge(raw)
    frames = {
        "catalog_raw": raw.catalog, "sales_raw": raw.sales, "inventory_raw": raw.inventory,
        **{name: out[name] for name in pipeline.OUTPUT_NAMES},
    }
    return quality.row_counts(frames)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning per source, and sales returns dropped."""
    raw = _raw(spark, data_dir)
    out = pipeline.clean_and_merge(raw)
    return quality.cleaning_report(
        raw.catalog, out["catalog"], raw.sales, out["sales_clean"], raw.inventory, out["inventory_clean"]
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products with and without sales."""
    return quality.match_coverage(merge_all(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales whose code is not in the catalog, per code."""
    return quality.orphan_sales(clean_sales(spark, data_dir), clean_catalog(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-product plus orphan revenue against total transaction revenue."""
    return quality.revenue_reconciliation(clean_sales(spark, data_dir), clean_catalog(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue returned per product, which cleaning drops."""
    return quality.returns_by_product(cleaning.clean_returns(_sales_raw(spark, data_dir)), clean_sales(spark, data_dir))


def late_sales_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each month's exports restate earlier months."""
    return quality.late_sales_by_export(_sales_with_position(spark, data_dir))


def products_as_of(spark: SparkSession, data_dir: str, last_day: dt.date) -> DataFrame:
    """Unified products from the whole catalog and the sales and stock files dated up to `last_day`.

    Files without a date in their name count as later.
    """
    landed = fx.file_date("source_file") <= F.lit(last_day)
    return product_ops.merge_all(
        clean_catalog(spark, data_dir),
        cleaning.clean_sales(_sales_raw(spark, data_dir).where(landed), keep_position=True),
        cleaning.clean_inventory(_stock_raw(spark, data_dir).where(landed)),
    )


# The last day of the files behind the snapshot that the current products are compared with.
COMPARED_DAY = dt.date(2025, 12, 28)


def compare_snapshots(spark: SparkSession, data_dir: str, last_day: dt.date = COMPARED_DAY) -> DataFrame:
    """Products that changed since the files of `last_day`, and in which columns."""
    changed = changes.changed_rows(products_as_of(spark, data_dir, last_day), merge_all(spark, data_dir), "product_code")
    return changed.select(
        "product_code", "changed_columns", F.col("old.total_net_revenue").alias("old_net_revenue"),
        F.col("new.total_net_revenue").alias("new_net_revenue"),
    )


# The day after the last landed sales, and the four weeks before it as a test.
FORECAST_FROM = dt.date(2026, 1, 5)
FORECAST_TESTED = (dt.date(2025, 12, 8),)


def forecast_demand(
    spark: SparkSession, data_dir: str, start: dt.date = FORECAST_FROM, tested: Iterable[dt.date] = FORECAST_TESTED
) -> DataFrame:
    """Units each catalog product should sell in four weeks, with the same forecast for past weeks.

    The sales are cleaned and written when this is called, since every period reads them again.
    """
    sales = clean_sales(spark, data_dir).select("product_code", "sale_date", "units_sold")
    sales = pipeline.write_and_read(spark, sales, pipeline.new_work_folder(spark, "forecast_sales"))
    return forecast.tested_forecast(sales, clean_catalog(spark, data_dir), start, tuple(tested))


def purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order of each catalog product to refill the sites below their reorder point."""
    stock = cleaning.clean_inventory(_stock_raw(spark, data_dir), keep_position=True)
    return purchasing.purchase_plan(stock, clean_catalog(spark, data_dir))


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move from sites with spare stock to sites below their reorder point."""
    return purchasing.transfer_plan(cleaning.clean_inventory(_stock_raw(spark, data_dir), keep_position=True))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows below their reorder point."""
    return quality.reorder_alerts(_inventory(spark, data_dir))


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on several kept sales rows, and which row keep-first chose."""
    kept = cleaning.drop_returns(_typed_sales(spark, data_dir))
    return quality.resent_transactions(kept)


def run_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and latest outcome per day of the run log."""
    return quality.run_log_daily(read_table(spark, data_dir, tables.RUN_LOG_TABLE))
