"""Landed raw tables and the three-source bundle.

The daily job reads three raw sources, all as text:

* catalog   - product objects of landed JSON-RPC responses (``catalog_pages``)
* sales     - data rows of spreadsheet exports (``sales_sheet_rows``)
* inventory - data lines of stock count CSV files (``stock_counts``)

Each raw row keeps its position in the source (``(req_offset, position)``,
``(source_file, sheet_row)``, ``(source_file, line_no)``) because keep-first rules depend
on it. Positions are explicit columns, never implicit row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The eight fields of a catalog product object.
CATALOG_FIELDS = (
    "product_code", "product_name", "category", "subcategory",
    "unit_cost", "supplier", "launch_date", "is_active",
)
# The eleven cell columns of a sales export sheet.
SALES_CELLS = (
    "transaction_id", "product_code", "sale_date", "region", "sales_rep", "units_sold",
    "unit_price", "discount_pct", "gross_revenue", "net_revenue", "currency",
)
# The eleven cell columns of a stock count file.
STOCK_CELLS = (
    "product_code", "warehouse", "stock_on_hand", "reserved_stock", "reorder_point",
    "reorder_qty", "last_counted_date", "unit_weight_kg", "storage_zone", "below_reorder",
    "stock_value_usd",
)

CATALOG_POSITION = ("req_offset", "position")
SALES_POSITION = ("source_file", "sheet_row")
STOCK_POSITION = ("source_file", "line_no")

PAGES_TABLE = "catalog_pages"
SALES_TABLE = "sales_sheet_rows"
STOCK_TABLE = "stock_counts"
LOOKUPS_TABLE = "product_lookups"
RUN_LOG_TABLE = "run_history"


def require_columns(df: DataFrame, names, what: str) -> DataFrame:
    """Fail, naming the column, when a required column is missing. Checks the schema only."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ValueError(f"{what}: required column '{name}' is missing")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawSources:
    """The three raw sources of one run, as lazy DataFrames of text columns."""

    catalog: DataFrame
    sales: DataFrame
    inventory: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"catalog": self.catalog, "sales": self.sales, "inventory": self.inventory}


def bind_sources(catalog: DataFrame, sales: DataFrame, inventory: DataFrame) -> RawSources:
    """Check the required columns of three raw frames (before any row is read) and bind them."""
    require_columns(catalog, CATALOG_POSITION + CATALOG_FIELDS, "catalog")
    require_columns(sales, SALES_POSITION + SALES_CELLS, "sales")
    require_columns(inventory, STOCK_POSITION + STOCK_CELLS, "inventory")
    return RawSources(catalog, sales, inventory)


def load_sources(spark: SparkSession, data_dir: str, pages: DataFrame | None = None) -> RawSources:
    """Bind the landed catalog pages, sales sheet rows and stock counts of a data folder.

    `pages`, if given, replaces the folder's catalog responses.
    """
    from skuflow.sources.rpc import scan_rpc_responses

    if pages is None:
        pages = read_table(spark, data_dir, PAGES_TABLE)
    catalog = scan_rpc_responses(pages)
    sales = read_table(spark, data_dir, SALES_TABLE)
    inventory = read_table(spark, data_dir, STOCK_TABLE)
    return bind_sources(catalog, sales, inventory)
