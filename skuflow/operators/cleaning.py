"""Source cleaners: catalog, sales and inventory.

Each cleaner is one projection (fused by whole-stage codegen) plus, for catalog and sales, a
keep-first deduplication. Keep-first is a ``row_number() == 1`` window over the explicit
source position; Spark plans it as a partial ``WindowGroupLimit`` before the shuffle, so a
key holding a large share of the rows is cut to one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.functions import (
    calendar_columns,
    fill_label,
    normalise_code,
    null_missing_tokens,
    parse_date,
    parse_dirty_number,
    parse_flag,
    parse_number,
    positive_zero,
    round_half_even,
)
from skuflow.sources.tables import (
    CATALOG_FIELDS,
    CATALOG_POSITION,
    SALES_CELLS,
    SALES_POSITION,
    STOCK_CELLS,
    STOCK_POSITION,
)

CATALOG_COLUMNS = CATALOG_FIELDS
SALES_NUMBERS = ("units_sold", "unit_price", "discount_pct", "gross_revenue", "net_revenue")
SALES_COLUMNS = (
    "transaction_id", "product_code", "sale_date", "region", "sales_rep", "units_sold",
    "unit_price", "discount_pct", "gross_revenue", "net_revenue", "currency",
    "sale_year_month", "sale_year", "sale_quarter",
)
STOCK_NUMBERS = (
    "stock_on_hand", "reserved_stock", "reorder_point", "reorder_qty", "unit_weight_kg",
    "stock_value_usd",
)
INVENTORY_COLUMNS = (
    "product_code", "warehouse", "stock_on_hand", "reserved_stock", "reorder_point",
    "reorder_qty", "last_counted_date", "unit_weight_kg", "storage_zone", "below_reorder",
    "stock_value_usd", "available_stock", "stock_out",
)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key in `order`; null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def null_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null whole-cell missing-value tokens in the given text columns."""
    return df.withColumns({c: null_missing_tokens(c) for c in columns})


# --- catalog ---------------------------------------------------------------------------

def parse_catalog(objects: DataFrame) -> DataFrame:
    """Typed catalog objects (one row per object, position kept)."""
    return objects.withColumns({
        "product_code": normalise_code("product_code"),
        "launch_date": parse_date("launch_date"),
        "unit_cost": parse_number("unit_cost"),
        "is_active": parse_flag("is_active"),
    })


def clean_catalog(objects: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per canonical product code: the first object in listing order wins."""
    first = keep_first(parse_catalog(objects), ["product_code"], list(CATALOG_POSITION))
    cols = list(CATALOG_COLUMNS) + (list(CATALOG_POSITION) if keep_position else [])
    return first.select(*cols)


# --- sales -----------------------------------------------------------------------------

def parse_sales(raw: DataFrame) -> DataFrame:
    """Typed sales rows before any row is dropped (missing-value tokens already nulled)."""
    cells = null_tokens(raw, SALES_CELLS)
    return cells.withColumns({
        "product_code": normalise_code("product_code"),
        "sale_date": parse_date("sale_date"),
        "region": fill_label("region"),
        **{c: parse_dirty_number(c) for c in SALES_NUMBERS},
    })


def drop_returns(sales: DataFrame) -> DataFrame:
    """Drop rows with negative units (returns); zero and missing units stay."""
    return sales.where(F.col("units_sold").isNull() | (F.col("units_sold") >= 0))


def only_returns(sales: DataFrame) -> DataFrame:
    """The rows that :func:`drop_returns` drops."""
    return sales.where(F.col("units_sold") < 0)


def repaired_gross(units: str = "units_sold", price: str = "unit_price",
                   gross: str = "gross_revenue"):
    """A missing gross revenue becomes units x price rounded to cents; present values stay."""
    return positive_zero(F.coalesce(F.col(gross), round_half_even(F.col(units) * F.col(price))))


def repaired_net(gross_col, net: str = "net_revenue", discount: str = "discount_pct"):
    """A missing net revenue becomes gross x (1 - discount) rounded; a null discount counts as 0."""
    repaired = round_half_even(gross_col * (F.lit(1.0) - F.coalesce(F.col(discount), F.lit(0.0))))
    return positive_zero(F.coalesce(F.col(net), repaired))


def repair_revenues(sales: DataFrame) -> DataFrame:
    """Fill missing gross revenue, then missing net revenue from the repaired gross."""
    with_gross = sales.withColumn("gross_revenue", repaired_gross())
    return with_gross.withColumn("net_revenue", repaired_net(F.col("gross_revenue")))


def clean_sales(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Clean sales rows, one per transaction id (the first in export order after returns)."""
    return _first_of_transactions(drop_returns(parse_sales(raw)), keep_position)


def clean_returns(raw: DataFrame) -> DataFrame:
    """Returns, cleaned as sales are: one row per transaction id, the first in export order."""
    return _first_of_transactions(only_returns(parse_sales(raw)))


def _first_of_transactions(typed: DataFrame, keep_position: bool = False) -> DataFrame:
    first = keep_first(repair_revenues(typed), ["transaction_id"], list(SALES_POSITION))
    cols = list(SALES_COLUMNS) + (list(SALES_POSITION) if keep_position else [])
    # Labels follow from the date, so they are added once the rows have moved.
    return first.withColumns(calendar_columns("sale_date")).select(*cols)


# --- inventory -------------------------------------------------------------------------

def parse_stock(raw: DataFrame) -> DataFrame:
    """Typed stock rows with missing on-hand and reserved stock treated as zero."""
    cells = null_tokens(raw, STOCK_CELLS)
    typed = cells.withColumns({
        "product_code": normalise_code("product_code"),
        "last_counted_date": parse_date("last_counted_date"),
        **{c: parse_dirty_number(c) for c in STOCK_NUMBERS},
    })
    return typed.withColumns({
        "stock_on_hand": F.coalesce(F.col("stock_on_hand"), F.lit(0.0)),
        "reserved_stock": F.coalesce(F.col("reserved_stock"), F.lit(0.0)),
    })


def stock_flags(stock: DataFrame) -> DataFrame:
    """Available stock (floored at 0 per row), recomputed below-reorder and stock-out flags."""
    on_hand = F.col("stock_on_hand")
    return stock.withColumns({
        "available_stock": F.greatest(on_hand - F.col("reserved_stock"), F.lit(0.0)),
        "below_reorder": F.coalesce(on_hand < F.col("reorder_point"), F.lit(False)),
        "stock_out": on_hand == 0,
    })


def clean_inventory(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Clean stock rows; drops no row and needs no shuffle."""
    cols = list(INVENTORY_COLUMNS) + (list(STOCK_POSITION) if keep_position else [])
    return stock_flags(parse_stock(raw)).select(*cols)
