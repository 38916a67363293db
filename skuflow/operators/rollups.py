"""Per-product rollups of clean sales and clean stock rows.

Sales roll up in two levels: first per (product, region), which also yields the region
list and the top region, then per product over those small partials. Rows are combined
inside each map task before the shuffle, so a product holding a third of all sales rows
does not burden one task. Money and quantities are
summed as decimals, so totals do not depend on how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.functions import exact, round_half_even
from skuflow.functions.numbers import SUM_PRECISION, SUM_SCALE, beyond_exact, rounded_total

SALES_MEASURES = (
    "total_transactions", "total_units_sold", "total_gross_revenue", "total_net_revenue",
    "avg_unit_price", "avg_discount_pct", "first_sale_date", "last_sale_date",
    "regions_sold_in", "top_region",
)
INVENTORY_MEASURES = (
    "total_stock_on_hand", "total_reserved_stock", "total_available_stock",
    "total_stock_value_usd", "warehouse_count", "warehouses", "any_below_reorder",
    "any_stock_out",
)


def _zero():
    return F.lit(0).cast(f"decimal({SUM_PRECISION},{SUM_SCALE})")


#: Sums kept for each (product, region): name and column.
SUMS = {
    "units": "units_sold", "gross": "gross_revenue", "net": "net_revenue", "price": "unit_price", "discount": "discount_pct",
}


def _total(value: str, places: int | None) -> Column:
    """Total of a column of rows: 0 when all values are null."""
    return rounded_total(F.coalesce(F.sum(exact(value)), _zero()), F.sum(beyond_exact(value)), places)


def _merged_total(name: str, places: int | None = None) -> Column:
    """Total of a measure over partials."""
    return rounded_total(F.coalesce(F.sum(f"{name}_sum"), _zero()), F.sum(f"{name}_beyond"), places)


def sales_region_partials(sales: DataFrame, *also: str) -> DataFrame:
    """Mergeable sales partials per (product_code, region) and the columns `also`.

    Needs the clean sales rows with their (source_file, sheet_row) position. Every measure
    is a sum, count, min or max, so partials of disjoint row sets merge exactly; the
    streaming and upsert jobs rely on that.
    """
    return sales.groupBy(*also, "product_code", "region").agg(
        F.count("transaction_id").alias("n_transactions"),
        *[F.sum(exact(column)).alias(f"{name}_sum") for name, column in SUMS.items()],
        *[F.sum(beyond_exact(column)).alias(f"{name}_beyond") for name, column in SUMS.items()],
        F.count("unit_price").alias("price_n"),
        F.count("discount_pct").alias("discount_n"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct("source_file", "sheet_row")).alias("first_seen"),
    )


def merge_region_partials(partials: DataFrame, *also: str) -> DataFrame:
    """Merge partials of the same (product_code, region), and `also`, coming from different row sets."""
    return partials.groupBy(*also, "product_code", "region").agg(
        F.sum("n_transactions").alias("n_transactions"),
        *[F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in ("sum", "beyond") for name in SUMS],
        F.sum("price_n").alias("price_n"),
        F.sum("discount_n").alias("discount_n"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_seen").alias("first_seen"),
    )


def _mean(name: str, places: int) -> Column:
    count = F.sum(f"{name}_n")
    mean = F.try_divide(_merged_total(name), F.when(count > 0, count))
    return round_half_even(mean, places)


def finish_sales_rollup(partials: DataFrame, *also: str) -> DataFrame:
    """One row per product, and `also`, from (product_code, region) partials."""
    return partials.groupBy(*also, "product_code").agg(
        F.sum("n_transactions").cast("bigint").alias("total_transactions"),
        _merged_total("units").alias("total_units_sold"),
        _merged_total("gross", 2).alias("total_gross_revenue"),
        _merged_total("net", 2).alias("total_net_revenue"),
        _mean("price", 2).alias("avg_unit_price"),
        _mean("discount", 4).alias("avg_discount_pct"),
        F.min("first_date").alias("first_sale_date"),
        F.max("last_date").alias("last_sale_date"),
        F.array_join(F.array_sort(F.collect_list("region")), "|").alias("regions_sold_in"),
        F.min_by("region", F.struct((-F.col("n_rows")).alias("n"), F.col("first_seen").alias("f")))
        .alias("top_region"),
    )


def aggregate_sales(sales: DataFrame) -> DataFrame:
    """Sales rollup per product: counts, totals, means, date range, regions, top region.

    `sales` are clean sales rows with their (source_file, sheet_row) position.
    """
    return finish_sales_rollup(sales_region_partials(sales))


#: Quantities summed over stock rows, and the decimal places of their totals.
STOCK_SUMS = {"stock_on_hand": None, "reserved_stock": None, "available_stock": None, "stock_value_usd": 2}


def _finish_inventory(rollup: DataFrame, *also: str) -> DataFrame:
    sites = F.array_sort("_sites")
    return rollup.select(
        *also, "product_code", *[f"total_{name}" for name in STOCK_SUMS],
        F.size("_sites").cast("bigint").alias("warehouse_count"), F.array_join(sites, "|").alias("warehouses"),
        "any_below_reorder", "any_stock_out",
    )


def aggregate_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory rollup per product across warehouses (repeated rows counted each time).

    The distinct warehouse set is bounded by the number of sites, not by rows, and is
    built with map-side partial aggregation.
    """
    return _finish_inventory(inventory.groupBy("product_code").agg(
        *[_total(name, places).alias(f"total_{name}") for name, places in STOCK_SUMS.items()],
        F.collect_set("warehouse").alias("_sites"),
        F.bool_or("below_reorder").alias("any_below_reorder"),
        F.bool_or("stock_out").alias("any_stock_out"),
    ))


def inventory_partials(inventory: DataFrame, *also: str) -> DataFrame:
    """Mergeable stock partials per product_code and the columns `also`."""
    return inventory.groupBy(*also, "product_code").agg(
        *[F.sum(exact(name)).alias(f"{name}_sum") for name in STOCK_SUMS],
        *[F.sum(beyond_exact(name)).alias(f"{name}_beyond") for name in STOCK_SUMS],
        F.collect_set("warehouse").alias("sites"),
        F.bool_or("below_reorder").alias("below_reorder"),
        F.bool_or("stock_out").alias("stock_out"),
    )


def finish_inventory_rollup(partials: DataFrame, *also: str) -> DataFrame:
    """:func:`aggregate_inventory` per product, and `also`, from partials of different row sets."""
    return _finish_inventory(partials.groupBy(*also, "product_code").agg(
        *[_merged_total(name, places).alias(f"total_{name}") for name, places in STOCK_SUMS.items()],
        F.array_distinct(F.flatten(F.collect_set("sites"))).alias("_sites"),
        F.bool_or("below_reorder").alias("any_below_reorder"),
        F.bool_or("stock_out").alias("any_stock_out"),
    ), *also)
