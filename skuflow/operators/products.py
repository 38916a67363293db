"""Unified products and enriched transactions.

The catalog is the spine: sales and stock are rolled up to one row per product first (so
joins never fan out), then left-joined onto the catalog. Both rollups are unique on
``product_code``, so these joins are plain one-to-one lookups; the planner and AQE pick
broadcast or sort-merge from measured sizes.

Enriching every sale with catalog attributes is a fact-to-dimension lookup where one
product can own a large share of the sales rows. Adaptive execution splits such a product's
sales over several tasks and repeats only its own catalog row. Lookups with further steps
behind the join, where it can't do so, are salted: each row gets a deterministic salt from its
own columns and the dimension is replicated once per salt, so a hot key is spread over
``salt_buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.functions import round_half_even, safe_divide
from skuflow.operators.cleaning import CATALOG_COLUMNS, SALES_COLUMNS
from skuflow.operators.rollups import (
    INVENTORY_MEASURES,
    SALES_MEASURES,
    aggregate_inventory,
    aggregate_sales,
)

KPI_COLUMNS = (
    "revenue_per_unit", "gross_margin_usd", "gross_margin_pct", "inventory_turnover",
    "has_sales", "has_inventory",
)
UNIFIED_PRODUCT_COLUMNS = CATALOG_COLUMNS + SALES_MEASURES + INVENTORY_MEASURES + KPI_COLUMNS
CATALOG_ATTRIBUTES = ("product_name", "category", "subcategory", "supplier", "unit_cost", "is_active")
UNIFIED_TRANSACTION_COLUMNS = SALES_COLUMNS + CATALOG_ATTRIBUTES

DEFAULT_SALT_BUCKETS = 8


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_from: Sequence[Column | str],
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Left join facts to a dimension that is unique on `key`, spreading hot keys.

    The salt is a hash of `salt_from` (deterministic, so retried tasks agree); the
    dimension row of each key is repeated for every salt value. Output keeps every fact row
    exactly once, with null dimension columns where nothing matches (a null key included).
    """
    if salt_buckets <= 1:
        return facts.join(dimension, key, "left")
    salt = F.pmod(F.xxhash64(*salt_from), F.lit(salt_buckets)).cast("int")
    salted_facts = facts.withColumn("_salt", salt)
    salted_dim = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_facts.join(salted_dim, [key, "_salt"], "left").drop("_salt")


def join_catalog_sales(catalog: DataFrame, sales_rollup: DataFrame) -> DataFrame:
    """Catalog products with their sales measures (null without sales; orphans dropped)."""
    return catalog.join(sales_rollup, "product_code", "left").select(
        *CATALOG_COLUMNS, *SALES_MEASURES
    )


def join_catalog_inventory(with_sales: DataFrame, inventory_rollup: DataFrame) -> DataFrame:
    """Catalog-with-sales rows with their inventory measures (null without stock rows)."""
    return with_sales.join(inventory_rollup, "product_code", "left").select(
        *CATALOG_COLUMNS, *SALES_MEASURES, *INVENTORY_MEASURES
    )


def product_kpis() -> dict[str, Column]:
    """Margin and turnover KPIs; null when an input is null or a divisor is 0."""
    net = F.col("total_net_revenue")
    units = F.col("total_units_sold")
    margin = round_half_even(net - F.col("unit_cost") * units)
    return {
        "revenue_per_unit": round_half_even(safe_divide(net, units)),
        "gross_margin_usd": margin,
        "gross_margin_pct": round_half_even(safe_divide(margin, net) * 100),
        "inventory_turnover": round_half_even(safe_divide(units, F.col("total_stock_on_hand"))),
        "has_sales": F.col("total_transactions").isNotNull(),
        "has_inventory": F.col("total_stock_on_hand").isNotNull(),
    }


def unify_products(catalog: DataFrame, sales_rollup: DataFrame, inventory_rollup: DataFrame) -> DataFrame:
    """One row per catalog product with both rollups and the derived KPIs."""
    joined = join_catalog_inventory(join_catalog_sales(catalog, sales_rollup), inventory_rollup)
    return joined.withColumns(product_kpis()).select(*UNIFIED_PRODUCT_COLUMNS)


def merge_all(catalog: DataFrame, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Unified products from clean catalog, clean sales (with position) and clean inventory."""
    return unify_products(catalog, aggregate_sales(sales), aggregate_inventory(inventory))


def enrich_transactions(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every clean sale with six catalog attributes; orphan sales keep null attributes."""
    attributes = catalog.select("product_code", *CATALOG_ATTRIBUTES)
    return sales.join(attributes, "product_code", "left").select(*UNIFIED_TRANSACTION_COLUMNS)
