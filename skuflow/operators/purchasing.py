"""Refill sites below their reorder point: from other sites' spare stock, and from suppliers.

Only the latest count of a product at a site says what is there now. Recounts replace earlier
counts, and a file landed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.functions import money_total, round_half_even
from skuflow.operators.cleaning import keep_first
from skuflow.sources.tables import STOCK_POSITION

#: Smaller quantities are rounding remainders.
LEAST_QUANTITY = 1e-6


def latest_counts(inventory: DataFrame) -> DataFrame:
    """The last clean stock row, by file and line, of each product and site; a null site is one site.

    Each map task keeps its own last rows before the shuffle.
    """
    return keep_first(inventory, ["product_code", "warehouse"], [F.col(c).desc() for c in STOCK_POSITION])


def purchase_plan(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """What to order of each catalog product, and its cost, for the sites below their reorder point.

    `inventory` are clean stock rows with their position. Cost is null where the unit cost is.
    """
    needed = latest_counts(inventory).where("below_reorder").groupBy("product_code").agg(
        F.count(F.lit(1)).alias("sites"), money_total("reorder_qty", places=None).alias("order_qty")
    )
    cost = round_half_even(F.col("order_qty") * F.col("unit_cost")).alias("order_cost")
    return catalog.join(needed, "product_code").select(
        "product_code", "supplier", "product_name", "is_active", "sites", "order_qty", cost
    )


def transfer_plan(inventory: DataFrame) -> DataFrame:
    """Units to move between sites of a product: product_code, from_warehouse, to_warehouse, quantity.

    Sites in need and sites with spare stock queue by quantity, largest first, and the first of
    one queue serves the first of the other. Laid end to end, both queues cut a product's
    quantity at their sites' borders; each stretch between borders is one transfer.
    """
    sites = latest_counts(inventory).where("product_code <> '' AND warehouse IS NOT NULL AND reorder_point IS NOT NULL")

    def queue(rows: DataFrame, quantity: Column, name: str) -> DataFrame:
        in_line = Window.partitionBy("product_code").orderBy(F.desc("quantity"), "warehouse")
        waiting = rows.withColumn("quantity", quantity).where("quantity > 0")
        end = F.sum("quantity").over(in_line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return waiting.select("product_code", end.alias("end"), F.col("warehouse").alias(name))

    in_need = queue(sites.where("below_reorder"), F.col("reorder_point") - F.col("stock_on_hand"), "to_warehouse")
    sparing = queue(sites.where("NOT below_reorder"), F.col("available_stock") - F.col("reorder_point"), "from_warehouse")
    along = Window.partitionBy("product_code").orderBy("end")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        in_need.unionByName(sparing, allowMissingColumns=True)
        .select(
            "product_code",
            F.first("from_warehouse", ignorenulls=True).over(onwards).alias("from_warehouse"),
            F.first("to_warehouse", ignorenulls=True).over(onwards).alias("to_warehouse"),
            (F.col("end") - F.lag("end", 1, 0.0).over(along)).alias("quantity"),
        )
        .where((F.col("quantity") > LEAST_QUANTITY) & F.col("from_warehouse").isNotNull() & F.col("to_warehouse").isNotNull())
    )
