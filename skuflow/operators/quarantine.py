"""Sort sales rows into fit and faulty ones, each faulty row with all its reasons.

Cleaning nulls what it can't read and keeps revenues that contradict their own row. Both are
invisible later, so this check runs on the rows as they were typed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.functions import null_missing_tokens, parse_dirty_number, round_half_even
from skuflow.operators.cleaning import SALES_NUMBERS, drop_returns, parse_sales
from skuflow.operators.products import salted_lookup
from skuflow.sources.tables import SALES_CELLS, SALES_POSITION

#: Revenues may differ from their recomputed value by this much.
REVENUE_TOLERANCE = 0.015


def _unreadable(column: str) -> Column:
    text = null_missing_tokens(column)
    return text.isNotNull() & parse_dirty_number(text).isNull()


def _revenue_differs() -> Column:
    gross = F.abs(F.col("gross_revenue") - round_half_even(F.col("units_sold") * F.col("unit_price")))
    net = F.abs(F.col("net_revenue") - round_half_even(F.col("gross_revenue") * (1 - F.col("discount_pct"))))
    return F.coalesce(gross > REVENUE_TOLERANCE, F.lit(False)) | F.coalesce(net > REVENUE_TOLERANCE, F.lit(False))


def check_sales(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed sales rows without returns, each sheet row once, with `reasons`: null for fit rows.

    Reasons, joined by '|': product (no code, or none of the clean catalog), date (missing or
    unreadable), number (unreadable), discount (no fraction), revenue (contradicts the row).
    """
    noted = raw.withColumn("_unreadable", reduce(or_, map(_unreadable, SALES_NUMBERS)))
    rows = drop_returns(parse_sales(noted)).dropDuplicates(list(SALES_POSITION))
    listed = catalog.where(F.col("product_code").isNotNull()).select("product_code", F.lit(True).alias("_listed"))
    known = salted_lookup(rows, listed, "product_code", list(SALES_POSITION))
    faults = {
        "product": F.col("_listed").isNull(),
        "date": F.col("sale_date").isNull(),
        "number": F.col("_unreadable"),
        "discount": ~F.col("discount_pct").between(0, 1),
        "revenue": _revenue_differs(),
    }
    reasons = F.concat_ws("|", *[F.when(is_faulty, F.lit(name)) for name, is_faulty in faults.items()])
    return known.select(*SALES_POSITION, *SALES_CELLS, F.nullif(reasons, F.lit("")).alias("reasons"))


def write_checked(checked: DataFrame, root: str) -> None:
    """Write checked rows in one pass to two tables under `root`, a new folder: fit and faulty rows."""
    rows = checked.withColumn("rows", F.when(F.col("reasons").isNull(), "fit").otherwise("faulty"))
    rows.write.partitionBy("rows").parquet(root)


def read_checked(spark: SparkSession, root: str, rows: str) -> DataFrame:
    """The 'fit' or the 'faulty' rows written under `root`."""
    return spark.read.parquet(root).where(F.col("rows") == rows).drop("rows")
