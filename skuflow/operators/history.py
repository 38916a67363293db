"""Unified products as they stood at the end of each past month, rebuilt from the landed files.

A snapshot uses the whole catalog and the sales and stock files dated up to its month. Building
each one on its own would read all earlier files again every month. Here each sale is read once
and gets the months in which it counts: from the month of its file until an earlier copy of the
same transaction arrives, if ever. Sales and stock are then summed once per month of arrival, and
only these sums move between machines. They are repeated for the later snapshots where their
product's rows already are, and so are the catalog's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuflow.functions import file_date, year_month
from skuflow.operators import cleaning, products, rollups
from skuflow.sources.tables import SALES_POSITION, RawSources

SNAPSHOT = "as_of_month"


def _with_file_month(rows: DataFrame) -> DataFrame:
    """Rows of files with a date in their name, and that date's month as file_month."""
    return rows.withColumn("file_month", year_month(file_date("source_file"))).where("file_month IS NOT NULL")


def counted_sales(raw_sales: DataFrame) -> DataFrame:
    """Clean sales with the months in which they count: from file_month on, but before until_month (null: for good).

    In every month, the first row of a transaction id in export order counts, among the files
    landed by then. A file that sorts before older ones can therefore replace a row later.
    """
    typed = cleaning.repair_revenues(cleaning.drop_returns(cleaning.parse_sales(_with_file_month(raw_sales))))
    position = F.struct(*SALES_POSITION)
    first = cleaning.keep_first(typed, ["transaction_id", "file_month"], list(SALES_POSITION))
    by_month = Window.partitionBy("transaction_id").orderBy("file_month")
    earlier = F.min(position).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    counting = first.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (position < F.col("_earlier")))
    return counting.withColumn("until_month", F.lead("file_month").over(by_month)).drop("_earlier")


def snapshot_months(raw_sales: DataFrame) -> list[str]:
    """The months with a sales file, in order. There is one per month of history, so the driver can hold them."""
    return sorted(row["file_month"] for row in _with_file_month(raw_sales).select("file_month").distinct().collect())


def month_end_products(raw: RawSources, months: list[str]) -> DataFrame:
    """Unified products at the end of each of `months`: as_of_month and the unified product columns.

    Every snapshot holds every catalog product, with null measures where nothing had landed yet.
    """
    every_month = F.array(*map(F.lit, months)).cast("array<string>")

    def in_snapshots(partials: DataFrame, counts: Column) -> DataFrame:
        """Repeat partials, dealt out by product, for each snapshot in which they count."""
        dealt = partials.repartition("product_code")
        return dealt.withColumn("_months", every_month).withColumn(SNAPSHOT, F.explode(counts))

    def by_month(rollup: DataFrame, name: str) -> DataFrame:
        """One row per product: the measures of each snapshot, keyed by its month."""
        measures = F.struct(*[c for c in rollup.columns if c not in (SNAPSHOT, "product_code")])
        return rollup.groupBy("product_code").agg(F.map_from_entries(F.collect_list(F.struct(SNAPSHOT, measures))).alias(name))

    sales = in_snapshots(
        rollups.sales_region_partials(counted_sales(raw.sales), "file_month", "until_month"),
        F.filter("_months", lambda m: (m >= F.col("file_month")) & F.coalesce(m < F.col("until_month"), F.lit(True))),
    )
    stock = in_snapshots(
        rollups.inventory_partials(
            _with_file_month(cleaning.clean_inventory(raw.inventory, keep_position=True)), "file_month"
        ),
        F.filter("_months", lambda m: m >= F.col("file_month")),
    )
    sold = rollups.finish_sales_rollup(rollups.merge_region_partials(sales, SNAPSHOT), SNAPSHOT)
    stocked = rollups.finish_inventory_rollup(stock, SNAPSHOT)
    return (
        cleaning.clean_catalog(raw.catalog)
        .join(by_month(sold, "_sold"), "product_code", "left")
        .join(by_month(stocked, "_stocked"), "product_code", "left")
        .withColumn(SNAPSHOT, F.explode(every_month))
        .withColumns({"_sold": F.col("_sold")[F.col(SNAPSHOT)], "_stocked": F.col("_stocked")[F.col(SNAPSHOT)]})
        .select(SNAPSHOT, *cleaning.CATALOG_COLUMNS, "_sold.*", "_stocked.*")
        .withColumns(products.product_kpis())
        .select(SNAPSHOT, *products.UNIFIED_PRODUCT_COLUMNS)
    )


def write_month_ends(snapshots: DataFrame, path: str) -> None:
    """Write snapshots to one folder per month; months written before are replaced, others stay.

    Every task writes its products to all months, as moving the repeated rows costs more than all else.
    """
    (
        snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        .partitionBy(SNAPSHOT).parquet(path)
    )


def read_month_ends(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All written snapshots. The schema is given, as no month may have been written yet."""
    return spark.read.schema(schema).parquet(path)
