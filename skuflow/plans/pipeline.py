"""The transform of one run: three raw sources in, five clean and merged tables out.

::

    catalog   -> clean_catalog   -> catalog ---------------------------+
    sales     -> clean_sales     -> sales_clean -> sales rollup -------+-> unified_products
    inventory -> clean_inventory -> inventory_clean -> stock rollup ---+
                 sales_clean + catalog ------------------------------> unified_transactions

Building the outputs only builds lazy plans. :func:`stage_outputs` writes them once to a
shared folder and hands back DataFrames that read those files, which cuts the lineage:
later snapshots and serving tables reuse the staged rows instead of recomputing sources,
and a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skuflow.operators import cleaning, products
from skuflow.operators.quality import row_counts
from skuflow.plans.concurrent import run_all
from skuflow.sources.tables import RawSources

OUTPUT_NAMES = ("catalog", "sales_clean", "inventory_clean", "unified_products", "unified_transactions")


def clean_and_merge(raw: RawSources) -> dict[str, DataFrame]:
    """The five outputs of a run, as lazy DataFrames keyed by dataset name."""
    catalog = cleaning.clean_catalog(raw.catalog)
    sales_with_position = cleaning.clean_sales(raw.sales, keep_position=True)
    sales_clean = sales_with_position.select(*cleaning.SALES_COLUMNS)
    inventory = cleaning.clean_inventory(raw.inventory)
    return {
        "catalog": catalog,
        "sales_clean": sales_clean,
        "inventory_clean": inventory,
        "unified_products": products.merge_all(catalog, sales_with_position, inventory),
        "unified_transactions": products.enrich_transactions(sales_clean, catalog),
    }


def output_row_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per output: dataset and row_count (always five rows, 0 for an empty table)."""
    return row_counts({name: outputs[name] for name in OUTPUT_NAMES})


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except (AttributeError, NotImplementedError):
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for staged tables")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's files."""
    return f"{shared_root(spark)}/skuflow/{purpose}/{uuid.uuid4().hex}"


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet (replacing an earlier attempt's files) and read it back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def stage_outputs(spark: SparkSession, raw: RawSources, folder: str) -> dict[str, DataFrame]:
    """Build the five outputs, writing each once under `folder`, and return readers of them.

    The three clean tables are staged first (concurrently) and the two merged tables are
    built from the staged files (concurrently), so no source is parsed twice.
    """
    clean = run_all({
        "catalog": lambda: write_and_read(spark, cleaning.clean_catalog(raw.catalog), f"{folder}/catalog"),
        "sales": lambda: write_and_read(
            spark, cleaning.clean_sales(raw.sales, keep_position=True), f"{folder}/sales_clean"
        ),
        "inventory": lambda: write_and_read(
            spark, cleaning.clean_inventory(raw.inventory), f"{folder}/inventory_clean"
        ),
    })
    catalog, sales_with_position, inventory = clean["catalog"], clean["sales"], clean["inventory"]
    sales_clean = sales_with_position.select(*cleaning.SALES_COLUMNS)
    merged = run_all({
        "unified": lambda: write_and_read(
            spark, products.merge_all(catalog, sales_with_position, inventory), f"{folder}/unified_products"
        ),
        "transactions": lambda: write_and_read(
            spark, products.enrich_transactions(sales_clean, catalog), f"{folder}/unified_transactions"
        ),
    })
    unified, transactions = merged["unified"], merged["transactions"]
    return {
        "catalog": catalog,
        "sales_clean": sales_clean,
        "inventory_clean": inventory,
        "unified_products": unified,
        "unified_transactions": transactions,
    }
