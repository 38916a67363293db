"""Single-product lookups and keep-first views of the catalog listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions import normalise_code
from skuflow.operators.cleaning import keep_first
from skuflow.operators.products import DEFAULT_SALT_BUCKETS, salted_lookup
from skuflow.sources.tables import CATALOG_FIELDS, CATALOG_POSITION


def first_object_per_raw_code(objects: DataFrame) -> DataFrame:
    """The first catalog object of each raw product_code text in listing order."""
    return keep_first(objects, ["product_code"], list(CATALOG_POSITION))


def lookup_product(
    lookups: DataFrame, objects: DataFrame, salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Answer each lookup request with the first object whose raw code equals it exactly.

    No trimming, case folding or normalising. A null or unknown code gives found = false
    and null fields. Repeated requests each get a row; a code asked very often is spread
    over salted tasks.
    """
    first = first_object_per_raw_code(objects).select(
        F.col("product_code").alias("code"), F.lit(True).alias("_found"), *CATALOG_FIELDS
    )
    requests = lookups.select("request_id", "code")
    joined = salted_lookup(requests, first, "code", ["request_id"], salt_buckets)
    return joined.select(
        "request_id", "code",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        *CATALOG_FIELDS,
    )


def dedup_catalog(objects: DataFrame) -> DataFrame:
    """The first object of each canonical code: its position, raw code and name."""
    coded = objects.select(
        normalise_code("product_code").alias("product_code"),
        *CATALOG_POSITION,
        F.col("product_code").alias("raw_code"),
        "product_name",
    )
    return keep_first(coded, ["product_code"], list(CATALOG_POSITION))
