"""JSON-RPC catalog sources.

``scan_rpc_responses`` turns landed responses (one row per response body) into product
rows. ``scan_rpc_paged`` fetches the pages themselves from a live service, one task per
group of pages, and yields rows in the landed-response shape so the same parser applies.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuflow.sources.tables import CATALOG_FIELDS

CATALOG_METHOD = "catalog.getProducts"

PRODUCT_OBJECT = T.StructType([T.StructField(name, T.StringType()) for name in CATALOG_FIELDS])
# A bare JSON number as the value of a product field, which quoting keeps as it is written.
BARE_NUMBER = rf'("(?:{"|".join(CATALOG_FIELDS)})"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
# JSON-RPC envelope: either a result array of product objects or an error member (read as text).
ENVELOPE = T.StructType([
    T.StructField("jsonrpc", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("result", T.ArrayType(PRODUCT_OBJECT)),
    T.StructField("error", T.StringType()),
])

LANDED_RESPONSE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("req_offset", T.LongType()),
    T.StructField("req_limit", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def latest_responses(pages: DataFrame) -> DataFrame:
    """The latest response per requested offset (ties: the larger page_id).

    Earlier responses for an offset, such as an error that was retried, are superseded.
    """
    w = Window.partitionBy("req_offset").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def failed_responses(pages: DataFrame) -> DataFrame:
    """The latest responses that hold no products: req_offset, page_id, fetched_at and message.

    A response fails if it has an error member, is no JSON or has no result array. The
    message is the error member's own text, null if it has none.
    """
    body = F.try_parse_json("body")
    answer = latest_responses(pages.select("req_offset", "page_id", "fetched_at", "body")).select(
        "req_offset", "page_id", "fetched_at",
        F.try_variant_get(body, "$.error", "string").isNotNull().alias("has_error"),
        F.try_variant_get(body, "$.result", "array<variant>").isNotNull().alias("has_result"),
        F.try_variant_get(body, "$.error.message", "string").alias("message"),
    )
    return answer.where("has_error OR NOT has_result").select("req_offset", "page_id", "fetched_at", "message")


def _checked_result(envelope: Column, req_offset: Column) -> Column:
    """The result array, or a job failure with the error member's message.

    A body that is cut off, is no JSON or has no result array fails too: its products would
    be missing without a word.
    """
    error = envelope["error"]
    message = F.concat(
        F.lit("catalog service error at offset "), req_offset.cast("string"), F.lit(": "),
        F.coalesce(F.get_json_object(error, "$.message"), error, F.lit("the response has no result")),
    )
    return F.when(error.isNull() & envelope["result"].isNotNull(), envelope["result"]).otherwise(F.raise_error(message))


def scan_rpc_responses(pages: DataFrame) -> DataFrame:
    """Product rows of landed catalog responses, in (req_offset, position) order keys.

    Fields are text exactly as the body holds them: strings unchanged, numbers as written, booleans as 'true'/'false', JSON null or a missing field as null. An error
    response fails the job with its message; the check sits in the explode input, so
    column pruning cannot skip it.
    """
    latest = latest_responses(pages.select("req_offset", "page_id", "fetched_at", "body"))
    parsed = latest.select("req_offset", F.from_json(F.regexp_replace("body", BARE_NUMBER, '$1"$2"'), ENVELOPE).alias("env"))
    exploded = parsed.select(
        "req_offset",
        F.posexplode(_checked_result(F.col("env"), F.col("req_offset"))).alias("position", "obj"),
    )
    return exploded.select(
        "req_offset",
        F.col("position").cast("int").alias("position"),
        *[F.col("obj")[name].alias(name) for name in CATALOG_FIELDS],
    )


def _fetch_pages(
    transport: Callable[[str, dict, int], dict | str],
    page_limit: int,
    max_pages: int,
    retries: int,
    method: str,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch["id"].tolist():
                offset = int(page) * page_limit
                body = None
                for attempt in range(retries + 1):
                    request_id = int(page) * (retries + 1) + attempt
                    reply = transport(method, {"offset": offset, "limit": page_limit}, request_id)
                    body = reply if isinstance(reply, str) else json.dumps(reply)
                    if '"error"' not in body or "error" not in json.loads(body):
                        break
                envelope = json.loads(body)
                if page == max_pages - 1 and len(envelope.get("result") or []) >= page_limit:
                    raise RuntimeError(
                        f"catalog has more than {max_pages} pages of {page_limit}; raise the page bound"
                    )
                rows.append((request_id, offset, page_limit, method,
                             _dt.datetime.now(_dt.timezone.utc), body))
            yield pd.DataFrame(rows, columns=[f.name for f in LANDED_RESPONSE.fields])
    return fetch


def scan_rpc_paged(
    spark: SparkSession,
    transport: Callable[[str, dict, int], dict | str],
    max_pages: int,
    page_limit: int = 100,
    retries: int = 2,
    method: str = CATALOG_METHOD,
    pages_per_task: int = 8,
) -> DataFrame:
    """Fetch pages 0..max_pages-1 in parallel and return them as landed responses.

    ``transport(method, params, request_id)`` performs one call and returns the envelope (a
    dict or its JSON text); it runs on executors, so it must be picklable. An error reply
    is retried ``retries`` times; a persistent error is landed and fails the parse. The
    responses carry no total, so the job fails when the last allowed page is full. Feed the
    result to :func:`scan_rpc_responses` for product rows.
    """
    n_tasks = max(1, -(-max_pages // pages_per_task))
    pages = spark.range(0, max_pages, 1, n_tasks)
    return pages.mapInPandas(
        _fetch_pages(transport, page_limit, max_pages, retries, method), LANDED_RESPONSE
    )
