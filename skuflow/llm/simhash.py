"""Near-duplicate groups by 64-bit SimHash fingerprints.

A document's fingerprint has a bit set if more than half of its word shingles hash to that
bit. Two documents are linked if their fingerprints differ in at most `max_distance` bits,
and linked documents form groups.

Candidates come from the pigeonhole principle: the fingerprint is cut into blocks, more of
them than bits may differ, so a close pair agrees on some choice of whole blocks. Equal
fingerprints are merged first. Fingerprints that agree on a choice of blocks meet in one
bucket, where every pair's distance is checked. A bucket's result is a forest (at most one
link per fingerprint), never a list of pairs, and a crowded bucket is cut into parts whose
combinations are checked in separate groups of rows, so no task holds a whole one.

Defined results for odd input: A-Z are lowered, other letters are not; a text with fewer
words than a shingle is one shingle; a null or blank text has fingerprint 0, linked like
any other; rows that share an id count as one document; a null id gets a null group; an
empty table gives an empty table; further input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.graph import connected_components
from skuflow.llm.tables import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Blocks that a fingerprint is cut into, beyond the bits that may differ. Each more makes keys longer.
SPARE_BLOCKS = 3
#: Fingerprints of a bucket that are compared with each other at once.
BUCKET_PART = 4096
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned integer."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        part = hashes[at : at + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of_batch(text)


def block_masks(max_distance: int = MAX_DISTANCE, spare: int = SPARE_BLOCKS) -> list[int]:
    """Masks of `spare` whole blocks each: fingerprints within the distance agree under one of them."""
    edges = np.linspace(0, 64, max_distance + spare + 1).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [reduce(or_, chosen) for chosen in combinations(blocks, spare)]


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_part: int = BUCKET_PART) -> DataFrame:
    """Links (node, other) that connect all `prints` (node, print: distinct) within the distance."""
    signed = np.array(block_masks(max_distance), np.uint64).view(np.int64).tolist()
    keyed = prints.select(
        "node", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key")
    )
    crowded = keyed.groupBy("mask", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / bucket_part).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    met = (
        keyed.join(crowded, ["mask", "key"]).withColumn("parts", parts).withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "print", F.xxhash64("mask", "key", F.least("own", "with"), F.greatest("own", "with")).alias("bucket"))
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _forests(batches, max_distance)

    return met.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "node long, other long")


def _forests(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of rows sorted by bucket; a bucket may span batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["bucket"].searchsorted(rows["bucket"].iloc[-1]) if len(rows) else 0
        yield _forest(rows.iloc[:last], max_distance)
        rest = rows.iloc[last:]
    if rest is not None:
        yield _forest(rest, max_distance)


def _forest(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links between close fingerprints of the same bucket, one per row at most.

    Rows are compared at growing offsets; `root` holds the first row of each row's group.
    """
    bucket, prints = rows["bucket"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
    node, root = rows["node"].to_numpy(), np.arange(len(rows))
    offset, left = 1, np.arange(len(rows))
    while len(left := left[left + offset < len(rows)]) and len(left := left[bucket[left] == bucket[left + offset]]):
        apart = np.bitwise_count(prints[left] ^ prints[left + offset])
        hits = left[apart <= max_distance]
        hits = hits[root[hits] != root[hits + offset]]
        for a, b in zip(root[hits].tolist(), root[hits + offset].tolist(), strict=True):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(hits) and (root != (up := root[root])).any():
            root = up
        offset += 1
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"node": node[linked], "other": node[root[linked]]})


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links lead to, the document's own included.
    """
    printed = stage(docs.select("doc_id", fingerprints(text, shingle_words).alias("print")), "simhash")
    first = stage(printed.groupBy("print").agg(F.min("doc_id").alias("node")), "simhash")
    groups = connected_components(close_links(first, max_distance))
    placed = first.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    hexed = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return printed.join(stage(placed, "simhash"), "print").select("doc_id", hexed, "component_id")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest id.

    Rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, **settings)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
