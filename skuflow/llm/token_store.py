"""Store tokenized documents compactly, with fast access to single short ones.

A store is a Parquet folder. Each row is one block: the documents of an id range, each
compressed on its own with zstandard, back to back in one binary value. A shared dictionary,
trained on the serialized ids of a sample, makes short documents compress well. Beside the
frames a block keeps the dictionary's hash and an offset index (document ids, byte offsets
and token counts), so one document is read by slicing and decompressing just its frame. The
dictionary itself lies in the store's ``dictionary`` folder.

Ids are stored as little-endian unsigned 32-bit integers and end with `end_id`. Blocks are
in ascending document order, and `start` counts the ids of all documents before a block.

Defined results for odd input: a null or empty text holds only the end id; a special
token's string in a text is that token, as in the library; repeated ids are stored as often as they occur;
an empty table gives an empty store; further input columns are ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuflow.llm.byte_level import ByteLevelTokenizer, default_tokenizer, in_groups
from skuflow.llm.tables import broadcast_if_small, unit_hash

END_ID = 0
#: Documents that the dictionary is trained on, about; the sample does not grow with the corpus.
DICTIONARY_SAMPLE = 2000
DICTIONARY_BYTES = 64 * 1024
#: Documents in one block of a store.
BLOCK_DOCS = 2500
LEVEL = 3
#: Pieces of texts whose ids a worker remembers.
REMEMBERED_PIECES = 500_000

#: Memory that the start of a block takes, about.
START_ROW_BYTES = 64

BLOCK_SCHEMA = (
    "part int, block int, first_id long, last_id long, dictionary string, "
    "doc_ids array<long>, offsets array<long>, counts array<long>, frames binary"
)


class Encoder:
    """Serialized ids of texts, as the tokenizer at `path` gives them by default.

    Each different piece of the texts is merged once. Texts that the library splits in its own
    way are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = ByteLevelTokenizer(path)
        self._ids = {"": b""}

    def encode_all(self, texts: Iterable[str | None], end_id: int = END_ID) -> list[bytes]:
        """The ids of each text with the end id; a null text is empty."""
        end = end_id.to_bytes(4, "little")
        return [ids + end for group in in_groups([text or "" for text in texts]) for ids in self._encode_group(group)]

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        split, apart = self._tokenizer.split(texts)
        ids = pa.array(self._piece_ids(split.pieces), pa.large_binary()).take(split.numbers)
        # The ids of all pieces lie back to back, so those of a text are one slice.
        body, ends = memoryview(ids.buffers()[2] or b""), np.frombuffer(ids.buffers()[1], np.int64)
        stops, whole = ends[split.starts].tolist(), set(apart)
        for number, (start, stop) in enumerate(zip(stops, stops[1:], strict=False)):
            yield self._tokenizer.encode([texts[number]])[0].tobytes() if number in whole else bytes(body[start:stop])

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        if len(self._ids) > REMEMBERED_PIECES:
            self._ids = {"": b""}
        self._ids.update(self._tokenizer.merge([piece for piece in pieces if piece not in self._ids]))
        return [self._ids[piece] for piece in pieces]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = DICTIONARY_SAMPLE) -> bytes:
    """A zstandard dictionary trained on the serialized ids of about `sample` documents.

    Documents are chosen by a hash of their id. Too few to train on give their plain ids as
    the dictionary.
    """
    total = docs.count()
    chosen = docs.where(unit_hash("doc_id", seed=1) < F.lit(sample / max(total, 1))).select("doc_id", "text")

    def serialize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = encoder(tokenizer).encode_all(batch["text"], END_ID)
            yield pd.DataFrame({"ids": [x[:DICTIONARY_BYTES] for x in ids]})

    samples = sorted(bytes(row["ids"]) for row in chosen.mapInPandas(serialize, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize `docs` (doc_id, text) and write them as a store at `path`, a new folder."""
    tokenizer = tokenizer or default_tokenizer()
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        number = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_DOCS):
                raw = encoder(tokenizer).encode_all(batch["text"].iloc[at : at + BLOCK_DOCS], end_id)
                frames = [compressor.compress(ids) for ids in raw]
                ids = batch["doc_id"].iloc[at : at + BLOCK_DOCS].tolist()
                yield pd.DataFrame([{
                    "part": batch["part"].iloc[0], "block": number, "first_id": ids[0], "last_id": ids[-1],
                    "dictionary": digest, "doc_ids": ids, "offsets": np.cumsum([0, *map(len, frames)]),
                    "counts": [len(x) // 4 for x in raw], "frames": b"".join(frames),
                }])
                number += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )


def read_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, bytes]:
    """The blocks of a store, each with its `start`, and the store's dictionary."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    own = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "block", own.alias("own"))
    # One row per written file reaches the unpartitioned window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("own").alias("own")).select("part", F.sum("own").over(before).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.sum("own").over(inside).alias("blocks_before")).join(parts, "part").select(
        "part", "block", (F.coalesce("parts_before", F.lit(0)) + F.coalesce("blocks_before", F.lit(0))).alias("start")
    )
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    return blocks.join(broadcast_if_small(starts, START_ROW_BYTES), ["part", "block"]), dictionary


def _decoder(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def read_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and, if asked for, token_ids."""
    blocks, dictionary = read_blocks(spark, path)
    digest = hashlib.sha256(dictionary).hexdigest()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<long>" * with_ids

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = _decoder(dictionary)
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary != digest:
                    raise ValueError(f"a block was written with dictionary {block.dictionary}, the store has {digest}")
                frames = memoryview(block.frames)
                raw = [decoder.decompress(frames[a:b]) for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
                out = {
                    "doc_id": block.doc_ids,
                    "start": block.start + np.cumsum([0, *block.counts[:-1]]),
                    "n_tokens": [len(ids) // 4 for ids in raw],
                    "ids_crc32": [zlib.crc32(ids) for ids in raw],
                }
                if with_ids:
                    out["token_ids"] = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in raw]
                yield pd.DataFrame(out)

    return blocks.select("start", "dictionary", "doc_ids", "offsets", "counts", "frames").mapInPandas(documents, schema)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from its own frame only; None if the store lacks it."""
    found = (
        spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
        .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
        .withColumn("at", F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")).where("at > 0")
        .select(F.expr("substring(frames, int(offsets[at - 1]) + 1, int(offsets[at] - offsets[at - 1]))").alias("frame"))
        .first()
    )
    if found is None:
        return None
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    return np.frombuffer(_decoder(dictionary).decompress(bytes(found["frame"])), "<u4").tolist()
