"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND pruning.

Indexing turns each run of documents into one shard: a row per word with its postings
(documents in ascending order, term frequency and length). Documents of a word, documents and
words in total are counted over all shards, so that scores do not depend on how documents
fall into shards.

Every shard answers every query. There, WAND keeps as pivots only documents whose words could
together reach the k-th best score known so far; what light words can add is bounded by their
largest score in each block of neighbouring documents. All pivots of a shard are handled
together. Each shard returns its own best k; the best k of all are exactly those of a search
without pruning. Ties go to the smaller document id.

A document can be a query too: :func:`similar_queries` asks for all its different words.

Defined results for odd input: words are lower-cased runs of letters and digits; a null or
wordless text is counted as an empty document and is never found; a query without an indexed
word has no hits; of documents that share an id, one per shard is found; empty tables give
empty results; further input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuflow.llm.tables import broadcast_if_small, stage

K1, B = 1.2, 0.75
TOP_K = 10
#: Neighbouring documents of a shard that share a bound.
BLOCK = 64
#: Bytes of text that one shard holds, and that are split into words at once, about.
SHARD_BYTES, SPLIT_BYTES = 48 << 20, 4 << 20
#: Queries that one task holds for its shard.
QUERY_BLOCK = 100_000
#: Memory that a query word takes, about.
WORD_BYTES = 100

#: Scores are sums of multiples of this, which are exact in any order.
SCORE_STEP = 2.0**-20

WORD_GAP = r"[^\pL\pN]+"
POSTING = np.dtype([("doc", "<i8"), ("tf", "<u4"), ("length", "<u4")])
PACKED_QUERIES = pa.schema([
    ("asked_part", pa.int64()), ("asked", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("steps", pa.binary()),
])
INDEX_SCHEMA = "shard long, word string, docs int, words long, postings binary"


def _word_counts(ids: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different words, and per (word, document): both numbers, frequency and the document's length."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64).cumsum() // SPLIT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(ids)]
    coded, doc, tf, lengths = [], [], [], np.zeros(len(ids), np.int64)
    for start, stop in zip(cuts, cuts[1:], strict=False):
        split = pc.split_pattern_regex(pc.fill_null(pc.utf8_lower(texts[start:stop]), ""), WORD_GAP)
        words = split.flatten().dictionary_encode()
        own, number = pc.list_parent_indices(split).to_numpy(), words.indices.to_numpy()
        blank = pc.index(words.dictionary, "").as_py()
        own, number = own[number != blank], number[number != blank]
        lengths[start:stop] = np.bincount(own, minlength=stop - start)
        pairs, found = np.unique(number.astype(np.int64) * (stop - start) + own, return_counts=True)
        number, own = np.divmod(pairs, max(stop - start, 1))
        coded.append(pa.DictionaryArray.from_arrays(pa.array(number.astype(np.int32)), words.dictionary))
        doc.append((own + start).astype(np.int32))
        tf.append(found.astype(np.int32))
    same = pa.chunked_array(coded).unify_dictionaries()
    word, doc, tf = np.concatenate([part.indices.to_numpy() for part in same.chunks]), np.concatenate(doc), np.concatenate(tf)
    order = np.lexsort((doc, word))
    word, doc, tf = word[order], doc[order], tf[order]
    return same.chunk(0).dictionary, word, doc, tf, lengths[doc]


def _count_words(docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The documents of a batch in parts of bounded size: ids in ascending order, and what :func:`_word_counts` gives."""
    sizes = pc.fill_null(pc.binary_length(docs["text"]), 0).to_numpy().astype(np.int64).cumsum() // SHARD_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(docs)]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        if stop > start:
            part = docs.slice(start, stop - start)
            order = pc.sort_indices(part["doc_id"])
            ids = part["doc_id"].take(order)
            yield ids.to_numpy(), *_word_counts(ids, part["text"].take(order))


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Records cut at `starts`, each piece as one binary value."""
    offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())]
    )


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in _count_words(batch))
    for number, (ids, words, word, doc, tf, length) in enumerate(parts):
        if not len(word):
            continue
        postings = np.empty(len(word), POSTING)
        postings["doc"], postings["tf"], postings["length"] = ids[doc], tf, length
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        shard = (TaskContext.get().partitionId() << 24) + number
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(starts), shard)), words.take(pa.array(word[starts])), pa.array(sizes.astype(np.int32)),
                pa.array(np.add.reduceat(tf, starts).astype(np.int64)), _packed(postings, starts),
            ],
            names=["shard", "word", "docs", "words", "postings"],
        )


def write_index(docs: DataFrame, path: str) -> None:
    """Index `docs` (doc_id, text) at `path`, a new folder; an Arrow batch of documents is one shard, or several if its texts are long."""
    docs.select("doc_id", "text").mapInArrow(_shards, INDEX_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/shards")
    docs.select(F.count("*").alias("docs")).write.parquet(f"{path}/totals")


def similar_queries(docs: DataFrame) -> DataFrame:
    """(query_id, words): each document of `docs` as all its different words."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, different, word, doc, _, _ in (part for batch in batches for part in _count_words(batch)):
            by_doc = doc.argsort(kind="stable")
            offsets = np.append(0, np.bincount(doc, minlength=len(ids)).cumsum()).astype(np.int32)
            words = pa.ListArray.from_arrays(pa.array(offsets), different.take(pa.array(word[by_doc])))
            yield pa.RecordBatch.from_arrays([pa.array(ids), words], names=["query_id", "words"])

    asked = docs.select("doc_id", "text").mapInArrow(split, "query_id long, words array<string>")
    return asked.groupBy("query_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words"))


def _totals(spark: SparkSession, index: str) -> tuple[int, float]:
    """Documents of an index, and their mean number of words."""
    docs = spark.read.parquet(f"{index}/totals").agg(F.sum("docs")).first()[0] or 0
    words = spark.read.parquet(f"{index}/shards").agg(F.sum("words")).first()[0] or 0
    return docs, words / max(docs, 1)


def word_weights(shards: DataFrame, total: int) -> DataFrame:
    """(word, idf) from the rows of all shards of an index with `total` documents."""
    found = shards.groupBy("word").agg(F.sum("docs").alias("df"))
    return found.select("word", F.log1p((total - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))


def term_scores(tf: np.ndarray, length: np.ndarray, idf: float | np.ndarray, mean_length: float) -> np.ndarray:
    """BM25 contributions of words, as multiples of `SCORE_STEP`."""
    tf = tf.astype(float)
    scores = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))
    return np.round(scores / SCORE_STEP) * SCORE_STEP


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after another."""
    ends = sizes.cumsum()
    return np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """The postings of a shard by word and by document, and the largest score of frequent words in each block.

    Words are numbered as in `lists` (idf, postings), documents in the order of their ids.
    """

    def __init__(self, lists: pd.DataFrame, mean_length: float) -> None:
        sizes = lists["postings"].map(len).to_numpy(np.int64) // POSTING.itemsize
        found = np.frombuffer(b"".join(lists["postings"]), POSTING)
        word = np.repeat(np.arange(len(lists)), sizes)
        scores = term_scores(found["tf"], found["length"], lists["idf"].to_numpy(float)[word], mean_length)
        self.ids, docs = np.unique(found["doc"], return_inverse=True)
        last = np.append((word[1:] != word[:-1]) | (docs[1:] != docs[:-1]), True)  # of repeated ids the last counts
        word, self.docs, self.scores = word[last], docs[last], scores[last]
        self.sizes = np.bincount(word, minlength=len(lists))
        self.stops = self.sizes.cumsum()
        self.most = np.maximum.reduceat(self.scores, self.stops - self.sizes)

        by_doc = self.docs.argsort(kind="stable")
        self.doc_words, self.doc_scores = word[by_doc], self.scores[by_doc]
        self.doc_sizes = np.bincount(self.docs)
        self.doc_starts = self.doc_sizes.cumsum() - self.doc_sizes
        self.asked = np.zeros(len(lists), bool)

        blocks = -(-len(self.ids) // BLOCK)
        frequent = self.sizes >= blocks
        self.bounds_row = np.where(frequent, frequent.cumsum() - 1, -1)
        held = frequent[word]
        block = self.bounds_row[word[held]] * blocks + self.docs[held] // BLOCK
        first = np.flatnonzero(np.diff(block, prepend=-1))
        self.bounds = np.zeros((frequent.sum(), blocks))
        if len(first):
            self.bounds.ravel()[block[first]] = np.maximum.reduceat(self.scores[held], first)

    def sums(self, words: np.ndarray) -> np.ndarray:
        """What `words` add to each document, from all their postings."""
        if not len(words):
            return np.zeros(len(self.ids))
        runs = [slice(stop - size, stop) for stop, size in zip(self.stops[words].tolist(), self.sizes[words].tolist(), strict=True)]
        docs, scores = np.concatenate([self.docs[x] for x in runs]), np.concatenate([self.scores[x] for x in runs])
        return np.bincount(docs, scores, len(self.ids))

    def asked_scores(self, docs: np.ndarray) -> np.ndarray:
        """The full scores of `docs` for the words marked in `asked`."""
        if not len(docs):
            return np.zeros(0)
        sizes = self.doc_sizes[docs]
        at = _runs(self.doc_starts[docs], sizes)
        return np.add.reduceat(self.doc_scores[at] * self.asked[self.doc_words[at]], sizes.cumsum() - sizes)

    def most_in_blocks(self, words: np.ndarray) -> np.ndarray:
        """The most that `words` can together add to a document of each block."""
        rows = self.bounds_row[words]
        return self.bounds[rows[rows >= 0]].sum(axis=0) + self.most[words[rows < 0]].sum()


def block_max_wand(shard: Shard, words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` best documents of a shard for different `words` and their scores, best first; ties go to the smaller document.

    The weightiest words pick `k` documents whose full scores set the floor. Words too light to
    lift a document there even together are left out at first. Pivots are the documents that the
    other words, with the block bounds of the light ones, could bring to the floor; only they
    get full scores.
    """
    words = words[shard.most[words].argsort()]
    reach = shard.most[words].cumsum()
    shard.asked[words] = True
    heavy = len(words) - max(int(shard.sizes[words[::-1]].cumsum().searchsorted(len(shard.ids))), 1)
    sums, floor = shard.sums(words[heavy:]), SCORE_STEP
    first = sums.argpartition(-k)[-k:] if len(sums) > k else np.arange(0)
    if len(first) and sums[first].min() > 0:
        floor = max(floor, shard.asked_scores(first).min())

    light = min(int(reach.searchsorted(floor)), heavy)
    if light < heavy:
        sums += shard.sums(words[light:heavy])
    rest = words[:light]
    pivots = np.flatnonzero(sums >= max(floor - (reach[light - 1] if light else 0.0), SCORE_STEP))
    if light:
        pivots = pivots[sums[pivots] + shard.most_in_blocks(rest)[pivots // BLOCK] >= floor]
        if shard.doc_sizes[pivots].sum() < shard.sizes[rest].sum():
            scores = shard.asked_scores(pivots)
        else:  # so many pivots that reading the light words' postings is less work
            scores = (sums + shard.sums(rest))[pivots]
    else:
        scores = sums[pivots]
    shard.asked[words] = False
    if len(pivots) > k:
        best = scores >= np.partition(scores, -k)[-k]
        pivots, scores = pivots[best], scores[best]
    order = np.lexsort((pivots, -scores))[:k]
    return pivots[order], scores[order]


def pack_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries (asked, numbers, asked_part) in few compressed rows, as every shard gets a copy of them.

    Numbers are stored as steps from one to the next, with all first bytes together, then all
    second ones, and so on; most of those are zero.
    """
    for batch in batches:
        for part in pc.unique(batch["asked_part"]):
            rows = batch.filter(pc.equal(batch["asked_part"], part))
            steps = np.diff(rows["numbers"].flatten().to_numpy(), prepend=0).astype("<i8")
            packed = zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())
            columns = {
                "asked_part": [part.as_py()], "asked": [rows["asked"].to_pylist()],
                "sizes": [pc.list_value_length(rows["numbers"]).to_pylist()], "steps": [packed],
            }
            yield pa.RecordBatch.from_pydict(columns, schema=PACKED_QUERIES)


def unpack_numbers(sizes: np.ndarray, steps: bytes) -> list[np.ndarray]:
    """The word numbers of each query of a packed row."""
    raw = np.frombuffer(zstandard.decompress(steps), np.uint8).reshape(8, -1)
    return np.split(np.ascontiguousarray(raw.T).view("<i8").ravel().cumsum(), np.cumsum(sizes)[:-1])


def search(spark: SparkSession, index: str, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """(query_id, rank, doc_id, score): the `k` best documents for each query (query_id, words)."""
    total, mean_length = _totals(spark, index)
    queries = stage(queries.select("query_id", "words"), "search")
    same = stage(queries.groupBy("words").agg(F.min("query_id").alias("asked")), "search")
    asked = same.select("asked", F.explode(F.array_distinct("words")).alias("word"))
    shards = spark.read.parquet(f"{index}/shards")
    weights = word_weights(shards, total).join(asked.select("word").distinct(), "word")
    words = stage(weights.withColumn("number", F.monotonically_increasing_id()), "search")
    parts = -(-max(same.count(), 1) // QUERY_BLOCK)
    numbered = stage(
        asked.join(words, "word").groupBy("asked").agg(F.sort_array(F.collect_list("number")).alias("numbers"))
        .withColumn("asked_part", F.pmod(F.xxhash64("asked"), F.lit(parts))),
        "search",
    )
    lists = shards.join(broadcast_if_small(words, WORD_BYTES), "word").select(
        "shard", "number", "idf", "postings", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )
    packed = stage(numbered.mapInArrow(pack_queries, "asked_part long, asked array<long>, sizes array<int>, steps binary"), "search")
    sent = packed.crossJoin(F.broadcast(shards.select(F.col("shard").alias("to_shard")).distinct()))

    def best(lists: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if lists.empty or asked.empty:
            return pd.DataFrame({"asked": [], "doc_id": [], "score": []})
        lists = lists.sort_values("number", ignore_index=True)
        shard, numbers, found = Shard(lists, mean_length), lists["number"].to_numpy(), []
        for sizes, steps in zip(asked["sizes"], asked["steps"], strict=True):
            for wanted in unpack_numbers(sizes, steps):
                at = np.minimum(numbers.searchsorted(wanted), len(numbers) - 1)
                at = at[numbers[at] == wanted]
                found.append(block_max_wand(shard, at, k) if len(at) else (np.zeros(0, int), np.zeros(0)))
        docs, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({
            "asked": np.repeat(np.concatenate(asked["asked"].tolist()), [len(x) for x, _ in found]), "doc_id": shard.ids[docs], "score": scores,
        })

    by_shard = lists.groupBy("shard", "part").cogroup(sent.groupBy("to_shard", "asked_part")).applyInPandas(
        best, "asked long, doc_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "doc_id"))
    ranked = by_shard.withColumn("rank", rank).where(F.col("rank") <= k)
    return queries.join(same, "words").join(ranked, "asked").select("query_id", "rank", "doc_id", "score")
