"""Find benchmark passages in training documents, word substitutions included.

Contiguous word shingles miss a passage once a few of its words are changed. Spaced seeds
do not: fixed masks pick some of the words of a short span and ignore the others, so a
changed word at an ignored place does not matter. The two masks of `SEEDS` leave a hit in any
15 words of which two were substituted. The words under a mask are hashed at every position
of every text, and the hashes of documents and benchmark items are joined. Items too short
for both masks are looked up by nine words in a row instead.

A hit only says where to look. Document and item are laid side by side at the hit's offset,
and the passage around it is the stretch with the highest score, in which an equal word
counts 1 and a different one -1. A score of `MIN_SCORE` makes it a leak: 11 words with one
substitution, for example.

Words are lower-cased runs of letters and digits. Defined results for odd input: null and
short texts have no leaks; repeated rows and ids are matched together and reported once;
items without text are ignored; empty tables give an empty table; further input columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.tables import broadcast_if_small, stage

#: Words that each mask looks at, counted from the first.
SEEDS = ((0, 1, 2, 5, 9, 10, 11), (0, 2, 3, 4, 5, 9, 10))
MIN_SCORE = 9
#: The mask for items shorter than the others: as many words in a row as a leak needs.
SHORT_SEED = tuple(range(MIN_SCORE))
SEED_ROW_BYTES = 64


def words(text: str) -> Column:
    """Lower-case words of a text; an unlettered start or end gives an empty word."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def seed_hashes(texts: DataFrame, id_col: str, only_short: bool = False) -> DataFrame:
    """(id, at, seed): the hashes of the words under each mask at each position of `texts` (id, words).

    `only_short` leaves out the short mask for texts that are long enough for another one.
    """
    narrowest = SHORT_SEED[-1]
    short = F.size("words") <= min(mask[-1] for mask in SEEDS) if only_short else F.lit(True)
    placed = texts.where(F.size("words") > narrowest).select(
        id_col, "words", F.explode(F.sequence(F.lit(0), F.size("words") - narrowest - 1)).alias("at")
    )
    hashes = [
        F.when(wanted & (F.col("at") + mask[-1] < F.size("words")), F.xxhash64(F.lit(number), *[F.get("words", F.col("at") + i) for i in mask]))
        for number, (mask, wanted) in enumerate([*((mask, F.lit(True)) for mask in SEEDS), (SHORT_SEED, short)])
    ]
    return placed.select(id_col, "at", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def _best_stretch(same: Column) -> Column:
    """The stretch with the highest score in an array of booleans: score, start and end."""
    start = F.struct(*[F.lit(0).alias(n) for n in ("at", "run", "since", "score", "start", "end")])

    def extend(done: Column, equal: Column) -> Column:
        at, since = done["at"] + 1, F.when(done["run"] > 0, done["since"]).otherwise(done["at"])
        run = F.greatest(done["run"] + F.when(equal, 1).otherwise(-1), F.lit(0))
        better = run > done["score"]
        return F.struct(
            at.alias("at"), run.alias("run"), since.alias("since"),
            F.when(better, run).otherwise(done["score"]).alias("score"),
            F.when(better, since).otherwise(done["start"]).alias("start"),
            F.when(better, at).otherwise(done["end"]).alias("end"),
        )

    return F.aggregate(same, start, extend)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item (item_id, text) that share a passage.

    Columns: doc_id, item_id, doc_word and item_word (where the passage starts, in words from
    0), n_words (its length) and score.
    """
    items = stage(
        benchmark.where("text is not null").select("item_id", F.array_remove(words("text"), "").alias("words")), "benchmark"
    )
    seeds = stage(seed_hashes(items, "item_id", only_short=True).withColumnRenamed("at", "item_at").distinct(), "benchmark")
    texts = docs.select("doc_id", F.array_remove(words("text"), "").alias("words"))
    hits = seed_hashes(texts, "doc_id").join(broadcast_if_small(seeds, SEED_ROW_BYTES), "seed")
    offsets = stage(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).distinct(), "leaks")

    hit_docs = docs.join(offsets.select("doc_id").distinct(), "doc_id", "left_semi")
    sides = (
        hit_docs.select("doc_id", F.array_remove(words("text"), "").alias("doc_words"))
        .join(offsets, "doc_id").join(items.withColumnRenamed("words", "item_words"), "item_id")
    )
    first = F.greatest(F.lit(0), -F.col("offset"))
    last = F.least(F.size("item_words"), F.size("doc_words") - F.col("offset")) - 1
    same = F.transform(
        F.sequence(first, last), lambda i: F.get("item_words", i).eqNullSafe(F.get("doc_words", i + F.col("offset")))
    )
    found = sides.where(last >= first).select(
        "doc_id", "item_id", "offset", first.alias("first"), _best_stretch(same).alias("best")
    ).where(F.col("best.score") >= min_score)
    passage = F.struct(
        F.col("best.score").alias("score"), (F.col("best.end") - F.col("best.start")).alias("n_words"),
        (F.col("first") + F.col("best.start")).alias("item_word"),
        (F.col("first") + F.col("best.start") + F.col("offset")).alias("doc_word"),
    )
    best = found.groupBy("doc_id", "item_id").agg(F.max(passage).alias("leak"))
    return best.select("doc_id", "item_id", "leak.doc_word", "leak.item_word", "leak.n_words", "leak.score")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage."""
    leaked = stage(find_leaks(docs, benchmark, min_score).select("doc_id").distinct(), "leaks")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
