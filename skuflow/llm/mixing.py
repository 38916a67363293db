"""Mix the sources of a corpus to target weights by repeating or thinning documents.

The words of each source are summed once. Sources take turns at the weights (in code point
order of their names, the null source last) and share a budget of words in proportion to
them. A source never gets more than `max_repeats` times its own words; what it cannot take
is shared again among the others by weight. A document of a source with repetition rate r
is emitted floor(r) times, plus once more with probability r - floor(r), decided by a hash
of its id: reruns agree. A source of few documents could miss its target by far that way, so
each source uses the one of `DRAWS` hash seeds that comes nearest.

Defined results for odd input: a null or blank text has size 0 and follows its source's
rate; a source without words gets target 0 and its documents are not emitted; an empty
table gives an empty table; input columns named like an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.tables import WORD_PATTERN, stage, unit_hash, without
from skuflow.operators.dashboard import with_rank

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_REPEATS = 2.0
SEED = 20240101
DRAWS = 16

PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def source_targets(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """One row per source: source, source_size (words) and target (words the mix should take).

    `docs` needs the columns source and size.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_rank(sizes, [F.col("source").asc_nulls_last()])
    turn = (F.col("rank") - 1) % len(weights) + 1
    sources = stage(
        ranked.select(
            "source", "source_size",
            F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
            (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
        ),
        "mixing",
    )
    level = _words_per_weight(sources, budget)
    target = F.least(F.col("most"), F.col("weight") * F.lit(level))
    return sources.select("source", "source_size", target.alias("target"))


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """The level at which min(most, weight * level) adds up to the budget.

    Each pass is one aggregation over the sources; it ends when no further source is full.
    """
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("most")
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(full).alias("full"),
            F.sum(F.when(full, F.col("most"))).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full_before or not row["open"]:
            return level
        full_before = row["full"]
        level = (row["words"] * budget - (row["taken"] or 0.0)) / row["open"]


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS, seed: int = SEED,
) -> DataFrame:
    """`docs` with each document's size, its source's size and target, and its number of copies."""
    sized = without(docs, PLAN_COLUMNS).withColumn("size", _words("text"))
    targets = source_targets(sized.select("source", "size"), weights, budget, max_repeats)
    targets = targets.withColumnRenamed("source", "_mixed_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(draw: Column) -> Column:
        extra = unit_hash("doc_id", seed=F.lit(seed) + draw) < rate - F.floor(rate)
        return F.floor(rate) + extra.cast("long")

    of_source = F.col("source").eqNullSafe(F.col("_mixed_source"))
    # One pass adds up what every seed would take of each source.
    taken = [F.sum(F.col("size") * copies(F.lit(i))) for i in range(DRAWS)]
    misses = F.array(*[F.struct(F.abs(total - F.first("target")).alias("miss"), F.lit(i).alias("draw")) for i, total in enumerate(taken)])
    draws = sized.select("doc_id", "source", "size").join(targets, of_source).groupBy("_mixed_source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.array_min(misses)["draw"].alias("_draw")
    )
    return sized.join(stage(draws, "mixing"), of_source, "left").withColumn("copies", copies(F.col("_draw"))).drop("_mixed_source", "_draw")


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as :func:`mixing_plan` says."""
    planned = mixing_plan(docs, **settings).where(F.col("copies") > 0)
    repeated = planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[name for name in docs.columns])
