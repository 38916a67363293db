"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.plans.pipeline import new_work_folder, write_and_read

#: One word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read instead of a recomputation, and
    the planner knows the size of what it reads.
    """
    return write_and_read(df.sparkSession, df, new_work_folder(df.sparkSession, purpose))


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """`df` without columns of these names in any case, so that an operator can add its own."""
    taken = {name.lower() for name in names}
    return df.drop(*[name for name in df.columns if name.lower() in taken])


def unit_hash(*cols: Column | str, seed: int | Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the values of `cols`."""
    hashed = F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), *cols)
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def in_training_part(id_col: str) -> Column:
    """True for the three quarters of documents whose labels may be learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = 64 << 20) -> DataFrame:
    """`df` marked for broadcasting if its rows fit the limit; otherwise as it is, to be joined by shuffling."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
