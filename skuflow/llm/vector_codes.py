"""Compress vectors to short codes: one byte for each part of a vector, by ball k-means codebooks.

Vectors become integers and are cut into equal parts. Each part position has a codebook,
whose entries k-means moves to the middle of their parts. All arithmetic is on integers, so
results do not depend on how rows fall into tasks.

Ball k-means finds the nearest entry without measuring all of them. The parts held by an
entry form a ball. An entry can only win parts from another's ball if it is no further from
that ball's centre than twice its radius: those are the ball's neighbours. Parts nearer to
their centre than half the way to the first neighbour are its stable core and stay. The
others lie in rings: a part in the n-th ring is measured against the n nearest neighbours.

Every part starts from the entry that was nearest to it in the first codebook. That choice is
written once beside the integers, so a round only reads them and sends the sums of its tasks,
whose size does not grow with the table, to the driver.

Defined results for odd input: vectors that are null or hold a null or a number that is not
finite are left out; shorter vectors are filled up with zeros, as are all whose length does
not divide into equal parts; numbers beyond 2^14 count as 2^14; of fewer vectors than entries
each starts an entry; rows that share an id are coded one by one; an empty table gives an
empty table; further input columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.tables import broadcast_if_small, stage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Integer steps of one unit.
STEPS = 4096
#: Largest integer that a number becomes; squared distances stay exact.
LARGEST = 1 << 26
#: Memory that the error of one label takes, about.
LABEL_BYTES = 64


class Codebooks:
    """The entries of all part positions, numbered through, and how far apart those of a position are."""

    def __init__(self, entries: np.ndarray) -> None:
        parts, count, width = entries.shape
        self.entries = entries.reshape(parts * count, width)
        apart = np.square(entries[:, :, None] - entries[:, None]).sum(axis=3)
        apart[:, np.arange(count), np.arange(count)] = -1  # an entry comes first in its own list
        order = apart.argsort(axis=2, kind="stable")[:, :, 1:]
        self.others = (order + np.arange(parts)[:, None, None] * count).reshape(parts * count, order.shape[2])
        self.apart = np.take_along_axis(apart, order, axis=2).reshape(self.others.shape)

    def nearest(self, points: np.ndarray, held_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and the squared distance; `held_by` is any entry of its position.

        Equally near entries go to the one with the lower number.
        """
        own = self._distances(points, held_by)
        best, least = held_by.copy(), own.copy()
        radius = np.full(len(self.entries), -1)
        np.maximum.at(radius, held_by, own)
        neighbours = (self.apart <= 4 * radius[:, None]).sum(axis=1)
        left = np.flatnonzero(neighbours[held_by])
        for ring in range(neighbours.max(initial=0)):
            left = left[self.apart[held_by[left], ring] <= 4 * own[left]]  # the rest lies further inside
            other = self.others[held_by[left], ring]
            distance = self._distances(points[left], other)
            nearer = (distance < least[left]) | ((distance == least[left]) & (other < best[left]))
            best[left[nearer]], least[left[nearer]] = other[nearer], distance[nearer]
        return best, least

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        apart = points - self.entries[entries]
        return np.einsum("ij,ij->i", apart, apart)


def _integers(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Vectors as rows of `length` integers."""
    sizes = pc.list_value_length(vectors).to_numpy()
    numbers = np.floor(STEPS * vectors.flatten().to_numpy().astype(float)).clip(-LARGEST, LARGEST)
    rows = np.zeros((len(vectors), length), np.int32)
    rows[np.arange(length) < sizes[:, None]] = numbers
    return rows


def _list_array(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _points(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """The parts of vectors of equal length, one below another."""
    rows = vectors.flatten().to_numpy().astype(np.int64)
    return rows.reshape(len(vectors) * parts, -1)


def _held_by(batch: pa.RecordBatch) -> np.ndarray:
    return batch["held_by"].flatten().to_numpy().astype(np.int64)


def _place(vectors: DataFrame, books: Codebooks, parts: int, length: int) -> DataFrame:
    """(vec_id, label, numbers, held_by): vectors as integers, and the nearest entry of each of their parts."""
    count = len(books.entries) // parts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _list_array(_integers(batch["vector"], length))
            start = np.tile(np.arange(parts) * count, len(batch))
            held_by = books.nearest(_points(numbers, parts), start)[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], numbers, _list_array(held_by.reshape(-1, parts))],
                names=["vec_id", "label", "numbers", "held_by"],
            )

    keys = ", ".join(f"{name} {vectors.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return stage(vectors.mapInArrow(place, f"{keys}, numbers array<int>, held_by array<int>"), "vector_codes")


def _moved(placed: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries moved to the middle of the parts nearest to them; entries without parts stay."""
    books, (parts, count, width) = Codebooks(entries), entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * count, width + 1), np.int64)
        for batch in batches:
            points = _points(batch["numbers"], parts)
            best = books.nearest(points, _held_by(batch))[0]
            totals[:, 0] += np.bincount(best, minlength=len(totals))
            for i in range(width):  # sums of a batch are far below 2^53, so exact
                totals[:, i + 1] += np.bincount(best, points[:, i], len(totals)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["cell", "total"])

    summed = placed.select("numbers", "held_by").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    totals = np.zeros((parts * count, width + 1), np.int64)
    for cell, total in summed.collect():  # as many rows as numbers in the codebooks
        totals.ravel()[cell] = total
    members = totals[:, :1]
    means = totals[:, 1:] // np.maximum(members, 1)
    return np.where(members > 0, means, entries.reshape(parts * count, width)).reshape(entries.shape)


def _codes(placed: DataFrame, entries: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) by the nearest entries."""
    books, (parts, count, _) = Codebooks(entries), entries.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, apart = books.nearest(_points(batch["numbers"], parts), _held_by(batch))
            codes = (best % count).astype(np.uint8).reshape(-1, parts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(apart.reshape(-1, parts).sum(axis=1)),
                ],
                names=["vec_id", "label", "code", "error"],
            )

    keys = ", ".join(f"{name} {placed.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return stage(placed.mapInArrow(code, f"{keys}, code string, error long"), "vector_codes")


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Code `vectors` (vec_id, vector, label): (vec_id, label, code, error), and the codebooks they need.

    A code has two hex digits for each part. The codebooks, at most 256 entries each, are an
    array by part, entry and position. They start as the parts of the vectors with the
    smallest ids.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "vector", "label").where(F.col("vector").isNotNull() & finite)
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    length = -(-longest // parts) * parts
    first = kept.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = _integers(first, length).astype(np.int64).reshape(len(first), parts, -1).swapaxes(0, 1) if len(first) else (
        np.zeros((parts, 0, length // parts), np.int64)
    )
    placed = _place(kept, Codebooks(books), parts, length)
    for _ in range(rounds):
        books = _moved(placed, books)
    return _codes(placed, books), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """`coded` with label_error, the error of all vectors of the same label; null is a label."""
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(errors, LABEL_BYTES), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' numbers as comma-separated text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
