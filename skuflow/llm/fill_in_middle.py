"""Rearrange documents for fill-in-the-middle training, and prove that each can be restored.

A text is cut into lines, and at two line ends into prefix, middle and suffix. In the output
the middle comes last, so that a model learns to write it from both sides:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for empty texts, texts that hold a marker, and a chosen share

All choices follow from a hash of the document's id, so reruns agree.

Outputs are tables of pieces: runs of whole lines, or parts of a very long line, keyed by
document and output position. One shuffle brings a document's pieces together and a sort
puts them in order (the DataFrame form of ``repartitionAndSortWithinPartitions``), so they
stream through an incremental digest and no output is ever held whole. The same partitions,
sorted by where the markers say a piece came from, stream through a second digest, that of
the restored text.

Defined results for odd input: a null text is empty; a null id is hashed as the word null;
repeated ids and rows are kept apart; an empty table gives an empty table; further input
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7
#: Of 100 documents, how many are rearranged, and how many of those put the suffix first.
REARRANGED, SUFFIX_FIRST = 100, 50
#: The markers, with the place of their part in the original text.
MARKERS = {"<P>": 0, "<M>": 1, "<S>": 2}
#: Sorts after all parts of a text.
END = 3
#: Characters of a piece at most, without its marker.
PIECE_CHARS = 4096
PIECE_PATTERN = rf"(?s).{{0,{PIECE_CHARS - 1}}}\n|.{{1,{PIECE_CHARS}}}"

OUTPUT_COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars")


def _choice(number: int, seed: int) -> Column:
    """The `number`-th random integer of a document, from 0 to 2^32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _chars_of_lines(lines: Column) -> Column:
    """How many characters the first lines of a text hold."""
    before_break = F.length(F.call_function("substring_index", F.col("text"), F.lit("\n"), lines.cast("int")))
    return F.when(lines == 0, 0).when(lines == F.col("n"), F.length("text")).otherwise(before_break + 1)


def plan_documents(
    docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """How each document is rearranged: doc_id, text, n (lines), form, prefix_chars and middle_chars."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    breaks = F.length("text") - F.length(F.translate("text", "\n", ""))
    lines = breaks + F.when((F.col("text") == "") | F.endswith("text", F.lit("\n")), 0).otherwise(1)
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains("text", F.lit(marker))
    first, second = (_choice(i, seed) % (F.col("n") + 1) for i in (1, 2))
    form = (
        F.when((F.col("text") == "") | marked | (_choice(3, seed) % 100 >= rearranged), "plain")
        .when(_choice(4, seed) % 100 < suffix_first, "spm").otherwise("psm")
    )
    return (
        texts.withColumn("n", lines.cast("long"))
        .withColumn("form", form)
        .withColumn("prefix_chars", _chars_of_lines(F.least(first, second)).cast("long"))
        .withColumn("middle_chars", _chars_of_lines(F.greatest(first, second)).cast("long") - F.col("prefix_chars"))
    )


def output_pieces(planned: DataFrame) -> DataFrame:
    """The outputs of planned documents in pieces: the plan's columns, row, position, piece and last.

    `row` tells documents apart whose ids are equal. Only the first piece of a part starts
    with its marker.
    """

    def cut(marker: str, start: Column, size: Column) -> Column:
        pieces = F.regexp_extract_all(F.substring(F.col("text"), start, size), F.lit(PIECE_PATTERN), F.lit(0))
        return F.concat(F.array(F.lit(marker)), pieces) if marker else pieces

    prefix_end, middle_end = F.col("prefix_chars"), F.col("prefix_chars") + F.col("middle_chars")
    prefix = cut("<P>", F.lit(1), prefix_end.cast("int"))
    middle = cut("<M>", (prefix_end + 1).cast("int"), F.col("middle_chars").cast("int"))
    suffix = cut("<S>", (middle_end + 1).cast("int"), F.length("text"))
    pieces = (
        F.when(F.col("text") == "", F.array(F.lit("")))
        .when(F.col("form") == "plain", cut("", F.lit(1), F.length("text")))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    return (
        planned.withColumn("row", F.monotonically_increasing_id())
        .withColumn("spread", F.xxhash64("doc_id", "text"))
        .withColumn("pieces", pieces)
        .select(*OUTPUT_COLUMNS, "row", "spread", F.size("pieces").alias("size"), F.posexplode("pieces").alias("position", "piece"))
        .withColumn("last", F.col("position") == F.col("size") - 1)
        .drop("size")
    )


def output_texts(pieces: DataFrame) -> DataFrame:
    """The outputs as whole texts: doc_id, form and output, one row per document."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("position", "piece"))), lambda x: x["piece"])
    return pieces.groupBy("row", "doc_id", "form").agg(F.array_join(ordered, "").alias("output")).drop("row")


def _with(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """`batch` with some columns replaced."""
    return pa.RecordBatch.from_arrays([columns.get(name, batch[name]) for name in batch.schema.names], names=batch.schema.names)


def _digest_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in output order come back without markers and with their part; each document's digest follows them."""
    digest, part = hashlib.sha256(), 0
    for batch in batches:
        parts, texts, digests = [], [], []
        rows = zip(batch["piece"].to_pylist(), batch["form"].to_pylist(), batch["last"].to_pylist(), strict=True)
        for piece, form, last in rows:
            digest.update(piece.encode())
            if form != "plain" and piece in MARKERS:
                part, piece = MARKERS[piece], ""
            parts.append(part)
            texts.append(piece)
            if last:
                digests.append(digest.hexdigest())
                digest, part = hashlib.sha256(), 0
        yield _with(batch, part=pa.array(parts, pa.int32()), piece=pa.array(texts, pa.string()))
        ended = batch.filter(batch["last"])
        yield _with(ended, part=pa.array([END] * len(ended), pa.int32()), piece=pa.array(digests, pa.string()))


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from its pieces in their original order, which its output's digest ends."""
    digest = hashlib.sha256()
    for batch in batches:
        restored = []
        for part, piece in zip(batch["part"].to_pylist(), batch["piece"].to_pylist(), strict=True):
            if part == END:
                restored.append(digest.hexdigest())
                digest = hashlib.sha256()
            else:
                digest.update(piece.encode())
        ended = batch.filter(pc.equal(batch["part"], END))
        columns = [*(ended[name] for name in OUTPUT_COLUMNS), ended["piece"], pa.array(restored, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[*OUTPUT_COLUMNS, "output_sha256", "restored_sha256"])


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """One row per document: the plan's columns, and the SHA-256 of its output and of the text restored from it."""
    plan = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long".format(
        id=pieces.schema["doc_id"].dataType.simpleString()
    )
    in_order = (
        pieces.withColumn("part", F.lit(0)).repartition("spread").sortWithinPartitions("row", "position")
        .select(*OUTPUT_COLUMNS, "row", "position", "part", "last", "piece")
    )
    digested = in_order.mapInArrow(
        _digest_outputs, f"{plan}, row long, position int, part int, last boolean, piece string"
    )
    return digested.sortWithinPartitions("row", "part", "position").mapInArrow(
        _digest_restored, f"{plan}, output_sha256 string, restored_sha256 string"
    )


def rearrange(docs: DataFrame, **choices: int) -> DataFrame:
    """Rearrange `docs` (doc_id, text): one row per document with its plan and both digests.

    prefix_chars and middle_chars are null for plain documents.
    """
    digests = digest_pieces(output_pieces(plan_documents(docs, **choices)))
    for name in ("prefix_chars", "middle_chars"):
        digests = digests.withColumn(name, F.when(F.col("form") != "plain", F.col(name)))
    return digests
