"""Corpus queries over small made-up tables, each against a plain version written here."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from skuflow.llm import byte_level, fill_in_middle, queries, token_counts, vector_codes
from skuflow.llm.byte_level import default_tokenizer

TEXTS = [
    "One line.\nTwo lines.\nThree\n", "no break", None, "", "\n\n\n", "a <P> marker\nin it", "é\r\nü 𝒳\n" * 900,
    "x" * 10_000 + "\n" + "𝒳y" * 6000, "it's 5 o'clock  \t now<|endoftext|> 日本語 ՘₏ end ", "One line.\nTwo lines.\nThree\n",
]


@pytest.fixture
def documents(spark, tmp_path) -> str:
    rows = [(i - 1, text, 0) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, position int").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_equal_the_library(spark, documents, monkeypatch):
    rows = queries.document_token_counts(spark, documents).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    sizes = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    assert [r["n_tokens"] for r in rows] == sizes
    assert [r["n_bytes"] for r in rows] == [len((text or "").encode()) for text in TEXTS]
    assert [r["over_limit"] for r in rows] == [n > 1024 for n in sizes] and {True, False} == {r["over_limit"] for r in rows}
    monkeypatch.setattr(byte_level, "GROUP_CHARS", 50)
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 3)
    counter = token_counts.TokenCounter(default_tokenizer(), token_counts.whole_tokens(default_tokenizer()))
    assert counter.count(TEXTS) == sizes
    assert token_counts.count_tokens(spark.read.parquet(f"{documents}/documents.parquet").limit(0)).count() == 0


def test_infilling_outputs_and_restored_texts(spark, documents):
    rows = queries.infilling_documents(spark, documents).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    pieces = fill_in_middle.output_pieces(fill_in_middle.plan_documents(spark.read.parquet(f"{documents}/documents.parquet")))
    outputs = {r["doc_id"]: r["output"] for r in fill_in_middle.output_texts(pieces).collect()}
    forms = set()
    for row, text in zip(rows, TEXTS, strict=True):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        key = hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()
        first, second, _, side = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
        if not text or re.search("<[PSM]>", text):
            form, output, sizes = "plain", text, (None, None)
        elif side % 100 < 50:
            form, output, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (len(prefix), len(middle))
        else:
            form, output, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
        forms.add(form)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (len(lines), form, *sizes)
        assert (row["output_sha256"], row["restored_sha256"]) == (digest(output), digest(text))
        assert outputs[row["doc_id"]] == output
    assert forms == {"plain", "spm", "psm"}


def test_infilling_keeps_repeated_and_missing_ids_apart(spark):
    docs = spark.createDataFrame([(1, "a\nb\n"), (1, "a\nb\n"), (None, "c\nd"), (None, None)], "doc_id long, text string")
    rows = fill_in_middle.rearrange(docs).collect()
    assert sorted(r["restored_sha256"] for r in rows) == sorted(map(digest, ["a\nb\n", "a\nb\n", "c\nd", ""]))
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
    assert {r["form"] for r in fill_in_middle.rearrange(docs, rearranged=0).collect()} == {"plain"}


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by measuring every entry."""
    ids = sorted(vectors)
    points = np.floor(4096 * np.array([vectors[i] for i in ids], float)).astype(int).reshape(len(ids), parts, -1)
    books = points[:entries].copy()
    for last in [False] * rounds + [True]:
        apart = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        best = apart.argmin(axis=1)
        if last:
            return dict(zip(ids, best.tolist(), strict=True)), dict(zip(ids, apart.min(axis=1).sum(axis=1).tolist(), strict=True)), books
        for part in range(parts):
            for entry in set(best[:, part]):
                books[entry, part] = points[best[:, part] == entry, part].sum(axis=0) // (best[:, part] == entry).sum()


def test_vector_codes_equal_measuring_every_entry(spark, tmp_path):
    rng = np.random.default_rng(3)
    numbers = (rng.integers(-3, 4, (600, 1)) + rng.normal(size=(600, 24)) * rng.choice([0.01, 1], (600, 1))).astype("f4")
    numbers[5:20] = numbers[4]  # entries that start alike
    rows = [(i, row.tolist(), i % 3 or None) for i, row in enumerate(numbers)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 24, 1), (-3, [None] * 24, 1), (-4, [float("inf")] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r["vec_id"]: r for r in queries.vector_code_table(spark, str(tmp_path)).collect()}
    codes, errors, books = plain_codes({i: row for i, row, _ in rows}, 8, 16, 6)
    assert {i: r["code"] for i, r in found.items()} == {i: bytes(code).hex() for i, code in codes.items()}
    assert {i: r["error"] for i, r in found.items()} == errors
    assert found[0]["label_error"] == sum(errors[i] for i in errors if i % 3 == 0)
    assert found[1]["codebooks_sha256"] == digest(",".join(map(str, books.swapaxes(0, 1).ravel().tolist())))


def test_vector_codes_of_few_short_and_missing_vectors(spark):
    schema = "vec_id long, vector array<double>, label string, numbers int"
    few = spark.createDataFrame([(1, [1.0, 1e300, -2.0], "a", 1), (2, [1.0], None, 1), (2, [], None, 1)], schema)
    coded, books = vector_codes.compress_vectors(few, parts=2, entries=4)
    assert books.shape == (2, 3, 2) and {r["error"] for r in coded.collect()} == {0}
    coded, books = vector_codes.compress_vectors(few.limit(0))
    assert coded.count() == 0 and books.size == 0
