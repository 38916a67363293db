"""Count the tokens of texts without encoding them: whole tokens are looked up, only the rest is merged.

A byte-level BPE tokenizer first splits a text into pieces (a run of letters, digits, signs
or white space) and then merges each piece's bytes on its own. Many pieces end as a single
token. :func:`whole_tokens` proves once, before any text is read, which strings of the
vocabulary do so, by encoding each alone. Those pieces count one; any other piece is merged
once in a worker and its count remembered.

Counts equal those of the tokenizer's own encoding without added tokens. So a special
token's string inside a text is that one token, as in the library. Texts with such a string,
or with a character that the library would split differently, are encoded whole.

Defined results for odd input: a null or empty text has no tokens and no bytes; repeated
rows each get their count; an empty table gives an empty table; further input columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.byte_level import ByteLevelTokenizer, default_tokenizer, in_groups

#: Tokens that fit a training sequence.
TOKEN_LIMIT = 1024
#: Merged pieces that a worker remembers.
REMEMBERED_PIECES = 500_000


def whole_tokens(path: str) -> list[str]:
    """The strings of a tokenizer's vocabulary that encode alone as one token."""
    tokenizer = ByteLevelTokenizer(path)
    numbers = range(tokenizer.library.get_vocab_size())
    strings = tokenizer.library.decode_batch([[i] for i in numbers], skip_special_tokens=False)
    return sorted({text for text, ids in zip(strings, tokenizer.encode(strings), strict=True) if len(ids) == 1})


class TokenCounter:
    """Token counts of texts, given the `whole` tokens of the tokenizer at `path`."""

    def __init__(self, path: str, whole: Iterable[str]) -> None:
        self._tokenizer = ByteLevelTokenizer(path)
        self._whole = {"": 0} | dict.fromkeys(whole, 1)
        self._counts = dict(self._whole)

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        return [n for group in in_groups([text or "" for text in texts]) for n in self._count_group(group)]

    def _count_group(self, texts: list[str]) -> list[int]:
        split, apart = self._tokenizer.split(texts)
        counts = np.array(self._piece_counts(split.pieces), np.int64)
        before = np.append(0, counts[split.numbers.to_numpy()].cumsum())
        totals = np.diff(before[split.starts]).tolist()
        for number in apart:
            totals[number] = len(self._tokenizer.encode([texts[number]])[0])
        return totals

    def _piece_counts(self, pieces: list[str]) -> list[int]:
        """The tokens of each piece: one for whole tokens, and what merging gives for the rest."""
        if len(self._counts) > REMEMBERED_PIECES + len(self._whole):
            self._counts = dict(self._whole)
        merged = self._tokenizer.merge([piece for piece in pieces if piece not in self._counts])
        self._counts.update((piece, len(ids) // 4) for piece, ids in merged.items())
        return [self._counts[piece] for piece in pieces]


@lru_cache(maxsize=1)
def _counter(path: str, whole: tuple[str, ...]) -> TokenCounter:
    """The counter of this Python worker."""
    return TokenCounter(path, whole)


def token_count(text: Column | str, tokenizer: str | None = None) -> Column:
    """The number of tokens of each text; the vocabulary's whole tokens are found now, on the driver."""
    path = tokenizer or default_tokenizer()
    whole = tuple(whole_tokens(path))

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(path, whole).count(texts.tolist()), dtype="int64")

    return of_batch(text)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens)."""
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
