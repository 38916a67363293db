"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of a sample of its texts. A new
text is parsed greedily against each automaton: a phrase runs as long as it occurs in the
sample. The better a language fits, the longer the phrases. Phrases are normalised to bits
per letter (a phrase costs the logarithm of the sample's length), and the cheapest language
wins.

Texts are lower-cased, and whatever is not a letter counts as one space. Each language has
its own codes for its most frequent letters. Its rare letters share a code, and letters that
its sample lacks fit nowhere, so scripts of thousands of letters are told apart too. A long text is
parsed in windows of `WINDOW` letters side by side, all of them, so a batch of texts is
parsed with array operations. The samples hold at most `SAMPLE_LETTERS` per language.

Defined results for odd input: a null text, a text without letters, and any text if no
language is known give ``und`` with score 0; ties go to the first language by name;
repeated rows get equal results; an empty table gives an empty table; input columns named
like an added column are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuflow.llm.tables import unit_hash, without

UNKNOWN = "und"
SAMPLE_DOCS = 60
SAMPLE_LETTERS = 40_000
WINDOW = 512
#: Codes of letters in a language: 0 is a space, the last three are any rare letter of its
#: sample, any letter that the sample lacks, and the end of a window.
ALPHABET = 64
RARE, UNSEEN, END = ALPHABET - 3, ALPHABET - 2, ALPHABET - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def letters_only(text: str | None) -> np.ndarray:
    """Code points of a text in lower case, with one space (0) for each run of other characters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    points = np.where(_letters()[points], points, 0)
    keep = points > 0
    keep[1:] |= points[:-1] > 0
    return points[keep]


def suffix_automaton(codes: Sequence[int]) -> np.ndarray:
    """Transitions [state, code] of the automaton of all substrings; state 0 starts, a 0 means none."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(moves), ALPHABET), np.int32)
    for state, out in enumerate(moves):
        for code, target in out.items():
            table[state, code] = target
    return table


class LanguageModel:
    """Automata of each language's sample, stacked in one table."""

    def __init__(self, samples: dict[str, str]) -> None:
        texts = {name: letters_only(text)[:SAMPLE_LETTERS] for name, text in sorted(samples.items())}
        texts = {name: letters for name, letters in texts.items() if letters.any()}
        self.names = list(texts)
        # Letters are numbered over all languages: 0 is a space, the last two are an unknown letter and the end of a window.
        known = np.unique(np.concatenate([*texts.values(), np.zeros(1, np.int64)])).astype(int)
        self.end = len(known) + 1
        self.numbers = np.where(_letters(), len(known), 0).astype(np.int32)
        self.numbers[known] = np.arange(len(known))
        self.codes = np.full((len(texts), len(known) + 2), UNSEEN, np.uint8)
        self.codes[:, self.end] = END
        tables, self.starts, size = [], [], 0
        for own, letters in zip(self.codes, texts.values(), strict=True):
            counts = Counter(self.numbers[letters].tolist())
            counts.pop(0, None)
            common = sorted(counts, key=lambda letter: (-counts[letter], letter))
            own[common] = RARE
            own[common[: RARE - 1]] = np.arange(1, len(common[: RARE - 1]) + 1)
            own[0] = 0
            table = suffix_automaton(own[self.numbers[letters]].tolist())
            table = np.vstack([table, np.zeros((1, ALPHABET), np.int32)])
            table[:, END] = len(table) - 1  # the end of a window leads to a state that stays
            tables.append(np.where(table > 0, table + size, 0))
            self.starts.append(size)
            size += len(table)
        self.moves = np.vstack(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)
        self.phrase_bits = np.log2([max(len(letters), 2) for letters in texts.values()])

    def bits_per_letter(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """[language, text] cost of each text, and the number of letters and spaces of each."""
        coded = [self.numbers[letters_only(text)] for text in texts]
        sizes = np.array([len(x) if x.any() else 0 for x in coded], int)
        windows = -(-sizes // WINDOW)
        padded = np.full((windows.sum(), WINDOW), self.end, np.int32)
        row = 0
        for numbers, count, size in zip(coded, windows.tolist(), sizes.tolist(), strict=True):
            padded[row : row + count].reshape(-1)[:size] = numbers[:size]
            row += count
        start = np.array(self.starts, np.int64)[:, None]
        first = self.moves.reshape(-1, ALPHABET)[self.starts]
        state = np.broadcast_to(start, (len(self.names), len(padded))).astype(np.int64)
        phrases = np.ones(state.shape, np.int32)
        for numbers in np.ascontiguousarray(padded.T):
            codes = self.codes[:, numbers]
            onward = self.moves[state * ALPHABET + codes]
            stuck = onward == 0
            phrases += stuck
            again = np.take_along_axis(first, codes.astype(np.intp), axis=1)
            state = np.where(stuck, np.where(again > 0, again, start), onward).astype(np.int64)
        of_text = np.repeat(np.arange(len(texts)), windows)
        totals = np.array([np.bincount(of_text, p, len(texts)) for p in phrases])
        return totals * self.phrase_bits[:, None] / np.maximum(sizes, 1), sizes

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how clearly it beats the second best (0 to 1)."""
        if not self.names or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits, sizes = self.bits_per_letter(texts)
        best, ranked = bits.argmin(axis=0), np.sort(bits, axis=0)
        second = ranked[1] if len(ranked) > 1 else ranked[0] * 2
        score = np.where(sizes > 0, second / np.maximum(ranked[0] + second, 1e-9), 0.0)
        return [self.names[b] if size else UNKNOWN for b, size in zip(best, sizes, strict=True)], score


def language_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, str]:
    """For each language, texts of `sample_docs` labelled documents with the smallest hashes of their ids."""
    order = Window.partitionBy("lang").orderBy(unit_hash("doc_id", seed=5), "doc_id")
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("_nth", F.row_number().over(order))
    chosen = chosen.where(F.col("_nth") <= sample_docs).select("doc_id").distinct()
    clipped = F.substring("text", 1, SAMPLE_LETTERS).alias("text")
    rows = docs.where("lang is not null").join(chosen, "doc_id", "left_semi").select("doc_id", "lang", clipped).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["text"] or "")):
        samples.setdefault(row["lang"], []).append(row["text"] or "")
    # A little of each document, so that one long text does not make up a sample.
    return {lang: "\n".join(text[: 4 * SAMPLE_LETTERS // len(texts)] for text in texts) for lang, texts in samples.items()}


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """The model of this Python worker; building it takes a second, sending it would take longer."""
    return LanguageModel(dict(samples))


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """`docs` with lang_pred and score, learned from `samples` (language to text)."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, score = [], []
        for at in range(0, len(texts), 2000):
            some = _model(shared.value).predict(texts.iloc[at : at + 2000].tolist())
            names += some[0]
            score += some[1].tolist()
        return pd.DataFrame({"lang_pred": names, "score": score})

    found = without(docs, ["lang_pred", "score"]).withColumn("_found", identify("text"))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.lang_pred", "_found.score")
