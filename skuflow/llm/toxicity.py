"""Document toxicity from sentence scores, learned from document labels alone.

This is multiple-instance learning: a document is toxic if any of its sentences is. A linear
model over a sentence's different words gives the sentence's probability, and noisy-or
combines them: a document is clean only if every sentence is. Training fits the word weights
so that these document scores match the labels, which also shows where the offence lies.

A word's weight adds up what was learned about the word and its beginnings, so that unseen
forms of a word count too. Only words and beginnings that toxic documents hold more often than
chance explains are learned about. Training takes a sample of about `sample` labelled documents;
scoring covers every sentence of every document.

Defined results for odd input: a null or blank text is one empty sentence; without any
labelled document every score is 0; repeated rows get equal scores; an empty table gives an
empty table; input columns named like an added column are replaced.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log1p
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.tables import unit_hash, without

SAMPLE = 5_000
THRESHOLD = 0.3
#: Sentences above this probability are named as offending.
OFFENDING = 0.5
FEATURES = 1 << 18
#: Lengths of a word's beginnings, in bytes.
BEGINNINGS = range(3, 9)
#: Log-likelihood ratio from which a feature is more than a coincidence.
SURPRISE = 16.0
ROUNDS = 100
STEP = 0.1
SHRINKAGE = 1e-4
REMEMBERED_WORDS = 300_000
#: Documents whose features are counted together in training.
DOCS_AT_ONCE = 250

_SENTENCE = re.compile(r"[^.!?\n]+")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of a word as it stands in a text: its letters, and their first few."""
    letters = _NOT_LETTERS.sub("", word)
    if not letters:
        return []
    raw = letters.encode("utf-8", "replace")
    return [crc32(raw + b"$") % FEATURES, *[crc32(raw[:n]) % FEATURES for n in BEGINNINGS if n <= len(raw)]]


def sentences(text: str | None) -> list[tuple[int, int, set[str]]]:
    """Start, end and different lower-case words of each sentence; at least one sentence."""
    lowered = (text or "").lower()
    found = [(m.start(), m.end(), set(m[0].split())) for m in _SENTENCE.finditer(lowered)]
    return [x for x in found if x[2]] or [(0, len(lowered), set())]


@dataclass
class SentenceModel:
    """Weights of hashed word features, and the score of a sentence without any."""

    weights: list[float]
    base: float
    known: dict[str, float] = field(default_factory=dict)

    def word_weight(self, word: str) -> float:
        weight = sum([self.weights[feature] for feature in word_features(word)])
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = weight
        return weight

    def sentence_logit(self, words: Iterable[str]) -> float:
        known, total = self.known, self.base
        for word in words:
            weight = known.get(word)
            total += self.word_weight(word) if weight is None else weight
        return max(-30.0, min(30.0, total))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's probability, and the offending sentences with their place in the text."""
        clean, offending = 0.0, []
        for start, end, words in sentences(text):
            logit = self.sentence_logit(words)
            clean += log1p(exp(logit))
            if (chance := 1 / (1 + exp(-logit))) >= OFFENDING:
                offending.append({"start": start, "end": end, "score": chance})
        return 1 - exp(-clean), offending


def telling_features(doc: np.ndarray, word: np.ndarray, owner: np.ndarray, feature: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which features are found in toxic documents more often than chance explains.

    `doc` and `word` say which words occur where, `owner` and `feature` which features a word has.
    """
    words = int(max(owner.max(initial=0), word.max(initial=0))) + 1
    doc, word = np.divmod(np.unique(doc.astype(np.int64) * words + word), words)
    sizes = np.bincount(owner, minlength=words)
    starts = np.cumsum(sizes) - sizes
    docs, toxic = np.zeros(FEATURES), np.zeros(FEATURES)
    for first in range(0, len(labels), DOCS_AT_ONCE):
        some = slice(*np.searchsorted(doc, [first, first + DOCS_AT_ONCE]))
        many = sizes[word[some]]
        place = np.repeat(starts[word[some]] - np.cumsum(many) + many, many) + np.arange(many.sum())
        found_in, found = np.divmod(np.unique(np.repeat(doc[some], many) * FEATURES + feature[place]), FEATURES)
        docs += np.bincount(found, minlength=FEATURES)
        toxic += np.bincount(found, labels[found_in], FEATURES)
    share, own = labels.mean(), toxic / np.maximum(docs, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = toxic * np.log(own / share) + np.nan_to_num((docs - toxic) * np.log((1 - own) / (1 - share)))
    return (own > share) & (2 * surprise > SURPRISE)


def fit(texts: Iterable[str | None], toxic: Iterable[int]) -> SentenceModel:
    """Fit word weights so that noisy-or over sentences gives the documents' labels."""
    labels = np.array(list(toxic), float)
    if not len(labels):
        return SentenceModel([0.0] * FEATURES, -30.0)
    numbers: dict[str, int] = {}
    sentence_of, word_of, doc_of = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        for _, _, words in sentences(text):
            word_of.extend(numbers.setdefault(word, len(numbers)) for word in words)
            sentence_of.extend([len(doc_of)] * len(words))
            doc_of.append(doc)
    sentence_of, word_of, doc_of = (np.frombuffer(x, "i") for x in (sentence_of, word_of, doc_of))
    owner, feature = array("i"), array("i")
    for word, number in numbers.items():
        found = word_features(word)
        feature.extend(found)
        owner.extend([number] * len(found))
    owner, feature = np.frombuffer(owner, "i"), np.frombuffer(feature, "i")
    telling = telling_features(doc_of[sentence_of], word_of, owner, feature, labels)
    owner, feature = owner[telling[feature]], feature[telling[feature]]
    used = np.isin(word_of, owner)
    sentence_of, word_of = sentence_of[used], word_of[used]

    share = min(max(labels.mean(), 1e-3), 0.5)
    weights = np.zeros(FEATURES + 1)  # the last is the base
    weights[-1] = np.log(share * len(labels) / len(doc_of))
    slope, spread = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, ROUNDS + 1):
        of_word = np.bincount(owner, weights[feature], len(numbers))
        logit = np.clip(weights[-1] + np.bincount(sentence_of, of_word[word_of], len(doc_of)), -30, 30)
        clean = np.bincount(doc_of, np.logaddexp(0, logit), len(labels))
        pull = (1 - labels) - labels / np.expm1(np.maximum(clean, 1e-9))
        by_sentence = pull[doc_of] / (1 + np.exp(-logit)) / len(labels)
        by_word = np.bincount(word_of, by_sentence[sentence_of], len(numbers))
        gradient = np.append(np.bincount(feature, by_word[owner], FEATURES), by_sentence.sum()) + SHRINKAGE * weights
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= STEP * (slope / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return SentenceModel(weights[:-1].tolist(), float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """A model of about `sample` of the labelled documents, chosen by a hash of their id.

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1; null counts as unlabelled).
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = known.where(unit_hash("doc_id", seed=8) < F.lit(sample / max(known.count(), 1)))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "text")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampled = pd.concat(list(batches) or [pd.DataFrame(columns=["doc_id", "toxic", "text"])]).sort_values(["doc_id", "toxic"])
        model = fit(sampled["text"], sampled["toxic"])
        yield pd.DataFrame({"base": [model.base], "weights": [model.weights]})

    # The sample is small, whatever the corpus, so one task holds it and the driver need not.
    learned = rows.repartition(1).mapInPandas(learn, "base double, weights array<double>").first()
    return SentenceModel(list(learned["weights"]), learned["base"]) if learned else fit([], [])


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` with score (0 to 1), predicted (1 from `threshold` on) and the offending sentences.

    Sentences are given as start and end in code points of the lower-cased text, and score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.score(text) for text in texts]
        return pd.DataFrame({"score": [x[0] for x in found], "offending": [x[1] for x in found]})

    judged = without(docs, ["score", "predicted", "offending"]).withColumn("_judged", judge("text"))
    return judged.select(
        *[c for c in judged.columns if c != "_judged"], "_judged.score",
        (F.col("_judged.score") >= threshold).cast("int").alias("predicted"), "_judged.offending",
    )
