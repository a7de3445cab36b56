"""Toxicity by multiple-instance learning.

Labels say that a document is toxic, not where. Every sentence has its own
chance of being toxic, from a logistic model of its words and their beginnings
(which catches inflected and compound words), and a document is toxic unless none of its sentences is (noisy-or). Training on document labels
alone then teaches which sentences are to blame, so the same model points to
them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.tables import read_table

#: Labelled documents of each class that the model learns from, at most.
SAMPLE = 2000
#: Documents of the sample that a word or beginning must be in.
MIN_DOCS = 5
#: Features that the model keeps: those whose presence says most about the label.
VOCABULARY = 3000
BEGINNINGS = range(3, 8)
STEPS = 150
SHRINK = 1e-4
#: Words whose values a task remembers.
REMEMBERED = 1 << 18
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if n < len(word))]


def sentence_words(sentence: str) -> set[str]:
    return set(WORD.findall(sentence.lower()))


class ToxicityModel:
    """Weights of features, and the weight ``base`` of every sentence."""

    def __init__(self, weights: dict[str, float], base: float) -> None:
        self.weights = weights
        self.base = base
        self.values: dict[str, float] = {}

    def value(self, word: str) -> float:
        if word not in self.values:
            if len(self.values) >= REMEMBERED:
                self.values.clear()
            self.values[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return self.values[word]

    def score(self, text: str | None) -> tuple[float, int, int]:
        """The chance that ``text`` is toxic, and where its worst sentence starts and ends.

        Texts without a sentence score 0, with no sentence to show (0, 0).
        """
        clean, worst, span = 0.0, -math.inf, (0, 0)
        for m in SENTENCE.finditer(text or ""):
            value = min(self.base + sum(map(self.value, sentence_words(m[0]))), 500.0)
            clean -= math.log1p(math.exp(value))
            if value > worst:
                worst, span = value, m.span()
        return -math.expm1(clean), *span


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """A model of ``texts`` with document labels 0 and 1, by gradient descent on the noisy-or likelihood."""
    bags = [[[f for w in sentence_words(m[0]) for f in features(w)] for m in SENTENCE.finditer(text)] for text in texts]
    counts = [Counter(), Counter()]
    for bag, label in zip(bags, labels):
        counts[label].update(set(chain.from_iterable(bag)))
    totals = [labels.count(side) + 1 for side in (0, 1)]
    if min(totals) < 2:
        return ToxicityModel({}, -30.0 if totals[1] < 2 else 30.0)
    odds = {
        w: np.log((counts[1][w] + 0.5) / totals[1]) - np.log((counts[0][w] + 0.5) / totals[0])
        for w, n in (counts[0] + counts[1]).items()
        if n >= MIN_DOCS
    }
    gain = {w: abs(odds[w]) * (counts[0][w] + counts[1][w]) ** 0.5 for w in odds}
    words = sorted(odds, key=lambda w: (-gain[w], w))[:VOCABULARY]
    number = {w: i for i, w in enumerate(words)}
    sentences = [(d, [number[w] for w in s if w in number]) for d, bag in enumerate(bags) for s in bag]
    doc = np.array([d for d, _ in sentences])
    of = np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences])
    word = np.array([w for _, s in sentences for w in s], int)
    toxic = np.array(labels, bool)
    rate = np.where(toxic, 1 / totals[1], 1 / totals[0])
    weights, base = np.zeros(len(words)), -3.0
    moved = np.full(len(words) + 1, 1e-8)
    for _ in range(STEPS):
        value = base + np.bincount(of, weights[word], len(sentences))
        clean = -np.bincount(doc, np.logaddexp(0, value), len(texts))
        # How much a sentence's chance should fall, or rise in a toxic text.
        pull = np.where(toxic, -np.exp(clean) / -np.expm1(np.minimum(clean, -1e-9)), 1.0) * rate
        slope = pull[doc] / (1 + np.exp(-value))
        gradient = np.append(np.bincount(word, slope[of], len(words)) + SHRINK * weights, slope.sum())
        moved += gradient**2
        step = 0.5 * gradient / np.sqrt(moved)
        weights, base = weights - step[:-1], base - step[-1]
    return ToxicityModel(dict(zip(words, weights.tolist())), float(base))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), of ``sample`` documents a class at most."""
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = [
        labels.where(F.col("toxic") == side).orderBy(F.xxhash64("_id"), "_id").limit(sample) for side in (0, 1)
    ]
    # Twice ``sample`` rows of two numbers.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
    rows = rows.where(F.col("text").isNotNull()).select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def scored(text: Column, model: ToxicityModel) -> Column:
    """A struct of score and the worst sentence's start and end (in characters) for ``text``."""

    @F.pandas_udf("score double, worst_start int, worst_end int")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "worst_start", "worst_end"])

    return score(text)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document and its worst sentence; a fifth, held out, teaches nothing."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = fit(docs, labels.where(~_held_out(labels["doc_id"])))
    rows = docs.select("doc_id", _held_out(docs["doc_id"]).alias("held_out"), scored(docs["text"], model).alias("s"))
    predicted = (F.col("s.score") >= 0.5).cast("int").alias("predicted")
    return rows.select("doc_id", "held_out", "s.score", predicted, "s.worst_start", "s.worst_end")
