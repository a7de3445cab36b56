"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over
hashed byte trigrams tells the languages with a one from those with a zero.
Decoding takes the codeword with the least loss over all bits, each weighted by
how well its classifier separates the two sides, so single wrong bits are
outvoted. If the two best codewords are close, the prediction is ambiguous.

The classifiers follow from trigram counts of each language over all labelled
texts. Tasks sum their own counts, so what leaves them does not grow with the
length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.tables import read_table

#: Slots that trigrams are hashed to.
SLOTS = 1 << 14
#: Codewords have every useful bit up to so many languages, and random bits beyond.
EXHAUSTIVE = 5
#: Scores of the best two languages closer than this are ambiguous.
AMBIGUOUS = 0.2
UNKNOWN = "und"


def trigram_slots(text: str) -> np.ndarray:
    """The slot of each byte trigram of the lower-case text, with a space at either end."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    mixed = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
    return mixed >> np.uint32(18)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language."""
    if languages <= EXHAUSTIVE:
        columns = [c for c in product([1, -1], repeat=languages) if c[:1] == (1,) and -1 in c]
        return np.array(columns, np.float64).reshape(len(columns), languages).T
    bits = 15 * int(np.ceil(np.log2(languages)))
    draws = (np.random.default_rng(i).choice([-1.0, 1.0], (languages, bits)) for i in range(50))
    varied = [d[:, np.abs(d.sum(0)) < languages] for d in draws]
    # The draw whose closest two codewords are farthest apart corrects most errors.
    return min(varied, key=lambda d: (d @ d.T - 2 * bits * np.eye(languages)).max())


class LanguageModel:
    """The codewords of ``languages`` and a linear classifier for each bit."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        self.code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        sides = [[shares[self.code[:, b] == side].mean(0) for side in (1, -1)] for b in range(self.code.shape[1])]
        self.weights = np.array([np.log(a / b) for a, b in sides], np.float32).reshape(-1, SLOTS).T.copy()
        # A typical text's mean weight on either side of each bit.
        means = np.array([[a @ np.log(a / b), b @ np.log(a / b)] for a, b in sides]).reshape(-1, 2)
        self.middle, self.reach = means.mean(1), (means[:, 0] - means[:, 1]) / 2 + 1e-9

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its score from 0 to 1, and whether the decision is ambiguous."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        margins = (self.weights[trigram_slots(text)].mean(0) - self.middle) / self.reach
        losses = np.log1p(np.exp(-4 * np.clip(margins, -2, 2) * self.code)) @ self.reach / max(self.reach.sum(), 1e-9)
        scores = np.exp(4 * (losses.min() - losses))
        scores /= scores.sum()
        best = int(np.argmax(scores))
        rest = np.delete(scores, best).max(initial=0.0)
        return self.languages[best], float(scores[best]), bool(scores[best] - rest < AMBIGUOUS)


def fit(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (text, lang), from all of its rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                slots = trigram_slots(text)
                if len(slots) < SLOTS:
                    np.add.at(own, slots, 1)
                else:
                    own += np.bincount(slots, minlength=SLOTS)
        for lang, own in counts.items():
            slots = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": own[slots]})

    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sums = rows.mapInPandas(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    # A row for each language and slot at most.
    table = sums.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[table["lang"].map(languages.index).to_numpy(int), table["slot"].to_numpy(int)] = table["n"]
    return LanguageModel(languages, counts)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score and ambiguous for ``text``."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, held out, teaches nothing."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit(""))) % 4 == 2
    model = fit(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), predicted(docs["text"], model).alias("p"))
    return rows.select("doc_id", "held_out", "p.*")
