"""Quality rules: fixed limits, then robust multivariate outliers.

Each text is described by a few counts. Texts that pass the fixed limits are
compared with the typical texts of their language and source: the minimum
covariance determinant gives a mean and covariance that outlying texts cannot
pull, and texts too far from it by Mahalanobis distance are rejected.

The estimate uses every text. Concentration steps run as aggregations: texts
are summed up in shells of equal distance around the current centre, the
innermost shells that hold half of the texts give the next centre, and only
one row of sums for each shell leaves the tasks. A source with a third of all
texts is therefore no heavier for any single task than the others.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.session import stored
from leadflow.sources.tables import read_table

BREAKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
#: Texts a language and source must have for an estimate of their own.
MIN_TEXTS = 50
#: Concentration steps; the covariance hardly changes after the first few.
STEPS = 3
#: Share of typical texts that may lie beyond the cutoff.
TAIL = 1e-7
#: Least standard deviation of each transformed statistic. Most clean texts
#: have no symbols and no repeated lines at all; without a floor, one symbol
#: would count as an outlier.
FLOORS = (0.08, 0.5, 0.5, 0.15)
DIM = len(FLOORS)
PAIRS = list(combinations_with_replacement(range(DIM), 2))


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The five counts of one text, in the order of ``COUNTS``; null counts as empty."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line.strip(BREAKS):
            dup_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeat_words = 0
    times = Counter(windows)
    if len(times) < len(windows):
        covered_to = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeat_words += i + 3 - max(i, covered_to)
                covered_to = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, BREAKS)),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeat_words,
    )


def text_counts(text: Column) -> Column:
    """A struct of the five counts of ``text``."""
    schema = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])

    @F.pandas_udf(schema)
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=list(COUNTS), dtype="int64")

    return count(text)


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def transformed() -> list[Column]:
    """The statistics on scales where typical texts are roughly normal."""
    per_100 = F.lit(100.0) / F.greatest("n_words", F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / F.greatest("n_words", F.lit(1))),
        F.log1p(F.col("n_symbols") * per_100),
        F.log1p(F.col("n_dup_lines") * per_100),
        F.sqrt(F.col("n_repeat_words") * per_100 / 100),
    ]


def chi_square_quantile(p: float, dim: int) -> float:
    """Wilson and Hilferty's approximation."""
    z = NormalDist().inv_cdf(p)
    return dim * (1 - 2 / (9 * dim) + z * (2 / (9 * dim)) ** 0.5) ** 3


CUTOFF = chi_square_quantile(1 - TAIL, DIM) / chi_square_quantile(0.5, DIM)

ESTIMATE = T.StructType(
    [
        T.StructField("_group", T.StringType()),
        T.StructField("_mean", T.ArrayType(T.DoubleType())),
        T.StructField("_inverse", T.ArrayType(T.DoubleType())),
    ]
)


def distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance to the joined estimate."""
    off = [x[i] - F.col("_mean")[i] for i in range(DIM)]
    terms = [(1 if i == j else 2) * off[i] * off[j] * F.col("_inverse")[i * DIM + j] for i, j in PAIRS]
    return sum(terms[1:], terms[0])


def _inverse(cov: np.ndarray) -> list[float]:
    return np.linalg.inv(cov + np.diag(np.square(FLOORS))).ravel().tolist()


def _concentrate(shells: pd.DataFrame) -> pd.DataFrame:
    """The next estimate of one group from the sums in its shells."""
    shells = shells.sort_values("_shell")
    total = shells["n"].cumsum().to_numpy()
    inner = int(np.searchsorted(total, total[-1] / 2)) + 1
    n = total[inner - 1]
    kept = shells.iloc[:inner]
    mean = kept[[f"s{i}" for i in range(DIM)]].sum().to_numpy() / n
    cov = np.zeros((DIM, DIM))
    for i, j in PAIRS:
        cov[i, j] = cov[j, i] = kept[f"p{i}_{j}"].sum() / n - mean[i] * mean[j]
    return pd.DataFrame(
        {
            "_group": [shells["_group"].iloc[0]],
            "_mean": [mean.tolist()],
            "_inverse": [_inverse(cov)],
        }
    )


def _groups(passed: DataFrame) -> DataFrame:
    """Which group's estimate each (lang, source) uses.

    Small sources of a language share one estimate, and what is small even
    so is compared with the small sources of all languages.
    """
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < MIN_TEXTS, F.col("n"))
    sizes = sizes.withColumn("rest", F.sum(small).over(Window.partitionBy("lang")))
    return sizes.select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        F.when(F.col("n") >= MIN_TEXTS, F.to_json(F.struct("lang", "source")))
        .when(F.col("rest") >= MIN_TEXTS, F.to_json(F.struct("lang")))
        .otherwise("all")
        .alias("_group"),
    )


def robust_estimates(counts: DataFrame) -> DataFrame:
    """The estimate for each language and source with texts that pass the fixed limits.

    ``counts`` has lang, source and the five counts. The first centre is the
    median of each statistic, and its spread the distance between quartiles.
    """
    x = transformed()
    passed = counts.where(~base_failed()).select("lang", "source", *[x[i].alias(f"x{i}") for i in range(DIM)])
    groups = stored(_groups(passed), "groups")
    passed = passed.join(groups, _same_source(passed, groups))
    xs = [F.col(f"x{i}") for i in range(DIM)]
    quartiles = passed.groupBy("_group").agg(
        *[F.percentile_approx(xs[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(DIM)]
    )
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(2)) + FLOORS[i] ** 2 for i in range(DIM)]
    estimates = quartiles.select(
        "_group",
        F.array(*[F.col(f"q{i}")[1] for i in range(DIM)]).alias("_mean"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i in range(DIM) for j in range(DIM)]).alias("_inverse"),
    )
    estimates = stored(estimates, "estimates")
    for _ in range(STEPS):
        near = passed.join(estimates, "_group").withColumn("_d", distance(xs))
        shells = near.groupBy("_group", F.round(8 * F.log(F.col("_d") + 1e-3)).alias("_shell")).agg(
            F.count("*").alias("n"),
            *[F.sum(xs[i]).alias(f"s{i}") for i in range(DIM)],
            *[F.sum(xs[i] * xs[j]).alias(f"p{i}_{j}") for i, j in PAIRS],
        )
        estimates = stored(shells.groupBy("_group").applyInPandas(_concentrate, ESTIMATE), "estimates")
    near = passed.join(estimates, "_group").withColumn("_d", distance(xs))
    # Half of the texts give a covariance that is too narrow for all; the
    # median distance widens it, and never narrows it.
    typical = F.greatest(F.percentile_approx("_d", 0.5), F.lit(chi_square_quantile(0.5, DIM)))
    medians = near.groupBy("_group").agg(typical.alias("_median"))
    return stored(groups.join(estimates.join(medians, "_group"), "_group").drop("_group"), "estimates")


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["lang"].eqNullSafe(right["_lang"]) & left["source"].eqNullSafe(right["_source"])


def judged(counts: DataFrame, estimates: DataFrame) -> DataFrame:
    """``counts`` with base_failed, distance (1: the cutoff) and kept.

    Only texts that fail the fixed limits can be of a language and source
    without an estimate; their distance is then null.
    """
    rows = counts.join(estimates, _same_source(counts, estimates), "left")
    rows = rows.withColumn("base_failed", base_failed())
    rows = rows.withColumn("distance", distance(transformed()) / F.col("_median") / CUTOFF)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= 1)
    return rows.withColumn("kept", kept).drop("_lang", "_source", "_mean", "_inverse", "_median")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and the verdict for every document, one row for each row of the table."""
    docs = read_table(spark, sf_dir, "documents")
    counts = stored(docs.select("doc_id", "lang", "source", text_counts(docs["text"]).alias("c")), "counts")
    counts = counts.select("doc_id", "lang", "source", "c.*")
    return judged(counts, robust_estimates(counts)).select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any others) that the rules keep, unchanged."""
    own = docs.select(F.struct("*").alias("row"), "lang", "source", text_counts(docs["text"]).alias("c"))
    counts = stored(own.select("lang", "source", "c"), "counts").select("lang", "source", "c.*")
    estimates = robust_estimates(counts)
    return judged(own.select("row", "lang", "source", "c.*"), estimates).where("kept").select("row.*")
