"""Documents made up for the tests: random words, never real text."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row long, node string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture()
def documents(spark):
    """A table of (doc_id, text) or (doc_id, text, lang, source), with columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(*r, *(None, None))[:4] + ("x", 1, "y") for r in rows], SCHEMA)

    return make


def odd_rows():
    """Null, empty and blank texts, null ids, repeated rows, one very long text and one long word."""
    rng = random.Random(1)
    same = words(rng, 120)
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, same, "en", "a"),
        (4, same, "en", "a"), (5, same, "de", "a"), (None, same, "en", "a"), (6, "z" * 5000, "en", "a"),
        (7, words(rng, 30_000), "en", "b"), (8, "ok", "en", "b"), (9, "1234 !? 5", None, "b"),
    ]


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
