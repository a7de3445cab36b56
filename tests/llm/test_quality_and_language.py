"""Counts by hand, outliers, languages and toxic sentences on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadflow.llm import language, quality, toxicity
from tests.llm.conftest import odd_rows, words


def test_counts():
    # Words, their characters, symbols, repeated lines and words in repeated windows.
    assert quality.count_text("a b c a b c\nx#\nx#\n \n ") == (8, 10, 2, 1, 6)
    assert quality.count_text("é é y") == (2, 4, 0, 0, 0)
    assert quality.count_text("a a a a") == (4, 4, 0, 0, 4)
    assert quality.count_text(None) == quality.count_text("") == (0, 0, 0, 0, 0)


def test_outliers_go_and_clean_texts_stay(spark, documents):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(60, 400)), "en", "hot" if i % 3 else f"s{i % 5}") for i in range(400)]
    rows += [(1000 + i, words(rng, 90).replace(" ", "### "), "en", "hot") for i in range(100)]
    kept = quality.keep_good_documents(documents(rows))
    assert kept.columns == documents(rows).columns
    assert {r.doc_id for r in kept.collect()} == set(range(400))


def test_odd_rows_and_empty_tables(documents):
    kept = quality.keep_good_documents(documents(odd_rows()))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["4", "4", "5", "7", "None"]
    assert quality.keep_good_documents(documents([(1, "a")]).limit(0)).count() == 0


def test_languages_held_out(documents):
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "opqrstuv", "dd": "vwxyzabc", "ee": "éèàüöß", "ff": "mnopabxy"}
    for used in (2, 4, 6):
        rows = [(i, words(rng, 40, letters[lang]), lang, None) for i in range(20) for lang in [*letters][:used]]
        model = language.fit(documents(rows))
        tests = [(lang, words(rng, 10, letters[lang])) for lang in [*letters][:used] for _ in range(20)]
        assert sum(model.predict(text)[0] == lang for lang, text in tests) >= 0.95 * len(tests)
    assert model.predict("12 ²!")[0] == model.predict(None)[0] == model.predict("")[0] == "und"


def test_languages_without_or_with_one_label(documents):
    assert language.fit(documents(odd_rows()).where("lang = 'xx'")).predict("text")[0] == "und"
    one = language.fit(documents(odd_rows()).where("lang = 'en'"))
    assert one.predict("text")[0] == "en"
    got = documents(odd_rows()).select(language.predicted(F.col("text"), one).alias("p")).collect()
    assert len(got) == 11


def test_toxic_sentence_is_found():
    # The insults are made-up words.
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(300):
        sentences = [words(rng, 8) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += rng.choice([" zorgling", " zorglet", " quux"])
        texts.append(". ".join(sentences))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts[:200], labels[:200])
    assert sum((model.score(t)[0] >= 0.5) == bool(y) for t, y in zip(texts[200:], labels[200:])) >= 95
    text = "abc def. gha zorgling bcd. fed cba"
    score, start, end = model.score(text)
    assert score > 0.5 and "zorgling" in text[start:end] and "def" not in text[start:end]
    assert model.score(None) == model.score("") == (0.0, 0, 0)
    assert toxicity.train([], []).score("a b")[0] < 0.5
