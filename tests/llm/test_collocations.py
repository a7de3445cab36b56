"""Phrase mining against a version that counts every phrase by itself."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from leadflow.llm import collocations
from tests.llm.conftest import odd_rows


def by_counting(rows, least, reported):
    f, n = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    f.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = set()
    for lang, own in f.items():
        kept = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in kept.items():
            inside = [q for q in kept if len(q) > len(p) and kept[q] >= a]
            if any(q[i : i + len(p)] == p for q in inside for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:reported], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return found


def made_up_rows():
    """Few words in random order, with fixed phrases, odd spaces and letters of several bytes."""
    rng = random.Random(4)
    fixed = ["one two three four five six", "Été  à\tla plage", "a b", "zwei a b"]
    rows = []
    for i in range(300):
        parts = [rng.choice([*fixed, *"abcdefgh", "i, j", "k.\r\nl"]) for _ in range(rng.randint(0, 40))]
        rows.append((i, " ".join(parts), rng.choice(["en", "de", None]), None))
    return rows + odd_rows()


def test_same_as_by_counting(documents):
    rows = made_up_rows()
    for reported in (2000, 7):
        got = collocations.collocations(documents(rows), 20, reported).collect()
        assert len(got) > 10
        assert {tuple(r) for r in got} == by_counting([r[1:3] for r in rows], 20, reported)


def test_phrases_are_not_repeated_by_every_part_of_a_table(documents, spark):
    """A table in many parts gives each frequent phrase once for each of a few tasks, not once for each part."""
    docs = documents([(i, "one two three", "en", None) for i in range(2000)]).repartition(100)
    prints = [int(p) for size in (1, 2, 3) for p in collocations.Slice("en", b"one two three").phrases(size)[1].view(np.int64)]
    frequent = collocations.FrequentTable(spark.createDataFrame([(p,) for p in prints], "print long"))
    tallied = collocations.tallied_phrases(docs, frequent)
    tasks = collocations.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert tallied.where("phrase = 'one two'").count() <= tasks < 100
    assert {tuple(r) for r in tallied.groupBy("size", "phrase").sum("n").collect()} == {
        (0, "", 6000), (1, "one", 2000), (1, "two", 2000), (1, "three", 2000),
        (2, "one two", 2000), (2, "two three", 2000), (3, "one two three", 2000),
    }


def test_more_phrases_than_a_task_holds(documents, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_PHRASES", 40)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 500)
    rows = made_up_rows()
    got = collocations.collocations(documents(rows), 20, 2000).collect()
    assert {tuple(r) for r in got} == by_counting([r[1:3] for r in rows], 20, 2000)


def test_equal_fingerprints_are_told_apart(monkeypatch):
    """With fingerprints of three bits nearly all phrases collide; the counts stay right."""
    exact = collocations.mixed
    monkeypatch.setattr(collocations, "mixed", lambda values: exact(values) & np.uint64(7))
    words = random.Random(5).choices("abcdef", k=3000)
    part = collocations.Slice("en", " ".join(words).encode())
    got = Counter()
    for phrases, counts in collocations.spelled(part, 3, lambda prints: prints < 4):
        got.update(dict(zip(phrases.to_pylist(), counts.tolist())))
    want = Counter(" ".join(words[i : i + 3]) for i in range(len(words) - 2))
    assert got and len(got) < len(want) and all(want[p] == n for p, n in got.items())


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["one two three four. five six", None, "seven"], "lang": ["en", "en", "en"]})
    found = [part.words.take(pa.array(part.ids)).to_pylist() for part in collocations.slices(iter([batch]))]
    assert found == [["one", "two", "three", "four"], ["five", "six", "seven"]]


def test_no_rows(documents):
    assert collocations.collocations(documents(odd_rows()).limit(0)).count() == 0
