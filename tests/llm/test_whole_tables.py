"""The jobs over a table of documents against plain versions. All texts and labels are made up."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from leadflow.llm import language, packing, quality, toxicity
from tests.llm.conftest import TOKENIZER, odd_rows, words

LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}


@pytest.fixture()
def folder(spark, scratch):
    """A folder with the tables documents and labels."""

    def make(rows, labels=()):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        docs = spark.createDataFrame([(*r, *(None, None))[:4] + (len(r[1] or ""),) for r in rows], schema)
        docs.write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        table = spark.createDataFrame([(i, 1, t) for i, t in labels], "doc_id long, quality int, toxic int")
        table.write.mode("overwrite").parquet(f"{scratch}/labels.parquet")
        return scratch

    return make


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, folder):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", " ", "\t"], k=rng.randint(0, 400)))) for i in range(100)]
    rows = [(100 + i, *r[1:]) for i, r in enumerate(odd_rows())] + rows
    got = quality.document_quality(spark, folder(rows)).collect()
    texts = dict(r[:2] for r in rows)
    assert len(got) == len(rows)
    for r in got:
        n = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_languages_of_documents_that_teach_nothing(spark, folder):
    rng = random.Random(2)
    truth = {i: rng.choice([*LETTERS]) for i in range(200)}
    held = {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    # Held-out documents have a wrong language, which must not be learned.
    rows = [(i, words(rng, 40, LETTERS[lang]), "xx" if i in held else lang) for i, lang in truth.items()]
    rows += [(1000, None, "aa"), (1001, "12 !?", "aa"), (None, words(rng, 40, LETTERS["aa"]), None), rows[0]]
    got = language.document_languages(spark, folder(rows)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.held_out and r.doc_id in truth} == held
    assert all(r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in held)
    assert {r.lang_pred for r in got if r.doc_id in (1000, 1001)} == {"und"}
    assert language.document_languages(spark, folder([])).count() == 0


def test_toxicity_of_documents_that_teach_nothing(spark, folder):
    rng = random.Random(3)
    toxic = {i: int(i % 4 == 0) for i in range(300)}
    held = {i for i in toxic if zlib.crc32(str(i).encode()) % 5 == 0}
    rows = [(i, ". ".join(words(rng, 8) + (" zorgling" if t and k == 2 else "") for k in range(5))) for i, t in toxic.items()]
    # Held-out documents have the opposite label, which must not be learned.
    labels = [(i, 1 - t if i in held else t) for i, t in toxic.items()] + [(None, 1), (0, None), (7, 0), (9999, 1)]
    rows += [(1000, None), (1001, ""), (None, words(rng, 9)), rows[5]]
    got = toxicity.document_toxicity(spark, folder(rows, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    assert {r.doc_id for r in got if r.held_out and r.doc_id in toxic} == held
    assert sum(r.predicted == toxic[r.doc_id] for r in got if r.doc_id in held) >= 0.95 * len(held)
    assert toxicity.document_toxicity(spark, folder([])).count() == 0
    assert toxicity.document_toxicity(spark, folder(rows[:3])).count() == 3


def plain_best_fit(lengths):
    """How many sequences it takes to put each piece, longest first, where the least room is left."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [(gap, k) for k, gap in enumerate(room) if gap >= length]
        if fitting:
            room[min(fitting)[1]] -= length
        else:
            room.append(1024 - length)
    return len(room)


def test_packed_sequences(spark, folder):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.choice([0, 3, 40, 150, 300, 900]))) for i in range(400)] + [(900, None), (901, words(rng, 5))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    got = packing.packed_documents(spark, folder(rows)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in pieces.items():
        own.sort()
        assert [p for p, _, _ in own] == [*range(-(-len(ids[i]) // 1024))]
        assert [s for _, s, _ in own] == [sum(n for _, _, n in own[:k]) for k in range(len(own))]
    assert {i: sum(n for _, _, n in own) for i, own in pieces.items()} == {i: len(t) for i, t in ids.items()}
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 1024
    assert len(sequences) == plain_best_fit([r.length for r in got])
