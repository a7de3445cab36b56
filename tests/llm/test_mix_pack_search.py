"""Budgets, packing and neighbour search on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import mixing, multi_index, packing
from tests.llm.conftest import TOKENIZER, odd_rows, words


def test_shortage_goes_to_siblings_first(spark):
    # Domain x has a leaf that can give only 10 of its 25; its sibling makes up for it.
    leaves = [("x", "en", "a", 1.0, 10.0), ("x", "en", "b", 1.0, 90.0), ("y", "en", "c", 2.0, 500.0)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, weight double, supply double")
    got = {r.node[-3]: round(r.budget, 6) for r in mixing.leaf_budgets(table, 100).collect()}
    assert got == {"a": 10, "b": 40, "c": 50}
    # Once all of x is short, y gets what is left, up to its own supply.
    got = {r.node[-3]: round(r.budget, 6) for r in mixing.leaf_budgets(table, 400).collect()}
    assert got == {"a": 10, "b": 90, "c": 300}
    assert sum(r.budget for r in mixing.leaf_budgets(table, 9999).collect()) == pytest.approx(600)


def test_prefixes_meet_budgets(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_DOCS", 20)
    rng = random.Random(1)
    sizes = [(i, rng.randint(1, 50), "d", "en", "hot" if i % 3 else "cold") for i in range(1500)]
    table = spark.createDataFrame(sizes, "doc_id long, tokens long, domain string, lang string, source string")
    table = table.withColumn("digest", F.lit(0).cast("long"))
    total = sum(s[1] for s in sizes)
    for share, epochs in ((0.5, 1), (1.0, 1), (1.7, 3)):
        rows = mixing.with_passes(table, mixing.leaf_cuts(table, share, epochs, 1), 1).collect()
        assert abs(sum(r.tokens * r.passes for r in rows) - share * total) <= 60
        assert max(r.passes for r in rows) <= epochs
    assert mixing.mixed_documents(documents(odd_rows()), 1.0).count() == 11
    assert mixing.mixed_documents(documents(odd_rows()).limit(0), 0.8).count() == 0


def test_mix_meets_given_weights(spark, documents):
    docs = documents([(i, "a b c d e f g h i j" if i % 10 else "", "en", "abc"[i % 3]) for i in range(300)])
    weights = [("note", "en", "a", 3.0), ("note", "en", "b", 1.0), ("note", "en", "c", 0.0)]
    table = spark.createDataFrame(weights, "domain string, lang string, source string, weight double")
    mix = mixing.mixed_documents(docs, 0.4, weights=table).collect()
    taken = Counter(r.source for r in mix if r.text)
    assert set(taken) == {r.source for r in mix} == {"a", "b"}
    assert abs(taken["a"] - 81) <= 1 and abs(taken["b"] - 27) <= 1


def test_documents_without_ids_meet_the_budget(documents):
    rng = random.Random(7)
    docs = documents([(None if i % 3 else 5, words(rng, 20), "en", "a") for i in range(600)])
    assert abs(mixing.mixed_documents(docs, 0.5).count() - 300) <= 1


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(2)
    for counts in ({1: 5}, {1024: 3, 1: 2000}, {600: 7, 424: 9, 100: 50}, Counter(rng.randint(1, 1024) for _ in range(3000))):
        rows = [(length, k % 3, k // 3) for length, n in counts.items() for k in range(n)]
        filled = defaultdict(list)
        for r in packing.packed(spark.createDataFrame(rows, "length long, task long, nth long")).collect():
            filled[r.sequence_id].append((r.offset, r.length))
        assert Counter(n for parts in filled.values() for _, n in parts) == Counter(counts)
        for parts in filled.values():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at <= 1024
        assert len(filled) <= max(math.ceil(sum(k * n for k, n in counts.items()) / 1024 * 1.02) + 1, sum(n for k, n in counts.items() if k > 512))


def test_each_gap_takes_the_largest_free_piece_that_fits(spark):
    rng = random.Random(7)
    pieces = [(rng.choice([5, 5, 90, rng.randint(1, 500)]), False, i) for i in range(400)]
    gaps = [(rng.choice([4, 90, rng.randint(1, 700)]), True, i) for i in range(300)]
    free, expected = sorted(size for size, _, _ in pieces), Counter()
    for size in sorted(size for size, _, _ in gaps):
        fitting = [p for p in free if p <= size]
        expected[size, fitting[-1] if fitting else None] += 1
        if fitting:
            free.remove(fitting[-1])
    table = spark.createDataFrame(pieces + gaps, "size int, gap boolean, id long")
    left = packing.sweep(table).collect()
    assert Counter((r.size, r.piece_size) for r in left if r.gap) == expected
    assert sorted(r.size for r in left if not r.gap) == free
    taken = [r.piece for r in left if r.piece is not None]
    assert len(set(taken)) == len(taken) and {r.id for r in left if not r.gap}.isdisjoint(taken)


def test_pieces_round_trip(documents):
    docs = documents(odd_rows() + [(20, "<|endoftext|> naïve 日本 \r\n\n  x’s it's"), (21, "a" * 3000)])
    pieces = packing.tokenized_pieces(docs, TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in docs.where("doc_id in (1, 2, 3, 6, 7, 20, 21)").collect():
        own = pieces[pieces["doc_id"] == row.doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["length"].iloc[1:] == packing.SEQUENCE_LENGTH).all()
    assert packing.pack_documents(docs, TOKENIZER).count() == len(pieces)
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 6))
    vectors[100:400] = vectors[100]  # a third are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 6), (2100, [math.nan] * 6), (2150, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("block", F.lit(1))
    found = multi_index.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        scores = (unit @ unit[q]).round(12)
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & set(best))
        if 100 <= q < 400:
            assert [i for _, i in own] == best
    assert hits >= 0.9 * 90 and len(found) == 90
    assert multi_index.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_clustered_vectors_search_few_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8)) * 5
    near = rng.integers(0, 12, 6000)
    near[:2000] = 0  # a third of all vectors crowd one cell or two
    vectors = centres[near] + rng.normal(size=(6000, 8)) * 0.3
    monkeypatch.setattr(multi_index, "QUERY_BLOCK", 50)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(table, F.col("vec_id") % 10 == 0, reach=0.3).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 6000, 10):
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-scores)[:5].tolist()))
    assert len(found) == 3000 and hits >= 0.9 * 3000


def test_blocks_hold_whole_cells_or_parts_of_crowded_ones():
    sizes = np.array([3, 4, 5, 0, 25, 1, 9, 2])
    first, many = multi_index.cell_blocks(sizes, 10)
    assert many.tolist() == [1, 1, 1, 1, 3, 1, 1, 1]
    held = Counter()
    for cell, size in enumerate(sizes.tolist()):
        for block in range(first[cell], first[cell] + many[cell]):
            held[block] += size / many[cell]
    assert max(held.values()) <= 10 and sum(held.values()) == pytest.approx(sizes.sum())


def test_few_vectors_have_all_neighbours(spark):
    rng = np.random.default_rng(4)
    for n in (3, 6, 7):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 6)))], "vec_id long, embedding array<double>")
        found = multi_index.nearest_neighbours(table, F.lit(True)).collect()
        assert Counter(r.query_id for r in found) == {i: min(5, n - 1) for i in range(n)}


def test_words(documents):
    rng = random.Random(5)
    docs = documents([(1, words(rng, 7)), (2, None), (3, " \t")]).select(mixing.word_count(F.col("text")).alias("n"))
    assert [r.n for r in docs.collect()] == [7, 0, 0]
