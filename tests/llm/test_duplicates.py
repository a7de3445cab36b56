"""Near-duplicates, line runs, long passages and chunks against brute force."""

from __future__ import annotations

import random
from collections import Counter

from leadflow.llm import chunks, line_runs, simhash, suffix_index
from leadflow.operators.components import connected_components
from leadflow.llm.spans import text_digest
from tests.llm.conftest import odd_rows, words


def groups(points, max_bits=4):
    """The least point of each point's group, comparing all pairs."""
    root = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (a ^ b).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_links_both_ways(spark):
    rng = random.Random(6)
    centres = [rng.getrandbits(63) for _ in range(12)]
    points = {c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for c in centres for _ in range(12)}
    table = spark.createDataFrame([(p,) for p in points], "point long")
    want = Counter(Counter(groups(points).values()).values())
    for long_list in (1000, 2):  # in pairs, and through midpoints
        found = connected_components(simhash.fingerprint_links(table, long_list))
        found = found.join(table.withColumnRenamed("point", "node"), "node").groupBy("component").count()
        got = Counter(r["count"] for r in found.collect() if r["count"] > 1)
        assert got == Counter({size: n for size, n in want.items() if size > 1})


def test_one_of_each_group(documents):
    rows = simhash.one_of_each_group(documents(odd_rows())).collect()
    # 1, 2 and 3 have no words; 4, its copy, 5 and the row without an id are equal.
    assert sorted(r.doc_id for r in rows) == [1, 4, 6, 7, 8, 9]
    assert simhash.one_of_each_group(documents(odd_rows()).limit(0)).count() == 0


def test_groups_with_missing_or_reused_ids_all_keep_one(documents):
    rng = random.Random(7)
    a, b, c, d, e = (words(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (5, d.upper()), (6, c), (None, e), (9, e)]
    kept = simhash.one_of_each_group(documents(rows)).collect()
    assert Counter((r.doc_id, r.text.lower()) for r in kept) == Counter([(None, a), (None, b), (5, c), (5, d), (9, e)])


def test_line_runs(documents):
    long, a, b, c = "long line " * 12, "first half " * 6, "second half " * 6, "short"
    texts = ["\n".join(t) for t in ([c, long, "x"], [c, long, "y", a, b], [a, "z", a, b, c], [long], [c], [a, b, a, b])]
    rows = line_runs.without_later_copies(documents(list(enumerate(texts)))).collect()
    got = {r.row.doc_id: (r.text, r.n_removed) for r in rows}
    assert got == {
        0: (texts[0], 0), 1: ("\n".join(["y", a, b]), 2), 2: ("\n".join([a, "z", c]), 2), 3: ("", 1), 4: (c, 0),
        5: ("", 4),
    }
    kept = line_runs.documents_without_later_copies(documents(list(enumerate(texts))))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 4}


def later_lines(texts, size):
    """For each text, its lines outside all runs of ``size`` bytes or more that occur earlier."""
    seen, left = set(), []
    for lines in (t.split("\n") for t in texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if run in seen and sum(len(x.encode()) for x in run) >= size:
                    gone.update(range(a, b))
                seen.add(run)
        left.append([x for i, x in enumerate(lines) if i not in gone])
    return left


def test_repeated_runs_go_whole(documents):
    rng = random.Random(4)
    runs = [[40, 40, 40], [500] + [24] * 7, [60, 60, 30], [60, 0, 30, 0, 60], [0, 0, 120, 0], [9] * 14, [9] * 11]
    runs = [[str(rng.randrange(10**8, 10**9)).ljust(n, "x")[:n] for n in run] for run in runs]
    texts = [["before %d" % i, *run, "after %d" % i] for i, run in enumerate(runs * 2)]
    pool = [x for run in runs for x in run]
    for _ in range(60):
        run, start = rng.choice(runs), rng.randint(0, 4)
        texts.append(rng.choices(pool, k=rng.randint(0, 3)) + run[start:] + rng.choice(runs)[: rng.randint(0, 9)] + [""])
    texts = ["\n".join(t) for t in texts]
    want = later_lines(texts, line_runs.RUN_BYTES)
    assert [len(x) for x in want[7:14]] == [2, 2, 2, 2, 2, 2, 13]
    # Equal rows are one document.
    rows = line_runs.without_later_copies(documents([*enumerate(texts), (3, texts[3])])).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.text, r.n_lines - r.n_removed) == ("\n".join(want[r.row.doc_id]), len(want[r.row.doc_id]))


def test_line_runs_of_odd_rows(documents):
    docs = documents(odd_rows())
    rows = line_runs.documents_without_later_copies(docs).collect()
    # Equal rows are one document; a missing id comes first.
    assert sorted(str(r.doc_id) for r in rows) == ["1", "2", "3", "6", "7", "8", "9", "None"]
    assert line_runs.documents_without_later_copies(docs.limit(0)).columns == docs.columns


def removed_bytes(texts, size):
    """For each text, its bytes outside all passages of ``size`` bytes that occur twice."""
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    left = []
    for t in texts:
        gone = set()
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone.update(range(i, i + size))
        left.append(bytes(x for i, x in enumerate(t) if i not in gone))
    return left


def test_repeated_passages(documents):
    rng = random.Random(8)
    shared = [words(rng, 150, "abé") for _ in range(3)]
    texts = [None, "", "q" * 900, shared[0], shared[0][:700] + words(rng, 9) + shared[1]]
    for _ in range(25):
        text, start = rng.choice(shared), rng.randint(0, 300)
        texts.append(words(rng, rng.randint(0, 40)) + text[start : start + rng.randint(150, 600)] + words(rng, 20))
    docs = documents(list(enumerate(texts)))
    want = removed_bytes([(t or "").encode() for t in texts], suffix_index.PASSAGE)
    changed = suffix_index.without_repeated_passages(docs.withColumn("digest", text_digest(docs["text"]))).collect()
    kept = {r.doc_id: bytes(r.kept) for r in changed}
    assert [kept.get(i, (t or "").encode()) for i, t in enumerate(texts)] == want
    report = suffix_index.removal_report(docs).collect()
    assert {r.doc_id: r.n_removed for r in report} == {
        i: len((t or "").encode()) - len(w) for i, (t, w) in enumerate(zip(texts, want))
    }


def test_reports_of_odd_rows(documents):
    docs = documents(odd_rows())
    assert suffix_index.removal_report(docs).count() == 11
    assert chunks.without_copied_chunks(docs).count() == 11
    assert suffix_index.removal_report(docs.limit(0)).count() == 0
    assert chunks.without_copied_chunks(docs.limit(0)).count() == 0


def test_chunks_resist_shifts(documents):
    rng = random.Random(9)
    passage = words(rng, 200)
    first, second = words(rng, 100) + passage, words(rng, 33) + passage + words(rng, 50)
    moved = passage[:500] + "inserted" + passage[500:]
    rows = chunks.without_copied_chunks(documents([(1, first), (2, second), (3, moved), (4, words(rng, 300))])).collect()
    left = {r.doc_id: len(r.kept) for r in rows}
    assert left[1] == len(first) and left[4] == next(r.n_bytes for r in rows if r.doc_id == 4)
    assert left[2] < len(second) - 0.7 * len(passage) and left[3] < 0.45 * len(moved)
    data = first.encode()
    ends = chunks.chunk_ends(data)
    assert ends[-1] == len(data) and (ends[1:] > ends[:-1]).all()
