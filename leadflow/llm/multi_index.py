"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each quantised with
its own codebook, so a few centroids for either half make many fine cells. A
query goes through the pairs of centroids by their summed distance, which a heap
yields in order, until their cells hold enough vectors. The entries of those
cells are then reranked by their exact cosine.

Equal vectors are one entry that lists its smallest ids, as many as a result can
need. Neighbouring cells share a block of entries, and a crowded cell is spread
over several. A query goes only to the blocks of the cells it probes; where more
ask for a block than a task should hold, they are dealt over several tasks.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.session import stored
from leadflow.sources.tables import read_table

NEIGHBOURS = 5
#: Vectors that the codebooks are fitted on, about.
SAMPLE = 10_000
#: Share of all entries that the cells of a query hold. Vectors without
#: clusters need this much for nine in ten neighbours; clustered ones far less.
REACH = 0.75
ENTRY_BLOCK = 8192
QUERY_BLOCK = 1024


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(half: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """``size`` centroids of the rows of ``half``, by Lloyd's rounds."""
    found = half[np.random.default_rng(3).choice(len(half), size, replace=len(half) < size)]
    for _ in range(rounds):
        cell = nearest(half, found)
        found = np.stack([half[cell == k].mean(0) if (cell == k).any() else found[k] for k in range(size)])
    return found


def distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.square(book).sum(1) - 2 * half @ book.T


def nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin(distances(half, book), 1)


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaled by the largest component first, so that squares stay finite.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Cells in the order of summed distance until they hold ``enough`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of
    either half; cell i * len(second) + j belongs to centroids i and j.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i] * len(b) + b[j])
        cells.append(cell)
        held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def cell_blocks(sizes: np.ndarray, block: int = ENTRY_BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell and the number of its blocks, which hold about ``block`` entries each."""
    many = np.maximum(1, np.ceil(sizes / block)).astype(np.int64)
    first, at, held = np.zeros(len(sizes), np.int64), 0, 0.0
    for cell, size in enumerate(sizes):
        if held and held + size > block:
            at, held = at + 1, 0.0
        first[cell] = at
        if many[cell] > 1:
            at, held = at + many[cell], 0.0
        else:
            held += size
    return first, many


def routed(queries: pd.DataFrame, book: tuple, sizes: np.ndarray, blocks: tuple, enough: float) -> pd.DataFrame:
    """``queries`` once for each block that they have to search, with the cells to look at there."""
    own = unit(queries["vector"])
    half = own.shape[1] // 2
    first, second = distances(own[:, :half], book[0]), distances(own[:, half:], book[1])
    rows = []
    for q, (query_id, vector) in enumerate(zip(queries["vec_id"], queries["vector"])):
        cells = defaultdict(list)
        for cell in nearest_cells(first[q], second[q], sizes, enough):
            if sizes[cell]:
                for block in range(blocks[0][cell], blocks[0][cell] + blocks[1][cell]):
                    cells[block].append(cell)
        rows += [(query_id, vector, block, found) for block, found in cells.items()]
    return pd.DataFrame(rows, columns=["vec_id", "vector", "block", "cells"])


def rerank(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest ids for each query among the entries of its cells."""
    own, others = unit(queries["vector"]), unit(entries["vector"])
    askers = defaultdict(list)
    for q, wanted in enumerate(queries["cells"]):
        for cell in wanted:
            askers[cell].append(q)
    scores = np.full((len(own), len(others)), -np.inf)
    cells = entries["cell"].to_numpy()
    for cell in np.unique(cells):
        rows, columns = askers[cell], np.flatnonzero(cells == cell)
        scores[np.ix_(rows, columns)] = own[rows] @ others[columns].T
    ids = entries["ids"].to_numpy()
    least = np.array([i[0] for i in ids])
    found = []
    for q, query_id in enumerate(queries["vec_id"]):
        # One more than asked for, as the query's own entry may be among them.
        bar = np.partition(scores[q], -min(k + 1, len(others)))[-min(k + 1, len(others))]
        near = np.flatnonzero((scores[q] >= bar - 1e-12) & (scores[q] > -np.inf))
        exact = np.einsum("ij,j->i", others[near], own[q])
        best = np.lexsort((least[near], -exact))[: k + 1]
        hits = [(-exact[e], i) for e in best for i in ids[near[e]] if i != query_id]
        found += [(query_id, i, -score) for score, i in sorted(hits)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, reach: float = REACH) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` nearest found for each query.

    ``reach`` is the share of all entries that the cells of a query hold.
    ``vectors`` has vec_id and embedding. Unusable vectors take no part, nor do
    those of another dimension than most. Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("asked"))
    dimension = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(dimension))
    # Only the smallest ids of equal vectors can be in a result. Taking them
    # from parts first keeps every group small.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(64))

    def least(ids: Column) -> Column:
        return F.slice(F.array_sort(F.array_distinct(ids)), 1, k + 1)

    ids = rows.groupBy("vector", part.alias("part")).agg(least(F.collect_list("vec_id")).alias("ids"))
    entries = stored(ids.groupBy("vector").agg(least(F.flatten(F.collect_list("ids"))).alias("ids")), "entries")
    n_entries = entries.count()
    schema = "query_id long, vec_id long, score double"
    if not n_entries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = unit(entries.sample(min(1.0, SAMPLE / n_entries), 5).select("vector").toPandas()["vector"])
    size = min(256, max(4, 2 ** round(np.log2(n_entries) / 4 + 1)))
    half = dimension // 2
    book = (centroids(sample[:, :half], size), centroids(sample[:, half:], size))

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        scaled = unit(vector)
        return pd.Series(nearest(scaled[:, :half], book[0]) * size + nearest(scaled[:, half:], book[1]))

    entries = stored(entries.select("vector", "ids", cell_of("vector").alias("cell")), "cells")
    # A row for each pair of centroids at most.
    held = entries.groupBy("cell").count().toPandas()
    sizes = np.zeros(size * size)
    sizes[held["cell"]] = held["count"]
    blocks = cell_blocks(sizes)
    # One more than asked for, as the query's own entry is among them.
    enough = max(reach * n_entries, k + 1)

    @F.pandas_udf("long")
    def block_of(cell: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(blocks[0][cell] + number % blocks[1][cell])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield routed(batch.iloc[start : start + 256], book, sizes, blocks, enough)

    queries = rows.where("asked").select("vec_id", "vector")
    vector = rows.schema["vector"].dataType.simpleString()
    asked = queries.mapInPandas(route, f"vec_id long, vector {vector}, block long, cells array<int>")
    asked = stored(asked, "queries")
    # Tasks for each block, by how many queries ask for it.
    tasks = asked.groupBy("block").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("long").alias("tasks"))
    asked = asked.join(tasks, "block").withColumn("task", F.pmod(F.xxhash64("vec_id"), "tasks")).drop("tasks")
    entries = entries.withColumn("block", block_of("cell", F.xxhash64("vector"))).join(tasks, "block")
    entries = entries.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return rerank(asked, block, k)

    keys = ("block", "task")
    found = asked.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
