"""Substring dedup by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where it falls
below a threshold. The hash depends on the last 32 bytes alone, so an insertion
moves no boundary but those beside it, and a passage copied into another text
is cut into the same chunks there. Chunks are deduplicated by digest: the first
copy stays, in the order of doc_id and place, and later ones go.

Short chunks recur by chance in any language, so only runs of repeated chunks
that are long enough count as copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.spans import DOC, merged, remaining_bytes, removed, text_digest, with_gaps
from leadflow.session import stored
from leadflow.sources.tables import read_table

GEARS = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
#: One place in so many ends a chunk, on average.
MEAN_CHUNK = 24
#: A boundary so close behind another is none.
MIN_CHUNK = 8
#: Longest chunk, for texts without boundaries such as one repeated letter.
MAX_CHUNK = 1024
#: Bytes from which a run of repeated chunks is removed.
RUN_BYTES = 96


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of ``data`` end."""
    if not data:
        return np.zeros(0, np.int64)
    gear = GEARS[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolled = gear.copy()
        rolled[step:] += gear[:-step] << np.uint32(step)
        gear = rolled
    ends = np.flatnonzero(gear < (1 << 32) // MEAN_CHUNK) + 1
    ends = ends[np.diff(ends, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    ends = np.append(ends[ends < len(data)], len(data))
    starts = np.append(0, ends[:-1])
    if (ends - starts).max() > MAX_CHUNK:
        ends = np.concatenate([np.append(np.arange(a + MAX_CHUNK, b, MAX_CHUNK), b) for a, b in zip(starts, ends)])
    return ends


def chunk_table(docs: DataFrame) -> DataFrame:
    """Every chunk of ``docs`` (doc_id, digest, text): its place, from start to end, and its digest ``chunk``."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows, size = [], 0
            for doc_id, text_id, text in zip(batch["doc_id"], batch["digest"], batch["text"]):
                data = text.encode() if text else b""
                ends = chunk_ends(data)
                starts = np.append(0, ends)[:-1]
                found = [digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = {"start": starts, "end": ends, "chunk": np.array(found, np.uint64).view(np.int64)}
                rows.append(pd.DataFrame({"doc_id": doc_id, "digest": text_id, **columns}))
                size += len(ends)
                if size > 100_000:
                    yield pd.concat(rows)
                    rows, size = [], 0
            if rows:
                yield pd.concat(rows)

    return docs.select("doc_id", "digest", "text").mapInPandas(
        chunks, "doc_id long, digest long, start long, end long, chunk long"
    )


def later_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, start, end) of the chunks of ``docs`` (doc_id, digest, text) that occur earlier too."""
    chunks = stored(chunk_table(docs), "chunks")
    firsts = chunks.groupBy("chunk").agg(F.min(F.struct(*DOC, "start")).alias("first"), F.count("*").alias("n"))
    again = chunks.join(stored(firsts.where("n > 1").drop("n"), "repeated-chunks"), "chunk")
    return again.where(F.col("first") < F.struct(*DOC, "start")).select(*DOC, "start", "end")


def without_copied_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, gaps and the remaining bytes, ``kept``, of each row of ``docs`` (doc_id, text).

    Null and empty texts have no chunks. Equal rows count as one document.
    """
    docs = docs.select("doc_id", "text", text_digest(docs["text"]).alias("digest"))
    gaps = merged(later_chunks(docs))
    gaps = gaps.withColumn("gaps", F.filter("gaps", lambda x: x["end"] - x["start"] >= RUN_BYTES))
    return with_gaps(docs, stored(gaps.where(F.size("gaps") > 0), "gaps")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "gaps",
        remaining_bytes(F.col("text"), F.col("gaps")).alias("kept"),
    )


def copied_chunk_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document was copied from an earlier one, and the digest of what is left."""
    return without_copied_chunks(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed(F.col("gaps")).alias("n_removed"),
        F.coalesce(F.size("gaps"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
