"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full sequences after a shorter
first piece; all other pieces go where they leave the least room.

The packing works in bulk, in rounds. Waiting pieces and the gaps of open
sequences are range-sorted by size together. A sweep over the sorted ranges
then gives each gap, from the smallest upwards, the largest waiting piece that
fits and that no smaller gap has taken. The gaps shrink by what they took, and
the next round follows until no piece waits.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.session import stored
from leadflow.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str):
    """An encoder that gives the ids of the tokenizer file with the content ``vocabulary``."""
    import tiktoken

    letters = _byte_letters()
    file = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): rank for token, rank in file["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("task", pa.int64()),
        ("nth", pa.int64()),
    ]
)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row for each piece of each row of ``docs`` (doc_id, text).

    ids holds the piece's token ids as little-endian unsigned 32-bit numbers;
    each document ends with ``END_OF_TEXT``, and a null text has nothing else.
    A special token spelled out in a text gets its own id.
    nth numbers the pieces of one length within a task. Store the result
    before packing it, so that the numbers are drawn once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        task = TaskContext.get().partitionId()
        counts: Counter[int] = Counter()
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), END_OF_TEXT], "<u4")
                start = 0
                end = len(ids) % sequence_length or sequence_length
                piece = 0
                while start < len(ids):
                    length = end - start
                    rows.append((doc_id.as_py(), piece, start, length, ids[start:end].tobytes(), task, counts[length]))
                    counts[length] += 1
                    size += length
                    start, end, piece = end, end + sequence_length, piece + 1
                if size > 1 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    schema = "doc_id long, piece int, start long, length long, ids binary, task long, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)], schema=PIECES
    )


def _heights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (size, gap, id) with their task and the level at which each enters or leaves.

    Pieces raise the level by one and gaps lower it; a task starts at zero.
    """
    task, level = TaskContext.get().partitionId(), 0
    for batch in batches:
        gap = batch.column(1).to_numpy(zero_copy_only=False)
        after = level + np.cumsum(np.where(gap, -1, 1))
        if len(after):
            level = int(after[-1])
        tasks = pa.array(np.full(len(after), task, "int64"))
        columns = [*batch.columns, tasks, pa.array(after + gap)]
        yield pa.RecordBatch.from_arrays(columns, names=["size", "gap", "id", "task", "level"])


def sweep(waiting: DataFrame) -> DataFrame:
    """One round over ``waiting`` (size int, gap boolean, id long): what is left, with the piece each gap takes.

    Going up in size, a piece opens a bracket and a gap closes the last open
    one, so each gap gets the largest free piece that fits. Brackets that
    belong together are neighbours on their level. All levels are matched at
    once, and none has more than two rows for each size.
    Returns gaps with piece and piece_size (null if nothing fits) and the
    pieces that found no gap.
    """
    ranges = waiting.repartitionByRange("size", "gap", "id").sortWithinPartitions("size", "gap", "id")
    heights = stored(ranges.mapInArrow(_heights, "size int, gap boolean, id long, task long, level long"), "heights")
    # One row for each task, so this window and the broadcast stay small.
    below = heights.groupBy("task").agg(F.sum(F.when(F.col("gap"), -1).otherwise(1)).alias("rise"))
    earlier = "coalesce(sum(rise) OVER (ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    below = below.select("task", F.expr(earlier).alias("base"))
    level = Window.partitionBy("level").orderBy("size", "gap", "id")
    levels = heights.join(F.broadcast(below), "task").withColumn("level", F.col("level") + F.col("base"))
    matched = levels.select(
        "size",
        "gap",
        "id",
        F.when(F.col("gap"), F.lag("id").over(level)).alias("piece"),
        F.when(F.col("gap"), F.lag("size").over(level)).alias("piece_size"),
        F.lead("id").over(level).isNotNull().alias("followed"),
    )
    return stored(matched.where(F.col("gap") | ~F.col("followed")).drop("followed"), "sweep")


def best_fit(items: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The place of each of ``items`` (id long, size int): id, sequence_id, at.

    Items over half a sequence cannot share one, so each opens its own. The
    others wait for the sweeps. Before each, as many empty sequences are opened
    as the waiting tokens need beyond the gaps that can take any of them.
    """
    spark = items.sparkSession
    large = F.col("size") > sequence_length // 2
    places = items.where(large).select("id", F.col("id").alias("sequence_id"), F.lit(0).alias("at"))
    left = F.when(large, sequence_length - F.col("size")).otherwise(F.col("size"))
    waiting = items.select(left.cast("int").alias("size"), large.alias("gap"), "id").where("size > 0")
    opened = 0
    while True:
        least, tokens = waiting.where("NOT gap").agg(F.min("size"), F.sum("size")).first()
        if least is None:
            return places
        waiting = waiting.where(~F.col("gap") | (F.col("size") >= least))
        room = waiting.where("gap").agg(F.sum("size")).first()[0] or 0
        if tokens > room:
            short = -(-(tokens - room) // sequence_length)
            # Sequences opened empty count down from -1; no item has such an id.
            empty = spark.range(-opened - short, -opened)
            waiting = waiting.union(empty.select(F.lit(sequence_length), F.lit(True), "id"))
            opened += short
        swept = sweep(waiting)
        taken = swept.where("piece IS NOT NULL")
        places = places.union(taken.select("piece", "id", sequence_length - F.col("size")))
        rest = (F.col("size") - F.coalesce("piece_size", F.lit(0))).alias("size")
        waiting = swept.select(rest, "gap", "id").where("size > 0")


def packed(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (length, task, nth and any others) with the place of each: sequence_id and offset.

    Pieces of up to a sixteenth of a sequence are joined with others of their
    length before they are placed, in bundles of 1, 2, 4 and so on up to half a
    sequence; otherwise a gap would need a round for each of them.
    """
    earlier = "coalesce(sum(n) OVER (PARTITION BY length ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    by_task = by_task.select("length", "task", F.expr(earlier).alias("earlier"))
    short = f"length <= {sequence_length // 16}"
    ranked = (
        pieces.join(by_task, ["length", "task"])
        .withColumn("rank", F.col("earlier") + F.col("nth"))
        # Bundles of 2^k, ..., 2, 1 pieces follow each other; a cycle has one of each.
        .withColumn("cycle", F.expr(f"if({short}, shiftleft(1L, length(bin({sequence_length // 2} div length))) - 1, 1L)"))
        .withColumn("bundle", F.expr("shiftleft(1L, length(bin(cycle - rank % cycle)) - 1)"))
        .withColumn("first", F.expr("rank - rank % cycle + cycle + 1 - 2 * bundle"))
        .withColumn("item", F.col("first") * (sequence_length + 1) + F.col("length"))
    )
    others = [c for c in pieces.columns if c not in ("task", "nth")]
    ranked = stored(ranked.select(*others, "item", ((F.col("rank") - F.col("first")) * F.col("length")).alias("within")), "ranked")
    items = ranked.groupBy(F.col("item").alias("id")).agg(F.sum("length").cast("int").alias("size"))
    places = best_fit(stored(items, "items"), sequence_length)
    return ranked.join(places.withColumnRenamed("id", "item"), "item").select(
        *others, "sequence_id", (F.col("at") + F.col("within")).cast("long").alias("offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A row without text is an empty document; rows that share a doc_id are
    packed each for itself. ``tokenized_pieces`` gives the ids themselves.
    """
    pieces = tokenized_pieces(docs, tokenizer_path or tokenizer_file())
    pieces = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return packed(stored(pieces, "pieces"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
