"""Emit each person-post reaction once, at the first export that shows it.

The output table is the state: the exports of a micro-batch are compared with it
in one pass, and each one's first sightings are written as that export's load. So
a replayed export rewrites its own load and never duplicates a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators.relational import keep_first
from leadflow.session import stored
from leadflow.sources.engagements import apply_null_tokens
from leadflow.sources.warehouse import LOAD_COLUMN, Warehouse, export_load, export_load_id
from leadflow.streaming.exports import export_stream, landed_exports, run_until_caught_up

REACTIONS = T.StructType(
    [
        T.StructField("profileLink", T.StringType()),
        T.StructField("postUrl", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("reactionType", T.StringType()),
    ]
)


def first_sightings(lines: DataFrame) -> DataFrame:
    """The first line per (profileLink, postUrl) in source order."""
    kept = lines.where(F.col("profileLink").isNotNull() & F.col("postUrl").isNotNull())
    return keep_first(
        kept, ["profileLink", "postUrl"], ["export_id", "row_no"], [f.name for f in REACTIONS.fields]
    )


def reactions_table(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {"reactions": REACTIONS})


def emit_batch(batch: DataFrame, landing_glob: str, table: Warehouse) -> None:
    """Write the first sightings of every export in the batch, from all of its landed files.

    A pair stays with the export that emitted it; a new one goes to the lowest
    export of the batch that shows it.
    """
    export_ids, lines = landed_exports(batch, landing_glob)
    if not export_ids:
        return
    lines = apply_null_tokens(lines).withColumn(LOAD_COLUMN, export_load())
    emitted = table.read_with_load("reactions").select("profileLink", "postUrl", F.col(LOAD_COLUMN).alias("emitted"))
    lines = lines.join(emitted, ["profileLink", "postUrl"], "left")
    firsts = first_sightings(lines.where((F.col("emitted") == F.col(LOAD_COLUMN)) | F.col("emitted").isNull()))
    firsts = stored(firsts.withColumn(LOAD_COLUMN, export_load()), "first-sightings")
    table.append_loads("reactions", firsts, [*map(export_load_id, export_ids)])


def start_reactions_stream(spark: SparkSession, landing_glob: str, table: Warehouse, checkpoint: str):
    """Append first sightings of every landed export not yet processed."""
    writer = export_stream(spark, landing_glob).writeStream.foreachBatch(
        lambda df, _batch_id: emit_batch(df, landing_glob, table)
    )
    return run_until_caught_up(writer, checkpoint)
