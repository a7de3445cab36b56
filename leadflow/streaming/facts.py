"""Reaction facts that last: one per person and post, kept current as exports land.

The table holds one fact per person and post for each merge, and merging them
depends on neither order nor repeats. An export may thus
arrive in pieces, again, or after later ones, and a replayed batch changes no
fact. The work for a batch depends on its own size, not on the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadflow.operators import engagement as eg
from leadflow.sources.engagements import apply_null_tokens
from leadflow.sources.warehouse import Warehouse, batch_load_id
from leadflow.streaming.exports import export_stream, run_until_caught_up

LAST_LINE = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("reactionType", T.StringType()),
    ]
)
FACTS = T.StructType(
    [
        T.StructField("profileLink", T.StringType()),
        T.StructField("postUrl", T.StringType()),
        T.StructField("last", LAST_LINE),
        T.StructField("export_ids", T.ArrayType(T.LongType())),
        T.StructField("first_engaged_at", T.TimestampType()),
    ]
)


def facts_table(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {"facts": FACTS})


def merge_exports(table: Warehouse, e: DataFrame) -> None:
    """Add the export lines ``e`` to the facts."""
    table.append("facts", eg.partial_facts(e), batch_load_id(), count=False)


def stored_facts(table: Warehouse) -> DataFrame:
    """The facts over all exports merged so far."""
    return eg.merged_facts(table.read("facts"))


def start_facts_stream(spark: SparkSession, landing_glob: str, table: Warehouse, checkpoint: str):
    """Merge every landed export line not yet merged, then stop."""
    writer = export_stream(spark, landing_glob).writeStream.foreachBatch(
        lambda batch, _batch_id: merge_exports(table, apply_null_tokens(batch))
    )
    return run_until_caught_up(writer, checkpoint)
