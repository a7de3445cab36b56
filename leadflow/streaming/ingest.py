"""Incremental ingest: each landed export is one load of the warehouse.

A micro-batch builds the entities of all exports that landed anew side by side,
from the files that hold their lines, and compares them with the stored keys in
one pass. The warehouse itself says which load has a key, so a batch that is run
again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import entities as ent
from leadflow.plans.ingest import ENTITY_KEYS
from leadflow.schemas import ENGAGEMENTS
from leadflow.session import stored
from leadflow.sources.engagements import apply_null_tokens
from leadflow.sources.warehouse import LOAD_COLUMN, Warehouse, export_load, export_load_id
from leadflow.streaming.claims import owned_rows
from leadflow.streaming.exports import run_until_caught_up


def landed_lines(batch: DataFrame, turn: int, files: str) -> tuple[list[int], DataFrame]:
    """The exports that ``batch`` (export_id, file) has lines of, and all of their landed lines.

    An export may land in several files, at different times. The folder ``files``
    lists where each one's lines are, so that it is built from all of them.
    """
    spark, listed = batch.sparkSession, f"{files}/turn={turn:012d}"
    batch.distinct().write.mode("overwrite").parquet(listed)
    touched = spark.read.schema("export_id long, file string").parquet(listed).select("export_id").distinct()
    export_ids = sorted(r.export_id for r in touched.collect())
    known = spark.read.schema("export_id long, file string").parquet(files)
    paths = [r.file for r in known.join(touched, "export_id").select("file").distinct().collect()]
    if not paths:
        return [], spark.createDataFrame([], ENGAGEMENTS)
    return export_ids, spark.read.schema(ENGAGEMENTS).parquet(*paths).where(F.col("export_id").isin(export_ids))


def deciding_lines(lines: DataFrame, held: DataFrame, loads: list[str]) -> DataFrame:
    """The ``lines`` that can give a profile link its contact: those of the first export that shows it.

    An export's first line of a link may become a company instead, and an export
    that is loaded again keeps its links. Such links keep the lines of all exports.
    """
    seen = lines.select("profileLink", "export_id", F.col("companyUrl").isNotNull().alias("_open"))
    again = held.where(F.col(LOAD_COLUMN).isin(loads)).select("profileLink", F.lit(True).alias("_open"))
    firsts = seen.unionByName(again, allowMissingColumns=True).groupBy(F.col("profileLink").alias("_link"))
    firsts = firsts.agg(F.min("export_id").alias("_first"), F.max("_open").alias("_open")).hint("shuffle_hash")
    same = lines["profileLink"].eqNullSafe(firsts["_link"])
    return lines.join(firsts, same & (firsts["_open"] | (lines["export_id"] == firsts["_first"])), "left_semi")


def load_exports(batch: DataFrame, turn: int, post_links: DataFrame, warehouse: Warehouse, files: str) -> None:
    """Load every export that ``batch`` has lines of, each as if after all lower ones."""
    export_ids, lines = landed_lines(batch, turn, files)
    if not export_ids:
        return
    lines, loads = apply_null_tokens(lines), [*map(export_load_id, export_ids)]

    def joined(lines: DataFrame) -> DataFrame:
        return ent.join_post_lookup(lines, post_links).withColumn(LOAD_COLUMN, export_load())

    # One row per company page and export: computed once, shared by both entities.
    winners = stored(ent.company_winners(joined(lines), by=[LOAD_COLUMN]), "company-winners")
    people = deciding_lines(lines, warehouse.read_with_load("contacts"), loads)
    # All lines of a post match the same sheet rows, so its first line stands for the others.
    posts = lines.groupBy("export_id", "postUrl").agg(F.min("row_no").alias("row_no"))
    built = {
        "contacts": ent.build_contacts(joined(people), winners=winners, by=[LOAD_COLUMN]),
        "companies": winners.select(*ent.COMPANY_COLUMNS, LOAD_COLUMN),
        "posts": ent.build_posts(joined(posts), by=[LOAD_COLUMN]),
    }
    for name, key in ENTITY_KEYS.items():
        rows = owned_rows(built[name], warehouse.read_with_load(name), key, loads)
        warehouse.append_loads(name, stored(rows, f"new-{name}"), loads)


def start_ingest_stream(
    spark: SparkSession, landing_glob: str, post_links: DataFrame, warehouse: Warehouse, checkpoint: str
):
    """Load every landed export not yet loaded, then stop (available-now trigger).

    Key matching is null-safe, so each table holds at most one null-key row
    overall. Exports are taken in rising order, and keys that a higher export
    loaded stay credited to it if a lower one lands later. A run that was cut
    short is finished by the next. ``checkpoint`` also keeps which files hold
    an export's lines.
    """
    lines = spark.readStream.schema(ENGAGEMENTS).parquet(landing_glob)
    lines = lines.select("export_id", F.col("_metadata.file_path").alias("file"))
    files = f"{checkpoint}/handed-over/files"
    writer = lines.writeStream.foreachBatch(lambda df, turn: load_exports(df, turn, post_links, warehouse, files))
    return run_until_caught_up(writer, f"{checkpoint}/build")


def loaded_entities(warehouse: Warehouse) -> DataFrame:
    """One row per row the stream appended: table, entity key and export id."""
    parts = []
    for name, key in ENTITY_KEYS.items():
        rows = warehouse.read_with_load(name).where(F.col(LOAD_COLUMN).startswith("x"))
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("entity_key"),
                F.substring(F.col(LOAD_COLUMN), 2, 64).cast("bigint").alias("export_id"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
