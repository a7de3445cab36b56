"""The keys of warehouse tables in buckets, so that comparing a load with them moves only the load.

A warehouse keeps its keys once more, as a table in buckets by key beside each
entity table. A join on the key then reads every bucket where it lies and
shuffles the other side alone. The keys are brought up to date load by load, so
each is written once.
"""

from __future__ import annotations

import hashlib
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from leadflow.sources.warehouse import Warehouse


def bucketed_keys(warehouse: Warehouse, name: str, key: str, buckets: int) -> DataFrame:
    """(key, load) of every row in the warehouse table ``name``, in ``buckets`` buckets by ``key``.

    A load is read again if it was written after its keys. The number of
    buckets is part of the location: another number starts a new copy.
    """
    spark = warehouse.spark
    location = f"{warehouse.root}/keys/{name}/version={warehouse.current_version(name) or 0}/buckets={buckets}"
    table = f"keys_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (`{key}` STRING, load STRING) USING parquet PARTITIONED BY (load)"
        f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    written, known = warehouse.load_times(warehouse.path(name)), warehouse.load_times(location)
    late = [load for load, time in written.items() if time >= known.get(load, 0)]
    if late:
        rows = warehouse.read_with_load(name).where(F.col("load").isin(late)).select(key, "load").distinct()
        rows = rows.repartition(buckets, key)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
        spark.catalog.refreshTable(table)
    return spark.table(table).where(F.col("load").isin([*written]))
