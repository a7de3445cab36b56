"""Warehouse tables stored as Parquet folders, one partition per load.

Each table lives at ``<root>/<table>/version=<n>/load=<load_id>/``. A load
writes only its own partition and overwrites it when it runs again, so a
retried load neither duplicates nor loses rows, and the rows a load compares
against (every other partition) do not change under it while it writes.

A rewrite (compaction, upsert) writes the whole table as the next version
beside the current one; readers use the newest version whose write
committed, so a rewrite that fails half-way leaves the current version in
place and no earlier files are deleted. Readers get exactly the table's
columns; the ``load`` partition column is internal.
"""

from __future__ import annotations

import time
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.schemas import WAREHOUSE_TABLES
from leadflow.sources.keys import bucketed_keys

LOAD_COLUMN = "load"


def batch_load_id() -> str:
    """A load id for one batch run, rising with wall-clock time."""
    return f"b{int(time.time() * 1000):015d}"


def export_load_id(export_id: int) -> str:
    """The load id of one streamed export; reruns of that export reuse it."""
    return f"x{int(export_id):015d}"


def export_load() -> Column:
    """The load id of each row's export, as ``export_load_id`` gives it."""
    return F.concat(F.lit("x"), F.lpad(F.col("export_id").cast("string"), 15, "0"))


class Warehouse:
    """The contacts, companies and posts tables under one root folder.

    With ``key_buckets``, loads are compared with keys kept in so many buckets,
    which need no shuffle. That pays for tables far larger than a load.
    """

    def __init__(self, spark: SparkSession, root: str, schemas=None, key_buckets: int | None = None):
        self.key_buckets = key_buckets
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {k: v[0] for k, v in WAREHOUSE_TABLES.items()})

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> dict[int, bool]:
        """Version number -> whether its full rewrite committed (version 0 always counts)."""
        path, fs = self._fs(self.table_dir(name))
        if not fs.exists(path):
            return {}
        found = {}
        for status in fs.listStatus(path):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith("version="):
                number = int(child.split("=", 1)[1])
                marker, _ = self._fs(f"{self.table_dir(name)}/{child}/_SUCCESS")
                found[number] = number == 0 or fs.exists(marker)
        return found

    def current_version(self, name: str) -> int | None:
        committed = [v for v, ok in self._versions(name).items() if ok]
        return max(committed) if committed else None

    def path(self, name: str) -> str:
        """The folder of the table's current version (version 0 before any rewrite)."""
        version = self.current_version(name)
        return f"{self.table_dir(name)}/version={0 if version is None else version}"

    def _schema(self, name: str) -> T.StructType:
        return self.schemas[name]

    def read_with_load(self, name: str) -> DataFrame:
        schema = self._schema(name)
        full = T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.StringType())])
        if self.current_version(name) is None:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(name))

    def read(self, name: str, exclude_load: str | None = None) -> DataFrame:
        """The table's rows; ``exclude_load`` leaves one load's partition out."""
        df = self.read_with_load(name)
        if exclude_load is not None:
            df = df.where(F.col(LOAD_COLUMN) != exclude_load)
        return df.select(*[f.name for f in self._schema(name).fields])

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Exactly the table's columns, in order and with its types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self._schema(name).fields])

    def append(self, name: str, df: DataFrame, load_id: str, count: bool = True) -> int | None:
        """Write ``df`` as load ``load_id`` of the table; return rows in that load.

        Rerunning the same load replaces its partition, so the append is
        idempotent per load id. The count is read from the written files'
        metadata, not recomputed.
        """
        out = self.conform(name, df)
        path = f"{self.path(name)}/{LOAD_COLUMN}={load_id}"
        out.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).count() if count else None

    def append_loads(self, name: str, df: DataFrame, load_ids: Sequence[str]) -> None:
        """Write ``df``, whose ``load`` column names the load of each row, as the loads ``load_ids``.

        Each replaces the partition of an earlier run of that load, also if no
        row of it is left. A load's rows lie in one file, or several if there are many.
        """
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self._schema(name).fields]
        rows, tasks = df.select(*columns, LOAD_COLUMN), self.spark.sparkContext.defaultParallelism
        # Many small loads take their time for the files, not the rows, so all tasks get some.
        rows = rows.repartition(tasks, LOAD_COLUMN) if len(load_ids) > tasks else rows.hint("rebalance", LOAD_COLUMN)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN)
        before = set(self.loads(name)) & set(load_ids)
        writer.parquet(self.path(name))
        if before:
            left = {r[0] for r in df.select(LOAD_COLUMN).distinct().collect()}
            for load_id in before - left:
                self.append(name, df.limit(0), load_id, count=False)

    def load_times(self, folder: str) -> dict[str, int]:
        """The loads below ``folder``, and when each was last written."""
        pattern, fs = self._fs(f"{folder}/{LOAD_COLUMN}=*")
        found = fs.globStatus(pattern) or []
        return {s.getPath().getName().split("=", 1)[1]: s.getModificationTime() for s in found}

    def loads(self, name: str) -> list[str]:
        """The loads that the table consists of."""
        return sorted(self.load_times(self.path(name)))

    def held(self, name: str, key: str, exclude_load: str | None = None) -> DataFrame:
        """The table's rows, or just their keys where these are kept in buckets."""
        if not self.key_buckets:
            return self.read(name, exclude_load)
        keys = bucketed_keys(self, name, key, self.key_buckets)
        return keys if exclude_load is None else keys.where(F.col(LOAD_COLUMN) != exclude_load)

    def load_rows(self, name: str, load_id: str) -> DataFrame:
        """The rows one load appended."""
        return self.read_with_load(name).where(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)

    def replace(self, name: str, df: DataFrame, load_id: str | None = None) -> None:
        """Replace the whole table with ``df`` as its next version.

        The new content is first materialised in the checkpoint folder, which
        cuts its lineage to the current files, then written to a fresh
        version folder; it becomes the table once that write commits.
        """
        from leadflow.session import checkpoint_root

        checkpoint_root(self.spark)
        load_id = load_id or batch_load_id()
        staged = self.conform(name, df).checkpoint(eager=True)
        versions = self._versions(name)
        target = f"{self.table_dir(name)}/version={max(versions, default=0) + 1}"
        staged.withColumn(LOAD_COLUMN, F.lit(load_id)).write.partitionBy(LOAD_COLUMN).parquet(target)

    def is_empty(self, name: str) -> bool:
        """Whether no load of the table has committed yet."""
        if self.current_version(name):
            return False
        marker, fs = self._fs(f"{self.path(name)}/{{*/,}}_SUCCESS")
        return not fs.globStatus(marker)

    def seed(self, name: str, df: DataFrame) -> None:
        """Start a table from existing rows (load id 'seed'); one that holds a load stays as it is."""
        if self.is_empty(name):
            self.append(name, df, "seed", count=False)


def seeded_warehouse(spark: SparkSession, root: str, contacts: DataFrame, companies: DataFrame, posts: DataFrame) -> Warehouse:
    """A warehouse at ``root`` holding the given current tables."""
    wh = Warehouse(spark, root)
    wh.seed("contacts", contacts)
    wh.seed("companies", companies)
    wh.seed("posts", posts)
    return wh
