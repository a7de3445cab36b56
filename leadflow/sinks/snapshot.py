"""A CRM snapshot that is kept between runs, in parts by contact.

A part lies at ``<root>/version=<n>/part=<p>``. Each write adds a version that
holds only the parts it changed, and readers take every part from the newest
version whose write committed. So a patch of a few contacts leaves all other
parts' files alone, and one that fails half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.enrich import patch_changes, patch_snapshot
from leadflow.session import stored

PARTS = 64
SNAPSHOT = "vid long, property string, value string"


class StoredSnapshot:
    """Contact properties (vid, property, value) under one root folder.

    ``parts`` belongs to the folder: open it with the number it was written with.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def _list(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().toString() for status in found or []]

    def folders(self) -> dict[int, str]:
        """Where the current files of each part lie."""
        committed = {path.rsplit("/", 1)[0] for path in self._list("version=*/_SUCCESS")}
        newest: dict[int, tuple[int, str]] = {}
        for path in self._list("version=*/part=*"):
            version, part = path.rsplit("/", 2)[1:]
            if path.rsplit("/", 1)[0] in committed:
                place = (int(version.split("=")[1]), path)
                number = int(part.split("=")[1])
                newest[number] = max(newest.get(number, place), place)
        return {number: path for number, (_, path) in newest.items()}

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The snapshot, or only the given ``parts`` of it."""
        paths = [path for number, path in self.folders().items() if parts is None or number in parts]
        if not paths:
            return self.spark.createDataFrame([], SNAPSHOT)
        return self.spark.read.schema(SNAPSHOT).parquet(*paths)

    def write(self, rows: DataFrame) -> None:
        """Write ``rows`` as the new content of every part that they belong to."""
        versions = [int(path.rsplit("=", 1)[1]) for path in self._list("version=*")]
        target = f"{self.root}/version={max(versions, default=0) + 1}"
        rows = rows.select("vid", "property", "value", self._part()).repartition("part")
        rows.write.partitionBy("part").parquet(target)

    def patch(self, sent: DataFrame) -> list[int]:
        """Apply partial updates (vid, property, value); returns the parts that were rewritten.

        A sent value wins and all else stays. Values that the snapshot holds
        already rewrite nothing.
        """
        sent = stored(sent.select("vid", "property", "value"), "sent-values")
        changes = patch_changes(self.read(self._parts_of(sent)), sent)
        changes = stored(changes.select("vid", "property", F.col("new_value").alias("value")), "changed-values")
        touched = self._parts_of(changes)
        if touched:
            self.write(patch_snapshot(self.read(touched), changes))
        return touched

    def _part(self):
        return F.pmod(F.xxhash64("vid"), F.lit(self.parts)).cast("int").alias("part")

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return sorted(row.part for row in rows.select(self._part()).distinct().collect())
