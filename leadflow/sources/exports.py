"""CSV exports as the scraper lands them, whatever their dialect.

Files differ in column order, quoting and line ends, so each file is parsed by its
own header.

A large file is read by many tasks. Where a task's part begins inside a quoted
field, a line end there ends no record. That is so if the parts before hold an odd
number of quotes, so these are counted first. Records that cross from part to part
are put together afterwards.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.text import null_tokens_to_null
from leadflow.schemas import ENGAGEMENTS
from leadflow.session import stored

#: What identifies an export; every other column comes from the file.
EXPORT_KEYS = ("export_id", "row_no", "exported_at")
FIELDS = [f for f in ENGAGEMENTS.fields if f.name not in EXPORT_KEYS]
BATCH_LINES = 20_000
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def csv_records(content: str) -> Iterator[list[str]]:
    """The records of a CSV file, header first, without wholly blank lines."""
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")))


def _placed(header: list[str]) -> list[int]:
    """Where the records below ``header`` have each field."""
    return [header.index(f.name) if f.name in header else sys.maxsize for f in FIELDS]


def _cells(record: list[str], places: list[int]) -> list[str | None]:
    return [record[i] if i < len(record) else None for i in places]


def _file_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in FIELDS]
    for batch in batches:
        for export, content in zip(batch["export"], batch["content"]):
            records = csv_records(content)
            header = next(records, [])
            places = _placed(header)
            row_no = 1
            while lines := list(islice(records, BATCH_LINES)):
                out = pd.DataFrame([_cells(line, places) for line in lines], columns=names, dtype=object)
                out.insert(0, "row_no", range(row_no, row_no + len(lines)))
                out.insert(0, "export", export)
                yield out
                row_no += len(lines)


def _typed_fields() -> dict[str, Column]:
    return {f.name: null_tokens_to_null(f.name).try_cast(f.dataType) for f in FIELDS}


def export_lines(exports: DataFrame) -> DataFrame:
    """The engagement lines of ``exports`` (export_id, exported_at, content), with its other columns.

    Columns are found by header name; missing ones are null, others are
    dropped. Cells that equal a missing-value token are null, quoted or not,
    and all other text is kept as it is. A null content has no lines.
    """
    keys = [c for c in exports.columns if c != "content"]
    # The keys travel as text, so that times don't pass through pandas.
    key_schema = T.StructType([exports.schema[c] for c in keys])
    files = exports.where("content IS NOT NULL")
    files = files.select(F.to_json(F.struct(*keys), TIMES).alias("export"), "content")
    schema = T.StructType(
        [T.StructField("export", T.StringType()), T.StructField("row_no", T.LongType())]
        + [T.StructField(f.name, T.StringType()) for f in FIELDS]
    )
    lines = files.mapInPandas(_file_lines, schema)
    lines = lines.withColumn("export", F.from_json("export", key_schema, TIMES))
    typed = _typed_fields()
    typed |= {"row_no": F.col("row_no"), "export_id": F.col("export.export_id"), "exported_at": F.col("export.exported_at")}
    others = [F.col("export")[c].alias(c) for c in keys if c not in EXPORT_KEYS]
    return lines.select(*[typed[f.name].alias(f.name) for f in ENGAGEMENTS.fields], *others)


def read_export_files(spark: SparkSession, landing: str) -> DataFrame:
    """Landed files as ``export_lines`` takes them.

    Files lie at ``<landing>/platform=<name>/exported_at=<time>/export_id=<id>/``.
    """
    files = spark.read.text(landing, wholetext=True)
    return files.select(
        F.col("export_id").cast("long").alias("export_id"),
        F.col("exported_at").cast("timestamp").alias("exported_at"),
        F.col("platform").cast("string").alias("platform"),
        F.col("value").alias("content"),
    )


PIECE = "file string, part long, place long, text string, continues boolean, unfinished boolean"


def _pieces(batches: Iterator[pd.DataFrame], quoted: frozenset[tuple[str, int]]) -> Iterator[pd.DataFrame]:
    """The records of each part of a file, and what it holds of those that cross its borders.

    ``quoted`` has the parts that begin inside a quoted field. Places count the
    records that begin in the part, without blank ones.
    """
    at, place, inside, continues, lines, rows = None, 0, False, False, [], []

    def piece(unfinished: bool) -> None:
        nonlocal place, continues, lines
        text = "\n".join(lines)
        if continues or unfinished or text not in ("", "\r"):
            rows.append((*at, place, text, continues, unfinished))
            place += not continues
        continues, lines = False, []

    for batch in batches:
        for file, part, line in zip(batch["file"], batch["part"], batch["value"]):
            if (file, part) != at:
                if lines:
                    piece(unfinished=True)
                at, place = (file, part), 0
                inside = continues = at in quoted
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                piece(unfinished=False)
        if rows:
            yield pd.DataFrame(rows, columns=PIECE.replace(",", "").split()[::2])
            rows = []
    if lines:
        piece(unfinished=True)
        yield pd.DataFrame(rows, columns=PIECE.replace(",", "").split()[::2])


def file_records(lines: DataFrame) -> DataFrame:
    """(file, number, text) of every record in CSV files, read by many tasks each.

    ``lines`` has the text lines (file, part, value), where a part is read by one
    task in its order. Numbers count from 0, the header. Files are well-formed:
    a quote within a field stands in a quoted one.
    """
    spark = lines.sparkSession
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    in_file = Window.partitionBy("file").orderBy("part")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(quotes.alias("quotes"))
    odd = parts.withColumn("before", F.sum("quotes").over(earlier)).where("before % 2 = 1")
    # One entry for each part at most; the driver lists these anyway to deal them out.
    quoted = spark.sparkContext.broadcast(frozenset((r.file, r.part) for r in odd.collect()))
    pieces = stored(lines.mapInPandas(lambda batches: _pieces(batches, quoted.value), PIECE), "csv-pieces")
    crossing = pieces.where("continues OR unfinished")
    chain = F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(Window.partitionBy("file").orderBy("part", "place", F.desc("continues")))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "text"))), lambda x: x["text"]), "\n")
    crossing = crossing.withColumn("chain", chain).groupBy("file", "chain").agg(
        F.min(F.struct("part", "place")).alias("start"), whole.alias("text")
    )
    records = pieces.where("NOT continues AND NOT unfinished").select("file", "part", "place", "text")
    records = records.unionByName(crossing.select("file", "start.part", "start.place", "text"))
    starts = pieces.where("NOT continues").groupBy("file", "part").count()
    starts = starts.select("file", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return records.join(starts, ["file", "part"]).select("file", (F.col("before") + F.col("place")).alias("number"), "text")


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    places: dict[str, list[int]] = {}
    for batch in batches:
        cells = []
        for header, text in zip(batch["header"], batch["text"]):
            if header not in places:
                places[header] = _placed(next(csv_records(header), []))
            cells.append(_cells(next(csv_records(text), []), places[header]))
        out = pd.DataFrame(cells, columns=[f.name for f in FIELDS], dtype=object)
        yield pd.concat([batch[["file", "number"]].reset_index(drop=True), out], axis=1)


def read_export_lines(spark: SparkSession, landing: str) -> DataFrame:
    """The engagement lines of landed files, as ``export_lines`` gives them, with large files split.

    Files lie as for ``read_export_files``.
    """
    text = spark.read.text(landing, lineSep="\n")
    place = {"file": F.col("_metadata.file_path"), "part": F.col("_metadata.file_block_start")}
    keys = [F.col(c).cast(t).alias(c) for c, t in (("export_id", "long"), ("exported_at", "timestamp"), ("platform", "string"))]
    files = spark.read.format("binaryFile").load(landing).select(F.col("_metadata.file_path").alias("file"), *keys)
    records = stored(file_records(text.select(*[c.alias(name) for name, c in place.items()], "value")), "csv-records")
    headers = records.where("number = 0").select("file", F.col("text").alias("header"))
    schema = T.StructType(
        [T.StructField("file", T.StringType()), T.StructField("number", T.LongType())]
        + [T.StructField(f.name, T.StringType()) for f in FIELDS]
    )
    lines = records.where("number > 0").join(headers, "file").select("file", "number", "header", "text")
    lines = lines.mapInPandas(_parsed, schema).join(files, "file")
    typed = _typed_fields() | {"row_no": F.col("number")}
    return lines.select(*[typed.get(f.name, F.col(f.name)).alias(f.name) for f in ENGAGEMENTS.fields], "platform")


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """(export_id, exported_at, platform) of the landed files, without reading them."""
    files = spark.read.format("binaryFile").load(landing)
    return files.select(
        F.col("export_id").cast("long"), F.col("exported_at").cast("timestamp"), F.col("platform").cast("string")
    ).distinct()
