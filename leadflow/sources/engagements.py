"""The engagement export and the post lookup sheet.

``read_engagements`` is the project's reader: declared types, and every text
cell that equals one of the missing-value tokens becomes null. Other jobs call
its result E.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.text import null_tokens_to_null
from leadflow.schemas import NULL_TOKENS, POST_LINKS
from leadflow.sources.exports import export_lines
from leadflow.sources.tables import read_table


def apply_null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Null every text cell that equals a token exactly (case and spaces count)."""
    return df.select(
        *[
            null_tokens_to_null(F.col(f.name), tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_engagements(spark: SparkSession, data_dir: str, tokens=NULL_TOKENS) -> DataFrame:
    """E: every landed export line with declared types and null tokens applied."""
    return apply_null_tokens(read_table(spark, data_dir, "engagements"), tokens)


def read_engagement_csv(spark: SparkSession, path: str, export_id: int | None = None) -> DataFrame:
    """Read one scraper CSV export from ``path`` as typed engagement lines.

    ``row_no`` is the line's position in the file. Without an ``export_id``,
    lines have the file's modification time in its place, so that later files
    still follow earlier ones.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_modification_time").alias("exported_at"), F.col("value").alias("content")
    )
    stamp = F.lit(export_id) if export_id is not None else F.unix_micros("exported_at")
    return export_lines(files.withColumn("export_id", stamp.cast("long")))


def read_post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed post lookup sheet (sheet_row, link, post, id)."""
    return read_table(spark, data_dir, "post_links")


def read_post_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet export: three positional text columns, no header skipped.

    The first line is data like any other; blank cells are ''. ``sheet_row``
    numbers the lines from 0 in file order.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("link", "post", "id")])
    df = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
        .fillna("")
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    from pyspark.sql import Window

    df = df.withColumn("sheet_row", F.row_number().over(Window.orderBy("_mono")) - 1)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POST_LINKS.fields])
