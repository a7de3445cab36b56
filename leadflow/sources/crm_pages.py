"""Read landed CRM list pages from JSON lines.

Each line is one response of a paged list read as the CRM returns it
(``contacts``, ``has-more``, ``vid-offset``) plus the ``page`` sequence
number the lander adds. The reader renames the dashed keys and stamps the
list id, giving the ``crm_pages`` table the snapshot jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.schemas import CRM_CONTACT, CRM_PAGES

PAGE_JSON = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("has-more", T.BooleanType()),
        T.StructField("vid-offset", T.LongType()),
        T.StructField("contacts", T.ArrayType(CRM_CONTACT)),
    ]
)


def read_crm_pages_json(spark: SparkSession, path: str, list_id: int | None = None) -> DataFrame:
    """Landed list pages as (list_id, page, has_more, vid_offset, contacts).

    A page without a ``contacts`` key reads as null contacts, which list
    validation treats as unreadable. ``list_id`` fills pages that do not
    carry one.
    """
    raw = spark.read.schema(PAGE_JSON).json(path)
    list_col = F.col("list_id") if list_id is None else F.coalesce(F.col("list_id"), F.lit(list_id).cast("bigint"))
    out = raw.select(
        list_col.alias("list_id"),
        F.col("page"),
        F.col("`has-more`").alias("has_more"),
        F.col("`vid-offset`").alias("vid_offset"),
        F.col("contacts"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CRM_PAGES.fields])
