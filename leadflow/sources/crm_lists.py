"""A Spark data source for CRM contact lists, read page by page through the caller's function.

A list is served in pages, and each response holds the cursor for the next. One
task follows the cursor of one list, with one page in memory at a time. What goes
wrong ends that list's read only and comes back as a row, so a broken read is told
from a complete one and other lists are read on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from leadflow.session import stored
from leadflow.sources.crm_pages import PAGE_JSON

#: Asks for one page of a list: (list id, cursor or None for the first) -> response body. Raises on failure.
Fetch = Callable[[int, int | None], str]


def followed_pages(list_id: int, fetch: Fetch) -> Iterator[tuple]:
    """(list_id, page, body, error) for each request, up to the last page or the first failure."""
    cursor, page = None, 0
    while True:
        try:
            body = fetch(list_id, cursor)
            head = json.loads(body)
            if head.get("contacts") is None:
                raise ValueError("response without contacts")
            more, following = head.get("has-more") and head.get("vid-offset") is not None, head.get("vid-offset")
            if more and following == cursor:
                raise ValueError(f"cursor {cursor} leads to itself")
        except Exception as failure:
            yield list_id, page, None, f"{type(failure).__name__}: {failure}"
            return
        yield list_id, page, body, None
        if not more:
            return
        cursor, page = following, page + 1


class ListReader(DataSourceReader):
    def __init__(self, list_ids: Sequence[int], fetch: Fetch) -> None:
        self.list_ids, self.fetch = list_ids, fetch

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(list_id) for list_id in self.list_ids]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return followed_pages(partition.value, self.fetch)


def read_crm_lists(spark: SparkSession, list_ids: Sequence[int], fetch: Fetch) -> DataFrame:
    """The pages of the lists as ``crm_pages`` has them, and ``error`` where a request failed.

    A failed page has null contacts, so list validation rejects its list. Every
    page is asked for once: the responses are kept in the work folder.
    """

    class CrmLists(DataSource):
        @classmethod
        def name(cls) -> str:
            return "crm_lists"

        def schema(self) -> str:
            return "list_id long, page long, body string, error string"

        def reader(self, schema) -> DataSourceReader:
            return ListReader([*dict.fromkeys(list_ids)], fetch)

    if not list_ids:
        pages = spark.createDataFrame([], "list_id long, page long, body string, error string")
    else:
        spark.dataSource.register(CrmLists)
        pages = stored(spark.read.format("crm_lists").load(), "crm-lists")
    answer = F.from_json("body", PAGE_JSON)
    return pages.select(
        "list_id",
        "page",
        answer["has-more"].alias("has_more"),
        answer["vid-offset"].alias("vid_offset"),
        answer["contacts"].alias("contacts"),
        "error",
    )
