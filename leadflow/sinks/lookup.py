"""Fill the organization lookup table from the queue of domains to fetch.

One call per distinct domain, never one per contact: the queue is already
distinct, and ``mapInPandas`` hands Arrow batches of domains to a
caller-supplied ``fetch``. The partition count bounds concurrent calls.
"""

from __future__ import annotations

import sys
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# fetch(domain) -> (HTTP status or None, response text or None)
Fetcher = Callable[[str], tuple]

RESPONSE_SCHEMA = "domain string, fetched_at timestamp, status int, body string"


def _fetch_batches(fetch: Fetcher):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for domain in batch["domain"]:
                try:
                    status, body = fetch(domain)
                except Exception as exc:
                    status, body = None, f"{type(exc).__name__}: {exc}"
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {
                    "domain": batch["domain"],
                    "fetched_at": times,
                    "status": pd.array(statuses, dtype="Int32"),
                    "body": bodies,
                }
            )

    return run


def fetch_org_responses(queue: DataFrame, fetch: Fetcher, concurrency: int = 8) -> DataFrame:
    """One lookup response row per distinct queued domain.

    Failed calls are kept with a null status and the error text as body, so
    they stay in the queue for the next run (only status 200 counts as done).
    """
    domains = queue.select("domain").where(F.col("domain").isNotNull()).distinct().repartition(concurrency)
    return domains.mapInPandas(_fetch_batches(fetch), RESPONSE_SCHEMA)
