"""Which load a key belongs to.

A key belongs to the first load that shows it. A load that is made again,
because more of it has landed, keeps its keys and gives up those that it shows
no longer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.warehouse import LOAD_COLUMN

#: The turn of a load that holds a key already and is not made again.
HELD = -1


def owner_after(owner: str | None, events: list[tuple[str, int, bool]]) -> str | None:
    """The load that owns a key after ``events`` (load, turn, present), of which each load's last one counts.

    This is the rule for a single key; ``owned_rows`` applies it to whole tables.
    """
    last = {load: (turn, present) for load, turn, present in sorted(events, key=lambda event: event[1])}
    if owner in last and not last[owner][1]:
        owner = None
    held = [load for load, (turn, _) in last.items() if turn == HELD]
    return min(held) if held else owner or min((load for load, (_, present) in last.items() if present), default=None)


def owned_rows(built: DataFrame, held: DataFrame, key: str, loads: Iterable[str]) -> DataFrame:
    """The rows of ``built`` whose load owns their key; null is a key like any other.

    ``loads`` are made again as ``built``; ``held`` has the key and load of every
    row stored so far. Both have a column ``load``. Stored and built rows meet
    in one shuffle by key, where a key has about as many rows as loads show it.
    """
    load, again = F.col(LOAD_COLUMN), F.col(LOAD_COLUMN).isin([*loads])
    held = held.select(key, LOAD_COLUMN).distinct().withColumn("_built", F.lit(False))
    rows = built.withColumn("_built", F.lit(True)).unionByName(held, allowMissingColumns=True)
    of_key = Window.partitionBy(key)
    rows = rows.withColumns(
        {
            "_taken": F.max(~F.col("_built") & ~again).over(of_key),
            "_before": F.min(F.when(~F.col("_built"), load)).over(of_key),
            "_first": F.min(F.when(F.col("_built"), load)).over(of_key),
        }
    ).where(~F.col("_taken"))
    keeps = F.max(F.col("_built") & load.eqNullSafe(F.col("_before"))).over(of_key)
    rows = rows.withColumn("_owner", F.when(keeps, F.col("_before")).otherwise(F.col("_first")))
    return rows.where(F.col("_built") & (load == F.col("_owner"))).select(*built.columns)
