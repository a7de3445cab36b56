"""Generic relational building blocks: ordered keep-first, key difference, stacking.

``keep_first`` is an aggregate, not a window: Spark combines map-side (partial
aggregation) before the shuffle, so a key holding a third of all rows costs one
buffer per task rather than one huge sorted partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key: ascending or not, nulls first or last."""

    col: str
    ascending: bool = True
    nulls_first: bool = True


def asc_nulls_first(c: str) -> Order:
    return Order(c, True, True)


def asc_nulls_last(c: str) -> Order:
    return Order(c, True, False)


def desc_nulls_last(c: str) -> Order:
    return Order(c, False, False)


def _ordering_struct(order: Sequence[Order | str]) -> Column:
    """A struct whose natural ordering equals the requested sort order.

    Struct comparison puts a null field first; a leading null flag per key
    moves nulls last where asked. Descending keys are handled by the caller
    with max_by, so all keys here must share one direction.
    """
    parts = []
    for i, o in enumerate(order):
        if isinstance(o, str):
            o = Order(o)
        c = F.col(o.col)
        first = o.nulls_first if o.ascending else not o.nulls_first
        if not first:
            parts.append(c.isNull().alias(f"_n{i}"))
        parts.append(c.alias(f"_k{i}"))
    return F.struct(*parts)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The first row per key in the given order; null keys form one group.

    All order keys must share one direction (ascending or descending). Rows
    that tie on every order key must be equal in ``columns`` for the result
    to be deterministic.
    """
    order = [Order(o) if isinstance(o, str) else o for o in order]
    directions = {o.ascending for o in order}
    if len(directions) != 1:
        raise ValueError("keep_first needs all order keys in one direction")
    ascending = directions.pop()
    columns = list(columns) if columns is not None else df.columns
    payload = F.struct(*[F.col(c) for c in columns])
    if ascending:
        ordering = _ordering_struct(order)
        pick = F.min_by(payload, ordering)
    else:
        flipped = [Order(o.col, True, not o.nulls_first) for o in order]
        ordering = _ordering_struct(flipped)
        pick = F.max_by(payload, ordering)
    # Spark sorts for this aggregate. Links all start alike, so their hash goes first: it settles most comparisons.
    groups = [F.xxhash64(*keys).alias("_h"), *[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]]
    out = df.groupBy(*groups).agg(pick.alias("_r"))
    return out.select("_r.*")


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """The last row per key in ascending ``order`` (nulls first)."""
    columns = list(columns) if columns is not None else df.columns
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)])
    out = df.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]).agg(
        F.max_by(payload, ordering).alias("_r")
    )
    return out.select("_r.*")


def absent_from(
    df: DataFrame,
    stored: DataFrame,
    key: str,
    stored_key: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``stored``.

    Plain equality: a null key matches nothing, so it is always absent.
    ``null_safe`` makes a null key match a stored null key. Only the key
    column of ``stored`` is read.
    """
    stored_key = stored_key or key
    keys = stored.select(F.col(stored_key).alias("_stored_key")).distinct()
    cond = (
        df[key].eqNullSafe(keys["_stored_key"]) if null_safe else df[key] == keys["_stored_key"]
    )
    return df.join(keys, cond, "left_anti")


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def ranked_first_n(df: DataFrame, order: Sequence[str], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    The limit is the feature here (a top-n report); Spark plans it as a
    per-partition top-n followed by one small merge.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
