"""Keep one row per key: the latest (or earliest) version.

Implemented as a ``groupBy`` with ``max``/``min`` over a struct whose first
fields are the ordering columns.  Unlike a ``row_number`` window, the
aggregation runs partially on the map side, so a key delivered millions of
times is reduced to one candidate per task before the shuffle.  Grouping
treats NULL keys as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    earliest: bool = False,
    count_as: str | None = None,
    sum_as: tuple[str, str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest (or least) row by ``order_by``.

    Ties on the first ordering column fall to the next ones, so the columns
    in ``order_by`` should identify a row within a key.  With ``count_as``
    the number of rows per key is added under that name; with
    ``sum_as=(column, name)`` the per-key sum of ``column`` replaces that
    column under ``name``.  Everything is one aggregation.
    """
    summed = sum_as[0] if sum_as else None
    rest = [c for c in df.columns if c not in keys and c not in order_by and c != summed]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    pick = F.min(packed) if earliest else F.max(packed)
    aggs = [pick.alias("__row")]
    extra = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
        extra.append(count_as)
    if sum_as:
        aggs.append(F.sum(sum_as[0]).alias(sum_as[1]))
        extra.append(sum_as[1])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__row.{c}").alias(c) for c in order_by + list(rest)]
    kept = [c for c in df.columns if c != summed]
    return out.select(*cols, *extra).select(*kept, *extra)
