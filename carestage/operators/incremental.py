"""Incremental appends: add only the source rows a target does not hold yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_to_append(
    source: DataFrame, target: DataFrame, key: Sequence[str], cursor: str | None = None
) -> DataFrame:
    """Source rows whose ``key`` is absent from ``target``.

    With ``cursor``, only source rows at or after the target's greatest
    cursor value are considered (``>=`` keeps rows that tie with the last
    load; the key anti-join removes the ones already landed).  Rows older
    than the target's cursor, or with a NULL cursor, are then never loaded;
    leave ``cursor`` unset for feeds without a reliable ordering column.
    Keys compare NULL equal to NULL.  Running the same append twice adds
    nothing the second time.
    """
    cand = source
    if cursor:
        # the target's high-water mark is one scalar
        top = target.agg(F.max(cursor)).first()[0]
        if top is not None:
            cand = cand.where(F.col(cursor) >= F.lit(top))
    right = target.select(*[F.col(k).alias(f"__t_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        part = cand[k].eqNullSafe(right[f"__t_{k}"])
        cond = part if cond is None else cond & part
    return cand.join(right, cond, "left_anti")
