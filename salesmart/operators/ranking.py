"""Top-k and best-row-per-group operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(c, descending: bool = False, nulls_first: bool | None = None) -> list[Column]:
    """Struct fields that sort a value ascending under ``min``.

    ``min(struct(...))`` over these fields picks, per group, the row that a
    sort by the value would put first, and it is an ordinary partial
    aggregate: no per-group sort, no window, and a hot group is combined on
    the map side like any sum.  Descending numbers are negated; NULL placement
    is an explicit leading flag.
    """
    c = F.col(c) if isinstance(c, str) else c
    if nulls_first is None:
        nulls_first = descending
    flag = F.when(c.isNull(), 0 if nulls_first else 1).otherwise(1 if nulls_first else 0)
    return [flag, -c if descending else c]


def best_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[list[Column]],
    payload: list[str],
) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first.

    ``order`` is a list of :func:`order_key` results, most significant first.
    """
    fields = []
    for i, parts in enumerate(order):
        for j, part in enumerate(parts):
            fields.append(part.alias(f"_o{i}_{j}"))
    fields += [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as a bounded top-k)."""
    return df.orderBy(*order).limit(n)
