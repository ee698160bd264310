"""Joining dimensions after aggregation without changing the answer.

A report that joins a fact table to a dimension with repeated rows counts
each fact row once per matching dimension row.  When the dimension's join
key is also a grouping key, the same answer comes from aggregating the fact
first and joining the dimension collapsed to its distinct rows with a row
count ``weight``: sums and plain counts are multiplied by the weight, while
means, extremes and distinct counts do not change.  The fact table is then
never fanned out, and the shuffle carries one row per group instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "weight"


def collapse(df: DataFrame, columns: list[str], weight: str = WEIGHT) -> DataFrame:
    """Distinct rows of ``columns`` with the number of rows each stands for."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def weighted(c, weight: str = WEIGHT) -> Column:
    """A sum or count scaled by the weight of its row (1 when unmatched)."""
    c = F.col(c) if isinstance(c, str) else c
    return c * F.coalesce(F.col(weight), F.lit(1))
