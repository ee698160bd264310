"""Key checks and snapshot differences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part are exempt."""
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def keyed_changes(
    old: DataFrame, new: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    """Insert, update and delete rows between two snapshots keyed on ``keys``.

    Keys match null-safely, so a NULL key matches the NULL key.  Rows equal
    on every measure (NULL equal to NULL) give nothing.  Measures are the new
    row's for inserts and updates and the old row's for deletes.
    """
    o = old.select(*[F.col(k).alias(f"_ok_{k}") for k in keys], *[F.col(m).alias(f"_o_{m}") for m in measures], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(k).alias(f"_nk_{k}") for k in keys], *[F.col(m).alias(f"_n_{m}") for m in measures], F.lit(True).alias("_in_new"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_ok_{k}").eqNullSafe(F.col(f"_nk_{k}")) for k in keys])
    joined = o.join(n, cond, "full_outer")
    same = reduce(
        lambda a, b: a & b, [F.col(f"_o_{m}").eqNullSafe(F.col(f"_n_{m}")) for m in measures]
    )
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(~same, "update")
    )
    is_delete = F.col("_in_new").isNull()
    out = [change.alias("change_type")]
    out += [F.when(is_delete, F.col(f"_ok_{k}")).otherwise(F.col(f"_nk_{k}")).alias(k) for k in keys]
    out += [F.when(is_delete, F.col(f"_o_{m}")).otherwise(F.col(f"_n_{m}")).alias(m) for m in measures]
    return joined.select(*out).where(F.col("change_type").isNotNull())
