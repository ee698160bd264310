"""Joins that keep the lines of a very frequent key spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key on more than this share of all lines is spread, so there are at most 500 of them.
FREQUENT_SHARE = 0.002
PARTS = 64


def frequent_keys(lines: DataFrame, keys: list[str]) -> dict[str, list]:
    """For each column, every value on more than ``FREQUENT_SHARE`` of the lines, and perhaps some rarer ones."""
    found = lines.stat.freqItems(keys, FREQUENT_SHARE).first()
    return {key: [x for x in values if x is not None] for key, values in zip(keys, found, strict=True)}


def join_spread(lines: DataFrame, dimension: DataFrame, key: str, dimension_key: str, frequent: list) -> DataFrame:
    """Left join of lines to a dimension, where no key brings all its lines to one task.

    The lines of a ``frequent`` key are dealt to ``PARTS`` groups by a hash of
    the line, and the key's dimension rows are copied to each group.  Lines
    without a key match nothing and are dealt out too.
    """
    part = F.pmod(F.xxhash64(*lines.columns), F.lit(PARTS)).cast("int")
    dealt = lines.withColumn("_part", F.when(F.col(key).isNull() | F.col(key).isin(frequent), part).otherwise(0))
    parts = F.when(F.col(dimension_key).isin(frequent), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    copied = dimension.withColumn("_copy", F.explode(parts))
    same = (F.col(key) == F.col(dimension_key)) & (F.col("_part") == F.col("_copy"))
    return dealt.join(copied, same, "left").drop("_part", "_copy")
