"""Running totals over rows in order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import stored


def running_totals(rows: DataFrame, groups: list[str], order: list[str], amount: str, before: str, total: str) -> DataFrame:
    """Add what ``amount`` comes to in the earlier rows of the same group, and in the whole group.

    Rows are dealt by ranges of their order, so a group that holds most rows
    is spread over many tasks; only one sum per range and group is put in
    order as a whole.  Rows equal in ``order`` follow one another in a fixed,
    arbitrary order.  Group columns hold no nulls; nulls in the order come
    first, and amounts are whole numbers.  ``rows`` is written first, so
    choosing the ranges does not compute it again.
    """
    numbered = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    ranges = numbered.repartitionByRange(*groups, *order, "_row").withColumn("_range", F.spark_partition_id())
    ranges = stored(ranges, "ranges")
    keys = ["_range", *groups]
    earlier = Window.partitionBy(*keys).orderBy(*order, "_row").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("_inside", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))

    sums = ranges.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
    group = Window.partitionBy(*(groups or [F.lit(0)]))
    ahead = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"), F.sum("_sum").over(group).alias(total))
    placed = inside.join(sums, keys)
    return placed.select(*rows.columns, (F.col("_ahead") + F.col("_inside")).alias(before), total)
