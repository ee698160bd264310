"""A sales table whose files each hold few dates of few customers.

Dates and customers are both cut into steps, and rows are laid out along a
curve that visits the steps of both in turn (their bits are interleaved), so
every file covers a small part of either.  A small index beside the table says
which dates and customer steps each file holds; a read looks there first and
opens only files that can have matching rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

c = F.col

STEP_BITS = 8  # 256 steps of dates and of customers
DATE, CUSTOMER = "order_date", "customer_id"


def customer_step(customer: Column) -> Column:
    """The step of a customer, by a hash, so that steps hold about as many customers each; 0 for none."""
    return F.coalesce(F.when(customer.isNotNull(), F.pmod(F.xxhash64(customer.cast("long")), F.lit(1 << STEP_BITS))), F.lit(0)).cast("int")


def _spread(step: Column) -> Column:
    """The bits of a step with a free bit before each, where those of another step fit in."""
    bits = [F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), 2 * bit) for bit in range(STEP_BITS)]
    joined = bits[0]
    for bit in bits[1:]:
        joined = joined.bitwiseOR(bit)
    return joined


def date_steps(lines: DataFrame) -> DataFrame:
    """``_date`` and ``_date_place``, the spread bits of its step, for every date; steps hold about as many lines each."""
    days = lines.where(c(DATE).isNotNull()).groupBy(c(DATE).alias("_date")).agg(F.count(F.lit(1)).alias("n"))
    # One row per date, so these windows stay small.
    before = F.sum("n").over(Window.orderBy("_date")) - c("n")
    step = F.floor(before * (1 << STEP_BITS) / F.sum("n").over(Window.partitionBy())).cast("int")
    return days.select("_date", step.alias("step")).select("_date", _spread(c("step")).alias("_date_place"))


def write_by_date_and_customer(lines: DataFrame, path: str, files: int | None = None) -> None:
    """Write lines with ``order_date`` and ``customer_id`` to a new table at ``path``, and its index.

    Date steps hold about as many lines each.  ``files`` is the number of
    files; without it Spark chooses by size.  Rows of one date and customer,
    however many, may be spread over several files.
    """
    dated = lines.join(F.broadcast(date_steps(lines)), c(DATE) == c("_date"), "left")
    place = F.shiftleft("_date_place", 1).bitwiseOR(_spread(c("_customer_step")))
    placed = dated.withColumn("_customer_step", customer_step(c(CUSTOMER))).withColumn("_place", F.coalesce(place, F.lit(-1)))
    placed = placed.select(*lines.columns, "_place")
    order = ["_place", DATE, F.xxhash64(*lines.columns)]
    ranged = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    ranged.sortWithinPartitions(DATE, CUSTOMER).drop("_place").write.parquet(f"{path}/lines")

    written = lines.sparkSession.read.parquet(f"{path}/lines").select(DATE, CUSTOMER, c("_metadata.file_path").alias("file"))
    index = written.groupBy("file").agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"), F.collect_set(F.when(c(CUSTOMER).isNotNull(), customer_step(c(CUSTOMER)))).alias("steps")
    )
    index.write.parquet(f"{path}/index")


def read_by_date_and_customer(
    spark: SparkSession, path: str, start: _dt.date | None = None, end: _dt.date | None = None, customer: int | None = None
) -> DataFrame:
    """The lines of a table, optionally only those of dates in ``[start, end]``, of one customer, or both.

    A missing date or customer never matches a restriction.
    """
    lines = spark.read.parquet(f"{path}/lines")
    files, wanted = spark.read.parquet(f"{path}/index"), F.lit(True)
    if start is not None:
        files, wanted = files.where(c("last_date") >= F.lit(start)), wanted & (c(DATE) >= F.lit(start))
    if end is not None:
        files, wanted = files.where(c("first_date") <= F.lit(end)), wanted & (c(DATE) <= F.lit(end))
    if customer is not None:
        files = files.where(F.array_contains("steps", customer_step(F.lit(customer))))
        wanted = wanted & (c(CUSTOMER) == customer)
    if start is end is customer is None:
        return lines
    # A few bytes for each file that the restriction leaves.
    paths = [r["file"] for r in files.select("file").collect()]
    if not paths:
        return lines.limit(0)
    return spark.read.schema(lines.schema).parquet(*paths).where(wanted)
