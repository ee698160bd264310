"""Streaming versions of the sales jobs, with Structured Streaming.

Sales lines arrive as Parquet files in a landing folder (or any path or glob
the file source reads), in any order and split into any number of
micro-batches.  Every job keeps its progress and state in checkpoint
folders under ``root``, so stopping and restarting it on the same folders
neither loses nor double-counts a line.

Distinct counts stay exact across batches: lines are deduplicated on
(group, order number) in the state store before they are counted, and the
additive measures are kept by a separate streaming aggregation.  Outputs
are written per micro-batch with :mod:`salesmart.streaming.changelog`, and
the result tables are read back from there.

Exact distinct counting keeps one state entry per distinct (group, value)
for as long as the stream runs; a large deployment should use the RocksDB
state store provider.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas as S
from salesmart.functions.dates import parsed_yyyymmdd, yyyymmdd_to_date
from salesmart.operators import validation
from salesmart.operators.merge import upsert
from salesmart.plans.marts import shape_daily_sales, shape_monthly_kpi
from salesmart.streaming.changelog import (
    all_rows,
    batch_folder,
    changelog_writer,
    latest_rows,
    read_batches,
    run_until_done,
)
from salesmart.streaming.folding import FoldedTotals

c = F.col


@dataclass(frozen=True)
class StreamFolders:
    """Checkpoint and output folders of one streaming job."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/output/{name}"


def sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Sales lines read as a stream with the declared sales schema."""
    reader = spark.readStream.schema(S.SALES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run_aggregate(agg: DataFrame, folders: StreamFolders, name: str) -> None:
    run_until_done(
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(folders.output(name)))
        .option("checkpointLocation", folders.checkpoint(name))
    )


def _distinct_count(lines: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Streaming exact count of distinct non-NULL ``value`` per ``keys``."""
    return (
        lines.where(c(value).isNotNull())
        .dropDuplicates([*keys, value])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(alias))
    )


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys that may be NULL (NULL matches NULL)."""
    renamed = right.select(*[c(k).alias(f"_r_{k}") for k in keys], *[c(x) for x in right.columns if x not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------------------
# Daily sales
# ---------------------------------------------------------------------------


def stream_daily_sales(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the daily sales totals from a stream of sales lines.

    The result equals the batch daily-sales view over all lines processed so
    far.  A non-NULL invalid order date fails the job.
    """
    folders = StreamFolders(root)
    lines = sales_stream(spark, source, files_per_batch).withColumn(
        "sales_date", yyyymmdd_to_date("sls_order_dt")
    )
    sums = lines.groupBy("sales_date").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.sum("sls_sales").alias("total_revenue"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
    )
    orders = _distinct_count(lines, ["sales_date"], "sls_ord_num", "orders_count")
    _run_aggregate(sums, folders, "daily_sums")
    _run_aggregate(orders, folders, "daily_orders")
    return daily_sales_result(spark, folders, sums.schema, orders.schema)


def daily_sales_result(spark: SparkSession, folders: StreamFolders, sums_schema, orders_schema) -> DataFrame:
    key = ["sales_date"]
    sums = latest_rows(spark, folders.output("daily_sums"), key, sums_schema)
    orders = latest_rows(spark, folders.output("daily_orders"), key, orders_schema)
    return shape_daily_sales(_join_on(sums, orders, key))


PRODUCT_DAYS = "sales_date date, product_key string, lines long, quantity long, revenue long"


def stream_product_days(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, fold_every: int = 20
) -> FoldedTotals:
    """Add arriving sales lines to the daily totals per product, whose batch results are folded as they gather.

    A non-NULL invalid order date fails the job.
    """
    table = FoldedTotals(spark, f"{root}/output/product_days", ["sales_date", "product_key"], PRODUCT_DAYS, fold_every)

    def add(lines: DataFrame, batch_id: int) -> None:
        days = lines.groupBy(yyyymmdd_to_date("sls_order_dt").alias("sales_date"), c("sls_prd_key").alias("product_key"))
        table.add(days.agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("revenue")), batch_id)

    checkpoint = StreamFolders(root).checkpoint("product_days")
    run_until_done(sales_stream(spark, source, files_per_batch).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return table


# ---------------------------------------------------------------------------
# Monthly KPIs
# ---------------------------------------------------------------------------


def stream_monthly_kpi(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the monthly KPI table, with previous-month values, from a stream."""
    folders = StreamFolders(root)
    dated = sales_stream(spark, source, files_per_batch).withColumn(
        "order_date", yyyymmdd_to_date("sls_order_dt")
    )
    lines = dated.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    keys = ["year", "month"]
    sums = lines.groupBy(*keys).agg(
        F.sum("sls_quantity").alias("total_items_sold"),
        F.sum("sls_sales").alias("total_revenue"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
    )
    orders = _distinct_count(lines, keys, "sls_ord_num", "total_orders")
    buyers = _distinct_count(lines, keys, "sls_cust_id", "unique_customers")
    _run_aggregate(sums, folders, "monthly_sums")
    _run_aggregate(orders, folders, "monthly_orders")
    _run_aggregate(buyers, folders, "monthly_buyers")
    s = latest_rows(spark, folders.output("monthly_sums"), keys, sums.schema)
    o = latest_rows(spark, folders.output("monthly_orders"), keys, orders.schema)
    b = latest_rows(spark, folders.output("monthly_buyers"), keys, buyers.schema)
    joined = _join_on(_join_on(s, o, keys), b, keys).withColumns(
        {
            "total_orders": F.coalesce(c("total_orders"), F.lit(0)),
            "unique_customers": F.coalesce(c("unique_customers"), F.lit(0)),
        }
    )
    return shape_monthly_kpi(joined)


# ---------------------------------------------------------------------------
# Customer spend
# ---------------------------------------------------------------------------


def stream_customer_spend(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain lines, distinct orders and total spend per customer from a stream.

    Sums are combined per partition before the state store sees them, and
    the order deduplication is keyed on (customer, order), so the hot retail
    account's lines spread over many state partitions instead of one.
    """
    folders = StreamFolders(root)
    lines = sales_stream(spark, source, files_per_batch).where(c("sls_cust_id").isNotNull())
    keys = ["cst_id"]
    lines = lines.withColumnRenamed("sls_cust_id", "cst_id")
    sums = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("total_spent"))
    orders = _distinct_count(lines, keys, "sls_ord_num", "orders")
    _run_aggregate(sums, folders, "customer_sums")
    _run_aggregate(orders, folders, "customer_orders")
    s = latest_rows(spark, folders.output("customer_sums"), keys, sums.schema)
    o = latest_rows(spark, folders.output("customer_orders"), keys, orders.schema)
    return s.join(o, keys, "left").select(
        "cst_id", "lines", F.coalesce(c("orders"), F.lit(0)).alias("orders"), "total_spent"
    )


# ---------------------------------------------------------------------------
# Quarantine and merge
# ---------------------------------------------------------------------------

_JUDGED_SCHEMA = T.StructType([*S.SALES_SCHEMA.fields, T.StructField("reject_reason", T.StringType())])


def stream_sales_quarantine(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Route arriving lines: rejects with reasons to quarantine, the rest onward.

    Returns the quarantine table.  The valid lines are in the ``valid``
    output folder (see :func:`valid_lines`).
    """
    folders = StreamFolders(root)
    quarantine, valid = folders.output("quarantine"), folders.output("valid")

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = validation.judge(batch).persist()
        judged.where(c("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            batch_folder(quarantine, batch_id)
        )
        judged.where(c("reject_reason").isNull()).select(*S.SALES_COLUMNS).write.mode("overwrite").parquet(
            batch_folder(valid, batch_id)
        )
        judged.unpersist()

    run_until_done(
        sales_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", folders.checkpoint("quarantine"))
    )
    return all_rows(spark, quarantine, _JUDGED_SCHEMA)


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that passed validation in :func:`stream_sales_quarantine`."""
    return all_rows(spark, StreamFolders(root).output("valid"), S.SALES_SCHEMA)


def stream_upsert_sales(
    spark: SparkSession,
    base: DataFrame,
    source: str,
    root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge an arriving sales extract into ``base``, batch by batch.

    Each batch quarantines its rejects and records its distinct valid lines.
    The sales table is ``base`` without the rows whose (order, product) key
    any batch brought in, plus every distinct line brought in: an arriving
    line replaces starting rows but never a line an earlier batch brought.
    The end state does not depend on order or batch split, and a replayed
    batch rewrites only its own folder.
    """
    folders = StreamFolders(root)
    brought, quarantine = folders.output("brought"), folders.output("quarantine")

    def merge(batch: DataFrame, batch_id: int) -> None:
        judged = validation.judge(batch).persist()
        judged.where(c("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            batch_folder(quarantine, batch_id)
        )
        judged.where(c("reject_reason").isNull()).select(*S.SALES_COLUMNS).distinct().write.mode(
            "overwrite"
        ).parquet(batch_folder(brought, batch_id))
        judged.unpersist()

    run_until_done(
        sales_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", folders.checkpoint("merge"))
    )
    return upsert(base, all_rows(spark, brought, S.SALES_SCHEMA))


# ---------------------------------------------------------------------------
# Late lines by event time
# ---------------------------------------------------------------------------


def stream_late_lines(
    spark: SparkSession,
    source: str,
    root: str,
    allowed_lateness_days: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag lines whose order date is behind the event-time watermark on arrival.

    The watermark of a micro-batch is the latest order date seen in earlier
    batches minus ``allowed_lateness_days`` (the rule Spark applies to its
    own watermarks).  A line whose order date is before it is late.  Order
    dates that are missing or not real dates are never late.  Each batch
    records its latest date in a small progress table, one row per batch.
    """
    folders = StreamFolders(root)
    lines_out, progress = folders.output("lines"), folders.output("progress")
    progress_schema = T.StructType([T.StructField("max_order_date", T.DateType())])

    def flag(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, progress, progress_schema).where(c("batch") < batch_id)
        seen = earlier.agg(F.max("max_order_date")).first()[0]
        watermark = seen - _dt.timedelta(days=allowed_lateness_days) if seen else None
        dated = batch.withColumn("order_date", parsed_yyyymmdd("sls_order_dt"))
        flagged = dated.withColumns(
            {
                "arrival_batch": F.lit(batch_id).cast("long"),
                "watermark_date": F.lit(watermark).cast("date"),
                "is_late": F.coalesce(c("order_date") < F.lit(watermark).cast("date"), F.lit(False)),
            }
        )
        flagged.write.mode("overwrite").parquet(batch_folder(lines_out, batch_id))
        newest = dated.agg(F.max("order_date").alias("max_order_date"))
        newest.coalesce(1).write.mode("overwrite").parquet(batch_folder(progress, batch_id))

    run_until_done(
        sales_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(flag)
        .option("checkpointLocation", folders.checkpoint("late_lines"))
    )
    out_schema = T.StructType(
        [
            *S.SALES_SCHEMA.fields,
            T.StructField("order_date", T.DateType()),
            T.StructField("arrival_batch", T.LongType()),
            T.StructField("watermark_date", T.DateType()),
            T.StructField("is_late", T.BooleanType()),
        ]
    )
    return all_rows(spark, lines_out, out_schema)
