"""Streaming jobs equal their batch counterparts, whatever the batch split,
and a restart from the checkpoint neither loses nor double-counts lines."""

import os

from helpers import as_set, frames, sale

from salesmart.operators import validation
from salesmart.operators.merge import upsert_extract
from salesmart.plans import marts as M
from salesmart.streaming import sales_streams as ST


def _lines(spark):
    rows = [
        sale("O1", "P1", 1, 20240110, qty=2, price=10),
        sale("O1", "P2", 1, 20240110, qty=1, price=5),
        sale("O2", "P1", 2, 20240111, qty=1, price=7),
        sale("O3", "P3", 1, 20240215, qty=3, price=4),
        sale("O3", "P3", 1, 20240215, qty=3, price=4),
        sale("O4", "P1", None, None, qty=1, price=9),
        (None, "P2", 3, 20240301, None, None, None, None, None),
    ]
    return frames(spark, sales=rows)["sales"]


def _land(df, folder, parts):
    """Write ``parts`` files, each holding a slice of the rows, into a landing folder."""
    indexed = df.rdd.zipWithIndex().map(lambda p: (p[1] % parts, p[0])).collect()
    spark = df.sparkSession
    for part in range(parts):
        rows = [row for k, row in indexed if k == part]
        spark.createDataFrame(rows, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{part}"))
    return folder


def test_stream_daily_sales_equals_batch_across_batches(spark, scratch):
    lines = _lines(spark)
    landing = _land(lines, os.path.join(scratch, "landing"), 3)
    got = ST.stream_daily_sales(spark, f"{landing}/*", os.path.join(scratch, "job"), files_per_batch=1)
    assert as_set(got) == as_set(M.daily_sales(lines))


def test_stream_restart_neither_loses_nor_double_counts(spark, scratch):
    lines = _lines(spark)
    landing = os.path.join(scratch, "landing")
    rows = lines.collect()
    spark.createDataFrame(rows[:4], lines.schema).write.parquet(os.path.join(landing, "a"))
    job = os.path.join(scratch, "job")
    ST.stream_monthly_kpi(spark, f"{landing}/*", job, files_per_batch=1)
    # A second run with nothing new changes nothing.
    ST.stream_monthly_kpi(spark, f"{landing}/*", job, files_per_batch=1)
    spark.createDataFrame(rows[4:], lines.schema).write.parquet(os.path.join(landing, "b"))
    got = ST.stream_monthly_kpi(spark, f"{landing}/*", job, files_per_batch=1)
    assert as_set(got) == as_set(M.monthly_kpi(lines))


def test_stream_customer_spend_counts_orders_once(spark, scratch):
    lines = _lines(spark)
    landing = _land(lines, os.path.join(scratch, "landing"), 4)
    got = {r.cst_id: (r.lines, r.orders, r.total_spent) for r in ST.stream_customer_spend(
        spark, f"{landing}/*", os.path.join(scratch, "job"), 1).collect()}
    assert got == {1: (4, 2, 49), 2: (1, 1, 7), 3: (1, 0, None)}


def test_stream_quarantine_and_upsert_equal_batch(spark, scratch):
    base = _lines(spark)
    update = frames(
        spark,
        sales=[
            sale("O1", "P1", 1, 20240110, qty=5, price=10),
            sale("O1", "P1", 1, 20240110, qty=5, price=10),
            sale("O9", "P9", 2, 20230230),
            sale("O8", "P8", 2, 20240401, qty=-1),
            sale("O7", "P7", 2, 20190101),
        ],
    )["sales"]
    landing = _land(update, os.path.join(scratch, "landing"), 3)
    rejects = ST.stream_sales_quarantine(spark, f"{landing}/*", os.path.join(scratch, "q"), 1)
    assert as_set(rejects) == as_set(validation.rejected(update))
    assert ST.valid_lines(spark, os.path.join(scratch, "q")).count() == 3
    merged = ST.stream_upsert_sales(spark, base, f"{landing}/*", os.path.join(scratch, "u"), 1)
    assert sorted(map(str, merged.collect())) == sorted(map(str, upsert_extract(base, update).collect()))


def test_stream_late_lines_uses_earlier_batches(spark, scratch):
    early = frames(spark, sales=[sale("A", "P", 1, 20240601)])["sales"]
    late = frames(spark, sales=[sale("B", "P", 1, 20240401), sale("C", "P", 1, 20240520)])["sales"]
    landing = os.path.join(scratch, "landing")
    early.write.parquet(os.path.join(landing, "1"))
    job = os.path.join(scratch, "job")
    ST.stream_late_lines(spark, f"{landing}/*", job, 30, 1)
    late.write.parquet(os.path.join(landing, "2"))
    flags = {r.sls_ord_num: r.is_late for r in ST.stream_late_lines(spark, f"{landing}/*", job, 30, 1).collect()}
    assert flags == {"A": False, "B": True, "C": False}
