"""Loading, publishing, refreshing and clustered layout of the warehouse."""

import datetime as dt
import os

import pytest
from helpers import as_set, frames, product, sale, sales_rows
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.operators import validation
from salesmart.operators.merge import by_order, upsert, upsert_extract
from salesmart.plans import marts as M
from salesmart.sources.extracts import SchemaMismatch, conform, read_extract_uri
from salesmart.warehouse.layout import read_clustered, write_clustered
from salesmart.warehouse.store import Warehouse

AS_OF = dt.date(2025, 1, 1)


def test_declared_schema_is_enforced(spark):
    bad = spark.createDataFrame([(1, "K")], "cst_id int, cst_key string")
    with pytest.raises(SchemaMismatch):
        conform(bad, S.CUSTOMERS)


def test_csv_extract_keeps_bare_quotes_and_rejects_reordered_header(spark, scratch):
    good = os.path.join(scratch, "products.csv")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n")
        fh.write('1,K1,TV 55" wide,100,Electronics,2023-01-01 00:00:00,2024-01-01 23:59:59\n')
        fh.write('2,K2,"Sofa, large",200,Furniture,2023-01-01 00:00:00,\n')
    rows = read_extract_uri(spark, good, S.PRODUCTS, "csv").orderBy("prd_id").collect()
    assert rows[0].prd_nm == 'TV 55" wide' and rows[1].prd_nm == "Sofa, large" and rows[1].prd_end_dt is None
    assert rows[0].prd_start_dt == dt.datetime(2023, 1, 1)
    reordered = os.path.join(scratch, "reordered.csv")
    with open(reordered, "w", encoding="utf-8") as fh:
        fh.write("prd_key,prd_id,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n")
        fh.write("K1,1,TV,100,Electronics,2023-01-01 00:00:00,\n")
    with pytest.raises(Exception):
        read_extract_uri(spark, reordered, S.PRODUCTS, "csv").collect()


def test_reject_reasons_follow_rule_order(spark):
    lines = frames(
        spark,
        sales=[
            (None, None, 1, 0, None, None, 1, -1, 1),
            ("O", None, 1, 20240101, None, None, 1, 1, 1),
            ("O", "P", 1, 20230230, None, None, 1, 1, 1),
            ("O", "P", 1, 20240101, 2024011, None, 1, 1, 1),
            ("O", "P", 1, 20240101, 20240102, 0, 1, 1, 1),
            ("O", "P", 1, 20240101, None, None, 1, -2, 1),
            ("O", "P", 1, 20240101, None, None, 1, None, 1),
        ],
    )["sales"]
    reasons = [r.reject_reason for r in validation.judge(lines).collect()]
    assert reasons == [
        "missing_order_number",
        "missing_product",
        "invalid_order_date",
        "invalid_ship_date",
        "invalid_due_date",
        "negative_quantity",
        None,
    ]


def test_upsert_replaces_keys_keeps_null_keys_and_is_idempotent(spark):
    base = frames(
        spark,
        sales=[
            sale("O1", "P1", 1, qty=1),
            sale("O1", "P1", 1, qty=1),
            sale("O2", "P1", 1, qty=1),
            (None, "P1", 1, 20240101, None, None, 5, 1, 5),
        ],
    )["sales"]
    update = frames(spark, sales=[sale("O1", "P1", 1, qty=3), sale("O1", "P1", 1, qty=3), sale("O1", "P1", 1, qty=4), sale("O9", "P9", 2)])["sales"]
    merged = upsert(base, update)
    rows = sorted((r.sls_ord_num or "", r.sls_quantity) for r in merged.collect())
    assert rows == [("", 1), ("O1", 3), ("O1", 4), ("O2", 1), ("O9", 1)]
    again = upsert(merged, update)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_publish_blocks_duplicate_keys_and_keeps_old_snapshot(spark, scratch):
    wh = Warehouse(spark, scratch, register=False)
    good = spark.createDataFrame([(1, "a"), (None, "n"), (None, "m")], "k int, v string")
    first = wh.publish("v", good, key=["k"])
    assert first.published
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    second = wh.publish("v", bad, key=["k"])
    assert not second.published and second.duplicates.first().row_count == 2
    assert wh.published_path("v") == first.path
    assert as_set(wh.read_view("v")) == as_set(good)
    reopened = Warehouse(spark, scratch, register=False)
    assert reopened.published_path("v") == first.path


def test_unique_key_check_reports_repeated_lines_not_null(spark):
    t = frames(
        spark,
        products=[product(1, "A", line="Books"), product(2, "B", line=None), product(3, "C", line=None)],
        categories=[("C1", "Books", "X", "Active"), ("C2", "Books", "Y", "Active"), ("C3", "books", "Z", "Active")],
    )
    rows = M.category_sales(t["products"], t["sales"], t["categories"])
    from salesmart.operators.keys import duplicate_keys

    dups = duplicate_keys(rows, M.CATEGORY_SALES_ORIGINAL_KEY).collect()
    assert [(r.category, r.row_count) for r in dups] == [("Books", 2)]


def test_clustered_write_round_trips_and_prunes_by_year(spark, scratch):
    days = [sale(f"O{i}", "P", 1, int(d.strftime("%Y%m%d"))) for i, d in enumerate(
        [dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 6, 1), dt.date(2024, 2, 29)])]
    days.append(sale("ON", "P", 1, None))
    daily = M.daily_sales(frames(spark, sales=days)["sales"])
    path = os.path.join(scratch, "daily")
    write_clustered(daily, path, "sales_date")
    assert as_set(read_clustered(spark, path)) == as_set(daily)
    ranged = read_clustered(spark, path, dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    assert {r.sales_date for r in ranged.collect()} == {dt.date(2023, 1, 1), dt.date(2023, 6, 1)}
    files = {os.path.basename(os.path.dirname(r.f)) for r in ranged.select(F.input_file_name().alias("f")).collect()}
    assert files == {"sales_date_year=2023"}
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "sales_date_year" in partition_filters and "2023" in partition_filters
    assert "PushedFilters: [" in plan and "sales_date" in plan.split("PushedFilters: ")[1].split("]")[0]


def test_upsert_extract_quarantines_rejects(spark):
    base = frames(spark, sales=[sale("O1", "P", 1)])["sales"]
    update = frames(spark, sales=[sale("O1", "P", 1, qty=7), sale("O2", "P", 1, 20230230)])["sales"]
    merged = upsert_extract(base, update).collect()
    assert [(r.sls_ord_num, r.sls_quantity) for r in merged] == [("O1", 7)]


def test_read_clustered_filters_both_ends(spark, scratch):
    df = spark.createDataFrame([(dt.date(2023, 1, 1), 1), (dt.date(2023, 1, 2), 2)], "sales_date date, v int")
    path = os.path.join(scratch, "x")
    write_clustered(df, path, "sales_date")
    got = read_clustered(spark, path, dt.date(2023, 1, 2), dt.date(2023, 1, 2)).collect()
    assert [r.v for r in got] == [2]
    assert read_clustered(spark, path).where(F.col("v") > 0).count() == 2


def test_clustered_write_spreads_a_hot_date_and_keeps_copies(spark, scratch):
    hot = dt.date(2023, 3, 1)
    rows = [(hot, i % 5) for i in range(4000)] + [(hot, 99)] * 500  # repeated identical rows
    rows += [(dt.date(2023, 1, 1), 1), (dt.date(2023, 12, 31), 2), (None, 3)]
    df = spark.createDataFrame(rows, "sales_date date, v int").repartition(4)
    path = os.path.join(scratch, "hot")
    write_clustered(df, path, "sales_date", files_per_year=8)
    back = read_clustered(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    hot_files = back.where(F.col("sales_date") == F.lit(hot)).select(F.input_file_name()).distinct().count()
    assert hot_files > 1
    # Every file still holds one contiguous date range, so min/max pruning stays tight.
    per_file = back.where(F.col("sales_date").isNotNull()).groupBy(F.input_file_name().alias("f")).agg(
        F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi")).collect()
    spans = sorted((r.lo, r.hi) for r in per_file)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_a_damaged_log_is_an_error_not_an_empty_log(spark, scratch):
    # A file that is no Parquet, made up for this test.
    os.makedirs(os.path.join(scratch, "_log"))
    with open(os.path.join(scratch, "_log", "part-0.parquet"), "w") as f:
        f.write("damaged")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        Warehouse(spark, scratch, register=False).log()


def test_a_merge_leaves_the_lines_of_an_order_in_place(spark):
    base = sales_rows(spark, [sale(f"O{i}", f"P{j}", i) for i in range(60) for j in range(4)])
    update = sales_rows(spark, [sale(f"O{i}", "P0", i, qty=5) for i in range(0, 60, 2)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    placed = by_order(base)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = upsert(placed, update).where("sls_quantity = 1").withColumn("part", F.spark_partition_id())
        parts = kept.groupBy("sls_ord_num").agg(F.count("part").alias("n"), F.count_distinct("part").alias("parts")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        placed.unpersist()
    assert sorted(r.n for r in parts) == [3] * 30 + [4] * 30
    assert {r.parts for r in parts} == {1}
