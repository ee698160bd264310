"""Customer history, rolling buyers and files clustered by date and customer.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from conftest import data_dir
from helpers import as_set, customer, frames, sale

from salesmart import schemas as S
from salesmart.plans.history import buyers_between, customer_days, customer_history, rolling_buyers
from salesmart.plans.silver import clean_sales
from salesmart.sources.extracts import read_extract
from salesmart.warehouse.clustering import date_steps, read_by_date_and_customer, write_by_date_and_customer

D = dt.date


def history(spark, customers, places):
    found = customer_history(
        spark.createDataFrame(customers, S.CUSTOMERS_SCHEMA), spark.createDataFrame(places, S.CUSTOMER_LOCATIONS_SCHEMA)
    )
    return {(r["customer_id"], r["valid_from"], r["valid_to"], r["marital_status"], r["country_code"]) for r in found.collect()}


CUSTOMERS = [
    customer(1, "K1", marital="S", created=D(2020, 1, 1)),
    customer(1, "K1", marital=" S ", created=D(2020, 6, 1)),  # nothing new
    customer(1, "K1", marital="M", created=D(2021, 1, 1)),
    customer(1, "K1", marital="Q", created=D(2021, 1, 1)),  # the lower of two records of one date counts
    customer(2, "K2", marital="", created=None),
    customer(2, "K2", marital="M", created=D(2022, 1, 1)),
    customer(None, "K3"),
]
PLACES = [("K1", "de", D(2019, 1, 1)), ("K1", " FR", D(2020, 9, 1)), ("K1", "DE", D(2020, 9, 1)), ("K1", "US", D(2021, 1, 1)), ("K2", "AT", None), ("k1", "XX", None), ("K1", " ", D(2023, 1, 1))]
PERIODS = {
    (1, D(2020, 1, 1), D(2020, 12, 31), "S", "DE"),
    (1, D(2021, 1, 1), None, "M", "US"),
    (2, None, D(2021, 12, 31), None, "AT"),
    (2, D(2022, 1, 1), None, "M", "AT"),
}


def test_periods_merge_records_and_countries(spark):
    assert history(spark, CUSTOMERS, PLACES) == PERIODS
    assert history(spark, CUSTOMERS, []) == {(*row[:4], None) for row in PERIODS}
    assert history(spark, [], PLACES) == set()


def test_late_and_repeated_extracts_give_the_same_history(spark):
    rng = random.Random(3)
    for _ in range(2):
        customers, places = (rng.sample(rows * 2, 2 * len(rows)) for rows in (CUSTOMERS, PLACES))
        assert history(spark, customers, places) == PERIODS


def test_rolling_buyers_equal_a_count_over_each_window(spark):
    rng = random.Random(4)
    start = D(2023, 12, 1)
    bought = [(start + dt.timedelta(rng.choice([rng.randint(0, 40), rng.randint(0, 800)])), rng.choice([1, 1, 2, 3, 4, 5])) for _ in range(120)]
    rows = [sale("O", "P", who, int(day.strftime("%Y%m%d"))) for day, who in bought] * 2 + [sale("O", "P", None), sale("O", "P", 9, None)]
    days = customer_days(frames(spark, sales=rows)["sales"])
    got = {tuple(r) for r in rolling_buyers(days).collect()}
    assert got == {
        (day, *[len({who for at, who in bought if day - dt.timedelta(size) < at <= day}) for size in (1, 7, 30, 365)]) for day, _ in bought
    }
    assert buyers_between(days, D(2024, 1, 1), D(2024, 3, 31)).first()[0] == len({w for d, w in bought if D(2024, 1, 1) <= d <= D(2024, 3, 31)})


def test_reads_by_date_or_customer_open_few_files_and_lose_no_row(spark, scratch):
    lines = clean_sales(read_extract(spark, data_dir("sf0.01"), S.SALES)).cache()
    path = f"{scratch}/lines"
    write_by_date_and_customer(lines, path, files=64)
    everything = read_by_date_and_customer(spark, path)
    total = len(everything.inputFiles())
    assert total >= 60 and Counter(everything.collect()) == Counter(lines.collect())

    common = lines.groupBy("customer_id").count().orderBy("count", ascending=False).collect()
    day = D(2022, 12, 20)
    for who in (common[0][0], common[3][0], common[-1][0], -5):
        for restriction in ({"customer": who}, {"start": day, "end": day}, {"start": day, "customer": who}, {"end": day}):
            found = read_by_date_and_customer(spark, path, **restriction)
            want = [
                r
                for r in lines.collect()
                if ("customer" not in restriction or r["customer_id"] == who)
                and ("start" not in restriction or (r["order_date"] is not None and r["order_date"] >= day))
                and ("end" not in restriction or (r["order_date"] is not None and r["order_date"] <= day))
            ]
            assert Counter(found.collect()) == Counter(want)
            if restriction == {"start": day, "end": day} or (restriction == {"customer": who} and who != common[0][0]):
                assert len(found.inputFiles()) <= total / 3
    lines.unpersist()


def test_clustering_a_table_without_rows_dates_or_customers(spark, scratch):
    rows = clean_sales(frames(spark, sales=[sale("A", "P", None, None), sale("B", "P", 1, None), sale("C", "P", None)])["sales"])
    write_by_date_and_customer(rows, f"{scratch}/some")
    assert as_set(read_by_date_and_customer(spark, f"{scratch}/some")) == as_set(rows)
    assert [r["order_number"] for r in read_by_date_and_customer(spark, f"{scratch}/some", customer=1).collect()] == ["B"]
    assert [r["order_number"] for r in read_by_date_and_customer(spark, f"{scratch}/some", start=D(1900, 1, 1)).collect()] == ["C"]
    write_by_date_and_customer(rows.limit(0), f"{scratch}/none")
    assert read_by_date_and_customer(spark, f"{scratch}/none").count() == 0


def test_date_steps_hold_about_as_many_lines_each(spark):
    lines = spark.range(4096).selectExpr("date_add(date'2020-01-01', cast(id div 4 as int)) as order_date", "id as customer_id")
    steps = date_steps(lines.union(lines.limit(9).selectExpr("cast(null as date)", "customer_id")))
    held = Counter(r["_date_place"] for r in steps.collect())
    assert steps.count() == 1024 and len(held) == 256 and set(held.values()) == {4}
