"""Customers over time: what was known of each of them when, and how many were buying."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import yyyymmdd_to_date
from salesmart.operators.ranking import order_key

c = F.col

ATTRIBUTES = {
    "customer_key": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "gender": "cst_gndr",
    "marital_status": "cst_marital_status",
}
WINDOW_DAYS = (1, 7, 30, 365)


def _filled(name: str) -> Column:
    return F.nullif(F.trim(c(name)), F.lit(""))


def customer_history(customers: DataFrame, customer_locations: DataFrame) -> DataFrame:
    """One row per customer and longest period in which neither record nor country changes.

    A record holds from its create date until the customer's next one, and a
    country from its ``since`` date in the same way; no date means since ever.
    Of several records of one date the lowest counts, of several countries the
    lowest code.  The history begins with the first record.  It depends only
    on the set of rows, so extracts may arrive late, repeatedly or in any
    order: rebuilding from all of them gives the same periods.
    """
    known = customers.where("cst_id is not null")
    fields = [part.alias(f"_{i}_{j}") for i, name in enumerate(ATTRIBUTES.values()) for j, part in enumerate(order_key(_filled(name)))]
    records = known.groupBy("cst_id", c("cst_create_date").alias("day")).agg(F.min(F.struct(*fields)).alias("record"))
    records = records.select("cst_id", "day", "record", F.lit(None).cast("string").alias("country"))

    places = customer_locations.select("cid", F.upper(_filled("loc")).alias("country"), c("since").alias("day")).where("country is not null")
    located = known.select("cst_id", "cst_key").distinct().join(places, c("cst_key") == c("cid"))
    countries = located.groupBy("cst_id", "day").agg(F.min("country").alias("country"))
    countries = countries.select("cst_id", "day", F.lit(None).cast(records.schema["record"].dataType).alias("record"), "country")

    # One row per customer and date on which anything was learnt.
    dates = records.unionByName(countries).groupBy("cst_id", "day").agg(F.max("record").alias("record"), F.max("country").alias("country"))
    in_order = Window.partitionBy("cst_id").orderBy(c("day").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = dates.select(
        "cst_id", "day", F.last("record", ignorenulls=True).over(so_far).alias("record"), F.last("country", ignorenulls=True).over(so_far).alias("country")
    ).where("record is not null")
    state = F.struct("record", "country")
    changed = states.withColumn("before", F.lag(state).over(in_order)).where(~c("before").eqNullSafe(state))
    values = [c(f"record._{i}_1").alias(name) for i, name in enumerate(ATTRIBUTES)]
    return changed.select(
        c("cst_id").alias("customer_id"),
        c("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"),
        *values,
        c("country").alias("country_code"),
    )


def customer_days(sales: DataFrame) -> DataFrame:
    """The customers of each order date, once each; lines without a customer or date are left out.

    A non-NULL order date that is not a real date fails the job.
    """
    days = sales.select(yyyymmdd_to_date("sls_order_dt").alias("sales_date"), c("sls_cust_id").alias("customer_id"))
    return days.where("sales_date is not null and customer_id is not null").distinct()


def buyers_between(days: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """The exact number of different customers in a period, from :func:`customer_days`."""
    return days.where(c("sales_date").between(start, end)).agg(F.count_distinct("customer_id").alias("buyers"))


def rolling_buyers(days: DataFrame) -> DataFrame:
    """Different customers in the last 1, 7, 30 and 365 days up to each sales date, from :func:`customer_days`.

    A purchase counts in the windows that end from its own day until the
    window has passed or the customer buys again.  So each customer's day adds
    one customer on one date and takes them away on another, and a running sum
    over the dates gives exact counts.  No window is joined or counted anew.
    """
    again = F.lead("sales_date").over(Window.partitionBy("customer_id").orderBy("sales_date"))
    steps = []
    for size in WINDOW_DAYS:
        gone = F.least(F.date_add("sales_date", size), c("again"))
        steps += [F.struct(c("sales_date").alias("day"), F.lit(size).alias("size"), F.lit(1).alias("step"))]
        steps += [F.struct(gone.alias("day"), F.lit(size).alias("size"), F.lit(-1).alias("step"))]
    changes = days.withColumn("again", again).select("sales_date", F.inline(F.array(*steps)))
    # One row per calendar date, so a running sum over all of them stays small at any scale.
    by_day = changes.groupBy("day").agg(
        F.bool_or(c("step") > 0).alias("sold"), *[F.sum(F.when(c("size") == size, c("step")).otherwise(0)).alias(f"_{size}") for size in WINDOW_DAYS]
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = by_day.select(c("day").alias("sales_date"), "sold", *[F.sum(f"_{size}").over(running).alias(f"buyers_{size}d") for size in WINDOW_DAYS])
    return counted.where("sold").drop("sold")
