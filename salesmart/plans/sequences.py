"""Products that customers buy one after another.

Frequent sequences grow from their prefixes: for each customer and prefix only
the earliest date on which it can end is kept, and a longer sequence needs a
later purchase of the next product.  Only products and pairs that are frequent
themselves are tried, since a sequence is never more frequent than its parts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import yyyymmdd_to_date

c = F.col


def purchase_days(sales: DataFrame) -> DataFrame:
    """The dates on which each customer bought each product, as one ascending list.

    A customer with very many lines has one row per product, with at most one
    entry per calendar date.  Lines without customer, product or date are left
    out; a non-NULL order date that is not a real date fails the job.
    """
    lines = sales.select(c("sls_cust_id").alias("customer"), c("sls_prd_key").alias("product"), yyyymmdd_to_date("sls_order_dt").alias("day"))
    return lines.dropna().groupBy("customer", "product").agg(F.array_sort(F.collect_set("day")).alias("days"))


def purchase_sequences(bought: DataFrame, least_share: str = "0.02") -> DataFrame:
    """Sequences of two and three products, each bought on a later date, that enough customers follow.

    ``bought`` comes from :func:`purchase_days` and is read several times, so
    it should be a stored table.  ``least_share`` is the share of all
    customers that must follow a sequence, as exact decimal text.
    """
    customers = bought.select("customer").distinct().count()
    least = max(1, math.ceil(Fraction(least_share) * customers))

    def frequent(followers: DataFrame, *products: str) -> DataFrame:
        """How many customers follow each sequence; one row of ``followers`` per customer and sequence."""
        return followers.groupBy(*products).agg(F.count(F.lit(1)).alias("customers")).where(c("customers") >= least)

    singles = frequent(bought, "product")
    usual = bought.join(singles.select("product"), "product", "left_semi")
    first = usual.select("customer", c("product").alias("first_product"), c("days")[0].alias("end"))
    then = usual.select("customer", c("product").alias("second_product"), "days")
    later = F.filter("days", lambda day: day > c("end"))
    pairs = first.join(then, "customer").select("customer", "first_product", "second_product", F.try_element_at(later, F.lit(1)).alias("end"))
    pairs = pairs.where("end is not null")
    pair_counts = frequent(pairs, "first_product", "second_product")

    follow = pair_counts.select(c("first_product").alias("second_product"), c("second_product").alias("third_product"))
    begun = pairs.join(pair_counts.drop("customers"), ["first_product", "second_product"], "left_semi")
    last = usual.select("customer", c("product").alias("third_product"), F.element_at("days", -1).alias("last"))
    triples = begun.join(follow, "second_product").join(last, ["customer", "third_product"]).where("last > end")
    triple_counts = frequent(triples, "first_product", "second_product", "third_product")

    of_first = singles.select(c("product").alias("first_product"), c("customers").alias("before"))
    of_pair = pair_counts.withColumnRenamed("customers", "before")
    found = pair_counts.withColumn("third_product", F.lit(None).cast("string")).join(of_first, "first_product")
    found = found.unionByName(triple_counts.join(of_pair, ["first_product", "second_product"]))
    return found.select(
        "first_product",
        "second_product",
        "third_product",
        "customers",
        (c("customers") / F.lit(customers)).alias("support"),
        (c("customers") / c("before")).alias("confidence"),
    )
