"""Market-basket analysis: frequent product pairs and association rules.

A basket is the set of distinct product keys on an order's lines.  Pairs are
counted Apriori-style: a pair can only be in ``min_orders`` baskets if both
of its products are, so baskets are first cut down to frequent products, and
only pairs of those are formed.  Pair counts are combined map-side right
after the self-join, so the shuffle carries one row per distinct pair per
task rather than one per basket.

A basket's pairs grow with the square of its size, so one huge basket (a
hot account ordering most of the catalogue) must not land in one task.
Baskets with more than ``split_items`` frequent products have their pair
grid cut into blocks by a hash of each product: a basket of n products in
``k = ceil(n / split_items)`` parts is joined as ``k * k`` tasks of at most
about ``split_items ** 2`` pairs each, and every pair still falls in
exactly one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col

# Baskets with more frequent products than this have their pairs formed in blocks.
SPLIT_BASKET_ITEMS = 2000


def baskets(sales: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs of lines with both values present."""
    return (
        sales.where(c("sls_ord_num").isNotNull() & c("sls_prd_key").isNotNull())
        .select(c("sls_ord_num").alias("order_id"), c("sls_prd_key").alias("item"))
        .distinct()
    )


def item_support(basket_items: DataFrame) -> DataFrame:
    """Number of baskets holding each product."""
    return basket_items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(basket_items: DataFrame, min_orders: int, split_items: int = SPLIT_BASKET_ITEMS) -> DataFrame:
    """Unordered product pairs (a < b) held by at least ``min_orders`` baskets."""
    frequent = item_support(basket_items).where(c("orders") >= min_orders).select("item")
    kept = basket_items.join(frequent, "item", "left_semi")
    # A basket holds at most one row per product, so even the hottest order
    # brings no more rows than the catalogue to the task that sizes it.
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    parts = F.greatest(F.lit(1), F.ceil(size / F.lit(split_items))).cast("int")
    tagged = kept.select("order_id", "item", parts.alias("_parts")).withColumn(
        "_block", F.pmod(F.xxhash64("item"), c("_parts")).cast("int")
    )
    every_block = F.explode(F.sequence(F.lit(0), c("_parts") - 1))
    # A product on the left sits in row block ``_block`` of every column block;
    # on the right in column block ``_block`` of every row block.  Ordinary
    # baskets have one part, so this is the plain self-join on the order.
    left = tagged.select(
        c("order_id"), c("item").alias("product_a"), c("_block").alias("_row"), every_block.alias("_col")
    )
    right = tagged.select(
        c("order_id").alias("_order"), c("item").alias("product_b"),
        every_block.alias("_row_r"), c("_block").alias("_col_r"),
    )
    pairs = left.join(
        right,
        (left["order_id"] == right["_order"])
        & (left["_row"] == right["_row_r"])
        & (left["_col"] == right["_col_r"])
        & (left["product_a"] < right["product_b"]),
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(c("orders_together") >= min_orders)
    )


def frequent_product_pairs(sales: DataFrame, min_orders: int = 50) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    return pair_counts(baskets(sales), min_orders)


def product_association_rules(sales: DataFrame, min_orders: int = 50) -> DataFrame:
    """Rules antecedent -> consequent with support, confidence and lift.

    Every frequent pair gives two rules.  ``N`` is the number of distinct
    order numbers; it is a single aggregate computed before the rules.
    """
    items = baskets(sales)
    total_orders = sales.where(c("sls_ord_num").isNotNull()).agg(F.count_distinct("sls_ord_num")).first()[0]
    pairs = pair_counts(items, min_orders)
    both_ways = pairs.select(
        c("product_a").alias("antecedent"), c("product_b").alias("consequent"), "orders_together"
    ).unionByName(
        pairs.select(c("product_b").alias("antecedent"), c("product_a").alias("consequent"), "orders_together")
    )
    support = item_support(items)
    ante = support.select(c("item").alias("antecedent"), c("orders").alias("n_antecedent"))
    cons = support.select(c("item").alias("consequent"), c("orders").alias("n_consequent"))
    n = F.lit(float(total_orders or 0))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    confidence = c("orders_together") / c("n_antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        "orders_together",
        (c("orders_together") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence * n / c("n_consequent")).alias("lift"),
    )
