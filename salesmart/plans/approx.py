"""Approximate and sampled reports for fast exploration of large sales tables.

Each uses a bounded-memory Spark aggregate (HyperLogLog++ for distinct
counts, the Greenwald-Khanna sketch behind ``percentile_approx`` for
quantiles, the Karp-Shenker-Papadimitriou counter behind ``freqItems`` for
heavy hitters) or a Bernoulli sample, so the cost no longer depends on how
many distinct values a hot group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dates import with_order_date

c = F.col

# Registers of a buyer sketch are 2 to this power; the relative error is about 0.8 percent.
DISTINCT_LOG_REGISTERS = 14
# Smallest support that freqItems accepts.
LEAST_SUPPORT = 1e-4
# Accuracy parameter of percentile_approx: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_daily(sales: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct buying customers per order date (NULL dates one row).

    One pass over the sales keeps a sketch of the customers of each date.  A
    sketch stays small and exact while a date has few customers and grows to
    a fixed size at most, so every date is treated alike.
    """
    sketch = F.hll_sketch_agg("sls_cust_id", log_registers)
    dated = with_order_date(sales).groupBy(c("order_date").alias("sales_date"))
    return dated.agg(F.hll_sketch_estimate(sketch).alias("approx_customers"))


def approx_heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines.

    ``freqItems`` finds, in one pass with memory bounded by ``1/support``
    counters per partition, a candidate set that contains every product above
    the support.  The support is set below ``share`` so that no true heavy
    hitter is missed; a ``share`` too small for that is refused.  A second pass counts every candidate exactly and all
    other lines as one group, so the grand total comes from the same pass;
    its result has at most ``1/support + 1`` rows, and the cut at ``share``
    of the total runs over that bounded result.
    """
    empty = sales.sparkSession.createDataFrame([], "prd_key string, approx_lines bigint")
    support = share * 0.5
    if support < LEAST_SUPPORT:
        raise ValueError(f"share must be at least {2 * LEAST_SUPPORT}")
    found = sales.stat.freqItems(["sls_prd_key"], support).first()[0]
    candidates = [k for k in found if k is not None]
    if not candidates:
        return empty
    key = F.when(c("sls_prd_key").isin(candidates), c("sls_prd_key"))
    counts = sales.groupBy(key.alias("prd_key")).agg(F.count(F.lit(1)).alias("approx_lines"))
    total = F.sum("approx_lines").over(Window.partitionBy())
    return (
        counts.select("prd_key", "approx_lines", total.alias("_total"))
        .where(c("prd_key").isNotNull() & (c("approx_lines") >= F.lit(share) * c("_total")))
        .drop("_total")
    )


def approx_revenue_quantiles_by_line(
    sales: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per product line.

    Sales are inner-joined to every matching product row, so versions count
    once each.  ``n`` is exact.
    """
    prods = products.select("prd_key", "prd_line")
    joined = sales.where(c("sls_sales").isNotNull()).join(
        prods, sales["sls_prd_key"] == prods["prd_key"], "inner"
    )
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy(c("prd_line").alias("product_line")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "product_line",
        "n",
        c("q")[0].cast("int").alias("p50"),
        c("q")[1].cast("int").alias("p90"),
        c("q")[2].cast("int").alias("p99"),
    )


def sampled_monthly_revenue(sales: DataFrame, fraction: float = 0.1, seed: int = 20250101) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of sales lines.

    Each line is kept with probability ``fraction``.  The estimate is the
    sampled total divided by the fraction (Horvitz-Thompson), with its
    estimated standard error ``sqrt((1 - f) / f^2 * sum(y^2))`` over the
    sampled lines.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = with_order_date(sales).sample(withReplacement=False, fraction=fraction, seed=seed)
    y = c("sls_sales").cast("double")
    monthly = sample.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum(y).alias("sampled_revenue"),
        F.sum(y * y).alias("sampled_square_sum"),
    )
    f = float(fraction)
    return monthly.select(
        "order_year",
        "order_month",
        F.lit(f).alias("sample_fraction"),
        "sampled_lines",
        (c("sampled_lines") / f).alias("estimated_lines"),
        (c("sampled_revenue") / f).alias("estimated_revenue"),
        F.sqrt(c("sampled_square_sum") * ((1 - f) / (f * f))).alias("revenue_standard_error"),
    )
