"""Sales totals at every level of time, product line and customer country."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col

GROUPS = ["order_year", "order_month", "product_line", "country_code"]

# A group's place holds the numbers of its month, line and country, side by side.
# Each level keeps only some of these bits, so equal places are one group there.
VALUE_BITS = 22
COUNTRY = (1 << VALUE_BITS) - 1
LINE = COUNTRY << VALUE_BITS
MONTH = ((1 << 18) - 1) << 2 * VALUE_BITS
YEAR = MONTH - (15 << 2 * VALUE_BITS)
TIME_LEVELS = {"all": 0, "year": YEAR, "month": MONTH}
LINE_LEVELS = {"all": 0, "line": LINE}
COUNTRY_LEVELS = {"all": 0, "country": COUNTRY}
LEVELS = list(product(TIME_LEVELS, LINE_LEVELS, COUNTRY_LEVELS))
KEPT_BITS = [TIME_LEVELS[time] | LINE_LEVELS[line] | COUNTRY_LEVELS[country] for time, line, country in LEVELS]


def _numbered(lines: DataFrame, name: str) -> DataFrame:
    """Add ``_<name>``, a number for each value of a column that has few of them, NULL included."""
    values = lines.select(c(name).alias("_value")).distinct().withColumn(f"_{name}", F.row_number().over(Window.orderBy("_value")))
    return lines.join(F.broadcast(values), c(name).eqNullSafe(c("_value"))).drop("_value")


def _placed(lines: DataFrame) -> DataFrame:
    """Lines with their four group columns and ``place``."""
    dated = lines.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    month = F.coalesce(c("order_year") * 16 + c("order_month"), F.lit(0)).cast("long")
    line, country = c("_product_line").cast("long"), c("_country_code").cast("long")
    place = F.shiftleft(month, 2 * VALUE_BITS).bitwiseOR(F.shiftleft(line, VALUE_BITS)).bitwiseOR(country)
    return _numbered(_numbered(dated, "product_line"), "country_code").withColumn("place", place)


def _different(placed: DataFrame, column: str, name: str) -> DataFrame:
    """The exact number of different values of a column in each group of each level.

    The places of each value are brought together once; every level then
    counts the value once for each group that they fall into.
    """
    places = placed.where(c(column).isNotNull()).groupBy(column).agg(F.collect_set("place").alias("places"))

    def groups(bits: int) -> Column:
        return F.array_distinct(F.transform("places", lambda place: place.bitwiseAND(F.lit(bits).cast("long"))))

    levels = places.select(F.posexplode(F.array(*map(groups, KEPT_BITS))).alias("level", "groups"))
    return levels.select("level", F.explode("groups").alias("group")).groupBy("level", "group").agg(F.count(F.lit(1)).alias(name))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Totals of flat sales lines for all combinations of levels.

    A group column is NULL where its level is 'all', and elsewhere for an
    unknown date, line or country.  Orders and buyers are counted exactly at
    every level, so they do not add up.  No lines give no rows.

    Lines are summed once, at the finest level, and these sums are added up
    for the others.
    """
    placed = _placed(lines)
    finest = placed.groupBy("place", *GROUPS).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    groups = F.array(*[c("place").bitwiseAND(F.lit(bits).cast("long")) for bits in KEPT_BITS])
    totals = finest.select("*", F.posexplode(groups).alias("level", "group")).groupBy("level", "group").agg(
        *[F.min(name).alias(name) for name in GROUPS], *[F.sum(name).alias(name) for name in ("lines", "quantity", "revenue")]
    )
    for column, name in (("order_number", "orders"), ("customer_id", "buyers")):
        totals = totals.join(_different(placed, column, name), ["level", "group"], "left")

    level = [F.element_at(F.array(*map(F.lit, names)), c("level") + 1) for names in zip(*LEVELS, strict=True)]
    named = totals.withColumns(dict(zip(("time_level", "line_level", "country_level"), level, strict=True)))
    return named.select(
        "time_level",
        "line_level",
        "country_level",
        F.when(c("time_level") != "all", c("order_year")).alias("order_year"),
        F.when(c("time_level") == "month", c("order_month")).alias("order_month"),
        F.when(c("line_level") != "all", c("product_line")).alias("product_line"),
        F.when(c("country_level") != "all", c("country_code")).alias("country_code"),
        "lines",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        "quantity",
        "revenue",
    )
