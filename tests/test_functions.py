import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import dates as D
from salesmart.functions import labels as L
from salesmart.functions.numeric import exact_ratio, truncating_div


def one(spark, expr, schema="v int", rows=((1,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("x")).collect()


def test_yyyymmdd_parsing_valid_and_null(spark):
    rows = [(20240229,), (None,), (19991231,)]
    got = [r.x for r in one(spark, D.yyyymmdd_to_date("v"), rows=rows)]
    assert got == [dt.date(2024, 2, 29), None, dt.date(1999, 12, 31)]


@pytest.mark.parametrize("bad", [20230230, 0, 2023011, 20241301, 123456789])
def test_invalid_dates_fail_strict_and_null_lenient(spark, bad):
    assert one(spark, D.yyyymmdd_to_date("v", strict=False), rows=[(bad,)])[0].x is None
    with pytest.raises(Exception, match="invalid yyyymmdd"):
        one(spark, D.yyyymmdd_to_date("v"), rows=[(bad,)])


def test_day_of_week_counts_from_sunday(spark):
    # 2024-01-07 was a Sunday, 2024-01-13 a Saturday.
    rows = [(dt.date(2024, 1, 7),), (dt.date(2024, 1, 13),)]
    got = one(spark, D.day_of_week("v"), schema="v date", rows=rows)
    assert [r.x for r in got] == [0, 6]
    names = one(spark, D.day_name(F.col("v")), rows=[(0,), (3,), (6,), (None,)])
    assert [r.x for r in names] == ["Sunday", "Wednesday", "Saturday", None]


def test_month_name_is_padded_to_nine(spark):
    got = [r.x for r in one(spark, D.month_name("v"), rows=[(5,), (9,), (None,)])]
    assert got == ["May      ", "September", None]


def test_age_in_completed_years_with_leap_birthday(spark):
    rows = [(dt.date(2000, 2, 29),)]
    df = spark.createDataFrame(rows, "b date")
    before = df.select(D.age_years("b", dt.date(2023, 2, 28))).first()[0]
    after = df.select(D.age_years("b", dt.date(2023, 3, 1))).first()[0]
    future = spark.createDataFrame([(dt.date(2030, 6, 1),)], "b date").select(D.age_years("b", dt.date(2025, 1, 1))).first()[0]
    assert (before, after) == (22, 23)
    assert future == -5


def test_exact_ratio_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (100, 20001), (5, 0), (None, 3), (2, 3)]
    got = [r.x for r in one(spark, exact_ratio(F.col("n"), F.col("d"), 2), schema="n long, d long", rows=rows)]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), None, None, Decimal("0.67")]
    one_place = one(spark, exact_ratio(F.col("n"), F.col("d"), 1), schema="n long, d long", rows=[(1, 4), (-3, 4)])
    assert [r.x for r in one_place] == [Decimal("0.3"), Decimal("-0.8")]


def test_truncating_division_toward_zero_and_zero_divisor(spark):
    rows = [(7, 2), (-7, 2), (150, 100), (5, 0)]
    got = [r.x for r in one(spark, truncating_div(F.col("n"), F.col("d")), schema="n long, d long", rows=rows)]
    assert got == [3, -3, 1, None]


def test_spend_tiers_strict_and_inclusive(spark):
    rows = [(100000,), (100001,), (5000,), (4999,), (None,)]
    strict = [r.x for r in one(spark, L.spend_tier_strict("v"), schema="v long", rows=rows)]
    incl = [r.x for r in one(spark, L.spend_tier_inclusive("v"), schema="v long", rows=rows)]
    assert strict == ["Premium", "VIP", "Standard", "Standard", "Standard"]
    assert incl == ["VIP", "VIP", "Standard", "New/Low", "New/Low"]


def test_age_bands_null_and_minors(spark):
    rows = [(17,), (24,), (25,), (54,), (55,), (None,)]
    five = [r.x for r in one(spark, L.age_group_5("v"), rows=rows)]
    four = [r.x for r in one(spark, L.age_group_4("v"), rows=rows)]
    assert five == ["18-24", "18-24", "25-34", "45-54", "55+", "55+"]
    assert four == ["18-29", "18-29", "18-29", "50+", "50+", "50+"]


def test_season_and_buyer_type(spark):
    months = [r.x for r in one(spark, L.season("v"), rows=[(12,), (2,), (3,), (8,), (11,), (None,)])]
    assert months == ["Winter", "Winter", "Spring", "Summer", "Autumn", None]
    buyers = [r.x for r in one(spark, L.buyer_type("v"), rows=[(6,), (5,), (3,), (2,), (None,)])]
    assert buyers == ["Bulk Buyer", "Regular Buyer", "Regular Buyer", "Single Buyer", "Single Buyer"]


def test_product_status_compares_with_midnight(spark):
    as_of = D.as_of_column(dt.date(2024, 6, 1))
    rows = [
        (dt.datetime(2020, 1, 1), dt.datetime(2024, 6, 1, 23, 59, 59)),
        (dt.datetime(2020, 1, 1), dt.datetime(2024, 5, 31, 23, 59, 59)),
        (dt.datetime(2024, 6, 2), None),
        (None, None),
        (dt.datetime(2024, 7, 1), dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(L.product_status("s", "e", as_of)).collect()]
    assert got == ["Active", "Discontinued", "Not Started", "Active", "Discontinued"]
