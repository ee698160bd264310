"""The sales cube against totals counted level by level.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from itertools import product

from helpers import as_set

from salesmart.plans.cube import sales_cube

LINES = "order_number string, customer_id long, order_date date, product_line string, country_code string, quantity int, revenue long"


def test_every_level_counts_its_own_lines_orders_and_buyers(spark):
    rng = random.Random(2)
    dates = [None, dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = [
        (rng.choice([None, "A", "B", "C", "D"]), rng.choice([None, 1, 2, 3]), rng.choice(dates), rng.choice([None, "x", "y"]), rng.choice([None, "DE"]), rng.choice([None, 1, 2]), rng.choice([None, 5]))
        for _ in range(60)
    ]
    groups = defaultdict(list)
    for row in rows:
        year, month = (row[2].year, row[2].month) if row[2] else (None, None)
        times = [("all", None, None), ("year", year, None), ("month", year, month)]
        for (time, *when), (line, of), (country, where) in product(times, [("all", None), ("line", row[3])], [("all", None), ("country", row[4])]):
            groups[time, line, country, *when, of, where].append(row)

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    want = {
        (*key, len(g), len({r[0] for r in g} - {None}), len({r[1] for r in g} - {None}), total(r[5] for r in g), total(r[6] for r in g))
        for key, g in groups.items()
    }
    assert as_set(sales_cube(spark.createDataFrame(rows, LINES))) == want
    assert sales_cube(spark.createDataFrame([], LINES)).count() == 0


def test_lines_are_not_repeated_for_every_level(spark):
    plan = sales_cube(spark.createDataFrame([("A", 1, dt.date(2024, 1, 1), "x", "DE", 1, 5)], LINES))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
