"""Loading CSV deliveries, building the whole warehouse and refreshing changed periods.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from helpers import as_set, customer, frames, product, sale

from salesmart import schemas as S
from salesmart.plans import marts as M
from salesmart.plans.quality import column_profile
from salesmart.sources.extracts import read_extract_uri

AS_OF = dt.date(2025, 1, 1)


def csv_file(folder, name, text):
    path = f"{folder}/{name}.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_text_arrives_unchanged(spark, scratch):
    path = csv_file(
        scratch,
        S.CATEGORIES,
        'id,cat,subcat,maintenance\n"A,1"," lead, trail ","two\nlines\r\nand ""quotes""",back\\slash\n'
        'B,24" pipe,"\\""x\\",  \n,"",#,Жук\n',
    )
    rows = read_extract_uri(spark, path, S.CATEGORIES, "csv")
    assert as_set(rows) == {
        ("A,1", " lead, trail ", 'two\nlines\r\nand "quotes"', "back\\slash"),
        ("B", '24" pipe', '\\"x\\', "  "),
        (None, None, "#", "Жук"),
    }


@pytest.mark.parametrize(
    "text",
    [
        "cid,born,gen\nK,2000-01-01,M\n",
        "cid,gen,bdate\nK,M,2000-01-01\n",
        "cid,bdate\nK,2000-01-01\n",
        "cid,bdate,gen\nK,2000-02-30,M\n",
        "cid,bdate,gen\nK,soon,M\n",
    ],
)
def test_a_wrong_header_or_value_fails_the_load(spark, scratch, text):
    path = csv_file(scratch, S.DEMOGRAPHICS, text)
    with pytest.raises(Exception):
        read_extract_uri(spark, path, S.DEMOGRAPHICS, "csv").collect()


def small_tables(spark):
    return frames(
        spark,
        sales=[sale("O1", "P1", 1, price=10), sale("O1", "P2", 1, price=5), sale("O2", "P1", 2, price=7), sale("O3", "P1", 9, order_dt=20240301, price=1)],
        customers=[customer(1), customer(2), customer(3, first="x" * 51)],
        products=[product(1, "P1"), product(2, "P1", cost=60), product(3, "P2", line="Toys")],
        categories=[("1", "Books", "Novels", "Active"), ("2", "Books", "Comics", "Active")],
    )


def random_lines(rng, n, orders):
    dates = [None, 20231231, 20240101, 20240115, 20240201, 20240315]
    return [sale(f"O{rng.randint(1, orders)}", f"P{rng.randint(1, 3)}", rng.randint(1, 4), rng.choice(dates), rng.randint(1, 3)) for _ in range(n)]
