"""Purchase sequences, matching of misspelt contacts, folded stream totals and the forecast's history.

All rows are made up for the tests.
"""

import glob
import itertools
import random
from collections import Counter, defaultdict

import pytest
from helpers import as_set, frames, sale

from salesmart import schemas as S
from salesmart.operators.matching import match_people
from salesmart.plans.sequences import purchase_days, purchase_sequences
from salesmart.streaming.folding import FoldedTotals
from salesmart.streaming.sales_streams import stream_product_days


def followers(rows, length):
    """Customers who follow each sequence, by trying all of them."""
    days = defaultdict(set)
    for _, item, who, day, *_ in rows:
        if item and who and day:
            days[who].add((day, item))
    found = defaultdict(set)
    for who, visits in days.items():
        for steps in itertools.permutations(visits, length):
            if all(a[0] < b[0] for a, b in itertools.pairwise(steps)):
                found[tuple(item for _, item in steps)].add(who)
    return Counter({items: len(who) for items, who in found.items()}), len(days)


@pytest.mark.parametrize("share", ["0.2", "0.3"])
def test_sequences_equal_trying_all(spark, share):
    rng = random.Random(8)
    rows = [sale("O", rng.choice(["a", "b", "c", "d", None]), rng.choice([None, *range(1, 11)]), rng.choice([None, *range(20240101, 20240108)])) for _ in range(90)]
    rows += rows[:20]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in purchase_sequences(purchase_days(frames(spark, sales=rows)["sales"]), share).collect()}
    (one, n), (two, _), (three, _) = (followers(rows, length) for length in (1, 2, 3))
    want = {(*items, None, k): (k / n, k / one[items[:1]]) for items, k in two.items() if k >= float(share) * n}
    want |= {(*items, k): (k / n, k / two[items[:2]]) for items, k in three.items() if k >= float(share) * n}
    assert got == want and any(items[2] for items in got)


def test_sequences_without_sales(spark):
    assert purchase_sequences(purchase_days(frames(spark)["sales"])).count() == 0


def test_contacts_find_their_customers_despite_one_slip_in_key_and_name(spark):
    customers = [(1, "CST-000011", "Anna Berg"), (2, "CST-000012", "Anna Berg"), (3, "CST-000013", "Жанна Орлова"), (4, None, "No Key"), (5, "CST-000050", "Twin One"), (6, "CST-000060", "Twin One")]
    contacts = {
        10: (" cst-000011 ", "anna berg", 1),
        11: ("CST-00012", "Ana Berg", 2),
        12: ("CST-000031", "Жанна Олрова", 3),  # both swapped
        13: ("CST-000013", "Шанна Орлова", 3),
        14: ("CST-000013", "Bert Moos", None),
        15: ("CST-990011", "Anna Berg", None),
        16: (None, "No Key", None),
        17: ("CST-0000x0", "Twin One", None),  # fits two customers equally well
    }
    found = match_people(
        spark.createDataFrame([(i, key, name) for i, (key, name, _) in contacts.items()], "contact_id long, key string, name string"),
        spark.createDataFrame(customers, "customer_id long, key string, name string"),
    )
    assert as_set(found) == {(i, match) for i, (_, _, match) in contacts.items()}


def test_contacts_are_compared_by_signatures_that_travel_without_texts(spark):
    contacts = spark.createDataFrame([(1, "CST-000011", "Anna Berg")], "contact_id long, key string, name string")
    matched = match_people(contacts, contacts.withColumnRenamed("contact_id", "customer_id"))
    plan = matched._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [line for line in plan if "Exchange hashpartitioning(_signature" in line]
    assert len(shuffled) == 2 and any("SortMergeJoin [_signature" in line for line in plan)


def totals(rows):
    found = defaultdict(lambda: [0, None, None])
    for _, item, _, day, _, _, revenue, quantity, _ in rows:
        key = (str(day) if day else None, item)
        found[key][0] += 1
        for i, value in ((1, quantity), (2, revenue)):
            if value is not None:
                found[key][i] = (found[key][i] or 0) + value
    return {(*key, *values) for key, values in found.items()}


def shown(table):
    return {(r["sales_date"] and r["sales_date"].strftime("%Y%m%d"), *tuple(r)[1:]) for r in table.read().collect()}


def test_folded_totals_survive_stops_at_any_step(spark, scratch, monkeypatch):
    rng = random.Random(9)
    landing, root, rows, stops = f"{scratch}/landing", f"{scratch}/run", [], 0
    enter = FoldedTotals._enter

    def interruption(step, written):
        """Stops at the first or second state of a run, which is a batch's or a folding's, before or after it is written."""
        seen = itertools.count(1)

        def interrupted(self, state):
            stop = next(seen) == step
            if written or not stop:
                enter(self, state)
            if stop:
                raise RuntimeError("stopped")
            return state

        return interrupted

    for where in [(1, False), (1, True), (2, False), (2, True)] * 2:
        lines = [sale("O", rng.choice(["a", "b", None]), 1, rng.choice([None, 20240101, 20240102]), qty=rng.choice([None, 1, 2])) for _ in range(6)]
        rows += lines
        spark.createDataFrame(lines, S.SALES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        monkeypatch.setattr(FoldedTotals, "_enter", interruption(*where))
        try:
            stream_product_days(spark, landing, root, files_per_batch=1, fold_every=2)
        except Exception:
            stops += 1
        monkeypatch.setattr(FoldedTotals, "_enter", enter)
        table = stream_product_days(spark, landing, root, files_per_batch=1, fold_every=2)
        before = shown(table)
        assert before == totals(rows)
        if rng.random() < 0.5:
            table.fold()
            assert shown(table) == before
    assert stops >= 5 and table.state().last_batch == 7
    assert len(glob.glob(f"{root}/output/product_days/*/*")) <= 4 + 4 + 3


def test_a_reader_that_began_before_a_folding_can_finish(spark, scratch):
    table = FoldedTotals(spark, scratch, ["k"], "k string, n long", fold_every=3)
    for batch in range(2):
        table.add(spark.createDataFrame([("a", 1), (None, 2)], "k string, n long"), batch)
    old = table.read()
    for batch in range(2, 5):
        table.add(spark.createDataFrame([("a", 1), (None, 2)], "k string, n long"), batch)
    assert as_set(old) == {("a", 2), (None, 4)}
    assert as_set(table.read()) == {("a", 5), (None, 10)}
