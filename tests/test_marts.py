"""Edge cases of the eight marts on small hand-written tables."""

import datetime as dt
from decimal import Decimal

from helpers import as_set, by_key, customer, frames, product, sale

from salesmart.plans import marts as M

AS_OF = dt.date(2025, 1, 1)


def test_daily_sales_counts_orders_lines_and_null_dates(spark):
    t = frames(
        spark,
        sales=[
            sale("O1", "P1", 1, 20240110, qty=2, price=10),
            sale("O1", "P2", 1, 20240110, qty=1, price=5),
            sale("O1", "P2", 1, 20240110, qty=1, price=5),  # exact repeat counts again
            sale("O2", "P1", 2, None, qty=1, price=7),
            sale(None, "P1", 2, None, qty=None, price=None),
        ],
    )
    rows = by_key(M.daily_sales(t["sales"]), "sales_date")
    day = rows[dt.date(2024, 1, 10)]
    assert (day["orders_count"], day["items_sold"], day["total_quantity"], day["total_revenue"]) == (1, 3, 4, 30)
    assert day["avg_price_per_item"] == Decimal("6.67")
    assert rows[None]["orders_count"] == 1 and rows[None]["items_sold"] == 2
    assert rows[None]["avg_price_per_item"] == Decimal("7.00")


def test_daily_sales_sorted_newest_first_nulls_first(spark):
    t = frames(spark, sales=[sale("O1", "P", 1, 20240101), sale("O2", "P", 1, None), sale("O3", "P", 1, 20240105)])
    order = [r.sales_date for r in M.daily_sales(t["sales"]).collect()]
    assert order == [None, dt.date(2024, 1, 5), dt.date(2024, 1, 1)]


def test_monthly_kpi_lags_previous_month_with_sales_and_truncates(spark):
    t = frames(
        spark,
        sales=[
            sale("A", "P", 1, 20240115, qty=1, price=100),
            sale("B", "P", 1, 20240120, qty=1, price=51),
            sale("C", "P", 2, 20240301, qty=1, price=10),
            sale("D", "P", 3, None, qty=1, price=1),
        ],
    )
    rows = {(r.year, r.month): r.asDict() for r in M.monthly_kpi(t["sales"]).collect()}
    jan, mar, none = rows[(2024, 1)], rows[(2024, 3)], rows[(None, None)]
    assert jan["avg_order_value"] == Decimal("75.00")  # 151 div 2
    assert jan["month_name"] == "January  " and jan["prev_month_orders"] is None
    assert (mar["prev_month_orders"], mar["prev_month_revenue"]) == (2, 151)
    assert none["prev_month_revenue"] == 10 and none["month_name"] is None
    assert jan["new_customers_this_month"] == jan["unique_customers"] == 1


def test_category_sales_repeats_line_totals_per_subcategory(spark):
    t = frames(
        spark,
        products=[product(1, "K1", line="Books"), product(2, "K2", line="Toys"), product(3, "K3", line="Books")],
        sales=[sale("O1", "K1", 1, qty=2, price=10), sale("O2", "K2", 1, qty=1, price=5), sale("O2", "K1", 1, qty=1, price=10)],
        categories=[("C1", "Books", "Novels", "Active"), ("C2", "Books", "Poems", "Passive"), ("C3", "Books", "Poems", "Passive")],
    )
    rows = {(r.category, r.erp_category, r.subcategory): r.asDict() for r in M.category_sales(t["products"], t["sales"], t["categories"]).collect()}
    novels, poems, toys = rows[("Books", "Books", "Novels")], rows[("Books", "Books", "Poems")], rows[("Toys", None, None)]
    assert novels["total_revenue"] == 30 and novels["products_count"] == 2 and novels["orders_count"] == 2
    # The repeated taxonomy row doubles sums but not distinct counts.
    assert poems["total_revenue"] == 60 and poems["orders_count"] == 2 and poems["total_quantity_sold"] == 6
    assert poems["avg_price"] == Decimal("10.00") and poems["avg_order_value"] == Decimal("30.00")
    assert toys["total_revenue"] == 5 and toys["avg_order_value"] == Decimal("5.00")


def test_category_sales_unsold_line_has_zero_orders_and_null_value(spark):
    t = frames(spark, products=[product(1, "K1", line="Garden")], sales=[], categories=[])
    row = M.category_sales(t["products"], t["sales"], t["categories"]).first()
    assert (row.orders_count, row.total_revenue, row.avg_order_value, row.products_count) == (0, None, None, 1)


def test_top_products_ties_nulls_and_versions(spark):
    prods = [product(i, f"K{i:02d}", cost=10) for i in range(1, 13)] + [product(99, "K01", cost=20)]
    sales = [sale(f"O{i}", f"K{i:02d}", 1, qty=1, price=100 - i) for i in range(1, 12)]
    sales += [("O12", "K12", 1, 20240110, 20240112, 20240125, None, 1, 5)]  # a line without a total
    sales += [("O13", "K09", 1, 20240110, 20240112, 20240125, 1, 0, 0)]  # K09 now ties K08 at 92
    t = frames(spark, products=prods, sales=sales)
    top = M.top_products(t["products"], t["sales"], 10).collect()
    keys = [r.prd_key for r in top]
    # NULL revenue ranks first; two versions of K01 each carry the key's full
    # sales; the tie at rank 10 goes to the lower key.
    assert keys == ["K12", "K01", "K01", "K02", "K03", "K04", "K05", "K06", "K07", "K08"]
    assert [r.total_profit for r in top[1:3]] == [Decimal("89.00"), Decimal("79.00")]


def test_top_products_margin_is_markup_and_zero_cost_is_null(spark):
    t = frames(
        spark,
        products=[product(1, "A", cost=80), product(2, "B", cost=0)],
        sales=[sale("O1", "A", 1, qty=2, price=100), sale("O2", "B", 1, qty=1, price=10)],
    )
    rows = by_key(M.top_products(t["products"], t["sales"]), "prd_key")
    assert rows["A"]["margin_percent"] == Decimal("25.00") and rows["A"]["total_profit"] == Decimal("40.00")
    assert rows["B"]["margin_percent"] is None


def test_customer_dashboard_customer_without_sales_or_birth_date(spark):
    t = frames(
        spark,
        customers=[customer(1), customer(2, last=None)],
        demographics=[("CST-1", dt.date(1990, 6, 1), "F")],
        products=[product(1, "K1", line="Books"), product(2, "K2", line="Apps"), product(3, "K2", line="Apps")],
        sales=[
            sale("O1", "K1", 1, qty=2, price=60000),
            sale("O1", "K2", 1, qty=1, price=10),
            sale("O2", "K3", 1, qty=1, price=5),
        ],
    )
    rows = M.customer_dashboard(t["customers"], t["demographics"], t["sales"], t["products"], AS_OF).collect()
    assert rows[0].cst_id == 2  # no sales: NULL spend sorts first
    none, buyer = rows[0].asDict(), rows[1].asDict()
    assert (none["total_orders"], none["total_spent"], none["age_group"], none["customer_segment"]) == (0, None, "55+", "Standard")
    assert none["all_categories"] is None and none["full_name"] is None
    # K2 has two product rows, so its line counts twice; K3 is unknown and kept.
    assert buyer["total_items_purchased"] == 4 and buyer["total_spent"] == 120000 + 20 + 5
    assert buyer["total_orders"] == 2 and buyer["customer_segment"] == "VIP"
    assert buyer["favorite_category"] == "Apps" and buyer["all_categories"] == "Apps, Books"
    assert buyer["age"] == 34 and buyer["age_group"] == "25-34" and buyer["last_order_date"] == 20240110


def test_customer_dashboard_mode_ties_go_to_lowest_line(spark):
    t = frames(
        spark,
        customers=[customer(1)],
        products=[product(1, "A", line="Zoo"), product(2, "B", line="Art")],
        sales=[sale("O1", "A", 1), sale("O2", "B", 1)],
    )
    row = M.customer_dashboard(t["customers"], t["demographics"], t["sales"], t["products"], AS_OF).first()
    assert row.favorite_category == "Art"


def test_customer_segments_inclusive_bands_and_duplicate_customers(spark):
    t = frames(
        spark,
        customers=[customer(1), customer(1), customer(2, marital="S"), customer(2, marital="M")],
        demographics=[("CST-1", dt.date(1994, 1, 1), "F")],
        sales=[sale("O1", "P", 1, qty=1, price=50000), sale("O2", "P", 2, qty=1, price=100000)],
    )
    rows = M.customer_segments(t["customers"], t["demographics"], t["sales"], AS_OF).collect()
    by = {r.cst_id: r for r in rows}
    # Customer 1 is an exact repeat: one group, spend doubled.
    assert by[1].total_spent == 100000 and by[1].spending_segment == "VIP" and by[1].age_group == "30-39"
    # Customer 2 differs only in marital status, which this view ignores.
    assert by[2].total_spent == 200000 and by[2].total_orders == 1
    assert by[1].last_purchase_date == dt.date(2024, 1, 10)


def test_top_customer_per_product_ties_and_null_units(spark):
    t = frames(
        spark,
        customers=[customer(3, first="Zed"), customer(2, first="Amy"), customer(5)],
        sales=[
            sale("O1", "P", 3, qty=4),
            sale("O2", "P", 2, qty=4),
            sale("O3", "Q", 5, qty=None),
            sale("O4", "Q", 2, qty=9),
            sale("O5", "R", 99, qty=9),
        ],
    )
    rows = by_key(M.top_customer_per_product(t["sales"], t["customers"]), "prd_key")
    assert rows["P"]["cst_id"] == 2 and rows["P"]["top_customer"] == "Amy Lee"
    assert rows["Q"]["cst_id"] == 5 and rows["Q"]["units"] is None
    assert "R" not in rows  # unknown customer only


def test_product_performance_unsold_product_and_buyer_types(spark):
    t = frames(
        spark,
        products=[product(1, "A", cost=50, line="Books"), product(2, "U", cost=10, line="Books")],
        customers=[customer(1)],
        sales=[sale("O1", "A", 1, qty=6, price=100), sale("O2", "A", 1, qty=1, price=60)],
        categories=[("C1", "Books", "Novels", "Active")],
    )
    rows = by_key(M.product_performance(t["products"], t["sales"], t["categories"], t["customers"], AS_OF), "prd_key")
    sold, unsold = rows["A"], rows["U"]
    assert sold["customer_segments"] == "Bulk Buyer, Single Buyer" and sold["top_customer"] == "Ann Lee"
    assert sold["avg_selling_price"] == Decimal("80.00") and sold["avg_profit_per_unit"] == Decimal("30.00")
    assert sold["margin_percentage"] == Decimal("60.00") and sold["total_profit"] == Decimal("310.00")
    assert unsold["customer_segments"] == "Single Buyer" and unsold["top_customer"] is None
    assert unsold["total_orders"] == 0 and unsold["total_revenue"] is None
    assert unsold["product_category"] == "Books" and unsold["product_status"] == "Active"


def test_sales_time_analysis_lags_within_line_and_month(spark):
    t = frames(
        spark,
        products=[product(1, "A", line="Books")],
        customers=[customer(1, gender="F"), customer(2, gender="M")],
        sales=[
            sale("O1", "A", 1, 20230102, qty=1, price=100),  # a Monday
            sale("O2", "A", 2, 20230103, qty=1, price=150),  # a Tuesday
            sale("O3", "A", 1, 20240101, qty=1, price=40),
        ],
        categories=[("C1", "Books", "Novels", "Active")],
    )
    rows = M.sales_time_analysis(t["sales"], t["products"], t["categories"], t["customers"]).collect()
    by = {(r.order_year, r.day_name): r for r in rows}
    mon, tue, nxt = by[(2023, "Monday")], by[(2023, "Tuesday")], by[(2024, "Monday")]
    assert mon.prev_year_month_revenue is None
    assert tue.prev_year_month_revenue == 100 and tue.yoy_growth_percentage == Decimal("0.00")
    assert nxt.prev_year_month_revenue == 150 and nxt.yoy_growth_percentage == Decimal("0.00")
    assert mon.season == "Winter" and mon.month_name == "January  " and mon.most_common_gender == "F"


def test_growth_truncates_to_whole_multiples(spark):
    t = frames(
        spark,
        products=[product(1, "A", line="Books")],
        sales=[sale("O1", "A", 1, 20230102, qty=1, price=100), sale("O2", "A", 1, 20240101, qty=1, price=250)],
    )
    rows = M.sales_time_analysis(t["sales"], t["products"], t["categories"], t["customers"]).collect()
    growth = {r.order_year: r.yoy_growth_percentage for r in rows}
    assert growth[2024] == Decimal("100.00")


def test_duplicate_product_rows_double_sums_not_distinct_counts(spark):
    base = frames(spark, products=[product(1, "A")], sales=[sale("O1", "A", 1, qty=2, price=10), sale("O2", "A", 2)])
    dup = frames(spark, products=[product(1, "A"), product(1, "A")], sales=[sale("O1", "A", 1, qty=2, price=10), sale("O2", "A", 2)])
    one = M.category_sales(base["products"], base["sales"], base["categories"]).first()
    two = M.category_sales(dup["products"], dup["sales"], dup["categories"]).first()
    assert two.total_revenue == 2 * one.total_revenue and two.orders_count == one.orders_count
    assert two.products_count == one.products_count == 1


def test_sale_with_unknown_product_kept_only_where_left_joined(spark):
    t = frames(spark, products=[product(1, "A")], customers=[customer(1)], sales=[sale("O1", "X", 1, qty=1, price=10)])
    assert M.daily_sales(t["sales"]).first().total_revenue == 10
    assert M.top_products(t["products"], t["sales"]).count() == 0
    dash = M.customer_dashboard(t["customers"], t["demographics"], t["sales"], t["products"], AS_OF).first()
    assert dash.total_spent == 10 and dash.favorite_category is None
    assert as_set(M.category_sales(t["products"], t["sales"], t["categories"]).select("orders_count")) == {(0,)}


def test_most_common_each_matches_brute_force(spark):
    import random
    from collections import Counter

    rnd = random.Random(5)
    rows = []
    for _ in range(400):
        key = rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.choice(["F", "M", None]), rnd.choice(["S", "M", "D", None])))
    rows += [("tie", "F", "S"), ("tie", "M", "M"), ("tie", None, None), ("tie", None, None)]
    rows += [("empty", None, None)]
    df = spark.createDataFrame(rows, "k string, g string, m string")
    got = {r.k: (r.mg, r.mm) for r in M.most_common_each(df, ["k"], {"g": "mg", "m": "mm"}).collect()}

    def mode(values):
        counts = Counter(v for v in values if v is not None)
        if not counts:
            return None
        top = max(counts.values())
        return min(v for v, n in counts.items() if n == top)

    keys = {r[0] for r in rows}
    expected = {k: (mode(r[1] for r in rows if r[0] == k), mode(r[2] for r in rows if r[0] == k)) for k in keys}
    assert got == expected
    assert got["tie"] == ("F", "M") and got["empty"] == (None, None)
