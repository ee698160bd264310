"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

Every job reads the raw tables it needs from ``<folder>/<table>.parquet``,
does its work on Spark, writes what it is meant to write (raw tables,
snapshots, quarantine tables) into a new folder under the session's shared
work root, and returns its result as a DataFrame.  Jobs that publish return
the rows read back from what they wrote.

The reference date of age and lifecycle reports is :data:`AS_OF`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas as S
from salesmart.operators import validation
from salesmart.operators.dates import with_dates
from salesmart.operators.merge import by_order, upsert_extract
from salesmart.plans import approx as A
from salesmart.plans import basket as B
from salesmart.plans import cube as CU
from salesmart.plans import customers as C
from salesmart.plans import history as H
from salesmart.plans import marts as M
from salesmart.plans import mix as MX
from salesmart.plans import models as ML
from salesmart.plans import products as P
from salesmart.plans import quality as Q
from salesmart.plans import sequences as SQ
from salesmart.plans import silver as SV
from salesmart.plans import timeline as TL
from salesmart.sources.extracts import SalesTables, extract_path, read_extract, read_extract_uri
from salesmart.sources.loads import load_all, load_raw
from salesmart.streaming import sales_streams as ST
from salesmart.warehouse import refresh as R
from salesmart.warehouse.build import build_all
from salesmart.warehouse.changes import refresh_changed
from salesmart.warehouse.clustering import read_by_date_and_customer, write_by_date_and_customer
from salesmart.warehouse.layout import read_clustered, write_clustered
from salesmart.warehouse.store import Warehouse

# Reference date for ages, lifecycle states and recency.
AS_OF = _dt.date(2025, 1, 1)


def _tables(spark: SparkSession, folder: str) -> SalesTables:
    return SalesTables(spark, folder)


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def _load_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"load-{name}")
    return load_raw(warehouse, name, read_extract(spark, folder, name)).loaded


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer extract into the raw layer, quarantining over-wide rows."""
    return _load_job(spark, folder, S.CUSTOMERS)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product extract (with version history) into the raw layer."""
    return _load_job(spark, folder, S.PRODUCTS)


def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales-line extract into the raw layer; dates stay integers."""
    return _load_job(spark, folder, S.SALES)


def load_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP demographics extract into the raw layer."""
    return _load_job(spark, folder, S.DEMOGRAPHICS)


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP product taxonomy into the raw layer."""
    return _load_job(spark, folder, S.CATEGORIES)


def load_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP country lookup into the raw layer."""
    return _load_job(spark, folder, S.LOCATIONS)


RELOAD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
    ]
)


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six raw extracts twice; report rows loaded and quarantined.

    The second run replaces the first, so the counts are those of one load.
    """
    warehouse = Warehouse.fresh(spark, "full-reload")
    extracts = {name: read_extract(spark, folder, name) for name in S.RAW_TABLES}
    load_all(warehouse, extracts)
    second = load_all(warehouse, extracts)
    rows = [(name, r.loaded.count(), r.quarantined.count()) for name, r in second.items()]
    return spark.createDataFrame(rows, RELOAD_SCHEMA)


def reload_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the raw layer from ``<folder>/<table>.csv`` files; a profile of every loaded column."""
    warehouse = Warehouse.fresh(spark, "csv-reload")
    extracts = {name: read_extract_uri(spark, f"{folder.rstrip('/')}/{name}.csv", name, "csv") for name in S.RAW_TABLES}
    return Q.column_profile({name: result.loaded for name, result in load_all(warehouse, extracts).items()})


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw layer and build every mart and view from it; rows and revenue per object."""
    extracts = {name: read_extract(spark, folder, name) for name in S.RAW_TABLES}
    return build_all(Warehouse.fresh(spark, "warehouse"), extracts, AS_OF)


def quarantine_sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside the lines of the later sales extract that cannot be loaded."""
    warehouse = Warehouse.fresh(spark, "quarantine")
    rejects = validation.rejected(read_extract(spark, folder, S.SALES_UPDATE))
    path = warehouse.quarantine_path(S.SALES_UPDATE)
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the valid lines of the later sales extract into the sales table."""
    t = _tables(spark, folder)
    warehouse = Warehouse.fresh(spark, "upsert")
    validation.rejected(t.sales_update).write.mode("overwrite").parquet(
        warehouse.quarantine_path(S.SALES_UPDATE)
    )
    merged = upsert_extract(t.sales, t.sales_update)
    return warehouse.replace_table("silver", S.SALES, merged)


# ---------------------------------------------------------------------------
# Rebuilt mart tables
# ---------------------------------------------------------------------------


def _rebuild(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"mart-{name}")
    return warehouse.replace_table("analytics", name, df)


def build_customer_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer dashboard table."""
    t = _tables(spark, folder)
    df = M.customer_dashboard(t.customers, t.demographics, t.sales, t.products, AS_OF)
    return _rebuild(spark, "customer_dashboard", df)


def build_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the product performance table."""
    t = _tables(spark, folder)
    df = M.product_performance(t.products, t.sales, t.categories, t.customers, AS_OF)
    return _rebuild(spark, "product_performance", df)


def build_sales_time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the seasonality table."""
    t = _tables(spark, folder)
    df = M.sales_time_analysis(t.sales, t.products, t.categories, t.customers)
    return _rebuild(spark, "sales_time_analysis", df)


def sales_with_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transformed sales table with real dates into the silver layer."""
    warehouse = Warehouse.fresh(spark, "sales-with-dates")
    return warehouse.replace_table("silver", "crm_sales_details", with_dates(_tables(spark, folder).sales))


# ---------------------------------------------------------------------------
# Cleaned tables
# ---------------------------------------------------------------------------


def _clean_sales(warehouse: Warehouse, t: SalesTables) -> DataFrame:
    return warehouse.replace_table("silver", "clean_sales", SV.clean_sales(t.sales))


def _clean_customers(warehouse: Warehouse, t: SalesTables) -> DataFrame:
    rows = SV.clean_customers(t.customers, t.demographics, t.customer_locations)
    return warehouse.replace_table("silver", "clean_customers", rows)


def build_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cleaned sales table: no repeats, real dates, consistent totals."""
    return _clean_sales(Warehouse.fresh(spark, "clean-sales"), _tables(spark, folder))


def build_clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cleaned customer table: one row per customer."""
    return _clean_customers(Warehouse.fresh(spark, "clean-customers"), _tables(spark, folder))


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer history: what was known of each customer in which period."""
    t = _tables(spark, folder)
    rows = H.customer_history(t.customers, t.customer_locations)
    return Warehouse.fresh(spark, "customer-history").replace_table("silver", "customer_history", rows)


def cluster_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned sales laid out by date and customer, and read them back."""
    warehouse = Warehouse.fresh(spark, "clustered-sales")
    path = warehouse.path("silver", "sales_by_date_and_customer")
    write_by_date_and_customer(_clean_sales(warehouse, _tables(spark, folder)), path)
    return read_by_date_and_customer(spark, path)


def publish_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the flat view of cleaned sales lines with product and customer attributes."""
    return _sales_lines(Warehouse.fresh(spark, "sales-lines"), _tables(spark, folder))


def _gold_view(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write rows and show them as a view of the gold layer."""
    warehouse.replace_table("gold", f"{name}_rows", rows)
    gold = warehouse.namespace("gold")
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW `{gold}`.`{name}` AS SELECT * FROM `{gold}`.`{name}_rows`")
    return warehouse.spark.table(f"`{gold}`.`{name}`")


def _sales_lines(warehouse: Warehouse, t: SalesTables) -> DataFrame:
    lines = SV.sales_lines(_clean_sales(warehouse, t), _clean_customers(warehouse, t), t.products)
    return _gold_view(warehouse, "sales_lines", lines)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales totals by time, product line and customer country, at every level, as one view."""
    warehouse = Warehouse.fresh(spark, "sales-cube")
    return _gold_view(warehouse, "sales_cube", CU.sales_cube(_sales_lines(warehouse, _tables(spark, folder))))


def customer_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and buyers per customer country."""
    t = _tables(spark, folder)
    return SV.country_sales(t.sales, t.customers, t.customer_locations, t.locations)


def monthly_profit_at_valid_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit per product line at the cost valid on each order date."""
    t = _tables(spark, folder)
    return SV.profit_at_valid_cost(t.sales, t.products)


# ---------------------------------------------------------------------------
# Published views
# ---------------------------------------------------------------------------


def _publish_job(spark: SparkSession, folder: str, view: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"publish-{view}")
    publication = R.publish_view(warehouse, view, _tables(spark, folder), AS_OF)
    return spark.read.parquet(publication.path)


def publish_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily sales view as a snapshot checked on sales_date."""
    return _publish_job(spark, folder, "daily_sales")


def publish_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ten highest-revenue products, checked on prd_key."""
    return _publish_job(spark, folder, "top_products")


def publish_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customer segments, laid out by spending segment and spend."""
    return _publish_job(spark, folder, "customer_segments")


def publish_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish category sales, checked on (category, erp_category, subcategory)."""
    return _publish_job(spark, folder, "category_sales")


def publish_monthly_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly KPIs, checked on (year, month)."""
    return _publish_job(spark, folder, "monthly_kpi")


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the category sales view under its one-column key; the values that repeat, which block it."""
    t = _tables(spark, folder)
    rows = M.category_sales(t.products, t.sales, t.categories)
    warehouse = Warehouse.fresh(spark, "unique-key")
    return warehouse.publish("category_sales", rows, M.CATEGORY_SALES_ORIGINAL_KEY).duplicates


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily sales view laid out by date and read it back."""
    path = Warehouse.fresh(spark, "clustered").path("analytics", "daily_sales")
    write_clustered(M.daily_sales(_tables(spark, folder).sales), path, "sales_date")
    return read_clustered(spark, path)


# ---------------------------------------------------------------------------
# Refresh
# ---------------------------------------------------------------------------


def refresh_view_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily sales view after a merge; report changed dates."""
    t = _tables(spark, folder)
    warehouse = Warehouse.fresh(spark, "refresh-daily")
    old = R.publish_view(warehouse, "daily_sales", t, AS_OF)
    new = R.publish_view(
        warehouse, "daily_sales", t.replace(sales=R.merged_sales(warehouse, t, "refresh")), AS_OF, "refresh"
    )
    return R.daily_sales_changes(spark.read.parquet(old.path), spark.read.parquet(new.path))


def _publish_initial(warehouse: Warehouse, t: SalesTables) -> None:
    # Readers had these snapshots before keys were checked, so all of them are shown.
    for view in R.VIEWS:
        R.publish_view(warehouse, view, t, AS_OF, "initial", check=False)


def refresh_all_views(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the five views after a merge in one batch; report per view."""
    t = _tables(spark, folder)
    warehouse = Warehouse.fresh(spark, "refresh-all")
    sales = by_order(t.sales)
    t = t.replace(sales=sales)
    _publish_initial(warehouse, t)
    summary = R.refresh_all(warehouse, t, "refresh", AS_OF)
    sales.unpersist()
    return summary


RESUME_SCHEMA = T.StructType(
    [T.StructField("view_name", T.StringType()), T.StructField("published_rows", T.LongType())]
)


def resume_refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh batch after two views, rerun it, and report what views show."""
    t = _tables(spark, folder)
    warehouse = Warehouse.fresh(spark, "refresh-resume")
    sales = by_order(t.sales)
    t = t.replace(sales=sales)
    _publish_initial(warehouse, t)
    try:
        R.refresh_all(warehouse, t, "refresh", AS_OF, stop_after=2)
    except R.RefreshStopped:
        pass
    R.refresh_all(warehouse, t, "refresh", AS_OF)
    sales.unpersist()
    analytics = warehouse.namespace("analytics")
    rows = [(view, spark.table(f"`{analytics}`.`{view}`").count()) for view in R.VIEWS]
    return spark.createDataFrame(rows, RESUME_SCHEMA)


def refresh_changed_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily and monthly views for the dates and months that a merge changed; one row for each."""
    t = _tables(spark, folder)
    warehouse = Warehouse.fresh(spark, "refresh-changed")
    sales = by_order(t.sales)
    t = t.replace(sales=sales)
    for view in ("daily_sales", "monthly_kpi"):
        R.publish_view(warehouse, view, t, AS_OF, "initial")
    report = refresh_changed(warehouse, t, "refresh")
    sales.unpersist()
    return report


# ---------------------------------------------------------------------------
# Data-quality reports
# ---------------------------------------------------------------------------


def dimension_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key values repeated in the dimension and lookup tables."""
    t = _tables(spark, folder)
    names = [S.CUSTOMERS, S.PRODUCTS, S.DEMOGRAPHICS, S.CATEGORIES, S.LOCATIONS]
    return Q.dimension_duplicate_report({n: t.get(n) for n in names})


def orphan_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that inner joins drop: unknown or NULL product or customer."""
    t = _tables(spark, folder)
    return Q.orphan_sales_lines(t.sales, t.products, t.customers)


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with no sales line."""
    t = _tables(spark, folder)
    return Q.customers_without_sales(t.customers, t.sales)


def products_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product records whose key was never sold."""
    t = _tables(spark, folder)
    return Q.products_without_sales(t.products, t.sales)


def category_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy rows per product line: the factor by which line totals repeat."""
    t = _tables(spark, folder)
    return Q.category_fanout(t.products, t.categories)


def sales_data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines breaking each data rule."""
    t = _tables(spark, folder)
    return Q.sales_data_quality_summary(t.sales, t.products, t.customers)


# ---------------------------------------------------------------------------
# Customer reports
# ---------------------------------------------------------------------------


def customer_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Age and both age-band schemes per customer and demographic row."""
    t = _tables(spark, folder)
    return C.customer_age_bands(t.customers, t.demographics, AS_OF)


def customer_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per customer id with both spend-tier schemes."""
    t = _tables(spark, folder)
    return C.customer_spend_tiers(t.customers, t.sales)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return C.customer_rfm(_tables(spark, folder).sales, AS_OF)


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers without an order in the year before the reference date."""
    return C.lapsed_customers(_tables(spark, folder).sales, AS_OF, 365)


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return C.cohort_retention_monthly(_tables(spark, folder).sales)


def running_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer and order day with the running total."""
    return C.running_customer_revenue(_tables(spark, folder).sales)


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Order days and mean gap between them for repeat buyers."""
    return C.repeat_purchase_interval(_tables(spark, folder).sales)


def favorite_category_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Most often bought product line per buying customer."""
    t = _tables(spark, folder)
    return C.favorite_category_per_customer(t.sales, t.products)


def customer_category_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product lines per buying customer, as sorted text."""
    t = _tables(spark, folder)
    return C.customer_category_list(t.sales, t.products)


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with most revenue and their share of all revenue."""
    return C.customer_revenue_concentration(_tables(spark, folder).sales, 20)


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers per month and first-time buyers per month."""
    return C.monthly_new_customers(_tables(spark, folder).sales)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers in the last day, week, month and year, for every sales date."""
    warehouse = Warehouse.fresh(spark, "customer-days")
    return H.rolling_buyers(warehouse.replace_table("silver", "customer_days", H.customer_days(_tables(spark, folder).sales)))


def top_customer_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The known customer with most units of each sold product key."""
    t = _tables(spark, folder)
    return M.top_customer_per_product(t.sales, t.customers)


# ---------------------------------------------------------------------------
# Product and calendar reports
# ---------------------------------------------------------------------------


def product_lifecycle_status(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle state of every product version."""
    return P.product_lifecycle_status(_tables(spark, folder).products, AS_OF)


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions with the cost change between consecutive versions."""
    return P.product_cost_history(_tables(spark, folder).products)


def late_shipments_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shipped after their due date per product key."""
    return P.late_shipments_by_product(_tables(spark, folder).sales)


def daily_sales_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales totals per product line."""
    t = _tables(spark, folder)
    return P.daily_sales_by_line(t.sales, t.products)


def calendar_yoy_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year-over-year revenue change per product line and month."""
    t = _tables(spark, folder)
    return P.calendar_yoy_by_line(t.sales, t.products)


def sales_by_buyer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per buyer type."""
    return P.sales_by_buyer_type(_tables(spark, folder).sales)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and share per number of lines in an order."""
    return MX.order_size_distribution(_tables(spark, folder).sales)


def line_month_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product line's revenue per month and its share of the month."""
    t = _tables(spark, folder)
    return MX.line_month_revenue_share(t.sales, t.products)


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per weekday of the order date."""
    return TL.sales_by_weekday(_tables(spark, folder).sales)


def sales_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per year and season of the order date."""
    return TL.sales_by_season(_tables(spark, folder).sales)


def shipping_speed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfilment speed per order month."""
    return TL.shipping_speed_by_month(_tables(spark, folder).sales)


def moving_avg_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with its trailing seven-day average."""
    return TL.moving_avg_daily_revenue(_tables(spark, folder).sales)


def median_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median order value per month."""
    return TL.median_order_value_by_month(_tables(spark, folder).sales)


def monthly_avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Exact monthly revenue per distinct order."""
    return TL.monthly_avg_order_value(_tables(spark, folder).sales)


# ---------------------------------------------------------------------------
# Market baskets, approximate reports and models
# ---------------------------------------------------------------------------


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least 50 orders."""
    return B.frequent_product_pairs(_tables(spark, folder).sales, 50)


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least two percent of customers buy one after another on later dates."""
    warehouse = Warehouse.fresh(spark, "purchase-days")
    return SQ.purchase_sequences(warehouse.replace_table("silver", "purchase_days", SQ.purchase_days(_tables(spark, folder).sales)))


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between products co-bought in at least 50 orders."""
    return B.product_association_rules(_tables(spark, folder).sales, 50)


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return A.approx_distinct_customers_daily(_tables(spark, folder).sales)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of all sales lines."""
    return A.approx_heavy_hitter_products(_tables(spark, folder).sales, 0.01)


def approx_revenue_quantiles_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line totals per product line."""
    t = _tables(spark, folder)
    return A.approx_revenue_quantiles_by_line(t.sales, t.products)


def sampled_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue estimated from a ten percent sample of lines."""
    return A.sampled_monthly_revenue(_tables(spark, folder).sales, 0.1)


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments of buying customers by recency, frequency and spend."""
    return ML.customer_kmeans_segments(_tables(spark, folder).sales, 4, AS_OF)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Three months of revenue forecast per product line."""
    t = _tables(spark, folder)
    return ML.monthly_revenue_forecast(t.sales, t.products, 3)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five product recommendations per customer from co-purchase behaviour."""
    t = _tables(spark, folder)
    return ML.product_recommendations(t.sales, t.products, 5)


def late_shipment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of whether a line ships after its due date."""
    t = _tables(spark, folder)
    return ML.late_shipment_model(t.sales, t.products, t.customers)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def _arrivals(folder: str, name: str) -> str:
    """A pattern for the table's path: a stream takes a single file only as the match of a pattern."""
    return extract_path(folder, f"{{{name}}}")


def _stream_job(spark: SparkSession, layer: str, name: str, run: Callable[[str], DataFrame]) -> DataFrame:
    """Run a stream over what has arrived and write its result as a table."""
    warehouse = Warehouse.fresh(spark, f"stream-{name}")
    return warehouse.replace_table(layer, name, run(warehouse.path("_streams", name)))


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales kept up to date from a stream of sales lines."""
    source = _arrivals(folder, S.SALES)
    return _stream_job(spark, "analytics", "daily_sales", lambda root: ST.stream_daily_sales(spark, source, root))


def compact_stream_results(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per product from a stream of sales lines, with all batch results folded into one snapshot."""
    table = ST.stream_product_days(spark, _arrivals(folder, S.SALES), Warehouse.fresh(spark, "stream-folded").root)
    table.fold()
    return table.read()


def stream_monthly_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly KPIs kept up to date from a stream of sales lines."""
    source = _arrivals(folder, S.SALES)
    return _stream_job(spark, "analytics", "monthly_kpi", lambda root: ST.stream_monthly_kpi(spark, source, root))


def stream_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders and spend per customer kept up to date from a stream of sales lines."""
    source = _arrivals(folder, S.SALES)
    return _stream_job(spark, "analytics", "customer_spend", lambda root: ST.stream_customer_spend(spark, source, root))


def stream_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the later sales extract that are set aside as they arrive."""
    source = _arrivals(folder, S.SALES_UPDATE)
    return ST.stream_sales_quarantine(spark, source, Warehouse.fresh(spark, "stream-quarantine").root)


def stream_upsert_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with the later extract merged in as it arrives."""
    base, source = read_extract(spark, folder, S.SALES), _arrivals(folder, S.SALES_UPDATE)
    return _stream_job(spark, "silver", S.SALES, lambda root: ST.stream_upsert_sales(spark, base, source, root))
