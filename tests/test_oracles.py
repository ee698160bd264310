"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from decimal import Decimal

import duckdb
import pytest
from conftest import data_dir

from salesmart import jobs
from salesmart.oracles import ORACLE_SQL

TABLES = [
    "crm_sales_details",
    "crm_sales_details_update",
    "crm_cust_info",
    "erp_cust_az12",
    "crm_prd_info",
    "erp_px_cat_g1v2",
    "erp_loc_a101",
    "erp_cust_loc",
]

BATCH_JOBS = sorted(name for name in ORACLE_SQL if hasattr(jobs, name))


def _norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    folder = data_dir("sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, duck, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    rel = duck.sql(ORACLE_SQL[name])
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())
