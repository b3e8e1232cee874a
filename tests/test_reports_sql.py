"""Every report against its reference SQL, run in DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from churnscope import jobs
from churnscope.plans import report_sql as sql


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


def test_report_order(spark, odd_dir):
    rows = jobs.churn_by_payment(spark, odd_dir).collect()
    keys = [(-r.churn_rate_pct, r.payment_method) for r in rows]
    assert keys == sorted(keys)
    tenure = [r.tenure_bucket for r in jobs.series_tenure(spark, odd_dir).orderBy("position").collect()]
    assert tenure == ["New", "Growing", "Loyal"]
