"""The sales ETL against result SQL on DuckDB, plus the feature edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.operators import clean as C
from tillcast.plans import etl
from tillcast.sources.tables import SALES_SCHEMA
from tillcast.sqlfiles import result_sql

ETL_QUERIES = [
    "clean_sales",
    "dedupe_sales",
    "daily_sales",
    "transaction_daily_sales",
    "transaction_daily_features",
    "daily_features",
    "store_series_features",
    "sku_summary",
    "revenue_ranking",
    "etl_profile",
    "history_gate_offenders",
]


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_dedupe_keeps_max_units_after_dropping_negatives(spark):
    # Made-up repeated sales of one key, one of them a return and one NaN.
    d = dt.date(2025, 1, 1)
    rows = [(d, "S", "K", "n", "c", 1.0, u, None, 0) for u in (-1.0, 5.0, 7.0)]
    rows.append((d, "S", "K", "n", "c", 1.0, float("nan"), None, 0))
    got = C.daily_sales(_sales(spark, rows)).collect()
    assert [r.units_sold for r in got] == [7.0]
    summed = C.daily_sales(_sales(spark, rows), duplicates="sum").collect()
    assert [r.units_sold for r in summed] == [12.0]


def test_approx_profile_within_five_percent(spark):
    root = os.path.join(data_root(), "sf0.01")
    got = etl.approx_sales_profile(spark, root).first()
    con = duck_connection(root)
    n, skus, stores = con.execute(
        "SELECT COUNT(*), COUNT(DISTINCT sku_id), COUNT(DISTINCT store_id) FROM store_sales"
    ).fetchall()[0]
    assert got.n_rows == n
    assert abs(got.approx_skus - skus) <= 0.05 * skus
    assert abs(got.approx_stores - stores) <= 0.05 * stores
