"""Series, stored-model forecasts and reports against result SQL on DuckDB."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.operators.clean import SALE
from tillcast.plans import forecast as FC
from tillcast.sqlfiles import result_sql

QUERIES = [
    "eligible_series",
    "sku_attributes",
    "fit_scalers",
    "training_windows",
    "split_windows",
    "temporal_split_windows",
    "holdout_split",
    "history_tail",
    "score_windows",
    "scaled_test_mae",
    "forecast_stored_model",
    "backtest_stored_model",
    "sku_metrics",
    "model_summary",
    "seasonal_naive_backtest",
    "model_vs_naive",
    "forecast_totals",
    "week_over_week",
    "planning_board",
    "restock_priorities",
    "top_revenue_skus",
    "revenue_outlook",
    "category_outlook",
    "forecast_revenue_latest_price",
    "catalog_forecast_lookup",
    "actual_vs_forecast",
]


def test_training_windows_read_units_alone(spark):
    root = os.path.join(data_root(), "odd")
    run, whole = FC.units_run(spark, root), FC.sales_run(spark, root, with_model=False)
    assert run.rows.columns == ["sku_id", "date", "store_id", "units_sold"]
    columns = *SALE, "units_sold"
    assert sorted(map(str, run.rows.select(*columns).collect())) == sorted(map(str, whole.daily.select(*columns).collect()))
