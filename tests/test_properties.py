"""Properties: results do not depend on row order or partitioning; cleaning is idempotent."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tests.sql_check import assert_same_frames
from tillcast.operators import clean as C
from tillcast.plans.forecast import ForecastRun
from tillcast.sources.tables import read_sales


def _same(a, b) -> bool:
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_cleaning_is_idempotent(spark):
    sales = read_sales(spark, os.path.join(data_root(), "odd"))
    once = C.clean_sales(sales)
    assert _same(once, C.clean_sales(once))
    deduped = C.dedupe_sales(once)
    assert _same(deduped, C.dedupe_sales(C.clean_sales(deduped)))


def test_forecast_ignores_partitioning(spark):
    root = os.path.join(data_root(), "sf0.001")
    sales = read_sales(spark, root)
    models = spark.read.parquet(os.path.join(root, "forecast_models.parquet"))
    from tillcast.operators.model import stored_linear_model

    model = stored_linear_model(models)
    a = ForecastRun(C.daily_sales(sales), model).records.select("sku_id", "forecast", "mae", "rmse", "trend")
    b = ForecastRun(C.daily_sales(sales.repartition(5)), model).records.select(
        "sku_id", "forecast", "mae", "rmse", "trend"
    )
    assert _same(a, b)
    rows = a.collect()
    assert all(len(r.forecast) == 14 and min(p.units for p in r.forecast) >= 0 for r in rows)
    assert all(r.rmse >= r.mae for r in rows)


def test_blocked_series_give_the_same_forecast_tables(spark):
    """Cutting every series into small overlapping blocks must not change windows, forecasts or records."""
    from tillcast.config import ForecastConfig
    from tillcast.operators.model import stored_linear_model

    root = os.path.join(data_root(), "odd")
    sales = read_sales(spark, root)
    model = stored_linear_model(spark.read.parquet(os.path.join(root, "forecast_models.parquet")))
    daily = C.daily_sales(sales)
    plain = ForecastRun(daily, model)
    small = ForecastRun(daily, model, ForecastConfig(block_rows=40))
    # Scalers are sums in partition order, so z-scores may differ in the last bits.
    assert_same_frames(plain.windows, small.windows)
    assert _same(plain.split, small.split)
    cols = ["sku_id", "history", "forecast", "forecast_total_units", "forecast_revenue", "mae", "rmse", "trend"]
    assert_same_frames(plain.records.select(*cols), small.records.select(*cols))
    assert_same_frames(plain.summary, small.summary)
