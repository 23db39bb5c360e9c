"""Promotions, forecast ranges, the feature-based demand model and catalog codes, against SQL and plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sql_check import assert_same_frames, assert_same_rows, duck_connection
from tillcast.config import ForecastConfig
from tillcast.operators import demand as D
from tillcast.operators import model as M
from tillcast.operators import series as SE
from tillcast.operators.catalog import conform_to_catalog
from tillcast.operators.clean import daily_sales
from tillcast.operators.promotions import promotion_uplift
from tillcast.operators.ranges import error_ranges, past_errors, past_ranges
from tillcast.plans import etl, jobs
from tillcast.plans import forecast as FC
from tillcast.sources.tables import SALES_SCHEMA
from tillcast.sqlfiles import result_sql


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_promotions_and_codes_match_sql(spark, sf, scratch_dir):
    root = os.path.join(data_root(), sf)
    con = duck_connection(root)
    assert_same_rows(etl.promotion_uplift(spark, root), con, result_sql("promotion_uplift"))
    conformed = jobs.conform_sales_to_catalog(spark, root, scratch_dir)
    assert_same_rows(conformed, con, result_sql("conform_sales_to_catalog"))
    set_aside = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert conformed.count() + set_aside == spark.read.parquet(f"{root}/store_sales.parquet").count()
    assert etl.sku_summary(spark, scratch_dir).count() > 0


def _sale(day: int, sku="a", store="s", units=1.0, revenue=1.0, promo=0, name=None):
    return (dt.date(2024, 1, 1) + dt.timedelta(day), store, sku, name, None, 1.0, units, revenue, promo)


def test_promotion_without_ordinary_days_is_counted_only(spark):
    rows = [
        _sale(0, units=4.0, revenue=None), _sale(7, units=9.0, revenue=8.0, promo=1), _sale(14, units=2.0, revenue=float("nan")),
        _sale(8, units=50.0), _sale(7, store=None, units=7.0, promo=1), _sale(42, units=5.0, promo=None), _sale(0, "b", promo=1),
        _sale(0, "c", units=5.0, promo=1), _sale(7, "c", units=0.0),
    ]
    got = {r.sku_id: tuple(r)[1:] for r in promotion_uplift(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert got == {
        "a": (2, 1, 9.0, 3.0, 200.0, None, None),
        "b": (1, 0, None, None, None, None, None),
        "c": (1, 1, 5.0, 0.0, None, 1.0, 1.0),
    }
    assert promotion_uplift(spark.createDataFrame([], SALES_SCHEMA)).count() == 0


def test_spellings_of_a_code_meet(spark):
    codes = [" ab-1 ", "AB-1", "ab-1\t", "Äb", None, "zz", "AB-1"]
    sales = spark.createDataFrame([_sale(0, c, name="own") for c in codes], SALES_SCHEMA)
    catalog = spark.createDataFrame(
        [("aB-1", "second", "x"), ("Ab-1 ", None, "y"), ("äb", "other letter", None)], "sku_id string, sku_name string, category string"
    )
    matched, unknown = conform_to_catalog(sales, catalog)
    assert [(r.sku_id, r.sku_name, r.category) for r in matched.collect()] == [("Ab-1 ", "own", "y")] * 3
    assert sorted(str(r.sku_id) for r in unknown.collect()) == sorted(["ab-1\t", "Äb", "None", "zz"])


def test_ranges_come_from_every_past_start(spark):
    root = os.path.join(data_root(), "sf0.001")
    model = M.stored_linear_model(spark.read.parquet(f"{root}/forecast_models.parquet")).first()
    daily = daily_sales(spark.read.parquet(f"{root}/store_sales.parquet")).toPandas()
    units = {(r.sku_id, r.step): r.units for r in FC.forecast_stored_model(spark, root).collect()}
    got = {(r.sku_id, r.step): r for r in FC.forecast_ranges(spark, root).collect()}
    assert set(got) == set(units)
    for sku, g in daily.sort_values(["date", "store_id"], na_position="first").groupby("sku_id"):
        u = g.sort_values(["date", "store_id"], na_position="first").units_sold.to_numpy()
        if len(u) < 28:
            continue
        mu, sigma, errors = u.mean(), u.std() or 1.0, []
        for t in range(14, len(u) - 13):
            w = list(u[t - 14 : t])
            for _ in range(14):
                w.append(max(mu + sigma * (model.bias + np.dot(model.weights, (np.array(w[-14:]) - mu) / sigma)), 0.0))
            errors.append(u[t : t + 14] - w[14:])
        n = len(errors)
        for step, e in enumerate(np.sort(np.array(errors), axis=0).T, 1):
            row, level = got[sku, step], units[sku, step]
            want = np.abs(e).mean(), max(0, level + e[math.ceil(n / 10) - 1]), max(0, level + e[math.ceil(9 * n / 10) - 1])
            assert row.n_origins == n == len(u) - 27 and row.units == level
            assert np.allclose((row.mae, row.lower, row.upper), want, atol=1e-6)


def test_quantiles_with_ties_and_few_errors(spark):
    values = {("a", 1): [3.0], ("a", 2): [1.0] * 9 + [5.0], ("b", 1): [float(i) for i in range(11)]}
    rows = [(*k, v) for k, vs in values.items() for v in vs]
    got = error_ranges(spark.createDataFrame(rows, "sku_id string, step int, error double")).collect()
    assert {(r.sku_id, r.step): (r.n_origins, r.low, r.high) for r in got} == {("a", 1): (1, 3.0, 3.0), ("a", 2): (10, 1.0, 1.0), ("b", 1): (11, 1.0, 9.0)}


def _baseline_error(daily) -> float:
    missed = []
    for _, g in daily.groupby(["store_id", "sku_id"], dropna=False):
        if len(g) >= 28:
            u = g.sort_values("date").units_sold.to_numpy()
            missed += [abs(u[i] - u[i - 7 : i].mean()) for i in range(len(u) - 14, len(u))]
    return float(np.mean(missed))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_demand_model_beats_the_last_week(spark, sf, scratch_dir):
    root = os.path.join(data_root(), sf)
    rows = jobs.train_on_features(spark, root, scratch_dir).toPandas()
    daily = daily_sales(spark.read.parquet(f"{root}/store_sales.parquet")).toPandas()
    assert rows.predicted.min() >= 0 and rows.groupby(["store_id", "sku_id"], dropna=False).size().eq(14).all()
    assert (rows.actual - rows.predicted).abs().mean() <= _baseline_error(daily)
    assert spark.read.parquet(f"{scratch_dir}/demand_model").where("weight != 0").count() > 10


def test_features_do_not_see_their_own_or_later_sales(spark):
    rows = [_sale(i, units=float(i * 7 % 5), promo=i % 3) for i in range(40)]
    cut = F.col("date") >= F.lit(dt.date(2024, 2, 4))
    daily = spark.createDataFrame(rows, SALES_SCHEMA)
    later = daily.withColumn("units_sold", F.when(cut, 99.0).otherwise(F.col("units_sold"))).withColumn("revenue", F.lit(None).cast("double"))
    known = F.col("date") <= F.lit(dt.date(2024, 2, 4))
    a, b = (D.demand_features(d)[0].where(known).select("date", "step", "x") for d in (daily, later))
    assert a.count() == 35
    assert_same_frames(a, b)


def test_absolute_fit_ignores_outliers(spark):
    rows = [([1.0, float(i)], 2.0 + 3.0 * i if i % 10 else 1e4) for i in range(200)]
    fitted = D.fit_absolute(spark.createDataFrame(rows, "x array<double>, y double"), 2, passes=40)
    assert np.allclose(fitted, [2.0, 3.0], atol=0.05)
    assert D.fit_absolute(spark.createDataFrame([], "x array<double>, y double"), 2) == [0.0, 0.0]


def test_ranges_of_short_and_long_series_equal_those_of_all_sorted_errors(spark):
    sales = [_sale(day, sku, units=float((day * 7 + n) % 11)) for sku, n in (("a", 90), ("b", 33), ("c", 27)) for day in range(n)]
    daily, config = spark.createDataFrame(sales, SALES_SCHEMA), ForecastConfig(block_rows=40)
    model = M.model_frame(spark, [0.05] * 14, 0.1)
    scalers = SE.fit_scalers(SE.series_stats(daily))
    series = SE.sku_series(daily, config).with_series(scalers)
    assert {r.sku_id for r in series.blocks.collect()} == {"a"}
    want = error_ranges(past_errors(SE.sku_series(daily).with_series(scalers), model))
    assert_same_frames(past_ranges(series, model, config), want.select("sku_id", "step", "n_origins", "mae", "low", "high"))
