"""Jobs that write outputs: reruns, round trips, versions, restore and the refresh stream."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.operators import lstm as L
from tillcast.plans import etl, jobs
from tillcast.plans import forecast as FC
from tillcast.sources import store as ST
from tillcast.sources.tables import SALES_COLUMNS
from tillcast.sqlfiles import result_sql


def _same(a, b):
    cols = a.columns
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_sales_etl_run_writes_what_the_queries_compute(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="etl-")
    ranked = jobs.sales_etl_run(spark, root, out)
    assert _same(ranked, etl.revenue_ranking(spark, root))
    assert _same(ST.read_daily_features(spark, out), etl.daily_features(spark, root))
    assert _same(ST.read_etl_meta(spark, out), etl.etl_profile(spark, root))
    before = ST.read_daily_features(spark, out).checkpoint(eager=True)
    jobs.sales_etl_run(spark, root, out)
    assert _same(before, ST.read_daily_features(spark, out))


def test_train_forecast_run_is_repeatable_and_complete(spark):
    root = os.path.join(data_root(), "sf0.001")
    a = jobs.train_forecast_run(spark, root, tempfile.mkdtemp(prefix="train-")).cache()
    b = jobs.train_forecast_run(spark, root, tempfile.mkdtemp(prefix="train-"))
    assert _same(a, b)
    eligible = FC.eligible_series(spark, root).where("forecastable").count()
    per_sku = a.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"), F.min("units").alias("lo"))
    assert per_sku.count() == eligible
    assert per_sku.where((F.col("n") != 14) | (F.col("lo") < 0)).count() == 0


def test_fitted_linear_model_is_least_squares(spark):
    root = os.path.join(data_root(), "sf0.001")
    run = FC.sales_run(spark, root, with_model=False)
    rows = run.train_windows.collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.y for r in rows])
    design = np.hstack([np.ones((len(y), 1)), x])
    theta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = FC.fit_global_linear(spark, root).first()
    assert got.train_windows == len(y)
    assert abs(got.bias - theta[0]) < 1e-6
    assert np.allclose(got.weights, theta[1:], atol=1e-6)
    assert abs(got.train_mse - np.mean((design @ theta - y) ** 2)) < 1e-9


def test_lstm_gradient_and_training_reduces_loss():
    rng = np.random.default_rng(0)
    theta = L.init_params(1)
    assert theta.size == 19009
    x, y = rng.normal(size=(6, 14)), rng.normal(size=6)
    _, grad = L.loss_and_grad(theta, x, y)
    for i in rng.choice(theta.size, 25, replace=False):
        e = np.zeros_like(theta)
        e[i] = 1e-6
        fd = (L.loss_and_grad(theta + e, x, y)[0] - L.loss_and_grad(theta - e, x, y)[0]) / 2e-6
        assert abs(fd - grad[i]) <= 1e-4 * max(1e-6, abs(fd) + abs(grad[i])) + 1e-9
    xs = rng.normal(size=(512, 14))
    ys = xs[:, -1] * 0.8 + 0.1
    before = np.mean((L.forward(theta, xs) - ys) ** 2)
    th, m, v, step = theta, np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(5):
        th, m, v, step = L.adam_epoch(th, m, v, step, xs, ys, rng)
    assert np.mean((L.forward(th, xs) - ys) ** 2) < 0.5 * before


def test_lstm_computes_in_the_precision_of_its_weights():
    rng = np.random.default_rng(2)
    theta, x, y = L.init_params(3), rng.normal(size=(9, 14)), rng.normal(size=9)
    _, exact = L.loss_and_grad(theta, x, y)
    _, single = L.loss_and_grad(theta.astype(np.float32), x.astype(np.float32), y.astype(np.float32))
    assert single.dtype == np.float32 and np.allclose(single, exact, atol=1e-5)


def test_lstm_fit_is_repeatable_for_a_fixed_shard_count(spark):
    root = os.path.join(data_root(), "sf0.001")
    train = FC.sales_run(spark, root, with_model=False).train_windows
    a = L.fit_lstm(train, epochs=3, seed=5, shards=3).first().theta
    b = L.fit_lstm(train, epochs=3, seed=5, shards=3).first().theta
    assert a == b
    theta = L._from_bytes(a)
    assert theta.shape == (L.N_PARAMS,) and np.isfinite(theta).all()
