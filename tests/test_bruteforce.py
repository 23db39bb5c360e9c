"""Queries without result SQL, checked against brute-force NumPy versions or other queries."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillcast.plans import answers as PA
from tillcast.plans import etl
from tillcast.plans import forecast as FC


def _series(spark, root):
    rows = etl.daily_sales(spark, root).select("sku_id", "date", "store_id", "units_sold").collect()
    by_sku: dict[str, list] = {}
    for r in rows:
        by_sku.setdefault(r.sku_id, []).append(r)
    out = {}
    for sku, rs in by_sku.items():
        rs.sort(key=lambda r: (r.date, r.store_id is not None, r.store_id or ""))
        out[sku] = np.array([r.units_sold for r in rs], dtype=float)
    return out


def _recurse(seed, mu, sigma, weights, bias, steps):
    w = list(seed)
    out = []
    for _ in range(steps):
        z = bias + sum(wi * ((v - mu) / sigma) for wi, v in zip(weights, w))
        y = max(0.0, mu + sigma * z)
        out.append(y)
        w = w[1:] + [y]
    return np.array(out)


def test_leak_free_backtest_matches_numpy(spark):
    root = os.path.join(data_root(), "sf0.001")
    series = _series(spark, root)
    ctx = {k: v[:-14] for k, v in series.items() if len(v) >= 28}
    scal = {}
    xs, ys = [], []
    for k, v in ctx.items():
        mu, sd = v.mean(), v.std()
        sd = 1.0 if sd == 0 else sd
        scal[k] = (mu, sd)
        z = (v - mu) / sd
        for p in range(14, len(z)):
            xs.append(z[p - 14 : p])
            ys.append(z[p])
    design = np.hstack([np.ones((len(ys), 1)), np.array(xs)])
    theta, *_ = np.linalg.lstsq(design, np.array(ys), rcond=None)
    want = {}
    for k, v in ctx.items():
        mu, sd = scal[k]
        pred = _recurse(v[-14:], mu, sd, theta[1:], theta[0], 14)
        err = series[k][-14:] - pred
        want[k] = (np.mean(np.abs(err)), np.sqrt(np.mean(err**2)))
    got = {r.sku_id: r for r in FC.leak_free_backtest(spark, root).collect()}
    assert set(got) == set(want)
    for k, (mae, rmse) in want.items():
        assert abs(got[k].mae - mae) <= 0.0051 and abs(got[k].rmse - rmse) <= 0.0051
        assert got[k].mode == "leak_free" and got[k].rmse >= got[k].mae


def test_trend_labels_from_forecast_rows(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = FC.forecast_stored_model(spark, root).collect()
    units: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.sku_id, r.step)):
        units.setdefault(r.sku_id, []).append(r.units)
    trends = {r.sku_id: r for r in FC.trend_insight(spark, root).collect()}
    wow = {r.sku_id: r for r in FC.week_over_week(spark, root).collect()}
    for sku, u in units.items():
        first, second = np.mean(u[:7]), np.mean(u[7:])
        delta = (second - first) / max(first, 1e-6)
        label = "rising" if delta > 0.08 + 1e-12 else "softening" if delta < -0.08 - 1e-12 else "stable"
        if abs(abs(delta) - 0.08) > 1e-9:
            assert trends[sku].trend == label
        assert abs(trends[sku].delta - delta) < 1e-9
        pct = 100 * (second - first) / max(first, 1.0)
        if abs(abs(pct) - 5) > 1e-9:
            assert wow[sku].direction == ("up" if pct > 5 else "down" if pct < -5 else "flat")
        assert trends[sku].insight.startswith((trends[sku].insight.split(":")[0]))


def test_records_agree_with_their_parts(spark):
    root = os.path.join(data_root(), "sf0.001")
    rec = {r.sku_id: r for r in FC.forecast_records(spark, root).collect()}
    tail: dict[str, list] = {}
    for r in sorted(FC.history_tail(spark, root).collect(), key=lambda r: (r.sku_id, r.pos)):
        tail.setdefault(r.sku_id, []).append(r.units_sold)
    fc: dict[str, list] = {}
    for r in sorted(FC.forecast_stored_model(spark, root).collect(), key=lambda r: (r.sku_id, r.step)):
        fc.setdefault(r.sku_id, []).append((r.date, r.units))
    assert set(rec) == set(fc)
    for sku, r in rec.items():
        assert [p.units for p in r.history] == tail[sku]
        assert [(p.date, p.units) for p in r.forecast] == fc[sku]
        assert abs(r.forecast_total_units - round(sum(u for _, u in fc[sku]), 2)) < 1e-9


def test_answers_use_the_run_summary(spark):
    root = os.path.join(data_root(), "sf0.001")
    summary = FC.model_summary(spark, root).first()
    acc = PA.accuracy_answer(spark, root).first()
    assert (acc.overall_mae, acc.overall_rmse) == (summary.overall_mae, summary.overall_rmse)
    ctx = PA.forecast_context(spark, root)
    assert ctx.where((F.col("overall_mae") != summary.overall_mae) | (F.col("horizon_days") != 14)).count() == 0
    assert ctx.count() == FC.planning_board(spark, root).count()
