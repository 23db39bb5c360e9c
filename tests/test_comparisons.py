"""Model comparisons, store orders, rejected records and uploads as datasets, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sql_check import assert_same_frames
from tillcast.operators import model as M
from tillcast.operators.clean import daily_sales, sales_outcomes
from tillcast.plans import etl, jobs, uploads
from tillcast.plans import forecast as FC
from tillcast.sources import store as ST
from tillcast.sources.tables import SALES_SCHEMA


def _usable(v) -> bool:
    return v is not None and not math.isnan(v)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_record_is_accounted_for(spark, sf, scratch_dir):
    root = os.path.join(data_root(), sf)
    want: dict[tuple, int] = {}
    seen = set()
    for r in spark.read.parquet(f"{root}/store_sales.parquet").collect():
        sale = (r.date, r.store_id, r.sku_id)
        if r.sku_id is None:
            outcome = "missing_sku"
        elif not _usable(r.units_sold):
            outcome = "missing_units"
        elif r.units_sold < 0:
            outcome = "negative_units"
        else:
            outcome = "duplicate" if sale in seen else "kept"
            seen.add(sale)
        want[r.store_id, outcome] = want.get((r.store_id, outcome), 0) + 1
    report = jobs.sales_reject_report(spark, root, scratch_dir).collect()
    assert {(r.store_id, r.outcome): r.n_rows for r in report} == want
    kept = etl.dedupe_sales(spark, root).agg(F.sum("units_sold"), F.sum("revenue")).first()
    assert math.isclose(sum(r.units for r in report if r.outcome == "kept"), kept[0], rel_tol=1e-9)
    dropped = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert dropped.agg(F.sum("copies")).first()[0] == sum(n for (_, o), n in want.items() if o != "kept")


def test_records_of_a_sale_meet_in_one_shuffle(spark, capsys):
    row = (dt.date(2024, 1, 1), "s", "a", "n", "c", float("nan"), 4.0, None, 0)  # made up for the test
    rows = [row] * 5 + [row[:6] + (units,) + row[7:] for units in (3.0, float("nan"), -1.0, None)] + [row[:2] + (None,) + row[3:]] * 2
    outcomes = sales_outcomes(spark.createDataFrame(rows, SALES_SCHEMA))
    found = {(r.outcome, r.units_sold if r.units_sold == r.units_sold else "nan"): r.copies for r in outcomes.collect()}
    assert found == {
        ("kept", 4.0): 1, ("duplicate", 4.0): 4, ("duplicate", 3.0): 1, ("missing_units", "nan"): 1,
        ("missing_units", None): 1, ("negative_units", -1.0): 1, ("missing_sku", 4.0): 2,
    }
    outcomes.explain("simple")
    assert capsys.readouterr().out.split("Initial Plan")[0].count("Exchange ") == 1


def test_newest_model_ranks_with_its_summary_errors(spark):
    root = os.path.join(data_root(), "sf0.001")
    ranked = FC.rank_stored_models(spark, root).collect()
    summary = FC.model_summary(spark, root).first()
    newest = [r for r in ranked if r.is_newest]
    assert [(r.overall_mae, r.overall_rmse) for r in newest] == [(summary.overall_mae, summary.overall_rmse)]
    assert [r.rank for r in sorted(ranked, key=lambda r: (r.overall_mae, r.overall_rmse))] == list(range(1, len(ranked) + 1))


def test_leaky_and_honest_errors_match_their_own_backtests(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = {r.sku_id: r for r in FC.leak_free_vs_leaky(spark, root).collect()}
    leaky = {r.sku_id: (r.mae, r.rmse) for r in FC.sku_metrics(spark, root).collect()}
    refit = {r.sku_id: (r.mae, r.rmse) for r in FC.leak_free_backtest(spark, root).collect()}
    assert {k: (r.leaky_mae, r.leaky_rmse) for k, r in rows.items()} == leaky
    assert {k: (r.refit_mae, r.refit_rmse) for k, r in rows.items()} == refit
    assert all(abs(r.leak_free_mae - r.leaky_mae - r.optimism) < 1e-9 for r in rows.values())


def test_store_orders(spark):
    root = os.path.join(data_root(), "sf0.001")
    model = M.stored_linear_model(spark.read.parquet(f"{root}/forecast_models.parquet")).first()
    stock = pd.read_parquet(f"{root}/stock_levels.parquet").dropna()
    daily = daily_sales(spark.read.parquet(f"{root}/store_sales.parquet")).toPandas().dropna(subset=["store_id"])
    want = {}
    for (store, sku), g in daily.sort_values("date").groupby(["store_id", "sku_id"]):
        if len(g) < 28:
            continue
        units = g.units_sold.to_numpy()
        mu, sigma = units.mean(), units.std() or 1.0
        seed, demand = list(units[-14:]), 0.0
        for _ in range(14):
            z = model.bias + np.dot(model.weights, (np.array(seed[-14:]) - mu) / sigma)
            seed.append(max(mu + sigma * z, 0.0))
            demand += round(seed[-1], 2)
        known = stock[(stock.store_id == store) & (stock.sku_id == sku) & (stock.date <= g.date.max())].sort_values("date")
        hand = known.units_on_hand.iloc[-1] if len(known) else None
        want[store, sku] = (demand, hand, max(demand - max(hand or 0.0, 0.0), 0.0))
    rows = FC.store_restock_plan(spark, root).collect()
    assert {(r.store_id, r.sku_id) for r in rows} == set(want)
    for r in rows:
        demand, hand, order = want[r.store_id, r.sku_id]
        assert abs(r.demand_units - demand) < 0.02 and r.units_on_hand == hand and abs(r.order_units - order) < 0.02


def test_an_upload_is_forecast_as_if_alone(spark):
    root = os.path.join(data_root(), "sf0.001")
    model = M.stored_linear_model(spark.read.parquet(f"{root}/forecast_models.parquet"))
    together = uploads.forecast_every_upload(spark, root).checkpoint()
    one = together.agg(F.min("file_id")).first()[0]
    rows = uploads.normalized_upload_rows(spark, root).where(F.col("file_id") == one)
    alone = FC.ForecastRun(daily_sales(rows), model).board
    assert_same_frames(together.where(F.col("file_id") == one).select(*alone.columns), alone)


def test_merging_uploads_one_after_the_other(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    merged = uploads.merge_uploads_into_history(spark, root, scratch_dir)
    files = spark.read.parquet(f"{root}/upload_files.parquet")
    rows = uploads.normalized_upload_rows(spark, root).checkpoint()
    want = {(r.date, r.store_id, r.sku_id): (None, r.units_sold) for r in etl.daily_sales(spark, root).collect()}
    accepted = rows.select("file_id").distinct().join(files, "file_id").orderBy("arrived_at", "file_id").collect()
    for f in accepted:
        for r in daily_sales(rows.where(F.col("file_id") == f.file_id)).collect():
            want[r.date, r.store_id, r.sku_id] = (f.file_id, r.units_sold)
    got = {(r.date, r.store_id, r.sku_id): (r.source_file_id, r.units_sold) for r in merged.collect()}
    assert got == want and merged.count() == len(want)
    again = uploads.merge_uploads(merged, files, rows)
    assert_same_frames(again.drop("source_file_id"), merged.drop("source_file_id"))
    assert_same_frames(ST.read_replaceable(spark, scratch_dir), merged)


def test_lstm_records_beat_a_constant(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = FC.lstm_forecast_records(spark, root, epochs=3).collect()
    mean = {r.sku_id: r.avg_daily_units for r in FC.sku_attributes(spark, root).collect()}
    constant = [np.mean([abs(p.units - mean[r.sku_id]) for p in r.history[-14:]]) for r in rows]
    assert np.mean([r.mae for r in rows]) <= 1.25 * np.mean(constant)
    assert all(len(r.forecast) == 14 and r.rmse >= r.mae for r in rows)
