"""The dashboard's texts, profiles of upload spans, and models ranked as data."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillcast.operators import lstm
from tillcast.operators.ingest import span_profiles, version_profiles
from tillcast.plans import forecast, jobs
from tillcast.sources.tables import FORECAST_MODELS_SCHEMA, read_table


def rupees(amount: int) -> str:
    text = str(abs(amount))
    head, groups = text[:-3], [text[-3:]]
    while head:
        head, groups = head[:-2], [head[-2:], *groups]
    return "₹" + "-" * (amount < 0) + ",".join(groups)


def test_dashboard_texts_follow_the_board(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    rows = jobs.dashboard_export(spark, root, scratch_dir).collect()
    board = {r.sku_id: r for r in forecast.planning_board(spark, root).collect()}
    weeks = {r.sku_id: r for r in forecast.week_over_week(spark, root).collect()}
    assert len(rows) == len(board) > 5
    whole = lambda x, unit="1": Decimal(repr(x)).quantize(Decimal(unit), ROUND_HALF_UP)
    for r in rows:
        own, week = board[r.sku_id], weeks[r.sku_id]
        assert (r.rank, r.sku_name, r.category, r.mae, r.direction) == (own.rank, own.sku_name, own.category, own.mae, week.direction)
        assert r.units_text == str(whole(own.forecast_total_units))
        assert r.revenue_text == (None if own.forecast_revenue is None else rupees(int(whole(own.forecast_revenue))))
        assert r.change_text == f"{'-' if week.pct < 0 else '+'}{abs(whole(week.pct, '0.1'))}%"
        assert all(x in r.caption for x in (r.sku_name or r.sku_id, r.direction, r.change_text, str(r.mae)))
    assert spark.read.json(f"{scratch_dir}/kpis").count() == 4
    assert spark.read.parquet(f"{scratch_dir}/charts").select("sku_id").distinct().count() == len(rows)


def test_sketches_stay_within_five_percent(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 3).alias("version"), (F.col("id") % 20_000).cast("string").alias("sku_id"), F.col("id").cast("string").alias("store_id"), F.lit(dt.date(2024, 1, 1)).alias("date")
    )
    profiles = version_profiles(rows).withColumn("month", F.make_date(F.lit(2024), (F.col("version") + 1).cast("int"), F.lit(1)))
    spans = {(r.from_month.month, r.to_month.month): r for r in span_profiles(profiles).collect()}
    assert len(spans) == 6 and all(abs(r.approx_skus / 20_000 - 1) < 0.05 for r in spans.values())
    assert all(abs(r.approx_stores / (20_000 * (b - a + 1)) - 1) < 0.05 for (a, b), r in spans.items())
    assert span_profiles(profiles.limit(0)).count() == 0


def test_the_plan_that_ranks_models_does_not_grow_with_them(spark):
    root = os.path.join(data_root(), "sf0.001")
    stored = read_table(spark, root, "forecast_models")
    best = forecast.rank_stored_models(spark, root).where("rank = 1").first()
    tails = forecast.sales_run(spark, root, with_model=False).tails.checkpoint()
    copies = stored.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(300)))).withColumn("model_id", F.col("model_id") + 1000 * F.col("copy"))
    many = spark.createDataFrame(copies.select(*stored.columns).collect(), FORECAST_MODELS_SCHEMA)
    size = lambda models: len(forecast.rank_models(tails, models)._jdf.queryExecution().optimizedPlan().toString().split("\n"))
    assert size(many) == size(spark.createDataFrame(stored.collect(), FORECAST_MODELS_SCHEMA))
    ranked = forecast.rank_models(tails, many)
    assert ranked.count() == 301 * forecast.rank_models(tails, stored).count()
    assert ranked.where("rank = 1").first().overall_mae == best.overall_mae
    assert forecast.rank_models(tails, stored.limit(0)).count() == 0


def test_weights_are_added_in_a_tree(spark):
    random = np.random.default_rng(0)
    rows = [(k, k + 1, 2, *(random.normal(size=4).tolist() for _ in range(3))) for k in range(40)]
    shards = spark.createDataFrame(rows, "shard int, n long, steps long, theta array<double>, m array<double>, v array<double>")
    for fan in (2, 3, 50):
        total = lstm.added_shards(shards, 40, fan).collect()
        assert len(total) == 1 and (total[0].n, total[0].steps) == (820, 1640)
        for k, name in enumerate(("theta", "m", "v")):
            assert np.allclose(total[0][name].toArray(), np.sum([r[3 + k] for r in rows], 0))
