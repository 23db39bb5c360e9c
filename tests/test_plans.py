"""Physical plans: filters and column pruning reach the scan, no row-at-a-time Python, no single-partition windows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tillcast.operators import series as SE
from tillcast.plans import answers, etl, jobs
from tillcast.plans import forecast as FC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan(spark):
    plan = _plan(etl.clean_sales(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(sku_id), IsNotNull(units_sold), GreaterThanOrEqual(units_sold,0.0)]" in plan


def test_profile_reads_only_the_columns_it_needs(spark):
    plan = _plan(etl.approx_sales_profile(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<date:date,store_id:string,sku_id:string>" in plan


def test_features_plan_has_no_python_and_no_single_partition(spark):
    for df in (
        etl.daily_features(spark, os.path.join(data_root(), "sf0.001")),
        FC.training_windows(spark, os.path.join(data_root(), "sf0.001")),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan
        assert "Window [" in plan


@pytest.mark.parametrize("report", [jobs.results_round_trip, answers.answer_questions, answers.forecast_context, answers.restock_answer])
def test_reports_with_a_summary_read_the_sales_once(spark, monkeypatch, report):
    read, series_table = [], SE.series_table

    def watched(daily, *rest):
        read.extend(daily.inputFiles())
        return series_table(daily, *rest)

    monkeypatch.setattr(SE, "series_table", watched)
    report(spark, os.path.join(data_root(), "sf0.001"))
    assert read and not any("store_sales" in name for name in read)


def test_features_of_store_series_sort_the_sales_once(spark):
    plan = _plan(etl.store_series_features(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.split("BroadcastExchange")[0].count("Sort [") == 1
