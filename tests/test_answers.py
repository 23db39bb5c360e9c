"""Question validation, routing and the rule-based answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.plans import answers as PA
from tillcast.plans import forecast as FC
from tillcast.sqlfiles import result_sql


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["validate_questions", "route_intent"])
def test_matches_result_sql(spark, name, sf):
    root = os.path.join(data_root(), sf)
    assert_same_rows(getattr(PA, name)(spark, root), duck_connection(root), result_sql(name))


def test_answers_cite_the_board(spark):
    root = os.path.join(data_root(), "sf0.001")
    board = FC.planning_board(spark, root).orderBy("rank").collect()
    restock = PA.restock_answer(spark, root).first()
    by_units = sorted(board, key=lambda r: (-r.forecast_total_units, r.rank))[:3]
    assert restock.cited_skus == [r.sku_id for r in by_units]
    brief = PA.brief_answer(spark, root).first()
    assert brief.cited_skus == [r.sku_id for r in board[:3]]
    revenue = PA.revenue_answer(spark, root).first()
    assert revenue.cited_skus == [board[0].sku_id]
    cats = {r.category: r for r in PA.category_answer(spark, root).collect()}
    assert set(cats) == {"Dairy", "Beverages", "Bakery", "Grocery", "Snacks"}
    for name, row in cats.items():
        want = [r.sku_id for r in board if r.category == name]
        assert row.cited_skus == want
        assert row.found == bool(want)


def test_answer_questions_follow_routing(spark):
    root = os.path.join(data_root(), "sf0.001")
    answered = PA.answer_questions(spark, root)
    routed = PA.route_intent(spark, root)
    joined = answered.join(routed.withColumnRenamed("intent", "i2").withColumnRenamed("category", "c2"), "question_id")
    assert joined.where((F.col("intent") != F.col("i2")) | ~F.col("category").eqNullSafe(F.col("c2"))).count() == 0
    invalid = answered.where(F.col("intent") == "invalid")
    assert invalid.where(F.col("answer").isNotNull() | (F.size("cited_skus") > 0)).count() == 0
    valid = answered.where(F.col("intent") != "invalid")
    assert valid.where(F.col("answer").isNull()).count() == 0
    # identical texts get identical answers
    q = spark.read.parquet(os.path.join(root, "questions.parquet"))
    per_text = answered.join(q, "question_id").groupBy("question").agg(F.countDistinct("answer").alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0


def test_sku_detail_finds_exact_ids_only(spark):
    from tillcast.operators.reports import sku_detail

    root = os.path.join(data_root(), "sf0.001")
    records = FC.forecast_records(spark, root).cache()
    first = records.select("sku_id").orderBy("sku_id").first().sku_id
    assert sku_detail(records, first).count() == 1
    assert sku_detail(records, first.lower() + " ").count() == 0
    ids = spark.createDataFrame([(first,), ("no-such-sku",)], "sku_id string")
    assert [r.sku_id for r in sku_detail(records, ids).collect()] == [first]
