"""The streamed feature table equals the batch one, whatever the order, the batches and the stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.sql_check import assert_same_frames
from tillcast.operators.clean import daily_sales
from tillcast.plans import etl
from tillcast.sources.tables import SALES_SCHEMA, read_sales
from tillcast.streaming import sales_features as SF


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_sales_as_a_stream(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_frames(etl.stream_daily_features(spark, root), etl.daily_features(spark, root))


def test_records_that_cleaning_drops_change_nothing(spark, scratch_dir):
    bad = [(dt.date(2024, 1, 1), "s", None, "n", "c", 1.0, 1.0, 1.0, 0), (dt.date(2024, 1, 1), "s", "a", "n", "c", 1.0, -1.0, 1.0, 0)]
    SF.apply_sales(spark.createDataFrame(bad, SALES_SCHEMA), scratch_dir, 0)
    assert SF.read_features(spark, scratch_dir).count() == 0


def test_a_first_batch_keeps_little_besides_the_table(spark, scratch_dir):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    size = lambda top: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(top) for f in files)
    before = size(folder)
    SF.apply_sales(read_sales(spark, os.path.join(data_root(), "sf0.01")), f"{scratch_dir}/store", 0)
    assert size(folder) - before < 2 * size(f"{scratch_dir}/store/rows")
