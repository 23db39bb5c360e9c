"""Each accepted upload is a dataset version with an ETL and a forecast of its own, also across stops."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from tillcast.plans import forecast
from tillcast.sources.tables import SALES_SCHEMA


def _register(spark, folder: str, units: dict[int, int]) -> None:
    """One upload of 40 days for each file id, made up for the test; later ids arrive earlier."""
    files = [(k, f"{k}.csv", dt.datetime(2024, 5, 30 - k), "upload") for k in units]
    spark.createDataFrame(files, "file_id long, file_name string, arrived_at timestamp, route string").repartition(1).write.parquet(f"{folder}/upload_files.parquet")
    lines = [(k, 0, "date,sku_id,units_sold") for k in units]
    lines += [(k, d + 1, f"{dt.date(2024, 1, 1) + dt.timedelta(d)},S{k},{n + d % 7 if n > 0 else n}") for k, n in units.items() for d in range(40)]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")


def test_leak_free_backtest_without_training_windows(spark, scratch_dir):
    spark.createDataFrame([], SALES_SCHEMA).write.parquet(f"{scratch_dir}/none/store_sales.parquet")
    assert forecast.leak_free_backtest(spark, f"{scratch_dir}/none").count() == 0
    # 28 rows are enough to backtest, but leave no window before the holdout.
    rows = [(dt.date(2024, 1, 1 + k), "s", "a", "n", "c", 1.0, 4.0 + (k >= 14), 1.0, 0) for k in range(28)]
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(f"{scratch_dir}/one/store_sales.parquet")
    row = forecast.leak_free_backtest(spark, f"{scratch_dir}/one").first()
    assert (row.sku_id, row.mae, row.rmse, row["mode"]) == ("a", 1.0, 1.0, "leak_free")
