"""Upload parsing against Python's csv module, constant series, empty training, and refreshes after a stop."""

from __future__ import annotations

import csv
import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillcast.operators import ingest as I
from tillcast.operators import model as M
from tillcast.operators import series as SE


def test_fields_equal_the_csv_module(spark):
    # Lines made up for the test: empty first cells, quotes and a very long quoted cell.
    texts = [",A,3", "a,b,c", ",,", '"x, y",2,"say ""hi"""', '"' + "z" * 100_000 + '",1', "", '"",1']
    lines = spark.createDataFrame([(1, k + 1, t) for k, t in enumerate(texts)], "file_id long, line_no int, line string")
    got = {r.line_no: r.fields for r in I.split_lines(lines).collect()}
    assert [got[k + 1] for k in range(len(texts))] == [next(csv.reader([t]), [""]) or [""] for t in texts]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_ragged_files_equal_the_csv_module(spark, size):
    root = os.path.join(data_root(), size)
    lines = spark.read.parquet(f"{root}/upload_lines.parquet")
    fields = I.split_lines(lines).select("file_id", "line_no", F.size("fields").alias("n"))
    got = {(r.file_id, r.line_no): r.n for r in fields.collect()}
    want = {(r.file_id, r.line_no): len(next(csv.reader([r.line.removesuffix("\r")]), [""]) or [""]) for r in lines.collect()}
    assert got == want


def test_numbers_beyond_a_double_are_malformed(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e9",), ("x",)], "c string")
    assert [r[0] for r in rows.select(I._is_decimal(F.col("c"))).collect()] == [False, False, True, False]


def test_constant_series_has_unit_scale_on_any_partitioning(spark):
    rows = spark.range(3000).select(F.lit("A").alias("sku_id"), F.lit(0.1).alias("units_sold"), F.lit(dt.date(2024, 1, 1)).alias("date"))
    for parts in (1, 3, 17):
        assert SE.fit_scalers(SE.series_stats(rows.repartition(parts))).first().sigma == 1.0


def test_least_squares_finds_the_line_and_names_an_empty_input(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(500, 3))
    rows = spark.createDataFrame([(v.tolist(), float(v @ [1.0, -2.0, 0.5] + 4)) for v in x], "x array<double>, y double")
    weights, bias, n, mse = M.fit_linear(rows, 3)
    assert np.allclose([*weights, bias], [1, -2, 0.5, 4]) and n == 500 and mse < 1e-9
    with pytest.raises(M.NothingToTrain):
        M.fit_linear(rows.where("y is null"), 3)


def _register(spark, folder: str, units: float) -> None:
    """One upload of 40 days, made up for the test; the register is a folder of files."""
    when = dt.datetime(2024, 5, 1)
    files = spark.createDataFrame([(1, "a.csv", when, "upload")], "file_id long, file_name string, arrived_at timestamp, route string")
    files.repartition(1).write.parquet(f"{folder}/upload_files.parquet")
    days = [(1, k + 1, f"{dt.date(2024, 1, 1) + dt.timedelta(k)},S1,{units + (k % 7 if units > 0 else 0)}") for k in range(40)]
    lines = spark.createDataFrame([(1, 0, "date,sku_id,units_sold"), *days], "file_id long, line_no int, line string")
    lines.write.parquet(f"{folder}/upload_lines.parquet")
