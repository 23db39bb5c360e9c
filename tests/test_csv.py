"""Sales CSV files: header normalisation, quoting, rejection order, coercions and formats."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.functions.scalar import format_amount
from tillcast.plans import jobs
from tillcast.sources.tables import SALES_SCHEMA
from tillcast.sqlfiles import result_sql


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _days(n: int, sku: str = "A", units: str = "3") -> list[str]:
    return [f"2025-01-{i + 1:02d},{sku},{units}" for i in range(n)]


def test_texts_and_numbers_survive_the_exchange(spark, scratch_dir):
    texts = ['a,b', '"q" ""', "back\\slash\\", "line\nbreak", "carriage\r\nreturn\r", "  outer ", " ", "\u2028é日本", "#x", "'", '"', "\t", "nan", "\\N", "null", ""]
    numbers = [0.1 + 0.2, 1e-7, 123456789.123, 1e22, float("nan"), float("inf"), None, -5.0]
    rows = [
        (dt.date(2024, 1, 1 + k), texts[k % len(texts)], sku, texts[(k + n) % len(texts)], None, numbers[k % 8], 0.1 * k, None if k % 5 else 2.675, None if k % 3 else 2)
        for n, sku in enumerate(["A", "a", " A", "A\n", "short", ""])
        for k in range(29 if sku == "short" else 31)
    ]
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(f"{scratch_dir}/store_sales.parquet")
    got = jobs.sales_csv_exchange(spark, scratch_dir, f"{scratch_dir}/out").collect()

    def imported(r):
        price = r[5] if r[5] is not None and math.isfinite(r[5]) else 100.0
        revenue = round(r[6] * price if r[7] is None else r[7], 2)
        return r[0], r[1] or "STR-UPLOAD-01", r[2] or None, r[3] or r[2] or None, r[4] or "General", price, r[6], revenue, r[8] or 0

    key = lambda r: tuple(str(x) for x in r[:3])
    want, got = sorted((imported(r) for r in rows if r[2] != "short"), key=key), sorted(map(tuple, got), key=key)
    assert [r[:7] + r[8:] for r in got] == [r[:7] + r[8:] for r in want]
    assert not [(a[5:8], b[7]) for a, b in zip(got, want) if not math.isclose(a[7], b[7], abs_tol=0.011)]  # half a cent may round either way
    held = spark.read.parquet(f"{scratch_dir}/out/held_back").collect()
    assert len(held) == 29 and {(r.sku_id, r.reason, r.sku_rows) for r in held} == {("short", "short_history", 29)}


def test_no_sales_to_exchange(spark, scratch_dir):
    spark.createDataFrame([], SALES_SCHEMA).write.parquet(f"{scratch_dir}/store_sales.parquet")
    assert jobs.sales_csv_exchange(spark, scratch_dir, f"{scratch_dir}/out").count() == 0


def test_indian_and_western_grouping(spark):
    df = spark.createDataFrame([(1234567.0,), (999.0,), (4567.0,), (783841.2,)], "x double")
    got = [r[0] for r in df.select(format_amount("x", 0, "₹", "indian")).collect()]
    assert got == ["₹12,34,567", "₹999", "₹4,567", "₹7,83,841"]
    west = [r[0] for r in df.select(format_amount("x", 0)).collect()]
    assert west == ["1,234,567", "999", "4,567", "783,841"]
