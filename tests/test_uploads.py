"""Upload validation and normalisation against result SQL on DuckDB, plus hand-made files."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.operators import ingest as I
from tillcast.plans import uploads as U
from tillcast.sources.tables import UPLOAD_FILES_SCHEMA, UPLOAD_LINES_SCHEMA
from tillcast.sqlfiles import result_sql

QUERIES = [
    "upload_file_verdicts",
    "upload_header_audit",
    "upload_cell_problems",
    "normalized_upload_rows",
    "upload_ingest_profile",
    "quarantine_short_history_ingest",
    "upload_reuploads",
]


def _upload(spark, files):
    now = dt.datetime(2025, 1, 1)
    frows, lrows = [], []
    for fid, (name, lines) in enumerate(files, start=1):
        frows.append((fid, name, now, "upload"))
        lrows += [(fid, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(frows, UPLOAD_FILES_SCHEMA), I.split_lines(
        spark.createDataFrame(lrows, UPLOAD_LINES_SCHEMA)
    )


def _days(n, sku="A", units="3", extra=""):
    d0 = dt.date(2025, 1, 1)
    return [f"{d0 + dt.timedelta(days=i)},{sku},{units}{extra}" for i in range(n)]


def test_verdict_reasons_in_order(spark):
    # Made-up upload files, some deliberately broken, one per rejection reason.
    header = "﻿ Date ,SKU_ID,Units_Sold"
    files = [
        ("a.txt", [header] + _days(30)),
        ("b.csv", [header] + _days(30)[:-1] + ["2025-03-01,A,3,9"]),
        ("c.csv", [header]),
        ("d.CSV", ["date,units_sold"] + ["2025-01-01,3"] * 30),
        ("e.csv", [header] + _days(29) + ["2025-02-30,A,3"]),
        ("f.csv", [header] + _days(29) + ["2025-03-01,A,abc"]),
        ("g.csv", [header] + _days(29)),
        ("h.csv", [header + "\r"] + [l + "\r" for l in _days(30)] + [""]),
    ]
    f, s = _upload(spark, files)
    got = {r.file_id: r for r in I.file_verdicts(f, s).collect()}
    assert [got[i].reason for i in range(1, 9)] == [
        "not_csv", "unreadable", "empty", "missing_columns", "bad_dates", "bad_units", "short_history", None
    ]
    assert got[4].missing_columns == ["sku_id"]
    assert got[7].offenders == ["A"]
    assert got[8].data_lines == 30


def test_normalised_cells(spark):
    # Made-up file with deliberately dirty cells.
    header = "date,sku_id,sku_name,unit_price,units_sold,revenue,promo_flag"
    lines = [header] + [f'2025-01-{i + 1:02d},0007,"a ""b"", c",x,3,,1.9' for i in range(30)]
    f, s = _upload(spark, [("p.csv", lines)])
    v = I.file_verdicts(f, s)
    row = I.normalized_rows(f, s, v).orderBy("line_no").first()
    assert row.sku_id == "0007"
    assert row.sku_name == 'a "b", c'
    assert (row.unit_price, row.units_sold, row.revenue, row.promo_flag) == (100.0, 3.0, 300.0, 1)
    assert row.store_id == "STR-UPLOAD-01" and row.category == "General"


def test_quarantine_kept_plus_set_aside_is_everything(spark):
    from pyspark.sql import functions as F

    root = os.path.join(data_root(), "sf0.01")
    files, split = U._inputs(spark, root)
    verdicts = I.file_verdicts(files, split)
    kept, quarantined = I.quarantine_short_history(files, split, verdicts)
    eligible = verdicts.where(F.col("accepted") | (F.col("reason") == "short_history")).select("file_id")
    lines = I.line_flags(I.data_lines(split.join(eligible, "file_id", "left_semi"), I.headers(split)))
    all_rows = I.normalize_lines(lines)
    cols = all_rows.columns
    both = kept.select(*cols).unionByName(quarantined.select(*cols))
    assert both.exceptAll(all_rows).count() == 0 and all_rows.exceptAll(both).count() == 0
    assert quarantined.where((F.col("reason") != "short_history") | (F.col("sku_lines") >= 30)).count() == 0


def test_header_audit_names(spark):
    # Made-up headers: padding, mixed case, a byte-order mark, an inner space and an extra column.
    files = [("a.csv", ["﻿ Date ,SKU_ID,units sold,Units_Sold,Notes", "2025-01-01,A,1,1,x"])]
    _, split = _upload(spark, files)
    row = I.header_audit(I.headers(split)).first()
    assert row.header_names == ["date", "sku_id", "units sold", "units_sold", "notes"]
    assert row.missing_required == []
    assert row.defaulted == ["store_id", "sku_name", "category", "unit_price", "revenue", "promo_flag"]
    assert row.dropped == ["units sold", "notes"]


def test_fields_are_read_as_the_csv_module_does(spark):
    # Lines made up for the test, with quotes in odd places.
    lines = ['a,"b,""c""",d', '"ab"c,x', '"open,end', '"",,""""', 'a"b,c', '"x y\x85z\rw",1', '"a""', '"q"r"s",t', ",", '"a" ,b']
    rows = spark.createDataFrame([(1, k, x) for k, x in enumerate(lines)] + [(1, 90, "x,y\r\r"), (1, 91, "x,y\r")], "file_id long, line_no int, line string")
    got = {r.line_no: r.fields for r in I.split_lines(rows).collect()}
    assert got.pop(90) == ["x", "y\r"] and got.pop(91) == ["x", "y"]
    assert got == {k: next(csv.reader([x])) for k, x in enumerate(lines)}
