"""The command line writes a query's result under the output folder."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_root
from tillcast.__main__ import main
from tillcast.plans import forecast as FC


def test_query_job_writes_the_result(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-")
    main(["query", "--root", root, "--out", out, "--name", "revenue_outlook"])
    written = spark.read.parquet(os.path.join(out, "revenue_outlook")).collect()
    expected = FC.revenue_outlook(spark, root).collect()
    assert [r.asDict() for r in written] == [r.asDict() for r in expected]
