"""Synthetic sales: shape, repeatability under repartitioning, and promotion share."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.sql_check import assert_same_rows, duck_connection
from tillcast.plans import synthetic as SYP
from tillcast.sources import synthetic as SY
from tillcast.sources.tables import read_table
from tillcast.sqlfiles import result_sql


def test_calendar_matches_result_sql(spark):
    root = os.path.join(data_root(), "odd")
    assert_same_rows(SYP.expand_calendar(spark, root), duck_connection(root), result_sql("expand_calendar"))


@pytest.mark.parametrize("preset,share,days", [("sample", 0.07, 180), ("demo", 0.06, 90)])
def test_preset_shape_and_promotions(spark, preset, share, days):
    root = os.path.join(data_root(), "sf0.1")
    catalog = read_table(spark, root, "sku_catalog")
    sales = SY.synthetic_sales(catalog, preset, seed=3).cache()
    n = sales.count()
    assert n == catalog.count() * days >= 5000
    stats = sales.agg(
        F.avg("promo_flag").alias("promo"),
        F.min("units_sold").alias("min_units"),
        F.count_if(F.col("units_sold") != F.floor("units_sold")).alias("fractional"),
        F.countDistinct("date").alias("days"),
        F.count_if(F.col("sku_name").isNull() | F.col("category").isNull() | F.col("unit_price").isNull()).alias("nulls"),
    ).first()
    assert abs(stats.promo - share) <= 0.02
    assert stats.min_units >= 0 and stats.fractional == 0
    assert stats.days == days and stats.nulls == 0
    rev = sales.where(F.abs(F.col("revenue") - F.round(F.col("units_sold") * F.col("unit_price"), 2)) > 0.011).count()
    assert rev == 0


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    root = os.path.join(data_root(), "sf0.01")
    catalog = read_table(spark, root, "sku_catalog")
    a = SY.synthetic_sales(catalog, "sample", seed=11)
    b = SY.synthetic_sales(catalog.repartition(7).sortWithinPartitions(F.desc("sku_id")), "sample", seed=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = SY.synthetic_sales(catalog, "sample", seed=12)
    assert a.exceptAll(c).count() > 0
