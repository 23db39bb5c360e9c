"""Synthetic sales and planning calendars generated from the stored catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import synthetic as SY
from tillcast.sources.tables import read_table

CALENDAR_START = dt.date(2025, 7, 1)
CALENDAR_DAYS = 90
SAMPLE_SEED = 42
DEMO_SEED = 7


def expand_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog SKU paired with each of 90 planning days from 2025-07-01."""
    return SY.expand_calendar(read_table(spark, root, "sku_catalog"), CALENDAR_START, CALENDAR_DAYS)


def synthetic_sales_sample(spark: SparkSession, root: str) -> DataFrame:
    """180 days of 'sample' synthetic sales per catalog SKU."""
    return SY.synthetic_sales(read_table(spark, root, "sku_catalog"), "sample", SAMPLE_SEED)


def synthetic_sales_demo(spark: SparkSession, root: str) -> DataFrame:
    """90 days of 'demo' synthetic sales per catalog SKU."""
    return SY.synthetic_sales(read_table(spark, root, "sku_catalog"), "demo", DEMO_SEED)
