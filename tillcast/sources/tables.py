"""Explicit schemas of the stored tables and a reader that never infers types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine canonical sales columns, in their canonical order.
SALES_COLUMNS = (
    "date",
    "store_id",
    "sku_id",
    "sku_name",
    "category",
    "unit_price",
    "units_sold",
    "revenue",
    "promo_flag",
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("promo_flag", T.IntegerType()),
    ]
)

FEATURE_COLUMNS = ("lag_1", "lag_7", "roll_7_mean", "roll_7_std", "dow", "weekofyear")

DAILY_FEATURES_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("lag_1", T.DoubleType()),
        T.StructField("lag_7", T.DoubleType()),
        T.StructField("roll_7_mean", T.DoubleType()),
        T.StructField("roll_7_std", T.DoubleType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("weekofyear", T.IntegerType()),
    ]
)

STOCK_LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("units_on_hand", T.DoubleType()),
    ]
)

SKU_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

UPLOAD_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("question", T.StringType()),
    ]
)

FORECAST_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("backend", T.StringType()),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)

LINEITEM_SCHEMA = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]
)

PART_SCHEMA = T.StructType(
    [
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "store_sales": SALES_SCHEMA,
    "stock_levels": STOCK_LEVELS_SCHEMA,
    "sku_catalog": SKU_CATALOG_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "questions": QUESTIONS_SCHEMA,
    "forecast_models": FORECAST_MODELS_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
    "part": PART_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` (a file or a folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, so no scan is spent on inference.

    Only the declared columns are read; Parquet prunes the rest and pushes
    filters down to the scan.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales history in the canonical nine-column schema."""
    return read_table(spark, root, "store_sales")
