"""Stored outputs: ETL tables, model and scalers, result bundles and sales dataset versions.

Every writer replaces its target whole (``overwrite``) so a rerun leaves
identical content, and every reader states its schema, so reading never
scans for types.  Sales versions live in one table partitioned by
``version``; a small manifest, written only after a version's rows are
complete, names the versions and which one is current.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.ingest import version_profiles
from tillcast.session import stored
from tillcast.sources.tables import DAILY_FEATURES_SCHEMA, SALES_SCHEMA

SKU_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_units", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_daily_units", T.DoubleType()),
        T.StructField("last_date", T.DateType()),
    ]
)

ETL_META_SCHEMA = T.StructType(
    [
        T.StructField("rows_in", T.LongType()),
        T.StructField("feature_rows", T.LongType()),
        T.StructField("skus", T.LongType()),
        T.StructField("date_min", T.DateType()),
        T.StructField("date_max", T.DateType()),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("mu", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
    ]
)

POINT = T.StructType([T.StructField("date", T.DateType()), T.StructField("units", T.DoubleType())])

FORECAST_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("history", T.ArrayType(POINT)),
        T.StructField("forecast", T.ArrayType(POINT)),
        T.StructField("forecast_total_units", T.DoubleType()),
        T.StructField("forecast_revenue", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("trend", T.StringType()),
        T.StructField("insight", T.StringType()),
    ]
)

MODEL_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("window", T.IntegerType()),
        T.StructField("horizon_days", T.IntegerType()),
        T.StructField("train_windows", T.LongType()),
        T.StructField("test_windows", T.LongType()),
        T.StructField("overall_mae", T.DoubleType()),
        T.StructField("overall_rmse", T.DoubleType()),
        T.StructField("skus", T.LongType()),
        T.StructField("scaled_test_mae", T.DoubleType()),
    ]
)

KPI_SCHEMA = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("value_num", T.DoubleType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("hint", T.StringType()),
    ]
)

BOARD_SCHEMA = (
    "rank int, sku_id string, sku_name string, category string, forecast_total_units double, "
    "forecast_revenue double, mae double, trend string"
)

VERSIONED_ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + SALES_SCHEMA.fields
    + [T.StructField("version", T.LongType())]
)

PROFILE_SCHEMA = "version bigint, n_rows bigint, skus binary, stores binary, date_min date, date_max date"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


# ETL outputs -----------------------------------------------------------------

def read_daily_features(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DAILY_FEATURES_SCHEMA).parquet(_path(out, "daily_features"))


def read_sku_summary(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SKU_SUMMARY_SCHEMA).parquet(_path(out, "sku_summary"))


def read_etl_meta(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ETL_META_SCHEMA).json(_path(out, "etl_meta"))


# Model and scalers -----------------------------------------------------------

def save_model(model: DataFrame, scalers: DataFrame, out: str) -> None:
    """Persist the one-row model (weights and bias) and the per-SKU scalers as tables."""
    model.select("model_id", "weights", "bias").coalesce(1).write.mode("overwrite").parquet(_path(out, "model"))
    scalers.select("sku_id", "mu", "sigma").write.mode("overwrite").parquet(_path(out, "scalers"))


def load_model(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The stored model row and scaler table, read with their schemas."""
    model = spark.read.schema(MODEL_SCHEMA).parquet(_path(out, "model"))
    scalers = spark.read.schema(SCALER_SCHEMA).parquet(_path(out, "scalers"))
    return model, scalers


# Result bundle ---------------------------------------------------------------

def write_results(
    records: DataFrame, summary: DataFrame, kpis: DataFrame, metrics: DataFrame | None, out: str
) -> None:
    """Forecast records as JSON lines (one per SKU), and the summary and KPIs as small tables."""
    records.write.mode("overwrite").json(_path(out, "forecast_records"))
    summary.coalesce(1).write.mode("overwrite").json(_path(out, "model_summary"))
    kpis.coalesce(1).write.mode("overwrite").json(_path(out, "kpis"))
    if metrics is not None:
        metrics.write.mode("overwrite").json(_path(out, "sku_metrics"))


def read_forecast_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FORECAST_RECORD_SCHEMA).json(_path(out, "forecast_records"))


def read_model_summary(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(MODEL_SUMMARY_SCHEMA).json(_path(out, "model_summary"))


def read_kpis(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(KPI_SCHEMA).json(_path(out, "kpis"))


# Sales dataset versions ------------------------------------------------------

def versions_path(store: str) -> str:
    return _path(store, "versions")


def manifest_path(store: str) -> str:
    return _path(store, "manifest")


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Published versions; empty when nothing has been published yet."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(store))
        manifest.limit(0).collect()
        return manifest
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def _write_versions(rows: DataFrame, path: str) -> None:
    """Write rows into the folders of their versions, replacing only those (dynamic partition overwrite)."""
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("version").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_version_rows(rows: DataFrame, store: str, after: int) -> None:
    """Write rows carrying a ``version`` above ``after`` into their version folders, with a profile of each version.

    A retried publish rewrites its own folders and nothing else.  The profiles of a publish are one
    table, so that neither writing nor reading them takes a file for each version.
    """
    rows = stored(rows.select(*[f.name for f in VERSIONED_ROW_SCHEMA.fields]))
    _write_versions(rows, versions_path(store))
    version_profiles(rows).write.mode("overwrite").parquet(_path(store, "profiles", f"after={after}"))


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The profiles of all published versions, each with the ``month`` (UTC) in which it was published.

    A version that was prepared again after a stop has the profile of the last time.
    """
    published = read_manifest(spark, store).select("version", F.trunc(F.to_utc_timestamp("published_at", F.current_timezone()), "month").alias("month"))
    try:
        profiles = spark.read.schema(f"{PROFILE_SCHEMA}, after bigint").parquet(_path(store, "profiles"))
    except AnalysisException:
        return spark.createDataFrame([], PROFILE_SCHEMA).join(published, "version")
    last = Window.partitionBy("version").orderBy(F.desc("after"))
    profiles = profiles.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place", "after")
    return profiles.join(published, "version")


def add_to_manifest(entries: DataFrame, store: str) -> None:
    """Append versions to the manifest, which is never rewritten; called only after their rows are written."""
    entries.select(*[f.name for f in MANIFEST_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(
        manifest_path(store)
    )


def with_current_flag(manifest: DataFrame) -> DataFrame:
    """The manifest with ``is_current`` true only on the highest version."""
    top = manifest.agg(F.max("version")).first()[0]
    return manifest.select(
        "version", "file_id", "published_at", "n_rows", (F.col("version") == F.lit(top)).alias("is_current")
    )


def read_version(spark: SparkSession, store: str, version: int) -> DataFrame:
    """The rows of one version; the partition filter prunes every other folder."""
    rows = spark.read.schema(VERSIONED_ROW_SCHEMA).parquet(versions_path(store))
    return rows.where(F.col("version") == F.lit(version)).drop("version")


def last_refresh(spark: SparkSession, store: str) -> T.Row | None:
    """The last version whose results were rebuilt, and whether there was anything to train on."""
    try:
        return spark.read.schema("version bigint, trained boolean").parquet(_path(store, "refreshed")).orderBy(F.desc("version")).first()
    except AnalysisException:
        return None


def refreshed_version(spark: SparkSession, store: str) -> int | None:
    """The last version whose results were rebuilt, or found to have nothing to train on."""
    last = last_refresh(spark, store)
    return None if last is None else last.version


def record_refresh(spark: SparkSession, store: str, version: int, trained: bool) -> None:
    """Note that a version's results are done."""
    spark.createDataFrame([(version, trained)], "version bigint, trained boolean").coalesce(1).write.mode("append").parquet(_path(store, "refreshed"))


def current_version(spark: SparkSession, store: str) -> int | None:
    """The highest published version, or None."""
    return read_manifest(spark, store).agg(F.max("version")).first()[0]


def current_sales(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the current version (empty when nothing is published)."""
    version = current_version(spark, store)
    if version is None:
        return spark.createDataFrame([], VERSIONED_ROW_SCHEMA).drop("version")
    return read_version(spark, store, version)


# Replaceable tables ------------------------------------------------------------

def replace_table(rows: DataFrame, out: str) -> DataFrame:
    """Write ``rows`` as the new content of the table in ``out`` and read it back.

    The rows go to a folder of their own, which is named in ``out/current`` only
    when it is complete, so readers see the old content or the new, never a part.
    """
    spark = rows.sparkSession
    name = f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(_path(out, name))
    named = spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("written_at"))
    named.write.mode("append").parquet(_path(out, "current"))
    return read_replaceable(spark, out)


def read_replaceable(spark: SparkSession, out: str) -> DataFrame:
    """The latest complete content of a table written by :func:`replace_table`."""
    current = spark.read.schema("name string, written_at timestamp").parquet(_path(out, "current"))
    return spark.read.parquet(_path(out, current.agg(F.max_by("name", "written_at")).first()[0]))
