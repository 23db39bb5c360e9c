"""Upload validation and ingest jobs over the stored upload tables.

Jobs that hand over rows store them first, in ``out`` or a new folder under the
shared checkpoint folder, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG
from tillcast.operators import ingest as I
from tillcast.operators import model as M
from tillcast.operators.clean import SALE, clean_sales, daily_sales, dedupe_sales
from tillcast.plans.forecast import ForecastRun
from tillcast.session import checkpoint_dir, fresh_output
from tillcast.sources import store as ST
from tillcast.sources.tables import SALES_COLUMNS, read_sales, read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The register of uploads and their lines as fields, split once and read back by every check."""
    checkpoint_dir(spark)
    files = read_table(spark, root, "upload_files")
    return files, I.split_lines(read_table(spark, root, "upload_lines")).checkpoint()


def _accepted_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    files, split = _inputs(spark, root)
    return files, I.normalized_rows(files, split, I.file_verdicts(files, split, DEFAULT_CONFIG.min_history_rows))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def upload_file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, or the first reason each upload is rejected."""
    files, split = _inputs(spark, root)
    return I.file_verdicts(files, split, DEFAULT_CONFIG.min_history_rows)


def upload_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each upload's header maps onto the canonical sales columns."""
    return I.header_audit(I.headers(I.split_lines(read_table(spark, root, "upload_lines"))))


def upload_cell_problems(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every malformed cell or line of uploads with a usable header."""
    files, split = _inputs(spark, root)
    return _stored(I.cell_problems(files, split), f"{out or fresh_output(spark, 'uploads')}/problems")


def normalized_upload_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical sales rows of every accepted upload."""
    return _stored(_accepted_rows(spark, root)[1], f"{out or fresh_output(spark, 'uploads')}/accepted")


def upload_ingest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct SKUs and date range of every accepted upload."""
    return I.ingest_profile(_accepted_rows(spark, root)[1])


def quarantine_short_history_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows kept when short-history SKUs are set aside, with the reason, instead of rejecting their file."""
    out = out or fresh_output(spark, "uploads")
    files, split = _inputs(spark, root)
    verdicts = I.file_verdicts(files, split, DEFAULT_CONFIG.min_history_rows)
    kept, quarantined = I.quarantine_short_history(files, split, verdicts, DEFAULT_CONFIG.min_history_rows)
    _stored(quarantined, f"{out}/quarantined")
    return _stored(kept, f"{out}/kept")


def upload_reuploads(spark: SparkSession, root: str) -> DataFrame:
    """Flag uploads whose content is identical to an earlier upload's, under any name."""
    files = read_table(spark, root, "upload_files")
    return I.reuploads(files, read_table(spark, root, "upload_lines"))


def forecast_every_upload(spark: SparkSession, root: str) -> DataFrame:
    """A planning board for every accepted upload, as if it were the only sales data.

    All files go through one run: each (file, SKU) is a series of its own.
    """
    _, rows = _accepted_rows(spark, root)
    daily = dedupe_sales(clean_sales(rows), within=("file_id",))
    model = M.stored_linear_model(read_table(spark, root, "forecast_models"), DEFAULT_CONFIG.window)
    figures = ForecastRun(daily, model, key=("file_id", "sku_id")).per_sku
    best = Window.partitionBy("file_id").orderBy(F.col("forecast_revenue").desc_nulls_last(), "sku_id")
    return figures.select(
        "file_id",
        F.row_number().over(best).cast("int").alias("rank"),
        *("sku_id", "sku_name", "category", "forecast_total_units", "forecast_revenue", "mae", "rmse", "trend"),
    )


def merge_uploads(history: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` with the rows of uploads laid over it in order of arrival; the last upload with a sale wins it whole.

    ``source_file_id`` names that upload and is null for rows of the history.
    """
    uploaded = dedupe_sales(clean_sales(rows), within=("file_id",)).join(files.select("file_id", "arrived_at"), "file_id")
    layers = history.select(*SALES_COLUMNS).unionByName(uploaded, allowMissingColumns=True)
    rest = [*SALES_COLUMNS[3:], "file_id"]
    # A row of the history has no arrival, which counts as before all others.
    top = layers.groupBy(*SALE).agg(F.max_by(F.struct(*rest), F.struct("arrived_at", "file_id")).alias("_top"))
    return top.select(*SALE, "_top.*").withColumnRenamed("file_id", "source_file_id")


def merge_uploads_into_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored daily sales with every accepted upload merged in, written as a table that is replaced whole."""
    files, rows = _accepted_rows(spark, root)
    merged = merge_uploads(daily_sales(read_sales(spark, root)), files, rows)
    return ST.replace_table(merged, out or fresh_output(spark, "merged-history"))
