"""Batch jobs that write their outputs: the ETL, training, model and result round trips.

A job takes its input as a DataFrame or a folder of stored tables and an
output folder.  Intermediate tables used more than once are checkpointed to
the session's checkpoint folder, so a lost executor recomputes from there,
and what a job returns is read back from what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators import demand as D
from tillcast.operators import features as FT
from tillcast.operators import model as M
from tillcast.operators import reports as R
from tillcast.operators import summary as S
from tillcast.operators.catalog import conform_to_catalog
from tillcast.operators.clean import daily_sales, sales_outcomes
from tillcast.operators.onerow import literal_array
from tillcast.plans.forecast import ForecastRun, sales_run
from tillcast.session import checkpoint_dir, fresh_output, stored
from tillcast.sources import store as ST
from tillcast.sources.csv import SalesFileError, normalize_sales, read_sales_csv, split_short_history, write_sales_csv
from tillcast.sources.tables import SALES_COLUMNS, SALES_SCHEMA, read_sales, read_table, table_path


def run_etl(sales: DataFrame, out: str, config: ForecastConfig = DEFAULT_CONFIG) -> None:
    """Clean, de-duplicate, add features, summarise, and write features, summary and metadata.

    The feature table holds all columns of the daily one, so the summary is drawn from it.  The
    run's figures are taken from the feature rows as they are written.
    """
    spark = sales.sparkSession
    first = lambda spec: [(F.col("pos") == 1).alias("starts_series")]
    features = FT.sales_features(sales, config, more=first)
    figures = Observation("etl")
    observed = features.observe(figures, *S.run_figures("starts_series")).drop("starts_series")
    observed.write.mode("overwrite").parquet(f"{out}/daily_features")
    S.sku_summary(ST.read_daily_features(spark, out)).write.mode("overwrite").parquet(f"{out}/sku_summary")
    meta = spark.createDataFrame([tuple(figures.get[f.name] for f in ST.ETL_META_SCHEMA)], ST.ETL_META_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").json(f"{out}/etl_meta")


def sales_etl_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The batch ETL over stored sales; returns the written summary ranked by revenue."""
    out = out or fresh_output(spark, "etl")
    run_etl(read_sales(spark, root), out)
    return S.revenue_ranking(ST.read_sku_summary(spark, out))


@dataclass
class TrainedRun:
    """Where a training run wrote its tables, and the run itself."""

    out: str
    run: ForecastRun


def fit_model(run: ForecastRun, backend: str = "linear", epochs: int = 12, seed: int = 42) -> DataFrame:
    """Fit the global model on the pooled training windows; test windows are not used."""
    spark = run.daily.sparkSession
    if backend == "linear":
        weights, bias, _, _ = M.fit_linear(run.train_windows, run.config.window)
        return M.model_frame(spark, weights, bias, model_id=None)
    if backend == "lstm":
        from tillcast.operators import lstm

        return lstm.fit_lstm(run.train_windows, epochs=epochs, seed=seed, window=run.config.window)
    raise ValueError(f"unknown backend {backend!r}")


def run_training(
    daily: DataFrame,
    out: str,
    backend: str = "linear",
    epochs: int = 12,
    seed: int = 42,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> TrainedRun:
    """Fit, backtest and forecast, then write the model, scalers, metrics, summary, records and KPIs.

    ``daily`` is read several times, so it should come from a stored table.
    """
    spark = daily.sparkSession
    run = ForecastRun(daily, None, config, model_name=backend)
    run.rows = daily
    model = fit_model(run, backend, epochs, seed)
    if backend == "linear":
        ST.save_model(model, run.scalers, out)
        stored, _ = ST.load_model(spark, out)
        run.model = stored
    else:
        from tillcast.operators import lstm

        lstm.save_lstm(model, out)
        ST.save_model(M.model_frame(spark, [], 0.0), run.scalers, out)
        run.model = lstm.load_lstm(spark, out)
        run.forecaster = "lstm"
    ST.write_results(run.records, run.summary, R.forecast_kpis(run.board, run.summary), run.metrics, out)
    return TrainedRun(out, run)


def train_forecast_run(spark: SparkSession, root: str, out: str | None = None, backend: str = "linear") -> DataFrame:
    """ETL then training over stored sales; returns the 14-day forecast read back from the records."""
    out = out or fresh_output(spark, "train")
    run_etl(read_sales(spark, root), f"{out}/etl")
    features = ST.read_daily_features(spark, f"{out}/etl")
    trained = run_training(features.select(*SALES_COLUMNS), f"{out}/model", backend)
    return forecast_from_records(ST.read_forecast_records(spark, trained.out))


def lstm_train_forecast_run(spark: SparkSession, root: str, out: str | None = None, epochs: int = 12) -> DataFrame:
    """The training job with the LSTM backend: ETL, LSTM fit across executors, backtest and forecast."""
    out = out or fresh_output(spark, "train-lstm")
    run_etl(read_sales(spark, root), f"{out}/etl")
    features = ST.read_daily_features(spark, f"{out}/etl")
    trained = run_training(features.select(*SALES_COLUMNS), f"{out}/model", "lstm", epochs=epochs)
    return forecast_from_records(ST.read_forecast_records(spark, trained.out))


def forecast_from_records(records: DataFrame) -> DataFrame:
    """One row per SKU and step from the nested forecast records."""
    return records.select("sku_id", F.posexplode("forecast").alias("_i", "_p")).select(
        "sku_id",
        (F.col("_i") + 1).cast("int").alias("step"),
        F.col("_p.date").alias("date"),
        F.col("_p.units").alias("units"),
    )


def save_and_load_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the active stored model and the scalers, then read both back for scoring."""
    out = out or fresh_output(spark, "model")
    run = ForecastRun(daily_sales(read_sales(spark, root)), None, DEFAULT_CONFIG, materialize=False)
    model = M.stored_linear_model(read_table(spark, root, "forecast_models"), DEFAULT_CONFIG.window)
    ST.save_model(model, run.scalers, out)
    stored_model, stored_scalers = ST.load_model(spark, out)
    row = stored_model.first()
    return stored_scalers.select(
        "sku_id",
        "mu",
        "sigma",
        F.lit(row.model_id).cast("long").alias("model_id"),
        literal_array(list(row.weights)).alias("weights"),
        F.lit(float(row.bias)).alias("bias"),
    )


def results_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write forecast records as JSON lines with the summary and KPIs, and read the records back."""
    out = out or fresh_output(spark, "results")
    run = sales_run(spark, root)
    summary = run.summary  # first, as it writes the rows that the forecasts read back
    ST.write_results(run.records, summary, R.forecast_kpis(run.board, summary), None, out)
    return ST.read_forecast_records(spark, out)


def sales_reject_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What became of every stored sales record, per store; dropped records go to a quarantine table with the reason."""
    out = out or fresh_output(spark, "rejects")
    outcomes = stored(sales_outcomes(read_sales(spark, root)))
    outcomes.where(F.col("outcome") != "kept").write.mode("overwrite").parquet(f"{out}/quarantine")
    return S.outcome_totals(outcomes)


def sales_csv_exchange(spark: SparkSession, root: str, out: str | None = None, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hand the daily sales over as CSV files and import those files under the upload rules.

    Writes ``csv`` (the files), ``imported`` (the returned rows) and ``held_back``: rows of SKUs with
    too short a history, with the reason and their number.  Only an empty cell takes a default; one of
    spaces is a text.  No sales at all make an empty table.
    """
    out = out or fresh_output(spark, "exchange")
    write_sales_csv(daily_sales(read_sales(spark, root)), f"{out}/csv")
    cells = read_sales_csv(spark, f"{out}/csv")
    try:
        sales = normalize_sales(cells, empty=lambda c: F.coalesce(c, F.lit("")) == "")
    except SalesFileError as error:
        if error.reason != "empty":
            raise
        return spark.createDataFrame([], SALES_SCHEMA)
    sales.write.parquet(f"{out}/read")
    kept, held = split_short_history(spark.read.schema(SALES_SCHEMA).parquet(f"{out}/read"), config.min_history_rows)
    kept.write.parquet(f"{out}/imported")
    held.write.parquet(f"{out}/held_back")
    return spark.read.schema(SALES_SCHEMA).parquet(f"{out}/imported")


def dashboard_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All that a planning dashboard shows: formatted rows per SKU (returned), headline figures and chart series, each written."""
    out = out or fresh_output(spark, "dashboard")
    run = sales_run(spark, root)
    summary = run.summary  # first, as it writes the rows that the forecasts read back
    R.forecast_kpis(run.board, summary).coalesce(1).write.json(f"{out}/kpis")
    R.actual_vs_forecast(run.per_sku).write.parquet(f"{out}/charts")
    rows = R.dashboard_rows(run.per_sku, run.config)
    rows.write.parquet(f"{out}/rows")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def conform_sales_to_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored sales under the product master's codes, names and categories.

    Writes them as ``store_sales.parquet``, so that every job can take ``out`` for its folder of tables,
    and the records of unknown products, unchanged, as ``quarantine``.
    """
    out = out or fresh_output(spark, "conformed")
    matched, unknown = conform_to_catalog(read_sales(spark, root), read_table(spark, root, "sku_catalog"))
    matched.write.mode("overwrite").parquet(table_path(out, "store_sales"))
    unknown.write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_sales(spark, out)


def train_on_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the demand model on all rows before each series' last 14, store it, and predict those 14 a day ahead.

    A series is one store's SKU.  Writes ``demand_model``, a weight per feature.
    """
    out = out or fresh_output(spark, "demand")
    checkpoint_dir(spark)
    features, names = D.demand_features(daily_sales(read_sales(spark, root)))
    rows = features.checkpoint(eager=True)
    weights = D.fit_absolute(rows.where(F.col("step").isNull()), len(names))
    model = spark.createDataFrame(list(zip(names, weights)), "feature string, weight double")
    model.coalesce(1).write.mode("overwrite").parquet(f"{out}/demand_model")
    predicted = F.greatest(M.dot(literal_array(weights), F.col("x")), F.lit(0.0))
    return rows.where(F.col("step").isNotNull()).select(
        "date", "store_id", "sku_id", "step", F.col("y").alias("actual"), predicted.alias("predicted")
    )
