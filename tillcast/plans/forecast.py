"""Forecasting jobs over stored sales: series, the stored model, backtests, reports.

:class:`ForecastRun` assembles the lazy tables one forecast needs from a
folder of stored tables; the module-level functions are the named queries,
each returning one of its tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.scalar import mean_2dp, round_half_even
from tillcast.operators import evaluate as EV
from tillcast.operators import model as M
from tillcast.operators import ranges as RG
from tillcast.operators import reports as R
from tillcast.operators import series as SE
from tillcast.operators.clean import daily_sales, sold_units
from tillcast.operators.onerow import combine_rows, literal_array, model_coefficients
from tillcast.operators.windows import IndexedSeries
from tillcast.session import fresh_output, stored
from tillcast.sources import store as ST
from tillcast.sources.tables import read_sales, read_table


@dataclass
class ForecastRun:
    """The tables of one forecast over a daily sales table and a one-row linear model.

    ``model`` may be ``None`` for jobs that need only the series tables.
    Properties are built lazily and cached, so a query pays only for what
    it reads; shared pieces appear once in each plan.
    """

    daily: DataFrame
    model: DataFrame | None = None
    config: ForecastConfig = DEFAULT_CONFIG
    model_name: str = "linear"
    forecaster: str = "linear"
    materialize: bool = True
    key: tuple[str, ...] = SE.SKU

    def _kept(self, rows: DataFrame) -> DataFrame:
        """``rows`` written to the checkpoint folder, so that later tables and lost executors read them there."""
        return stored(rows) if self.materialize else rows

    @cached_property
    def rows(self) -> DataFrame:
        """Every daily row, written once; only training windows need all of them, and more than once.

        Rows in the order of their series take less space, here and in the shuffles that follow.
        """
        return self._kept(self.daily.sortWithinPartitions("sku_id", "date", "store_id"))

    @cached_property
    def series(self) -> IndexedSeries:
        return SE.sku_series(self.rows, self.config)

    @property
    def source(self) -> DataFrame:
        """The daily rows, read back if they were written already."""
        return self.rows if "rows" in self.__dict__ else self.daily

    @cached_property
    def stats(self) -> DataFrame:
        stats = SE.series_stats(self.source, self.key)
        return self._kept(stats) if "rows" in self.__dict__ else stats

    @cached_property
    def eligible(self) -> DataFrame:
        return SE.eligible_series(self.stats, self.config)

    @cached_property
    def scalers(self) -> DataFrame:
        return SE.fit_scalers(self.stats, self.config)

    @cached_property
    def tails(self) -> DataFrame:
        return SE.with_tails(SE.series_table(self.source, self.config, self.key), self.config)

    @cached_property
    def windows(self) -> DataFrame:
        return SE.training_windows(SE.scaled_rows(self.series, self.scalers), self.config)

    @cached_property
    def offsets(self) -> DataFrame:
        return SE.window_offsets(self.stats, self.config)

    @cached_property
    def split(self) -> DataFrame:
        positions = SE.window_positions(self.series, self.stats, self.config)
        return SE.split_flags(positions, self.offsets, self.config)

    @cached_property
    def train_windows(self) -> DataFrame:
        flagged = SE.split_flags(self.windows, self.offsets, self.config)
        return flagged.where(F.col("is_train")).select("sku_id", "pos", "x", "y")

    @cached_property
    def test_scored(self) -> DataFrame:
        """Scores of the pooled test windows only; windows are built just for SKUs that hold some."""
        rows = self.rows  # written before the figures of all series are drawn from it
        series = SE.sku_series(rows.join(SE.skus_with_test_windows(self.offsets, self.config), "sku_id", "left_semi"), self.config)
        windows = SE.training_windows(SE.scaled_rows(series, self.scalers), self.config)
        flagged = SE.split_flags(windows, self.offsets, self.config).where(~F.col("is_train"))
        return self._score(flagged)

    @cached_property
    def scored(self) -> DataFrame:
        return self._score(SE.split_flags(self.windows, self.offsets, self.config))

    def _score(self, flagged: DataFrame) -> DataFrame:
        if self.forecaster == "lstm":
            from tillcast.operators import lstm

            return lstm.score_windows(flagged, self._model()).select("sku_id", "pos", "y", "yhat", "is_train")
        weights, bias = model_coefficients(self._model())
        return flagged.select(
            "sku_id",
            "pos",
            "y",
            M.score(F.col("x"), literal_array(weights), F.lit(bias)).alias("yhat"),
            "is_train",
        )

    @cached_property
    def per_sku(self) -> DataFrame:
        """One row per forecastable series with its forecast and every reported figure, computed once."""
        if self.forecaster == "lstm":
            from tillcast.operators import lstm

            rows = lstm.forecast_from_tails(self.tails, self._model(), self.config, self.key)
        else:
            rows = M.forecast_from_tails(self.tails, self._model(), self.config)
        return self._kept(R.with_figures(rows, self.config))

    @cached_property
    def metrics(self) -> DataFrame:
        return EV.sku_metrics(self.per_sku)

    @cached_property
    def scaled_mae(self) -> DataFrame:
        return EV.scaled_test_mae(self.test_scored)

    @cached_property
    def summary(self) -> DataFrame:
        """The one-row summary, computed once for all reports that cite it."""
        scaled = self.scaled_mae  # first, as it writes the series that the rest can read back
        counts = SE.split_counts(self.offsets, self.config)
        return self._kept(EV.model_summary(self.metrics, counts, scaled, self.model_name, self.config))

    @cached_property
    def records(self) -> DataFrame:
        return R.forecast_records(self.per_sku)

    @cached_property
    def board(self) -> DataFrame:
        return self._kept(R.planning_board(self.per_sku))

    def _model(self) -> DataFrame:
        if self.model is None:
            raise ValueError("this table needs a model")
        return self.model


def sales_run(spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG, with_model: bool = True) -> ForecastRun:
    """A forecast run over the stored sales in ``root`` with the latest stored linear model."""
    daily = daily_sales(read_sales(spark, root))
    return ForecastRun(daily, stored_model(spark, root, config) if with_model else None, config)


def stored_model(spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest stored linear model, one row."""
    return M.stored_linear_model(read_table(spark, root, "forecast_models"), config.window)


def units_run(spark: SparkSession, root: str, model: DataFrame | None = None) -> ForecastRun:
    """:func:`sales_run` for series lengths, scalers and training windows, which read dates and units alone."""
    return ForecastRun(sold_units(read_sales(spark, root)), model)


# Series tables -------------------------------------------------------------

def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    """Which SKU series are long enough to train on, and to backtest and forecast."""
    return units_run(spark, root).eligible


def sku_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Earliest name, category and price, last date and mean daily units per SKU."""
    return SE.sku_attributes(SE.described_series(daily_sales(read_sales(spark, root))))


def fit_scalers(spark: SparkSession, root: str) -> DataFrame:
    """Per-SKU standard scalers of the trainable series."""
    return units_run(spark, root).scalers


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pooled training examples: 14 scaled values and the next one."""
    return units_run(spark, root).windows


def split_windows(spark: SparkSession, root: str) -> DataFrame:
    """The pooled 80/20 split of the training windows in SKU order."""
    return units_run(spark, root).split


def temporal_split_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-SKU split by time: each SKU's earliest 80% of windows train."""
    run = units_run(spark, root)
    positions = SE.window_positions(run.series, run.stats, run.config)
    return SE.temporal_flags(positions, run.stats, run.config)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """The seed and holdout rows of every forecastable series."""
    run = sales_run(spark, root, with_model=False)
    return SE.holdout_split(run.tails, run.config)


def history_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last 60 rows of every SKU series."""
    return SE.history_tail(SE.recent_rows(daily_sales(read_sales(spark, root))))


# The stored model ----------------------------------------------------------

def score_windows(spark: SparkSession, root: str) -> DataFrame:
    """One-step predictions of the stored model on every training window."""
    return units_run(spark, root, stored_model(spark, root)).scored


def scaled_test_mae(spark: SparkSession, root: str) -> DataFrame:
    """The stored model's one-step z-space error on the pooled test windows."""
    return units_run(spark, root, stored_model(spark, root)).scaled_mae


def forecast_stored_model(spark: SparkSession, root: str) -> DataFrame:
    """14 recursive daily forecasts per forecastable SKU from the stored model."""
    run = sales_run(spark, root)
    return R.forecast_rows(run.per_sku, run.config)


def backtest_stored_model(spark: SparkSession, root: str) -> DataFrame:
    """Backtest predictions beside the held-out actuals."""
    run = sales_run(spark, root)
    return EV.backtest_rows(run.per_sku, "backtest", run.config)


def sku_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-SKU backtest MAE and RMSE of the stored model."""
    return sales_run(spark, root).metrics


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the stored-model run."""
    return sales_run(spark, root).summary


def seasonal_naive_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of the baseline that repeats the seed's last week."""
    run = sales_run(spark, root, with_model=False)
    naive = run.tails.withColumn("naive", EV.seasonal_naive(run.config))
    return EV.backtest_rows(naive, "naive", run.config)


def model_vs_naive(spark: SparkSession, root: str) -> DataFrame:
    """Stored model against the seasonal-naive baseline per SKU."""
    run = sales_run(spark, root)
    cfg = run.config
    naive_mae, naive_rmse = EV.backtest_errors(EV.seasonal_naive(cfg), cfg)
    both = run.per_sku.select(
        "sku_id",
        F.col("mae").alias("model_mae"),
        F.col("rmse").alias("model_rmse"),
        naive_mae.alias("naive_mae"),
        naive_rmse.alias("naive_rmse"),
    )
    better = (
        F.when(F.col("model_mae") < F.col("naive_mae"), F.lit("model"))
        .when(F.col("model_mae") > F.col("naive_mae"), F.lit("naive"))
        .otherwise(F.lit("tie"))
    )
    return both.withColumn("better", better)


# Reports -------------------------------------------------------------------

def forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    """14-day forecast units and revenue at the earliest price per SKU."""
    return sales_run(spark, root).per_sku.select("sku_id", "unit_price", "forecast_total_units", "forecast_revenue")


def trend_insight(spark: SparkSession, root: str) -> DataFrame:
    """Rising, softening or stable per SKU, with a one-line insight."""
    return R.trend_insight(sales_run(spark, root).per_sku)


def week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard percentage change of forecast week two over week one."""
    run = sales_run(spark, root)
    return R.week_over_week(run.per_sku, run.config)


def forecast_records(spark: SparkSession, root: str) -> DataFrame:
    """One nested forecast record per SKU."""
    return sales_run(spark, root).records


def forecast_revenue_latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Forecast revenue at each SKU's latest price."""
    return R.latest_price_revenue(sales_run(spark, root).per_sku)


def planning_board(spark: SparkSession, root: str) -> DataFrame:
    """SKUs ranked by 14-day forecast revenue."""
    return sales_run(spark, root).board


def restock_priorities(spark: SparkSession, root: str) -> DataFrame:
    """The three SKUs with the highest forecast units."""
    return R.restock_priorities(sales_run(spark, root).board)


def top_revenue_skus(spark: SparkSession, root: str) -> DataFrame:
    """The three SKUs with the highest forecast revenue."""
    return R.top_revenue_skus(sales_run(spark, root).board)


def revenue_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The revenue leader and the total forecast revenue."""
    return R.revenue_outlook(sales_run(spark, root).board)


def category_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Forecast units, SKU count and SKUs per category."""
    return R.category_outlook(sales_run(spark, root).board)


def forecast_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Four headline forecast figures."""
    run = sales_run(spark, root)
    summary = run.summary  # first, as it writes the series that the board's forecasts read back
    return R.forecast_kpis(run.board, summary)


def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chart series per SKU: recent actuals then the forecast."""
    return R.actual_vs_forecast(sales_run(spark, root).per_sku)


def catalog_forecast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog SKU's forecast record, or not found."""
    run = sales_run(spark, root)
    return R.catalog_lookup(read_table(spark, root, "sku_catalog"), run.records)


# Fitting -------------------------------------------------------------------

def fit_global_lstm(spark: SparkSession, root: str, epochs: int = 12, seed: int = 42) -> DataFrame:
    """Train the global LSTM on the pooled training windows; one row of weights and fit figures.

    Returns the serialised weights, the epochs run, the training window count
    and the training and test MSE in z-space.
    """
    from tillcast.operators import lstm

    run = units_run(spark, root)
    model = lstm.fit_lstm(run.train_windows, epochs=epochs, seed=seed, window=run.config.window).checkpoint(eager=True)
    flagged = SE.split_flags(run.windows, run.offsets, run.config)
    scored = lstm.score_windows(flagged, model)
    fit = scored.agg(
        F.count_if("is_train").alias("train_windows"),
        F.avg(F.when(F.col("is_train"), (F.col("y") - F.col("yhat")) ** 2)).alias("train_mse"),
        F.avg(F.when(~F.col("is_train"), (F.col("y") - F.col("yhat")) ** 2)).alias("test_mse"),
    )
    return combine_rows(model, fit).select(
        F.lit("lstm").alias("backend"),
        F.lit(max(3, epochs)).alias("epochs"),
        F.lit(lstm.N_PARAMS).alias("n_params"),
        "theta",
        "train_windows",
        "train_mse",
        "test_mse",
    )


def fit_global_linear(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Least-squares linear model over the pooled training windows (test windows unused), stored with its scalers."""
    run = units_run(spark, root)
    weights, bias, n, mse = M.fit_linear(run.train_windows, run.config.window)
    ST.save_model(M.model_frame(spark, weights, bias), run.scalers, out or fresh_output(spark, "linear"))
    return spark.createDataFrame(
        [([float(w) for w in weights], float(bias), int(n), float(mse))],
        "weights array<double>, bias double, train_windows bigint, train_mse double",
    )


def before_holdout(run: ForecastRun) -> tuple[IndexedSeries, DataFrame]:
    """The rows of forecastable series before their holdout, and the scalers that see only those rows."""
    cfg = run.config
    rows = SE.numbered_rows(run.series, run.stats).where(
        (F.col("n_rows") >= cfg.min_forecast_rows) & (F.col("pos") <= F.col("n_rows") - cfg.holdout)
    )
    scalers = SE.series_stats(rows.where(~F.col("_halo"))).select("sku_id", F.col("mean_units").alias("mu"), SE.spread().alias("sigma"))
    return replace(run.series, rows=rows.drop("n_rows", "pos")), scalers


def leak_free_errors(run: ForecastRun, model: DataFrame | None = None) -> DataFrame:
    """Holdout errors per SKU with scalers, and unless a ``model`` is given a fit, that never saw the holdout."""
    cfg = run.config
    rows, scalers = before_holdout(run)
    if model is None:
        try:
            weights, bias, _, _ = M.fit_linear(SE.training_windows(SE.scaled_rows(rows, scalers), cfg), cfg.window)
        except M.NothingToTrain:  # without windows the shortest least-squares solution is zero: each series keeps to its mean
            weights, bias = [0.0] * cfg.window, 0.0
        model = M.model_frame(run.daily.sparkSession, weights, bias)
    tails = run.tails.drop("mu", "sigma").join(scalers, "sku_id")
    mae, rmse = EV.backtest_errors("backtest", cfg)
    return M.forecast_from_tails(tails, model, cfg).select("sku_id", mae.alias("mae"), rmse.alias("rmse"))


def leak_free_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest whose scalers and model see only rows before each SKU's holdout."""
    return leak_free_errors(sales_run(spark, root, with_model=False)).withColumn("mode", F.lit("leak_free"))


def leak_free_vs_leaky(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's backtest errors with scalers that saw the holdout, with scalers that did not, and after a refit.

    ``optimism`` and ``refit_optimism`` are how much lower the leaky error is
    than either honest one.
    """
    run = sales_run(spark, root)
    run.rows  # written first, so that all three backtests read it back

    def named(errors: DataFrame, prefix: str) -> DataFrame:
        return errors.select("sku_id", F.col("mae").alias(f"{prefix}_mae"), F.col("rmse").alias(f"{prefix}_rmse"))

    leaky = named(run.per_sku, "leaky")
    honest = named(leak_free_errors(run, run.model), "leak_free")
    refit = named(leak_free_errors(run), "refit")
    return leaky.join(honest, "sku_id").join(refit, "sku_id").select(
        "*",
        round_half_even(F.col("leak_free_mae") - F.col("leaky_mae"), 2).alias("optimism"),
        round_half_even(F.col("refit_mae") - F.col("leaky_mae"), 2).alias("refit_optimism"),
    )


def lstm_forecast_records(spark: SparkSession, root: str, epochs: int = 12, seed: int = 42) -> DataFrame:
    """The nested forecast records with the predictions of an LSTM trained on the train windows."""
    from tillcast.operators import lstm

    run = sales_run(spark, root, with_model=False)
    run.model = lstm.fit_lstm(run.train_windows, epochs=epochs, seed=seed, window=run.config.window)
    run.model_name = run.forecaster = "lstm"
    return run.records


def rank_models(tails: DataFrame, stored: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every usable linear model of ``stored`` by its mean error on the holdout in ``tails``, lowest first.

    The models are one array that a subquery hands to every series, so the plan is the same for any
    number of them.  A model that reads fewer values than the seed has starts from the newest of them.
    """
    newest = M.stored_linear_model(stored, config.window).select("model_id").scalar()
    usable = stored.where(
        (F.col("backend") == "linear")
        & F.col("window_size").between(1, config.window)
        & (F.size("weights") == F.col("window_size"))
        & ~F.exists("weights", lambda w: w.isNull())
        & F.col("bias").isNotNull()
    )
    models = usable.agg(F.collect_list(F.struct("model_id", "window_size", "weights", "bias"))).scalar()
    each = tails.select("tail_units", "mu", "sigma", F.inline(models))
    seed = F.slice("tail_units", config.window - F.col("window_size") + 1, F.col("window_size"))
    predicted = M.recursive_forecast(seed, F.col("mu"), F.col("sigma"), F.col("weights"), F.col("bias"), config.holdout)
    mae, rmse = EV.backtest_errors("predicted", config)
    errors = each.withColumn("predicted", predicted).select("model_id", mae.alias("mae"), rmse.alias("rmse"))
    overall = errors.groupBy("model_id").agg(mean_2dp("mae").alias("overall_mae"), mean_2dp("rmse").alias("overall_rmse"))
    order = Window.orderBy(
        F.col("overall_mae").asc_nulls_last(), F.col("overall_rmse").asc_nulls_last(), F.desc("trained_at"), "model_id"
    )
    return usable.join(overall, "model_id", "left").select(
        "model_id",
        "window_size",
        "trained_at",
        "overall_mae",
        "overall_rmse",
        F.coalesce(F.col("model_id") == newest, F.lit(False)).alias("is_newest"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def rank_stored_models(spark: SparkSession, root: str) -> DataFrame:
    """Every stored linear model by its mean error on the same holdout, lowest first."""
    run = sales_run(spark, root, with_model=False)
    return rank_models(run.tails, read_table(spark, root, "forecast_models"), run.config)


def store_restock_plan(spark: SparkSession, root: str) -> DataFrame:
    """What each store should order: 14 days of forecast demand per SKU, less its last known stock."""
    daily = daily_sales(read_sales(spark, root))
    model = M.stored_linear_model(read_table(spark, root, "forecast_models"), DEFAULT_CONFIG.window)
    plan = ForecastRun(daily, model, key=("store_id", "sku_id")).per_sku.select(
        "store_id", "sku_id", "last_date", F.col("forecast_total_units").alias("demand_units")
    )
    return R.restock_plan(plan, read_table(spark, root, "stock_levels"))


def forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast day with a range to stock for: the forecast plus the low and high tenth of past errors at its step."""
    run = sales_run(spark, root)
    rows = run.rows  # written first, so that the series and the forecasts read it back
    scalers = SE.fit_scalers(run.stats.where(F.col("n_rows") >= run.config.min_forecast_rows), run.config)
    series = SE.sku_series(rows, run.config).with_series(scalers)
    ranges = RG.past_ranges(series, run.model, run.config)

    def bound(error: str) -> Column:
        return F.greatest(F.col("units") + F.col(error), F.lit(0.0))

    return R.forecast_rows(run.per_sku, run.config).join(ranges, ["sku_id", "step"]).select(
        "sku_id", "step", "date", "units", "n_origins", "mae", bound("low").alias("lower"), bound("high").alias("upper")
    )
