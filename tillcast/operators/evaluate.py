"""Backtest errors, run summaries and the seasonal-naive baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.scalar import mean_2dp, round_half_even
from tillcast.operators.onerow import combine_rows


def _mean_of(arr: Column, n: int) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda s, v: s + v) / F.lit(float(n))


def array_errors(actual: Column, predicted: Column, n: int) -> tuple[Column, Column]:
    """Unrounded MAE and RMSE between two arrays of length ``n``."""
    diffs = F.zip_with(actual, predicted, lambda a, p: a - p)
    mae = _mean_of(F.transform(diffs, lambda d: F.abs(d)), n)
    rmse = F.sqrt(_mean_of(F.transform(diffs, lambda d: d * d), n))
    return mae, rmse


def holdout_actuals(config: ForecastConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    """Dates and units of the holdout rows of a series with its tail."""
    w, h = config.window, config.holdout
    return F.slice("tail_dates", w + 1, h), F.slice("tail_units", w + 1, h)


def backtest_errors(predicted: Column | str = "backtest", config: ForecastConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    """MAE and RMSE of predictions for the holdout (2 dp, halves to even)."""
    predicted = F.col(predicted) if isinstance(predicted, str) else predicted
    mae, rmse = array_errors(holdout_actuals(config)[1], predicted, config.holdout)
    return round_half_even(mae, 2), round_half_even(rmse, 2)


def backtest_rows(per_sku: DataFrame, column: str = "backtest", config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per SKU and holdout step: date, actual and the unrounded prediction."""
    dates, actual = holdout_actuals(config)
    zipped = F.arrays_zip(dates.alias("date"), actual.alias("actual"), F.col(column).alias("predicted"))
    return per_sku.select("sku_id", F.posexplode(zipped).alias("_i", "_r")).select(
        "sku_id",
        (F.col("_i") + 1).cast("int").alias("step"),
        F.col("_r.date").alias("date"),
        F.col("_r.actual").alias("actual"),
        F.col("_r.predicted").alias("predicted"),
    )


def seasonal_naive(config: ForecastConfig = DEFAULT_CONFIG, season: int = 7) -> Column:
    """Holdout predictions repeating the seed's last ``season`` values, step k -> seed[w - season + (k-1) mod season]."""
    w = config.window
    steps = F.sequence(F.lit(0), F.lit(config.holdout - 1))
    return F.transform(
        steps, lambda k: F.element_at(F.col("tail_units"), F.lit(w - season + 1) + (k % F.lit(season)))
    )


def sku_metrics(per_sku: DataFrame) -> DataFrame:
    """Per-SKU backtest MAE and RMSE in units per day (2 dp, halves to even) with attributes."""
    return per_sku.select(
        "sku_id", "sku_name", "category", "mae", "rmse", round_half_even("mean_units", 2).alias("avg_daily_units")
    )


def scaled_test_mae(scored: DataFrame) -> DataFrame:
    """Test-window count and mean |y - yhat| over test windows (4 dp; 0.0 when none)."""
    test = scored.where(~F.col("is_train"))
    return test.agg(
        F.count(F.lit(1)).alias("test_windows"),
        F.coalesce(round_half_even(F.avg(F.abs(F.col("y") - F.col("yhat"))), 4), F.lit(0.0)).alias(
            "scaled_test_mae"
        ),
    )


def model_summary(
    metrics: DataFrame,
    counts: DataFrame,
    scaled_mae: DataFrame,
    model_name: str = "linear",
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row: model, window, horizon, window counts, mean rounded errors, SKU count, scaled MAE.

    ``counts`` is the one-row train/test window count of the pooled split.
    """
    errors = metrics.agg(
        mean_2dp("mae").alias("overall_mae"),
        mean_2dp("rmse").alias("overall_rmse"),
        F.count(F.lit(1)).cast("long").alias("skus"),
    )
    return (
        combine_rows(counts, errors, scaled_mae.select("scaled_test_mae"))
        .select(
            F.lit(model_name).alias("model"),
            F.lit(config.window).cast("int").alias("window"),
            F.lit(config.horizon).cast("int").alias("horizon_days"),
            "train_windows",
            "test_windows",
            "overall_mae",
            "overall_rmse",
            "skus",
            "scaled_test_mae",
        )
    )
