"""The global linear forecaster: choose, score, fit, and run it recursively.

A linear model maps a window of z-scored units, oldest first, to the next
z-score: ``z = bias + sum(weights[i] * x[i])``.  One model serves every SKU;
each SKU brings its own scaler.

The multi-step forecast is a fold inside one row per SKU: the row carries its
last ``window`` values, and ``aggregate(sequence(1, horizon), ...)`` appends
one prediction per step.  There is no per-step join and no driver loop, and
the model's few coefficients are constants in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators.onerow import literal_array, model_coefficients


def stored_linear_model(models: DataFrame, window: int = 14) -> DataFrame:
    """The latest stored linear model reading ``window`` values: one row of model_id, weights, bias."""
    chosen = models.where((F.col("backend") == "linear") & (F.col("window_size") == window))
    return (
        chosen.orderBy(F.col("trained_at").desc(), F.col("model_id").desc())
        .limit(1)
        .select("model_id", "weights", "bias")
    )


def dot(weights: Column, x: Column) -> Column:
    """Sum of ``weights[i] * x[i]``, added in index order."""
    return F.aggregate(F.zip_with(weights, x, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def score(x: Column, weights: Column, bias: Column) -> Column:
    """One-step prediction in z-space."""
    return bias + dot(weights, x)


def recursive_forecast(
    seed: Column, mu: Column, sigma: Column, weights: Column, bias: Column, horizon: int
) -> Column:
    """``horizon`` predictions in units, each fed back unrounded as the newest window value.

    Every step scales the current window with (mu, sigma), predicts a z-score,
    unscales it and floors it at zero units before appending it.
    """
    init = F.struct(seed.alias("w"), F.array().cast("array<double>").alias("out"))

    def step(acc: Column, _step: Column) -> Column:
        w = acc["w"]
        z = bias + F.aggregate(
            F.zip_with(weights, w, lambda a, b: a * ((b - mu) / sigma)),
            F.lit(0.0),
            lambda s, v: s + v,
        )
        y = F.greatest(mu + sigma * z, F.lit(0.0))
        return F.struct(
            F.concat(F.slice(w, 2, F.size(w) - 1), F.array(y)).alias("w"),
            F.concat(acc["out"], F.array(y)).alias("out"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step, lambda acc: acc["out"])


class NothingToTrain(ValueError):
    """No series is long enough to give a training window."""


def gram_matrix(windows: DataFrame, window: int) -> np.ndarray:
    """Sums of products of ``[1, x, y]`` over the window rows: one matrix product per Arrow batch.

    Every task adds up its batches, so a task sends one small row, and no windows give zeros.
    """
    k = window + 2

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, window)
            rows = np.column_stack([np.ones(len(x)), x, batch.column(1).to_numpy(zero_copy_only=False)])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["p"])

    sums = windows.select("x", "y").mapInArrow(products, "p array<double>")
    row = sums.agg(*(F.sum(F.col("p")[i]) for i in range(k * k))).first()
    return np.array([v or 0.0 for v in row]).reshape(k, k)


def window_sums(windows: DataFrame, key: tuple[str, ...], window: int) -> DataFrame:
    """Per key the sums of products of ``[1, x, y]``, as the upper half of :func:`gram_matrix` in ``sums``.

    Sums of different rows add up to those of all of them.  Each Arrow batch sends one row per key.
    """
    upper = np.triu_indices(window + 2)
    schema = StructType([*windows.select(*key).schema]).add("sums", ArrayType(DoubleType()))

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.int64)
            for column in batch.columns[:-2]:
                own = column.dictionary_encode(null_encoding="encode")
                codes = np.unique(codes * len(own.dictionary) + own.indices.to_numpy(), return_inverse=True)[1]
            order = np.argsort(codes, kind="stable")
            first = np.flatnonzero(np.diff(codes[order], prepend=-1))
            x = batch.columns[-2].flatten().to_numpy(zero_copy_only=False).reshape(-1, window)
            rows = np.column_stack([np.ones(len(x)), x, batch.columns[-1].to_numpy(zero_copy_only=False)])[order]
            sums = np.add.reduceat(rows[:, upper[0]] * rows[:, upper[1]], first) if len(first) else np.zeros((0, len(upper[0])))
            keys = [column.take(pa.array(order[first])) for column in batch.columns[:-2]]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(list(sums), pa.list_(pa.float64()))], schema.names)

    return windows.select(*key, "x", "y").mapInArrow(products, schema)


def added_sums(sums: DataFrame, key: tuple[str, ...], window: int) -> DataFrame:
    """The sums of all rows of a key as one row."""
    n = (window + 2) * (window + 3) // 2
    return sums.groupBy(*key).agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(n))).alias("sums"))


def solve_sums(sums: list[float], window: int) -> tuple[list[float], float, int, float]:
    """:func:`fit_linear` from the sums of :func:`added_sums`."""
    g = np.zeros((window + 2, window + 2))
    g[np.triu_indices(window + 2)] = sums
    return solve_gram(g + np.triu(g, 1).T)


def fit_linear(windows: DataFrame, window: int) -> tuple[list[float], float, int, float]:
    """Least-squares weights, bias, row count and mean squared residual for ``y ~ bias + weights . x``.

    The driver solves the small normal equations from :func:`gram_matrix`;
    when they are singular the minimum-norm solution is returned, which still
    minimises the loss.
    """
    g = gram_matrix(windows, window)
    if g[0, 0] == 0:
        raise NothingToTrain("no training windows: every series is shorter than the training minimum")
    return solve_gram(g)


def solve_gram(g: np.ndarray) -> tuple[list[float], float, int, float]:
    """Weights, bias, row count and mean squared residual from a matrix of :func:`gram_matrix`."""
    k = len(g) - 1
    a, b, yy, n = g[:k, :k], g[:k, k], g[k, k], g[0, 0]
    theta, *_ = np.linalg.lstsq(a, b, rcond=None)
    sse = max(yy - 2.0 * theta @ b + theta @ a @ theta, 0.0)
    return [float(v) for v in theta[1:]], float(theta[0]), int(round(n)), float(sse / n)


def model_frame(spark, weights: list[float], bias: float, model_id: int | None = None) -> DataFrame:
    """A one-row model table from driver-side coefficients."""
    return spark.createDataFrame(
        [(model_id, [float(w) for w in weights], float(bias))],
        "model_id bigint, weights array<double>, bias double",
    )


def forecast_from_tails(tails: DataFrame, model: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per forecastable series: the backtest (from the 14 rows before the holdout) and the forecast.

    Adds ``backtest`` (unrounded predictions for the holdout steps) and
    ``forecast`` (unrounded predictions for the days after the series).
    """
    w, h = config.window, config.holdout
    coef, intercept = model_coefficients(model)
    rest = F.col("mu"), F.col("sigma"), literal_array(coef), F.lit(intercept)
    return tails.select(
        "*",
        recursive_forecast(F.slice("tail_units", 1, w), *rest, h).alias("backtest"),
        recursive_forecast(F.slice("tail_units", h + 1, w), *rest, config.horizon).alias("forecast"),
    )
