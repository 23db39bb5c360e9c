"""Ranges around a forecast, from the model's errors at every past starting point."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators.onerow import model_coefficients
from tillcast.operators.ranking import with_global_offset
from tillcast.operators.windows import IndexedSeries

SLICE = 65_536  # forecasts whose values are held at once


def missed(units: np.ndarray, mu: np.ndarray | float, sigma: np.ndarray | float, model: tuple[list[float], float], steps: int) -> np.ndarray:
    """Actual minus unrounded prediction of a forecast's ``steps``.  ``units`` has a row per forecast: the values it reads, then the actual ones."""
    weights, bias = model
    window = len(weights)
    known = np.hstack([units[:, :window], np.zeros((len(units), steps))])
    for s in range(steps):
        z = bias + ((known[:, s : s + window] - mu) / sigma) @ np.array(weights)[:, None]
        known[:, window + s] = np.maximum(mu + sigma * z, 0.0)[:, 0]
    return units[:, window:] - known[:, window:]


def past_ranges(scaled: IndexedSeries, model: DataFrame, config: ForecastConfig = DEFAULT_CONFIG, tenths: tuple[int, int] = (1, 9)) -> DataFrame:
    """:func:`error_ranges` of :func:`past_errors`.

    The task that holds a series' only block finds its errors and their ranges, so they never leave it.
    Only the errors of longer series are sorted across tasks.
    """
    window, steps = config.window, config.holdout
    fitted = model_coefficients(model)
    long = F.broadcast(scaled.blocks.select(*scaled.key).distinct())
    schema = "sku_id string, step int, n_origins bigint, mae double, low double, high double"

    def ranges(series: pa.Table) -> pa.Table:
        units = series.sort_by("pos")["units_sold"].to_numpy()
        spans = np.lib.stride_tricks.sliding_window_view(units, window + steps) if len(units) >= window + steps else np.zeros((0, window + steps))
        mu, sigma = series["mu"][0].as_py(), series["sigma"][0].as_py()
        parts = [missed(spans[k : k + SLICE], mu, sigma, fitted, steps) for k in range(0, len(spans), SLICE)]
        errors = np.concatenate(parts) if parts else np.zeros((0, steps))
        n = len(errors)
        found = range(1, steps + 1) if n else range(0)
        mae = np.abs(errors).mean(axis=0) if n else []
        errors.sort(axis=0)
        low, high = (errors[-(-n * tenth // 10) - 1] if n else [] for tenth in tenths)
        columns = [series["sku_id"][0].as_py()] * len(found), list(found), [n] * len(found), mae, low, high
        kinds = pa.string(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.float64()
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], [c.split()[0] for c in schema.split(", ")])

    short = replace(scaled, rows=scaled.rows.join(long, list(scaled.key), "left_anti"))
    rows = short.numbered()[0].select("sku_id", "_block", "pos", "units_sold", "mu", "sigma")
    within = rows.groupBy("sku_id", "_block").applyInArrow(ranges, schema)
    across = replace(scaled, rows=scaled.rows.join(long, list(scaled.key), "left_semi"))
    return within.unionByName(error_ranges(past_errors(across, model, config), tenths))


def past_errors(scaled: IndexedSeries, model: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """``sku_id, step, error`` of a forecast from every row with ``window`` rows up to it and ``holdout`` after it.

    ``scaled`` has its series' ``mu`` and ``sigma`` in each row.  An error is actual minus unrounded
    prediction.  All rows of an Arrow batch take a step of the recursion at once.
    """
    window, steps = config.window, config.holdout
    fitted = model_coefficients(model)

    def build(rows: DataFrame, spec) -> DataFrame:
        units = F.array(*(F.lag("units_sold", k).over(spec) for k in range(window + steps - 1, -1, -1)))
        return rows.select("sku_id", "pos", units.alias("units"), "mu", "sigma", "_halo", "_block")

    def errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("units").flatten().to_numpy(zero_copy_only=False).reshape(-1, window + steps)
            mu, sigma = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("mu", "sigma"))
            found = pa.array(list(missed(units, mu, sigma, fitted, steps)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("sku_id"), found], ["sku_id", "errors"])

    spans = scaled.select(window + steps - 1, build).where(F.col("pos") >= window + steps)
    each = spans.select("sku_id", "units", "mu", "sigma").mapInArrow(errors, "sku_id string, errors array<double>")
    return each.select("sku_id", F.posexplode("errors").alias("step", "error")).withColumn("step", F.col("step") + 1)


def error_ranges(errors: DataFrame, tenths: tuple[int, int] = (1, 9)) -> DataFrame:
    """Per SKU and step: the number of errors, their mean size, and the exact quantiles ``low`` and ``high``.

    A quantile is the smallest error that at least so many tenths of the errors don't exceed.  All errors are
    sorted across tasks and picked by their place, so one SKU's errors never have to fit one task.
    """
    key = ["sku_id", "step"]
    placed = with_global_offset(errors.withColumn("_one", F.lit(1)), [*map(F.col, key), F.col("error")], "_one", "place")
    groups = placed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_origins"), F.avg(F.abs("error")).alias("mae"), F.min("place").alias("_first")
    )

    def place(tenth: int) -> Column:
        return F.col("_first") + F.ceil(F.col("n_origins") * tenth / 10) - 1

    wanted = groups.select(*key, "n_origins", "mae", F.posexplode(F.array(*map(place, tenths))).alias("_end", "place"))
    found = wanted.join(placed.select("place", "error"), "place")
    return found.groupBy(*key, "n_origins", "mae").agg(
        F.max(F.when(F.col("_end") == 0, F.col("error"))).alias("low"),
        F.max(F.when(F.col("_end") == 1, F.col("error"))).alias("high"),
    )
