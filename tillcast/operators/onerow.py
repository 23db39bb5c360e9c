"""Small helpers for one-row results and model constants, without cross joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def combine_rows(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several frames of at most one row each.

    The frames are stacked (each fills only its own columns) and one
    aggregate keeps each column's value; an empty frame leaves its columns
    null.  Column names must not repeat across frames.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def model_coefficients(model: DataFrame) -> tuple[list[float], float]:
    """Weights and bias of a one-row linear model table (a handful of numbers, read once)."""
    row = model.select("weights", "bias").first()
    if row is None or row.weights is None or row.bias is None:
        raise ValueError("no linear model to use")
    return [float(w) for w in row.weights], float(row.bias)


def literal_array(values: list[float]) -> Column:
    """A constant array<double> column."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")
