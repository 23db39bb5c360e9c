"""A demand model on engineered features: recent sales, promotions, prices and the calendar.

It predicts a store's sales of one SKU on one day from what is known that
morning, and is fitted to the smallest sum of absolute errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.scalar import day_of_week, iso_week

SERIES = ("store_id", "sku_id")


def demand_features(daily: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> tuple[DataFrame, list[str]]:
    """Rows of every series long enough to be held out from, with the features ``x``, and the features' names.

    ``daily`` has one row per date, store and SKU, so a series has no more rows than there are days; a null
    store is one store.  ``step`` numbers the held-out rows from 1 and is null before them.  No feature
    reads the row's own units or revenue, or a later row.  Effects that grow with demand are multiples of
    ``recent``, the mean of the rows before.
    """
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    before = by_date.rowsBetween(-config.rolling, -1)
    month = by_date.rowsBetween(-4 * config.rolling, -1)
    promoted = F.coalesce(F.col("promo_flag") > 0, F.lit(False)).cast("double")
    price = F.when((F.col("unit_price") > 0) & ~F.isnan("unit_price"), F.col("unit_price"))
    rows = daily.select(
        "date",
        *SERIES,
        "units_sold",
        promoted.alias("promoted"),
        F.row_number().over(by_date).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*SERIES)).alias("n_rows"),
        F.avg("units_sold").over(before).alias("recent"),
        F.avg("units_sold").over(month).alias("month"),
        F.stddev_samp("units_sold").over(before).alias("spread"),
        *(F.lag("units_sold", k).over(by_date).alias(f"lag_{k}") for k in config.lags),
        F.avg(promoted).over(before).alias("promoted_before"),
        (price / F.avg(price).over(before)).alias("price_ratio"),
    ).where(F.col("n_rows") >= config.min_forecast_rows)

    recent = F.coalesce("recent", F.lit(0.0))
    season = iso_week("date") * (2 * np.pi / 52)
    features: dict[str, Column] = {
        "constant": F.lit(1.0),
        "first_row": (F.col("pos") == 1).cast("double"),
        "recent": recent,
        "month": F.coalesce("month", F.lit(0.0)),
        "spread": F.coalesce("spread", F.lit(0.0)),
        **{f"lag_{k}": F.coalesce(F.col(f"lag_{k}"), recent) for k in config.lags},
        "promoted": F.col("promoted"),
        "promoted_share": F.col("promoted") * recent,
        "promoted_before": F.coalesce("promoted_before", F.lit(0.0)) * recent,
        "price_change": F.coalesce(F.least(F.col("price_ratio"), F.lit(2.0)) - 1, F.lit(0.0)) * recent,
        **{f"weekday_{d}": (day_of_week("date") == d).cast("double") * recent for d in range(2, 8)},
        "season_sin": F.sin(season) * recent,
        "season_cos": F.cos(season) * recent,
    }
    step = F.col("pos") - F.col("n_rows") + config.holdout
    table = rows.select(
        "date",
        *SERIES,
        F.when(step > 0, step).cast("int").alias("step"),
        F.col("units_sold").alias("y"),
        F.array(*features.values()).alias("x"),
    )
    return table, list(features)


def fit_absolute(rows: DataFrame, size: int, passes: int = 8, least: float = 0.1) -> list[float]:
    """Weights of ``x`` for which the absolute errors of ``y`` have about the smallest sum; zeros without rows.

    The first pass is ordinary least squares.  Each later one weights a row by one over its last error,
    ``least`` units at least, which turns squares into absolute errors.  A task sends one small matrix a
    pass.  Weights are rounded, so that the order in which matrices are added does not show.
    """
    weights = None
    for _ in range(passes):

        def products(batches: Iterable[pa.RecordBatch], last=weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size + 1))
            for batch in batches:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                y = batch.column("y").to_numpy(zero_copy_only=False)
                counts = 1.0 if last is None else 1.0 / np.maximum(np.abs(y - x @ last), least)
                total += (x.T * counts) @ np.column_stack([x, y])
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["p"])

        sums = rows.select("x", "y").mapInArrow(products, "p array<double>")
        row = sums.agg(*(F.sum(F.col("p")[i]) for i in range(size * (size + 1)))).first()
        total = np.array([v or 0.0 for v in row]).reshape(size, size + 1)
        scale = np.sqrt(np.where(np.diag(total) > 0, np.diag(total), 1.0))
        solved, *_ = np.linalg.lstsq(total[:, :size] / np.outer(scale, scale), total[:, size] / scale, rcond=1e-10)
        weights = np.round(solved / scale, 9)
    return [float(w) for w in weights]
