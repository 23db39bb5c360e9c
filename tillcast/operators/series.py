"""Per-SKU series: lengths, attributes, scalers, tails, holdouts, training windows and splits.

Forecasts and their reports read one row per series, which holds its figures and
its recent rows.  Only training windows need every row: they work on the row
positions of :func:`tillcast.operators.windows.index_series`, so no step sorts a
whole series inside one task.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.scalar import round_half_even
from tillcast.operators.ranking import with_global_offset
from tillcast.operators.windows import IndexedSeries, index_series

SKU = ("sku_id",)


def sku_series(daily: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> IndexedSeries:
    """Each SKU's daily rows numbered by date, then store (null first)."""
    return index_series(
        daily.where(F.col("sku_id").isNotNull()),
        key=("sku_id",),
        order=("store_id",),
        block_rows=config.block_rows,
        halo=config.window + config.holdout - 1,
    )


def deviation(values: str) -> Column:
    """Population deviation, exactly 0 when all values are equal, however the partial sums round."""
    return F.when(F.min(values) == F.max(values), F.lit(0.0)).otherwise(F.stddev_pop(values))


def _keyed(daily: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return daily.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))


def _figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("units_sold").alias("mean_units"),
        deviation("units_sold").alias("std_units"),
        F.max("date").alias("last_date"),
    ]


def series_stats(daily: DataFrame, key: tuple[str, ...] = SKU) -> DataFrame:
    """One row per series, in one aggregate: its length, mean, population deviation and last date."""
    return _keyed(daily, key).groupBy(*key).agg(*_figures())


def described_series(daily: DataFrame, key: tuple[str, ...] = SKU) -> DataFrame:
    """:func:`series_stats` with ``first_row``: name, category and price of the row with the earliest date, then store (null first)."""
    first = F.min_by(F.struct("sku_name", "category", "unit_price"), F.struct("date", "store_id"))
    return _keyed(daily, key).groupBy(*key).agg(*_figures(), first.alias("first_row"))


def recent_rows(daily: DataFrame, config: ForecastConfig = DEFAULT_CONFIG, key: tuple[str, ...] = SKU) -> DataFrame:
    """One row per series with its last ``history`` rows in ``recent``, oldest first.

    Spark ranks rows before the shuffle too, so a task sends no more than
    ``history`` rows of a series, however many it has read.
    """
    newest = Window.partitionBy(*key).orderBy(F.col("date").desc_nulls_last(), F.col("store_id").desc_nulls_last())
    last = _keyed(daily, key).withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= config.history)
    entry = F.struct("_age", "date", "store_id", "units_sold", "unit_price")
    return last.groupBy(*key).agg(F.sort_array(F.collect_list(entry), asc=False).alias("recent"))


def series_table(daily: DataFrame, config: ForecastConfig = DEFAULT_CONFIG, key: tuple[str, ...] = SKU) -> DataFrame:
    """Figures and recent rows of every series, one row each: all that forecasts and their reports read."""
    return described_series(daily, key).join(recent_rows(daily, config, key), list(key))


def eligible_series(stats: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each SKU's series is long enough to train on, and to backtest and forecast."""
    n = F.col("n_rows")
    return stats.select(
        "sku_id",
        n.cast("long").alias("n_rows"),
        (n >= config.min_train_rows).alias("trainable"),
        (n >= config.min_forecast_rows).alias("forecastable"),
    )


def spread(std_units: str = "std_units") -> Column:
    """The deviation to scale by: 1 for a constant series."""
    return F.when(F.col(std_units) == 0, F.lit(1.0)).otherwise(F.col(std_units))


def fit_scalers(stats: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-SKU standard scaler of trainable series: mean and population deviation (1 if 0).

    Fit on every row of the series, held-out rows included.
    """
    return stats.where(F.col("n_rows") >= config.min_train_rows).select(
        "sku_id", F.col("mean_units").alias("mu"), spread().alias("sigma")
    )


def numbered_rows(series: IndexedSeries, stats: DataFrame) -> DataFrame:
    """Series rows with their position ``pos`` and the length of their series."""
    return series.with_series(stats.select("sku_id", "n_rows")).numbered()[0]


def sku_attributes(described: DataFrame) -> DataFrame:
    """Name, category and price of each SKU's first series row; last date; mean units (2 dp)."""
    return described.select("sku_id", "first_row.*", "last_date", round_half_even("mean_units", 2).alias("avg_daily_units"))


def history_tail(recent: DataFrame) -> DataFrame:
    """The recent rows of each series, numbered 1 (oldest kept) upwards."""
    return recent.select("sku_id", F.posexplode("recent").alias("_i", "_r")).select(
        "sku_id", (F.col("_i") + 1).cast("int").alias("pos"), "_r.date", "_r.store_id", "_r.units_sold"
    )


def with_tails(table: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecastable series with ``tail``, their last ``window + holdout`` rows, its units and dates, and their scaler.

    The first part of the tail seeds the backtest, the rest is both the
    holdout and the seed of the forecast.
    """
    keep = config.min_forecast_rows
    tail = F.slice("recent", F.size("recent") - F.lit(keep - 1), F.lit(keep))
    return table.where(F.col("n_rows") >= keep).withColumn("tail", tail).select(
        "*",
        F.col("tail.units_sold").alias("tail_units"),
        F.col("tail.date").alias("tail_dates"),
        F.col("mean_units").alias("mu"),
        spread().alias("sigma"),
    )


def holdout_split(tails: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each forecastable series' last ``holdout`` rows and the ``window`` rows before them, marked."""
    held = F.col("_i") >= config.window
    return tails.select("sku_id", F.posexplode("tail").alias("_i", "_r")).select(
        "sku_id",
        F.when(held, F.lit("holdout")).otherwise(F.lit("seed")).alias("role"),
        (F.col("_i") + 1 - F.when(held, F.lit(config.window)).otherwise(F.lit(0))).cast("int").alias("step"),
        "_r.date",
        "_r.store_id",
        "_r.units_sold",
    )


def scaled_rows(series: IndexedSeries, scalers: DataFrame) -> IndexedSeries:
    """Series rows of scaled series with ``z = (units - mu) / sigma``."""
    scaled = series.with_series(scalers)
    return replace(scaled, rows=scaled.rows.withColumn("z", (F.col("units_sold") - F.col("mu")) / F.col("sigma")))


def training_windows(scaled: IndexedSeries, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each ``window`` consecutive scaled values of a series and the value after them.

    ``pos`` numbers a series' windows 1..n-window; ``x`` is oldest first.
    """
    w = config.window

    def build(rows: DataFrame, spec) -> DataFrame:
        # Fixed-offset lags share one window pass; a sliding collect_list would rebuild every frame.
        lags = [F.lag("z", k).over(spec) for k in range(w, 0, -1)]
        return rows.select(
            *scaled.key,
            "pos",
            F.array(*lags).alias("x"),
            F.col("z").alias("y"),
            "_halo",
            "_block",
        )

    out = scaled.select(w, build).where(F.col("pos") > w)
    return out.select(*scaled.key, (F.col("pos") - w).cast("int").alias("pos"), "x", "y")


def window_offsets(stats: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per trainable SKU: its window count, the windows of all SKUs before it (by id), and the total.

    The pooled 80/20 split orders windows by SKU id then position; with these
    offsets a window's sequence number is ``offset + pos`` without ordering
    the windows themselves.
    """
    counts = stats.where(F.col("n_rows") >= config.min_train_rows).select(
        "sku_id", (F.col("n_rows") - F.lit(config.window)).alias("n_windows")
    )
    with_offsets = with_global_offset(counts, [F.col("sku_id").asc()], "n_windows", "offset")
    total = with_offsets.agg(F.coalesce(F.sum("n_windows"), F.lit(0))).first()[0]
    return with_offsets.withColumn("total_windows", F.lit(int(total)).cast("long"))


def split_counts(offsets: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: train and test window counts of the pooled split, from the per-SKU totals alone."""
    total = offsets.agg(F.coalesce(F.max("total_windows"), F.lit(0)).alias("_n"))
    n_train = F.floor(F.col("_n") * F.lit(config.train_fraction)).cast("long")
    return total.select(n_train.alias("train_windows"), (F.col("_n") - n_train).cast("long").alias("test_windows"))


def skus_with_test_windows(offsets: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """SKUs holding at least one pooled test window (their windows reach past the train cut)."""
    n_train = F.floor(F.col("total_windows") * F.lit(config.train_fraction))
    return offsets.where(F.col("offset") + F.col("n_windows") > n_train).select("sku_id")


def split_flags(windows: DataFrame, offsets: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``seq`` and ``is_train`` to window rows: the first floor(0.8 N) by (SKU, pos) train."""
    n_train = F.floor(F.col("total_windows") * F.lit(config.train_fraction))
    seq = F.col("offset") + F.col("pos")
    return windows.join(offsets.select("sku_id", "offset", "total_windows"), "sku_id").select(
        *[c for c in windows.columns],
        seq.cast("long").alias("seq"),
        (seq <= n_train).alias("is_train"),
    )


def temporal_flags(windows: DataFrame, stats: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``is_train``: each SKU's earliest 80% of windows train, its latest 20% test."""
    m = F.col("n_rows") - F.lit(config.window)
    return windows.join(stats.select("sku_id", "n_rows"), "sku_id").select(
        *[c for c in windows.columns],
        (F.col("pos") <= F.floor(m * F.lit(config.train_fraction))).alias("is_train"),
    )


def window_positions(series: IndexedSeries, stats: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(sku_id, pos) of every training window, without building the windows."""
    rows = numbered_rows(series, stats).where(
        ~F.col("_halo") & (F.col("n_rows") >= config.min_train_rows) & (F.col("pos") > config.window)
    )
    return rows.select("sku_id", (F.col("pos") - config.window).cast("int").alias("pos"))
