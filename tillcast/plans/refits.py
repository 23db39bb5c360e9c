"""The global model after each upload that is merged into the sales history, from sums kept per series.

A least-squares fit needs only sums over its training windows, and sums of different series add up.
An upload changes no more windows than those near its own rows, so each version is told by what it
adds to the sums of the version before.  No series is copied or read again for a later version.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators import model as M
from tillcast.operators.clean import SALE, sold_units
from tillcast.operators.ranking import with_global_offset, with_global_rank
from tillcast.plans.refresh import stored_uploads
from tillcast.session import fresh_output, stored
from tillcast.sources.tables import read_sales

MODEL = "version bigint, weights array<double>, bias double, train_windows bigint, train_mse double"

FAN = 16  # parts that a range of series is cut into while the end of the train windows is searched
SPAN = 1024  # versions whose sums are added up by one task
ALL = 1 << 62  # more windows than a series has


class SeriesSums:
    """A series under changes, with the sums of products of ``[1, x, y]`` over its first windows.

    A window is told by the index of its last row; those from ``window`` to before ``end`` are in the sums.
    """

    def __init__(self, window: int, centre: float) -> None:
        self.window, self.centre, self.end = window, centre, window
        self.keys, self.units = np.zeros(0, np.int64), np.zeros(0)
        self.sums = np.zeros((window + 2, window + 2))
        self.mu, self.sigma = 0.0, 1.0

    def products(self, last: np.ndarray) -> np.ndarray:
        """Sums over the windows that end in the rows ``last``."""
        total = np.zeros_like(self.sums)
        last = last[last >= self.window]
        for start in range(0, len(last), 1 << 16):
            some = last[start : start + (1 << 16), None]
            rows = np.hstack([np.ones((len(some), 1)), self.units[some + np.arange(-self.window, 1)]])
            total += rows.T @ rows
        return total

    def put(self, keys: np.ndarray, units: np.ndarray) -> None:
        """Add rows, in the order of their different ``keys``, or replace those that have the same key."""
        units = units - self.centre
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        near = np.unique(at[:, None] + np.arange(self.window + 1))
        near = near[near < min(self.end, len(self.keys))]
        self.sums -= self.products(near)
        self.units[at[known]] = units[known]
        new = at[~known]
        self.keys, self.units = np.insert(self.keys, new, keys[~known]), np.insert(self.units, new, units[~known])
        self.end += int(np.searchsorted(new, self.end, side="right"))
        self.end = max(min(self.end, len(self.keys)), self.window)
        near = np.concatenate([near + np.searchsorted(new, near, side="right"), new + np.arange(len(new))])
        self.sums += self.products(near[near < self.end])
        self.mu = self.units.mean()
        self.sigma = 1.0 if self.units.min() == self.units.max() else self.units.std()

    def take(self, windows: int) -> None:
        """Let the sums cover the first ``windows`` windows."""
        end = self.window + windows
        self.sums += self.products(np.arange(self.end, end)) - self.products(np.arange(end, self.end))
        self.end = end

    def scaled(self) -> np.ndarray:
        """The sums for units scaled by the mean and deviation of the whole series."""
        change = np.diag([1.0] + [1 / self.sigma] * (self.window + 1))
        change[1:, 0] = -self.mu / self.sigma
        return change @ self.sums @ change.T


def sum_changes(series: pa.Table, config: ForecastConfig) -> pa.Table:
    """What each version adds to the sums over the train windows of one series.

    ``series`` has its sales with the ``version`` that brought them, and rows with ``part``, the number of
    its windows that train from that version on.
    """
    marks = series.filter(pc.is_valid(series["part"]))
    parts = dict(zip(marks["version"].to_pylist(), marks["part"].to_pylist()))
    sales = series.filter(pc.is_null(series["part"]))
    store = pc.rank(sales["store_id"].combine_chunks(), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
    day = pc.fill_null(sales["date"].cast(pa.int32()), np.iinfo(np.int32).min).to_numpy()  # null first, as in every series
    key = day.astype(np.int64) * (len(store) + 1) + store.astype(np.int64)
    version, units = sales["version"].to_numpy(), sales["units_sold"].to_numpy()
    order = np.lexsort((key, version))
    key, version, units = key[order], version[order], units[order]

    state, part = SeriesSums(config.window, units.mean()), 0
    before, upper = np.zeros_like(state.sums), np.triu_indices(config.window + 2)
    versions, changes = [], []
    for now in sorted({*parts, *np.unique(version).tolist()}):
        first, last = np.searchsorted(version, [now, now + 1])
        if first < last:
            state.put(key[first:last], units[first:last])
        part = parts.get(now, part)
        state.take(min(part, len(state.keys) - config.window) if len(state.keys) >= config.min_train_rows else 0)
        scaled = state.scaled()
        if (scaled != before).any():
            versions.append(now)
            changes.append((scaled - before)[upper])
            before = scaled
    return pa.table({"version": pa.array(versions, pa.int64()), "sums": pa.array(changes, pa.list_(pa.float64()))})


def last_trained(growth: DataFrame, totals: DataFrame, n_series: int) -> DataFrame:
    """Per version the series in which the train windows end, by ``rank``, and how many of its windows train (``part``).

    ``growth`` has the windows that a version adds to a series (``more``), ``totals`` the number of train
    windows.  Ranges of series are cut into parts until one series is left, so a version looks at few of them.
    """
    width = 1
    while width <= n_series:
        width *= FAN
    found = totals.select("version", F.lit(0).cast("bigint").alias("rank"), F.col("train").alias("part"))
    while width > 1:
        width //= FAN
        starts = F.explode(F.sequence("rank", F.col("rank") + width * (FAN - 1), F.lit(width).cast("bigint"))).alias("rank")
        asked = found.select("version", "part", starts)
        sizes = growth.groupBy((F.col("rank") - F.col("rank") % width).alias("rank"), "version").agg(F.sum("more").alias("more"))
        so_far = F.sum("more").over(Window.partitionBy("rank").orderBy("version"))
        sized = asked.unionByName(sizes, allowMissingColumns=True).withColumn("n", F.coalesce(so_far, F.lit(0))).where("part is not null")
        before = F.sum("n").over(Window.partitionBy("version").orderBy("rank")) - F.col("n")
        found = sized.withColumn("part", F.col("part") - before).where("part >= 0 and part < n").select("version", "rank", "part")
    return found


def refit_models(history: DataFrame, uploaded: DataFrame, versions: int, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The least-squares model of every version from 0 to ``versions``, null without train windows, and its trainable series.

    ``history`` and ``uploaded`` have one row for each sale, the latter with the ``version`` that brought it;
    a later row replaces the same sale in earlier versions.
    """
    spark, window = history.sparkSession, config.window
    rows = stored(history.withColumn("version", F.lit(0).cast("bigint")).unionByName(uploaded.select(*history.columns, "version")))

    # Which series train, and how far, follows from the numbers of their rows alone.
    by_version = Window.partitionBy("sku_id").orderBy("version")
    growth = rows.groupBy(*SALE).agg(F.min("version").alias("version")).groupBy("sku_id", "version").agg(F.count("*").alias("n"))
    growth = growth.withColumn("n", F.sum("n").over(by_version)).where(F.col("n") >= config.min_train_rows)
    earlier = F.lag("n").over(by_version)
    more = F.col("n") - F.coalesce(earlier, F.lit(window))
    growth = stored(growth.select("sku_id", "version", more.alias("more"), earlier.isNull().cast("int").alias("starts")))
    ranks = stored(with_global_rank(growth.select("sku_id").distinct(), [F.col("sku_id").asc()]).withColumn("rank", F.col("rank").cast("bigint")))
    totals = spark.range(versions + 1).withColumnRenamed("id", "version").join(
        growth.groupBy("version").agg(F.sum("more").alias("more"), F.sum("starts").alias("starts")), "version", "left"
    ).fillna(0)
    for size, total in (("more", "windows"), ("starts", "n_series")):
        totals = with_global_offset(totals, [F.col("version").asc()], size, total).withColumn(total, F.col(total) + F.col(size))
    totals = stored(totals.select("version", "n_series", F.floor(F.col("windows") * config.train_fraction).alias("train")))

    # A series is told how many of its windows train when the end of the train windows moves in it or over it.
    ends = stored(last_trained(growth.join(ranks, "sku_id").select("rank", "version", "more"), totals, ranks.count()))
    moves = ends.join(ends.select(F.col("version") + 1, F.col("rank").alias("was")).toDF("version", "was"), "version", "left")
    was = F.coalesce("was", F.lit(1).cast("bigint"))
    moves = moves.select("version", "part", F.col("rank").alias("end"), F.explode(F.sequence(F.least(was, "rank"), F.greatest(was, "rank"))).alias("rank"))
    part = F.when(F.col("rank") < F.col("end"), F.lit(ALL)).when(F.col("rank") == F.col("end"), F.col("part")).otherwise(F.lit(0))
    marks = moves.withColumn("part", part).join(ranks, "rank").select("sku_id", "version", "part")

    series = rows.join(ranks, "sku_id", "left_semi").unionByName(marks, allowMissingColumns=True)
    changes = series.groupBy("sku_id").applyInArrow(lambda table: sum_changes(table, config), "version bigint, sums array<double>")
    none = F.array_repeat(F.lit(0.0), (window + 2) * (window + 3) // 2).alias("sums")
    changes = stored(M.added_sums(changes.unionByName(totals.select("version", none)), ("version",), window))
    return solved_versions(changes, window).join(totals.select("version", "n_series"), "version")


def solved_versions(changes: DataFrame, window: int) -> DataFrame:
    """The model of every version from what each adds to the sums of the one before."""
    changes = changes.withColumn("span", F.floor(F.col("version") / SPAN))
    totals = stored(M.added_sums(changes, ("span",), window))
    later = totals.select(F.col("span").alias("at")).join(F.broadcast(totals), F.col("span") < F.col("at"))
    start = M.added_sums(later, ("at",), window).select(F.lit(-1).cast("bigint").alias("version"), "sums", F.col("at").alias("span"))

    def solved(table: pa.Table) -> pa.Table:
        table = table.sort_by("version")
        sums = np.cumsum(np.stack(table["sums"].to_numpy()), axis=0)
        found = [
            (version, *(M.solve_sums(row, window) if row[0] > 0.5 else (None, None, 0, None)))
            for version, row in zip(table["version"].to_pylist(), sums)
            if version >= 0
        ]
        kinds = pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.int64(), pa.float64()
        names = ["version", "weights", "bias", "train_windows", "train_mse"]
        return pa.table([pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)], names)

    return changes.unionByName(start).groupBy("span").applyInArrow(solved, MODEL)


def refit_after_each_upload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The global linear model of the stored sales (version 0) and after each accepted upload merged into them, all stored."""
    out = out or fresh_output(spark, "refits")
    uploads = stored_uploads(spark, root)
    accepted = uploads.verdicts.where("accepted").select("file_id").join(uploads.files.select("file_id", "arrived_at"), "file_id")
    order = with_global_rank(accepted, [F.col("arrived_at").asc(), F.col("file_id").asc()], "version")
    order = stored(order.select("file_id", F.col("version").cast("bigint").alias("version")))
    uploaded = sold_units(uploads.rows, within=("file_id",)).join(order, "file_id")
    models = refit_models(sold_units(read_sales(spark, root)), uploaded, order.count())
    versions = order.unionByName(spark.createDataFrame([(None, 0)], "file_id bigint, version bigint"))
    models = versions.join(models, "version").select("version", "file_id", "n_series", "train_windows", "weights", "bias", "train_mse")
    models.write.parquet(f"{out}/models")
    return spark.read.schema(models.schema).parquet(f"{out}/models")
