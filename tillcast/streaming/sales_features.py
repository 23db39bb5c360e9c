"""The daily feature table, kept current while sales records arrive in any order.

A feature of a row looks at most ``lookback`` rows back in its SKU's series.  So a new, changed or
late record alters its own row and that many rows after it, no others.  For each batch the months
of the touched SKUs that hold those rows and the rows they look back to are read, the rest of the
table is not.

The table is a list of layers.  Each batch adds one with the rows that it changed; a row in a later
layer replaces the same sale in earlier ones.  A layer counts once it is named in the log, which is
written last, so readers never see part of a batch and a batch that is repeated after a stop is
applied once.  From time to time all layers are merged into one that replaces them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators.clean import SALE, clean_sales, dedupe_sales
from tillcast.operators.features import add_daily_features, lookback
from tillcast.operators.windows import index_series
from tillcast.session import checkpoint_dir, stored
from tillcast.sources.tables import DAILY_FEATURES_SCHEMA, SALES_COLUMNS, SALES_SCHEMA

LOG_SCHEMA = "step bigint, layer string, whole boolean"
ROW_SCHEMA = T.StructType([*DAILY_FEATURES_SCHEMA]).add("step", "long").add("layer", "string").add("month", "date")
COUNT_SCHEMA = "sku_id string, month date, n_rows bigint, step bigint, layer string"

#: So many layers are merged into one.
LAYERS = 20


def _month() -> Column:
    """The month that a row is stored under; rows without a date come before all others, as in their series."""
    return F.coalesce(F.trunc("date", "month"), F.lit("0001-01-01").cast("date")).alias("month")


def _log(spark: SparkSession, store: str) -> list[T.Row]:
    """The layers that make up the table, oldest first: the last whole one and those after it."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(store, "log"))
        whole = rows.where("whole").agg(F.max("step")).first()[0]
    except AnalysisException:
        return []
    start = F.lit(-1 if whole is None else whole)
    return rows.where((F.col("step") > start) | F.col("whole") & (F.col("step") == start)).orderBy("step").collect()


def _layers(spark: SparkSession, store: str, table: str, schema: T.StructType | str, log: list[T.Row]) -> DataFrame:
    folder = os.path.join(store, table)
    if not log:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(folder, f"layer={r.layer}") for r in log]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def _latest(rows: DataFrame, key: tuple[str, ...], log: list[T.Row]) -> DataFrame:
    """Of each key the row of the latest layer."""
    rest = [c for c in rows.columns if c not in key]
    if len(log) < 2:
        return rows
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "step").alias("_row")).select(*key, "_row.*")


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The feature table after the last complete batch."""
    log = _log(spark, store)
    rows = _latest(_layers(spark, store, "rows", ROW_SCHEMA, log), SALE, log)
    return rows.select(*(f.name for f in DAILY_FEATURES_SCHEMA))


def _write(rows: DataFrame, counts: DataFrame, store: str, step: int, whole: bool) -> None:
    """Add a layer.  Its name is new, so what an interrupted batch left behind is never read."""
    layer = f"{step}-{uuid.uuid4().hex}"
    columns = [f.name for f in DAILY_FEATURES_SCHEMA]
    rows = rows.select(*columns, F.lit(step).cast("bigint").alias("step"), _month()).hint("rebalance", F.col("month"))
    rows.write.partitionBy("month").parquet(os.path.join(store, "rows", f"layer={layer}"))
    counts = counts.select("sku_id", "month", "n_rows", F.lit(step).cast("bigint").alias("step"))
    counts.write.parquet(os.path.join(store, "counts", f"layer={layer}"))
    log = rows.sparkSession.createDataFrame([(step, layer, whole)], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(os.path.join(store, "log"))


def needed_months(counts: DataFrame, touched: DataFrame, lookback: int) -> DataFrame:
    """The months of each touched SKU to read: touched ones, and those within ``lookback`` rows of one.

    ``counts`` has the rows of each SKU and month so far.
    """
    mine = counts.join(touched.select("sku_id").distinct(), "sku_id", "left_semi").select("sku_id", "month", "n_rows", F.lit(False).alias("touched"))
    both = mine.unionByName(touched.select("sku_id", "month", F.lit(0).alias("n_rows"), F.lit(True).alias("touched")))
    months = both.groupBy("sku_id", "month").agg(F.sum("n_rows").alias("n"), F.max("touched").alias("touched"))
    order = Window.partitionBy("sku_id").orderBy("month")
    months = months.withColumn("upto", F.sum("n").over(order)).withColumn("before", F.col("upto") - F.col("n"))
    later = F.min(F.when(F.col("touched"), F.col("before"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    earlier = F.max(F.when(F.col("touched"), F.col("upto"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    near = F.col("touched") | F.coalesce(later - F.col("upto") < lookback, F.lit(False)) | F.coalesce(F.col("before") - earlier < lookback, F.lit(False))
    return months.withColumn("near", near).where("near").select("sku_id", "month")


def apply_sales(records: DataFrame, store: str, step: int, config: ForecastConfig = DEFAULT_CONFIG) -> None:
    """Bring the feature table up to date with more sales records; a step that is in the log already changes nothing."""
    spark = records.sparkSession
    checkpoint_dir(spark)
    log = _log(spark, store)
    if any(r.step >= step for r in log):
        return
    reach = lookback(config)
    new = stored(dedupe_sales(clean_sales(records)).withColumn("month", _month()))
    counts = _latest(_layers(spark, store, "counts", COUNT_SCHEMA, log), ("sku_id", "month"), log)
    months = needed_months(counts, new.select("sku_id", "month").distinct(), reach).checkpoint()
    # One value for each month that the history spans: the scan then opens only their folders.
    spanned = [r.month for r in months.select("month").distinct().collect()]
    old = _layers(spark, store, "rows", ROW_SCHEMA, log).where(F.col("month").isin(spanned)).join(months, ["sku_id", "month"], "left_semi")
    old = _latest(old, SALE, log).select(*SALES_COLUMNS, F.lit(False).alias("changed"))
    both = old.unionByName(new.select(*SALES_COLUMNS, F.lit(True).alias("changed")))
    # An old row that equals the new one comes first, so only real changes are marked.
    rows = stored(dedupe_sales(both, keep=("changed",))) if log else new.withColumn("changed", F.lit(True))
    series = index_series(rows, block_rows=config.block_rows, halo=reach)
    altered = lambda spec: [F.max("changed").over(spec.rowsBetween(-reach, 0)).alias("altered")]
    features = add_daily_features(series, config, more=altered).where("altered")
    _write(features, rows.groupBy("sku_id", _month()).agg(F.count("*").alias("n_rows")), store, step, whole=not log)
    if len(log) + 1 >= LAYERS:
        merge_layers(spark, store)


def merge_layers(spark: SparkSession, store: str) -> None:
    """Write the current table as one layer, so that readers need no earlier ones."""
    log = _log(spark, store)
    counts = _latest(_layers(spark, store, "counts", COUNT_SCHEMA, log), ("sku_id", "month"), log)
    _write(read_features(spark, store), counts, store, log[-1].step, whole=True)


def start_feature_stream(spark: SparkSession, sales: str, store: str, checkpoint_location: str, files: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Follow the Parquet files that ``sales`` names, a path or pattern, at most ``files`` in a batch."""
    stream = spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", files).parquet(sales)
    writer = stream.writeStream.foreachBatch(lambda batch, step: apply_sales(batch, store, step)).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
