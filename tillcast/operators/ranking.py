"""Exact global ranks and prefix sums without a single-partition window.

``Window.orderBy`` with no partition moves a whole table into one task.  The
helpers here range-partition the rows on the sort key, number rows inside each
range, and add the sizes of all earlier ranges, which are few (one per range)
and therefore safe to broadcast.

Range bounds come from a sample whose seed depends on the plan, so two scans
of one range exchange may cut the rows differently.  The numbered ranges are
therefore written once under the shared checkpoint folder before their sizes are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import stored


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _numbered_ranges(df: DataFrame, order: list[Column], buckets: int | None) -> DataFrame:
    n = _bucket_count(df, buckets)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    return stored(ranged)


def _range_starts(ranged: DataFrame, size: Column) -> DataFrame:
    totals = ranged.groupBy("_range").agg(size.alias("_total"), F.min("_local").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "_range", "_first", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")
    )


def with_global_rank(
    df: DataFrame, order: list[Column], rank_col: str = "rank", buckets: int | None = None
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (ties get distinct but arbitrary ranks).
    """
    ranged = _numbered_ranges(df, order, buckets)
    starts = _range_starts(ranged, F.count(F.lit(1)))
    ranked = ranged.join(F.broadcast(starts), "_range").withColumn(
        rank_col, (F.col("_start") + F.col("_local") - F.col("_first") + F.lit(1)).cast("int")
    )
    return ranked.drop("_range", "_local", "_first", "_start")


def with_global_offset(
    df: DataFrame,
    order: list[Column],
    size_col: str,
    offset_col: str = "offset",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``offset_col`` = sum of ``size_col`` over all rows before this one in ``order``.

    The exclusive prefix sum of a per-key size table.
    """
    ranged = _numbered_ranges(df, order, buckets)
    starts = _range_starts(ranged, F.sum(size_col))
    inside = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_inside", F.coalesce(F.sum(size_col).over(inside), F.lit(0)))
    out = local.join(F.broadcast(starts), "_range").withColumn(
        offset_col, (F.col("_start") + F.col("_inside")).cast("long")
    )
    return out.drop("_range", "_local", "_first", "_start", "_inside")
