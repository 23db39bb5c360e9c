"""Row-frame windows over long, possibly skewed, series.

A series is the rows sharing a key (by default one SKU) in a total order that
starts with ``date``.  Lags, rolling statistics and training windows look back
a number of rows, and ``pos`` numbers a series' rows (1 = oldest).

A series of at most ``block_rows`` rows is one block, sorted by one task.  The
few longer ones are cut between days into blocks of about that size.  Each
block also gets copies of the ``halo`` days before it, so frames that reach
back across its edge see the same rows they would in one partition; the copies
are dropped after.  Where the blocks lie follows from counts of the long series
alone, so rows are shuffled only once, straight to their blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.session import brought_together


def _null_safe_join_condition(left: str, right: str, cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


@dataclass(frozen=True)
class IndexedSeries:
    """Rows dealt to the blocks of their series.

    ``rows`` carry ``_block``, ``_halo`` (a copy from an earlier block) and ``_before``, the number of
    series rows before the first one of the block.  ``blocks`` has the blocks of the series that have several.
    """

    rows: DataFrame
    blocks: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    halo: int

    def map(self, change: Callable[[DataFrame], DataFrame], n_rows: int | None = None) -> IndexedSeries:
        """The series with changed rows, which were brought to the tasks of their blocks before; ``n_rows`` is about their number."""
        return replace(self, rows=change(brought_together(self.rows, (*self.key, "_block"), n_rows)))

    def with_series(self, table: DataFrame) -> IndexedSeries:
        """The rows of the series in ``table``, which has one row for each, with its columns.

        The table is dealt to the blocks as well, so that a long series joins in many tasks.
        """
        each = table.alias("t").join(F.broadcast(self.blocks).alias("b"), _null_safe_join_condition("t", "b", self.key), "left")
        each = each.select("t.*", F.coalesce("b._block", F.lit(0)).alias("_block"))
        return replace(self, rows=self.rows.join(each, [*self.key, "_block"]))

    def numbered(self) -> tuple[DataFrame, WindowSpec]:
        """The rows, copies included, with ``pos``, and the window specification of a block."""
        order = [F.col(c).asc_nulls_first() for c in ("date", *self.order)]
        spec = Window.partitionBy(*self.key, "_block").orderBy(*order)
        return self.rows.withColumn("pos", F.col("_before") + F.row_number().over(spec)), spec

    def select(self, halo: int, build: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
        """Apply ``build(rows, spec) -> DataFrame``, whose frames reach at most ``halo`` rows back, and drop the copies."""
        if halo > self.halo:
            raise ValueError("frames reach back farther than the rows that blocks share")
        out = build(*self.numbered())
        return out.where(~F.col("_halo")).drop("_halo", "_block")


def index_series(
    rows: DataFrame,
    key: tuple[str, ...] = ("sku_id",),
    order: tuple[str, ...] = ("store_id",),
    block_rows: int = 1 << 20,
    halo: int = 7,
) -> IndexedSeries:
    """Deal the rows of each series to blocks, in (date, *order) order, nulls first.

    ``key`` and ``date`` plus ``order`` must identify a row, or do so once repeated rows are removed
    from the result.
    """
    key, order = tuple(key), tuple(order)
    long = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows)
    mine = rows.alias("r").join(F.broadcast(long).alias("l"), _null_safe_join_condition("r", "l", key), "left_semi")
    days = mine.select(*key, "date", *order).distinct().groupBy(*key, "date").agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy(*key).orderBy("date")
    days = days.select(
        *key,
        "date",
        F.row_number().over(by_day).alias("_day"),
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    ).withColumn("_own", F.floor(F.col("_offset") / block_rows).cast("int"))
    blocks = days.groupBy(*key, F.col("_own").alias("_block")).agg(F.min("_day").alias("_start"), F.max("_day").alias("_end"))
    d, b = days.alias("d"), blocks.alias("b")
    shared = F.col("d._day").between(F.col("b._start") - halo, F.col("b._end"))
    dealt = d.join(b, _null_safe_join_condition("d", "b", key) & shared).select(
        "d.*", "b._block", (F.col("_own") < F.col("_block")).alias("_halo")
    )
    dealt = dealt.withColumn("_before", F.min("_offset").over(Window.partitionBy(*key, "_block"))).drop("_day", "_offset", "_own")
    placed = rows.alias("r").join(F.broadcast(dealt).alias("p"), _null_safe_join_condition("r", "p", (*key, "date")), "left").select(
        "r.*",
        F.coalesce("p._block", F.lit(0)).alias("_block"),
        F.coalesce("p._halo", F.lit(False)).alias("_halo"),
        F.coalesce("p._before", F.lit(0)).cast("long").alias("_before"),
    )
    return IndexedSeries(placed, blocks.select(*key, "_block"), key, order, halo)
