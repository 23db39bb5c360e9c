"""Cleaning, de-duplication and daily aggregation of sales rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillcast.functions.scalar import round_half_even
from tillcast.sources.tables import SALES_COLUMNS, SALES_SCHEMA


SALE = ("date", "store_id", "sku_id")


def clean_sales(sales: DataFrame) -> DataFrame:
    """Keep rows the ETL can use: a SKU, and units that are present, not NaN and not negative.

    Zero units stay.  ``NaN >= 0`` is true in Spark, so NaN is excluded
    explicitly.  Nothing is trimmed or re-cased, and repeated rows stay.
    """
    units = F.col("units_sold")
    return sales.where(
        F.col("sku_id").isNotNull() & units.isNotNull() & ~F.isnan(units) & (units >= 0)
    )


def preference() -> list[Column]:
    """Which of several records of one sale is kept: the least by these values, nulls first.

    That is the greatest ``units_sold``, then the greatest ``revenue`` (null
    lowest), then the smallest name, category, price and promotion flag.
    """
    return [
        (-F.col("units_sold")).alias("k_units"),
        F.col("revenue").isNull().alias("k_revenue_null"),
        (-F.col("revenue")).alias("k_revenue"),
        F.col("sku_name"),
        F.col("category"),
        F.col("unit_price"),
        F.col("promo_flag"),
    ]


def dedupe_sales(clean: DataFrame, within: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (date, store_id, sku_id), chosen by :func:`preference`.  A null store is one store.

    ``within`` names columns that keep datasets apart, such as an upload's id; ``keep`` names more
    columns to return, of which equal records keep the least.

    Few records share a sale, so they meet first and are compared then: choosing among those of each
    map task before would sort the whole table once more, and spill it.
    """
    return preferred_sales(clean.repartition("sku_id", "date"), within, keep)


def preferred_sales(
    clean: DataFrame, within: tuple[str, ...] = (), keep: tuple[str, ...] = (), series: tuple[str, ...] = ("sku_id",)
) -> DataFrame:
    """:func:`dedupe_sales` of rows that were brought together by some of its keys already.

    They are sorted by ``series``, ``within`` and date, so a window over these series need not sort them again.
    """
    choice = F.struct(*preference(), *keep)
    keys = dict.fromkeys((*series, *within, "date", "store_id", "sku_id"))
    kept = clean.groupBy(*keys).agg(F.min(choice).alias("_kept"))
    amounts = {"units_sold": -F.col("_kept.k_units"), "revenue": -F.col("_kept.k_revenue")}
    rest = (amounts.get(c, F.col(f"_kept.{c}")).alias(c) for c in (*SALES_COLUMNS[3:], *keep))
    return kept.select(*within, *SALE, *rest)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different records of each batch with their number ``n``."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([([], "count_all")])
        yield from counts.select([*batch.schema.names, "count_all"]).rename_columns([*batch.schema.names, "n"]).to_batches()


def sales_outcomes(sales: DataFrame) -> DataFrame:
    """Every different record with its ``outcome`` in the ETL and the number of ``copies`` that met it.

    Outcomes: ``missing_sku``, ``missing_units`` (null or NaN), ``negative_units``,
    ``duplicate`` (another record of the same sale is kept) and ``kept``.  Equal
    records are counted before the shuffle, a batch at a time, so many copies of
    one cost little more than a few; of those, one can be kept.  All records of a
    sale then meet in one task, so the table is shuffled once.
    """
    units = F.col("units_sold")
    first = (
        F.when(F.col("sku_id").isNull(), "missing_sku")
        .when(units.isNull() | F.isnan(units), "missing_units")
        .when(units < 0, "negative_units")
        .otherwise("kept")
    )
    counted = sales.select(*SALES_COLUMNS).mapInArrow(_counted, StructType([*SALES_SCHEMA, StructField("n", LongType())]))
    records = counted.repartition(*SALE).groupBy(*SALES_COLUMNS).agg(F.sum("n").alias("n")).withColumn("first", first)
    best = Window.partitionBy(*SALE, "first").orderBy(*preference())
    ranked = records.withColumn("place", F.row_number().over(best))

    def part(outcome: Column | str, copies: Column) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), copies.cast("long").alias("copies"))

    n = F.col("n")
    parts = (
        F.when(F.col("first") != "kept", F.array(part(F.col("first"), n)))
        .when(F.col("place") > 1, F.array(part("duplicate", n)))
        .otherwise(F.array(part("kept", F.lit(1)), part("duplicate", n - 1)))
    )
    return ranked.select(*SALES_COLUMNS, F.inline(parts)).where(F.col("copies") > 0)


def sold_units(sales: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Date, store, SKU and units of :func:`daily_sales`, for steps that read no more than these.

    The record that is kept has the greatest units of its sale, so no other column has to be shuffled or sorted.
    ``within`` names columns that keep datasets apart, as for :func:`dedupe_sales`.
    """
    usable = clean_sales(sales).select(*within, *SALE, "units_sold")
    return usable.repartition("sku_id", "date").groupBy("sku_id", *within, "date", "store_id").agg(F.max("units_sold").alias("units_sold"))


def daily_sales(sales: DataFrame, duplicates: str = "first") -> DataFrame:
    """Daily rows per (date, store, SKU, name, category, price) from stored sales.

    ``duplicates="first"`` cleans and de-duplicates first, so each daily group
    holds exactly one row and a second same-day sale of a key is not added.
    Grouping the de-duplicated rows again would be an identity on a key that is
    already unique, so no second shuffle is spent on it.

    ``duplicates="sum"`` treats rows as transactions: it cleans without
    de-duplicating and sums every row of a group (see
    :func:`transaction_daily_sales`).
    """
    cleaned = clean_sales(sales)
    if duplicates == "first":
        return dedupe_sales(cleaned)
    if duplicates == "sum":
        return transaction_daily_sales(cleaned)
    raise ValueError(f"duplicates must be 'first' or 'sum', not {duplicates!r}")


def transaction_daily_sales(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sum cleaned transaction rows to one row per (date, store, SKU, name, category, price).

    Repeated rows each count.  Revenue is the sum of non-null values rounded
    to 2 dp (null if none); promo is the maximum.  Partial aggregation keeps
    the shuffle at one row per group and map task.  ``keep`` names more columns to return, equal in all
    rows of a group.
    """
    keys = ["date", "store_id", "sku_id", "sku_name", "category", "unit_price", *keep]
    out = clean.groupBy(*keys).agg(
        F.sum("units_sold").alias("units_sold"),
        round_half_even(F.sum("revenue"), 2).alias("revenue"),
        F.max("promo_flag").alias("promo_flag"),
    )
    return out.select(*SALES_COLUMNS, *keep)
