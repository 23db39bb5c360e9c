"""What promotions add, measured against ordinary days around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.scalar import round_half_even


def promotion_uplift(daily: DataFrame, days: int = 28) -> DataFrame:
    """Units and revenue of each SKU's promotion rows beside those of ordinary rows near them.

    ``daily`` has one row per date, store and SKU.  A promotion row is compared with the mean of the
    ordinary rows of its store and SKU on the same weekday, at most ``days`` days away; without any it
    is counted, but not compared.  Revenue is compared where both sides have one.  Sums over no rows
    are null.

    A window holds one weekday of one store's SKU, so no more rows than there are weeks.
    """
    promoted = F.coalesce(F.col("promo_flag") > 0, F.lit(False))
    revenue = F.when(~F.isnan("revenue"), F.col("revenue"))
    day = F.unix_date("date")
    near = Window.partitionBy("store_id", "sku_id", F.weekday("date")).orderBy(day).rangeBetween(-days, days)
    rows = daily.select(
        "sku_id",
        "units_sold",
        revenue.alias("revenue"),
        promoted.alias("promoted"),
        F.avg(F.when(~promoted, F.col("units_sold"))).over(near).alias("usual_units"),
        F.avg(F.when(~promoted, revenue)).over(near).alias("usual_revenue"),
    ).where("promoted")

    def both(value: str, a: str, b: str) -> Column:
        return F.sum(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(value)))

    totals = rows.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("promo_rows"),
        F.count("usual_units").alias("compared_rows"),
        both("units_sold", "units_sold", "usual_units").alias("units"),
        F.sum("usual_units").alias("baseline_units"),
        both("revenue", "revenue", "usual_revenue").alias("revenue"),
        both("usual_revenue", "revenue", "usual_revenue").alias("baseline_revenue"),
    )
    gain = (F.col("units") - F.col("baseline_units")) * 100 / F.col("baseline_units")
    uplift = F.when(F.col("baseline_units") != 0, round_half_even(gain, 2))
    return totals.select(
        "sku_id", "promo_rows", "compared_rows", "units", "baseline_units", uplift.alias("uplift_pct"), "revenue", "baseline_revenue"
    )
