"""Synthetic sales from a product catalog, and the catalog x calendar grid.

Every random draw is a hash of (seed, SKU, day, draw name), so the rows do
not depend on partitioning, task order or retries: a lost task recomputes
exactly the rows it lost.  Normal noise uses the Box-Muller transform.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.scalar import round_half_even
from tillcast.sources.tables import SALES_COLUMNS

_TWO_53 = float(1 << 53)


@dataclass(frozen=True)
class SyntheticPreset:
    """Shape of a synthetic sales table; ranges are half-open [low, high)."""

    start: dt.date
    days: int
    store_id: str
    base_low: int
    base_high: int
    season_period: int
    season_amp: tuple[float, float]      # drawn per SKU when low != high
    weekend_lift: tuple[float, float]    # b per SKU: weekend 1 + weekend_scale*b, weekday 1 - weekday_scale*b
    weekend_fixed: tuple[float, float] | None  # (weekend, weekday) factors when not drawn
    trend: tuple[float, float]           # t per SKU: growth 1 + t * i / days
    noise_sd: float
    promo_lift: float
    promo_prob: float


# Parameters of the two synthetic presets.
SAMPLE = SyntheticPreset(
    start=dt.date(2025, 1, 1), days=180, store_id="STR-BLR-01", base_low=25, base_high=90,
    season_period=30, season_amp=(0.08, 0.22), weekend_lift=(0.05, 0.18), weekend_fixed=None,
    trend=(-0.02, 0.05), noise_sd=0.08, promo_lift=1.35, promo_prob=0.07,
)
DEMO = SyntheticPreset(
    start=dt.date(2025, 3, 1), days=90, store_id="STR-DEMO-01", base_low=30, base_high=80,
    season_period=28, season_amp=(0.15, 0.15), weekend_lift=(0.0, 0.0), weekend_fixed=(1.12, 0.95),
    trend=(0.0, 0.0), noise_sd=0.07, promo_lift=1.3, promo_prob=0.06,
)
PRESETS = {"sample": SAMPLE, "demo": DEMO}


def uniform(seed: int, *parts: Column | str) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the seed and ``parts``."""
    h = F.xxhash64(F.lit(seed), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(_TWO_53)


def _between(u: Column, low: float, high: float) -> Column:
    return F.lit(low) + (F.lit(high) - F.lit(low)) * u


def expand_calendar(catalog: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Every catalog SKU paired with every day ``start + i`` for i in 0..days-1."""
    return catalog.select(
        "sku_id", F.posexplode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_p", "day_index")
    ).select(
        "sku_id",
        F.col("day_index").cast("int").alias("day_index"),
        F.date_add(F.lit(start), F.col("day_index")).alias("date"),
    )


def synthetic_sales(catalog: DataFrame, preset: str | SyntheticPreset = "sample", seed: int = 42) -> DataFrame:
    """A sales table with season, weekend, trend, noise and promotions, one row per SKU and day.

    Null catalog names, categories and prices default to the SKU id,
    General and 100.0.
    """
    p = PRESETS[preset] if isinstance(preset, str) else preset
    skus = catalog.select(
        "sku_id",
        F.coalesce("sku_name", "sku_id").alias("sku_name"),
        F.coalesce("category", F.lit("General")).alias("category"),
        F.coalesce("unit_price", F.lit(100.0)).alias("unit_price"),
    )
    params = skus.select(
        "*",
        F.floor(_between(uniform(seed, "sku_id", F.lit("base")), p.base_low, p.base_high)).alias("_base"),
        _between(uniform(seed, "sku_id", F.lit("season")), *p.season_amp).alias("_amp"),
        _between(uniform(seed, "sku_id", F.lit("weekend")), *p.weekend_lift).alias("_b"),
        _between(uniform(seed, "sku_id", F.lit("trend")), *p.trend).alias("_t"),
    )
    grid = expand_calendar(params.select("sku_id"), p.start, p.days)
    rows = grid.join(params, "sku_id")
    i = F.col("day_index").cast("double")
    weekend = F.dayofweek("date").isin(1, 7)
    if p.weekend_fixed is None:
        w = F.when(weekend, 1 + 0.6 * F.col("_b")).otherwise(1 - 0.1 * F.col("_b"))
    else:
        w = F.when(weekend, F.lit(p.weekend_fixed[0])).otherwise(F.lit(p.weekend_fixed[1]))
    season = 1 + F.col("_amp") * F.sin(F.lit(2 * math.pi) * i / F.lit(float(p.season_period)))
    growth = 1 + F.col("_t") * i / F.lit(float(p.days))
    u1 = F.lit(1.0) - uniform(seed, "sku_id", "day_index", F.lit("noise1"))
    u2 = uniform(seed, "sku_id", "day_index", F.lit("noise2"))
    noise = 1 + p.noise_sd * F.sqrt(-2 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    promo = uniform(seed, "sku_id", "day_index", F.lit("promo")) < F.lit(p.promo_prob)
    lift = F.when(promo, F.lit(p.promo_lift)).otherwise(F.lit(1.0))
    units = F.greatest(F.lit(0.0), F.floor(F.col("_base") * season * w * growth * noise * lift).cast("double"))
    out = rows.select(
        "date",
        F.lit(p.store_id).alias("store_id"),
        "sku_id",
        "sku_name",
        "category",
        F.col("unit_price").cast("double").alias("unit_price"),
        units.alias("units_sold"),
        promo.cast("int").alias("promo_flag"),
    ).withColumn("revenue", round_half_even(F.col("units_sold") * F.col("unit_price"), 2))
    return out.select(*SALES_COLUMNS)
