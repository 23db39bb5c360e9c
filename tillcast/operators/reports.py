"""Reports on the 14-day forecast: totals, trends, the planning board, outlooks and KPIs.

All inputs have one row per forecast SKU, which carries every figure, so the
only shuffles here are the ones an ordering or a category total needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.scalar import div_half_even, format_amount, money_2dp, round_half_even, shortest_decimal, to_cents
from tillcast.operators.evaluate import backtest_errors
from tillcast.operators.onerow import combine_rows
from tillcast.operators.ranking import with_global_rank

EM_DASH = "—"
RUPEE = "₹"


def rounded_forecast(forecast: Column) -> Column:
    """Daily forecast units rounded to 2 dp (halves to even), as they are reported."""
    return F.transform(forecast, lambda y: round_half_even(y, 2))


def forecast_rows(per_sku: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per SKU and step: date = last_date + step, units = rounded prediction."""
    return per_sku.select(
        "sku_id", "last_date", F.posexplode(rounded_forecast(F.col("forecast"))).alias("_i", "units")
    ).select(
        "sku_id",
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add("last_date", F.col("_i") + 1).alias("date"),
        "units",
    )


def forecast_cents(forecast: Column) -> Column:
    """The sum of the rounded daily units, in exact hundredths of a unit."""
    return F.aggregate(
        F.transform(rounded_forecast(forecast), lambda u: to_cents(u)), F.lit(0).cast("long"), lambda s, v: s + v
    )


def week_cents(start: int) -> Column:
    """Sum of seven rounded forecast days from day ``start`` on, in hundredths of a unit."""
    return forecast_cents(F.slice("forecast", start, 7))


def with_figures(forecasts: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add every reported figure to rows with a forecast and a backtest: totals, errors, week means and trend.

    Sums are kept in whole hundredths and the revenue is rounded in decimal
    arithmetic, so a half-cent revenue rounds to even whatever the engine.
    """
    mae, rmse = backtest_errors("backtest", config)
    sums = forecasts.select(
        "*",
        "first_row.*",
        mae.alias("mae"),
        rmse.alias("rmse"),
        forecast_cents(F.col("forecast")).alias("cents"),
        week_cents(1).alias("first_week_cents"),
        week_cents(8).alias("second_week_cents"),
    )
    return sums.select(
        "*",
        (F.col("cents") / F.lit(100.0)).alias("forecast_total_units"),
        money_2dp(F.col("cents"), "unit_price").alias("forecast_revenue"),
        (F.col("first_week_cents") / F.lit(700.0)).alias("first_week_mean"),
        (F.col("second_week_cents") / F.lit(700.0)).alias("second_week_mean"),
        trend_label(F.col("first_week_cents"), F.col("second_week_cents"), config.trend_threshold).alias("trend"),
    )


def _exceeds(num: Column, den: Column, threshold: float) -> tuple[Column, Column]:
    """Whether ``num / den`` is above ``threshold`` and below ``-threshold``, in exact decimals."""
    t = F.lit(str(threshold)).cast("decimal(20,10)")
    n = num.cast("decimal(24,4)")
    d = den.cast("decimal(24,4)")
    return n > t * d, n < -t * d


def trend_label(c1: Column, c2: Column, threshold: float) -> Column:
    """rising when (week2 - week1) / max(week1, 1e-6) exceeds ``threshold``, softening below minus it.

    ``c1`` and ``c2`` are the weeks' sums in hundredths; the comparison is
    exact, so a change of exactly the threshold is stable.
    """
    up, down = _exceeds(c2 - c1, F.greatest(c1.cast("decimal(24,4)"), F.lit("0.0007").cast("decimal(24,4)")), threshold)
    return F.when(up, F.lit("rising")).when(down, F.lit("softening")).otherwise(F.lit("stable"))


def insight_sentence(name: Column, first: Column, second: Column, mae: Column) -> Column:
    """The SKU with both weeks' mean daily units, the change between them, and the backtest error."""
    change = F.when(first > 0, F.format_string("%+.0f%%", 100 * (second - first) / first)).otherwise(F.lit("from nothing"))
    error = F.when(mae.isNull(), F.lit("no backtest")).otherwise(F.format_string("backtest off by %.1f", mae))
    weeks = F.format_string("%.1f units a day in week 1, %.1f in week 2", first, second)
    return F.concat(F.coalesce(name, F.lit("(unnamed)")), F.lit(": "), weeks, F.lit(" ("), change, F.lit("; "), error, F.lit(")"))


def insight() -> Column:
    """The sentence of a row that has its figures."""
    return insight_sentence(*(F.col(c) for c in ("sku_name", "first_week_mean", "second_week_mean", "mae"))).alias("insight")


def trend_insight(per_sku: DataFrame) -> DataFrame:
    """Rising, softening or stable from the second forecast week against the first."""
    first, second = F.col("first_week_mean"), F.col("second_week_mean")
    delta = (second - first) / F.greatest(first, F.lit(1e-6))
    return per_sku.select("sku_id", first, second, delta.alias("delta"), "trend", insight())


def week_over_week(per_sku: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dashboard trend: percent change of week two over week one; up, down or flat beyond 5%."""
    first, second = F.col("first_week_mean"), F.col("second_week_mean")
    pct = F.lit(100.0) * (second - first) / F.greatest(first, F.lit(1.0))
    c1, c2 = F.col("first_week_cents"), F.col("second_week_cents")
    up, down = _exceeds((c2 - c1) * F.lit(100), F.greatest(c1, F.lit(700)), config.dashboard_threshold)
    return per_sku.select(
        "sku_id",
        pct.alias("pct"),
        F.when(up, F.lit("up")).when(down, F.lit("down")).otherwise(F.lit("flat")).alias("direction"),
    )


def forecast_records(per_sku: DataFrame) -> DataFrame:
    """One nested record per SKU: attributes, recent history, daily forecast, totals, errors, trend."""
    history = F.transform("recent", lambda r: F.struct(r["date"].alias("date"), r["units_sold"].alias("units")))
    forecast = F.transform(
        rounded_forecast(F.col("forecast")),
        lambda u, i: F.struct(F.date_add("last_date", i + 1).alias("date"), u.alias("units")),
    )
    return per_sku.select(
        "sku_id",
        "sku_name",
        "category",
        "unit_price",
        history.alias("history"),
        forecast.alias("forecast"),
        "forecast_total_units",
        "forecast_revenue",
        "mae",
        "rmse",
        "trend",
        insight(),
    )


BOARD_COLUMNS = (
    "rank",
    "sku_id",
    "sku_name",
    "category",
    "forecast_total_units",
    "forecast_revenue",
    "mae",
    "trend",
)


def planning_board(per_sku: DataFrame) -> DataFrame:
    """SKUs ranked by forecast revenue (null last), ties by SKU id; ranks are distinct."""
    narrow = per_sku.select(*BOARD_COLUMNS[1:])
    ranked = with_global_rank(narrow, [F.col("forecast_revenue").desc_nulls_last(), F.col("sku_id").asc()])
    return ranked.select(*BOARD_COLUMNS)


def dashboard_rows(per_sku: DataFrame, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The planning board as texts: whole units, rupees in Indian grouping, the weekly change with its sign, and a caption.

    Texts round halves away from zero.
    """
    whole = lambda c: F.round(F.col(c).cast("decimal(38,2)"), 0)
    change = F.concat(F.when(F.col("pct") < 0, "-").otherwise("+"), F.abs(F.round("pct", 1)).cast("decimal(38,1)").cast("string"), F.lit("%"))
    rows = planning_board(per_sku).join(week_over_week(per_sku, config), "sku_id").withColumn("change_text", change)
    error = F.coalesce(F.format_string("; usual error %s units a day", shortest_decimal("mae")), F.lit(""))
    return rows.select(
        "rank",
        "sku_id",
        "sku_name",
        "category",
        whole("forecast_total_units").cast("decimal(38,0)").cast("string").alias("units_text"),
        format_amount(whole("forecast_revenue").cast("double"), prefix="₹", style="indian").alias("revenue_text"),
        "mae",
        "direction",
        "change_text",
        F.concat(F.coalesce("sku_name", "sku_id"), F.lit(": demand "), "direction", F.lit(" "), "change_text", F.lit(" in the second week"), error).alias("caption"),
    )


def restock_priorities(board: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` SKUs by forecast units, ties by board rank; a distributed top-k, not a full sort."""
    order = [F.col("forecast_total_units").desc_nulls_last(), F.col("rank").asc()]
    top = board.orderBy(*order).limit(k)
    # Numbering the k kept rows needs one ordered partition of at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sku_id",
        "sku_name",
        "forecast_total_units",
        "trend",
    )


def top_revenue_skus(board: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows of the planning board."""
    return board.where(F.col("rank") <= k).select(
        "rank", "sku_id", "sku_name", "forecast_total_units", "forecast_revenue", "trend"
    )


def revenue_outlook(board: DataFrame) -> DataFrame:
    """The revenue leader (board rank 1) and the all-SKU forecast revenue; one row even when empty."""
    leader = board.where(F.col("rank") == 1).select(
        F.col("sku_id").alias("top_sku_id"),
        F.col("sku_name").alias("top_sku_name"),
        F.col("forecast_revenue").alias("top_revenue"),
    )
    totals = board.agg(
        (F.coalesce(F.sum(to_cents("forecast_revenue")), F.lit(0)) / F.lit(100.0)).alias("total_revenue"),
        F.count(F.lit(1)).cast("long").alias("skus"),
    )
    return combine_rows(totals, leader).select(
        "top_sku_id", "top_sku_name", "top_revenue", "total_revenue", "skus"
    )


def category_outlook(board: DataFrame) -> DataFrame:
    """Forecast units, SKU count and SKUs in board order per category text (null is a group)."""
    return board.groupBy("category").agg(
        (F.sum(to_cents("forecast_total_units")) / F.lit(100.0)).alias("total_units"),
        F.count(F.lit(1)).cast("long").alias("skus"),
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "sku_id"))), lambda r: r["sku_id"]).alias(
            "sku_ids"
        ),
    )


def forecast_kpis(board: DataFrame, summary: DataFrame) -> DataFrame:
    """Four headline rows: forecast units, forecast revenue, model MAE and the top revenue SKU."""
    totals = board.agg(
        F.coalesce(F.sum(to_cents("forecast_total_units")), F.lit(0)).alias("_units_c"),
        F.coalesce(F.sum(to_cents("forecast_revenue")), F.lit(0)).alias("_revenue_c"),
    ).select(
        (F.col("_units_c") / F.lit(100.0)).alias("units"),
        (F.col("_revenue_c") / F.lit(100.0)).alias("revenue"),
        F.format_number(div_half_even(F.col("_units_c"), F.lit(100)), 0).alias("units_text"),
        F.format_number(div_half_even(F.col("_revenue_c"), F.lit(100)), 0).alias("revenue_text"),
    )
    leader = board.where(F.col("rank") == 1).select(F.col("sku_name").alias("leader"))
    mae = summary.select(F.col("overall_mae").alias("mae"))
    wide = combine_rows(totals, leader, mae)
    rows = F.array(
        F.struct(
            F.lit("forecast_units").alias("kpi"),
            F.col("units").alias("value_num"),
            F.col("units_text").alias("value_text"),
            F.lit("Sum of every SKU's 14 daily forecasts").alias("hint"),
        ),
        F.struct(
            F.lit("forecast_revenue").alias("kpi"),
            F.col("revenue").alias("value_num"),
            F.concat(F.lit(RUPEE), F.col("revenue_text")).alias("value_text"),
            F.lit("Each SKU's forecast units at its earliest price, added up").alias("hint"),
        ),
        F.struct(
            F.lit("model_mae").alias("kpi"),
            F.col("mae").alias("value_num"),
            F.coalesce(shortest_decimal(F.col("mae")), F.lit(EM_DASH)).alias("value_text"),
            F.lit("How many units a day the backtest missed by, averaged over SKUs").alias("hint"),
        ),
        F.struct(
            F.lit("top_revenue_sku").alias("kpi"),
            F.lit(None).cast("double").alias("value_num"),
            F.coalesce(F.col("leader"), F.lit(EM_DASH)).alias("value_text"),
            F.lit("First on the planning board").alias("hint"),
        ),
    )
    return wide.select(F.inline(rows))


def actual_vs_forecast(per_sku: DataFrame) -> DataFrame:
    """Chart series per SKU: recent actuals, then the forecast; the last actual carries both."""
    n = F.size("recent")
    nothing = F.lit(None).cast("double")

    def point(seq: Column, date: Column, actual: Column, forecast: Column) -> Column:
        return F.struct(
            seq.cast("int").alias("seq"), date.alias("date"), actual.alias("actual"), forecast.alias("forecast")
        )

    past = F.transform(
        "recent", lambda r, i: point(i + 1, r["date"], r["units_sold"], F.when(i + 1 == n, r["units_sold"]))
    )
    coming = F.transform(
        rounded_forecast(F.col("forecast")), lambda u, i: point(n + i + 1, F.date_add("last_date", i + 1), nothing, u)
    )
    return per_sku.select("sku_id", F.inline(F.concat(past, coming)))


def sku_detail(records: DataFrame, sku_ids: DataFrame | str) -> DataFrame:
    """Forecast records of the given SKU ids (exact match); no rows means not found.

    ``sku_ids`` is one id or a DataFrame with a ``sku_id`` column (a semi-join).
    """
    if isinstance(sku_ids, str):
        return records.where(F.col("sku_id") == F.lit(sku_ids))
    return records.join(sku_ids.select("sku_id"), "sku_id", "left_semi")


def catalog_lookup(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Each catalog SKU's forecast record by exact id; ``found`` is false when there is none."""
    rec = records.select(
        "sku_id", "forecast_total_units", "forecast_revenue", "trend", F.lit(True).alias("_found")
    )
    return catalog.select("sku_id").join(rec, "sku_id", "left").select(
        "sku_id",
        F.coalesce("_found", F.lit(False)).alias("found"),
        "forecast_total_units",
        "forecast_revenue",
        "trend",
    )


def latest_price_revenue(per_sku: DataFrame) -> DataFrame:
    """Forecast revenue at each SKU's latest price, and whether that price differs from the earliest."""
    latest = F.element_at("recent", -1)["unit_price"]
    return per_sku.select(
        "sku_id",
        latest.alias("latest_price"),
        money_2dp(F.col("cents"), latest).alias("forecast_revenue_latest"),
        (~latest.eqNullSafe(F.col("unit_price"))).alias("price_changed"),
    )


def restock_plan(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Units each store should order per SKU, largest order first.

    ``demand`` has a row per store and SKU with ``last_date`` and
    ``demand_units``.  The stock is the latest usable count up to that date;
    missing and negative stock count as none.
    """
    pair = ["store_id", "sku_id"]
    counts = stock.where(F.col("units_on_hand").isNotNull() & ~F.isnan("units_on_hand"))
    known = (
        counts.join(demand.select(*pair, "last_date"), pair)
        .where(F.col("date") <= F.col("last_date"))
        .groupBy(*pair)
        .agg(F.max_by(F.struct(F.col("date").alias("stock_date"), "units_on_hand"), "date").alias("_stock"))
        .select(*pair, "_stock.*")
    )
    on_hand = F.greatest(F.coalesce("units_on_hand", F.lit(0.0)), F.lit(0.0))
    orders = round_half_even(F.greatest(F.col("demand_units") - on_hand, F.lit(0.0)), 2)
    largest = Window.partitionBy("store_id").orderBy(F.desc("order_units"), F.asc("sku_id"))
    return demand.join(known, pair, "left").withColumn("order_units", orders).select(
        *pair,
        "demand_units",
        "stock_date",
        "units_on_hand",
        "order_units",
        F.row_number().over(largest).cast("int").alias("priority"),
    )
