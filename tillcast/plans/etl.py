"""The sales ETL: clean, de-duplicate, aggregate, add features, summarise and profile.

Each function reads the stored tables under ``root`` and returns a lazy
DataFrame.  :func:`sales_etl_run` is the batch job that also writes its
outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators import clean as C
from tillcast.operators import features as FT
from tillcast.operators import promotions as P
from tillcast.operators import summary as S
from tillcast.session import fresh_output, stored
from tillcast.sources.tables import read_sales, table_path
from tillcast.streaming.sales_features import read_features, start_feature_stream


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales rows with a SKU and usable units."""
    return C.clean_sales(read_sales(spark, root))


def dedupe_sales(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per date, store and SKU."""
    return C.dedupe_sales(C.clean_sales(read_sales(spark, root)))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows per store, SKU, name, category and price, after de-duplication."""
    return C.daily_sales(read_sales(spark, root), duplicates="first")


def transaction_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows summing every cleaned transaction of a key."""
    return C.daily_sales(read_sales(spark, root), duplicates="sum")


def daily_features(spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lag, rolling and calendar features of every daily row, one series per SKU."""
    return FT.sales_features(read_sales(spark, root), config)


def store_series_features(
    spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Daily features with each (store, SKU) as its own series."""
    return FT.sales_features(read_sales(spark, root), config, key=("store_id", "sku_id"))


TRANSACTION_ORDER = ("store_id", "unit_price", "sku_name", "category")


def transaction_daily_features(
    spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Daily features over transaction-summed rows: every sale counts, a price change splits a day.

    Within a day a SKU's rows are ordered by store, price, name and category
    (nulls first), so the series order is total.
    """
    return FT.sales_features(read_sales(spark, root), config, duplicates="sum", order=TRANSACTION_ORDER)


def sku_summary(spark: SparkSession, root: str) -> DataFrame:
    """Past sales per SKU, name, category and price."""
    return S.sku_summary(C.daily_sales(read_sales(spark, root)))


def revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """SKU summary rows ranked by past revenue."""
    return S.revenue_ranking(S.sku_summary(C.daily_sales(read_sales(spark, root))))


def etl_profile(spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Metadata of one ETL run."""
    daily = stored(C.daily_sales(read_sales(spark, root)))
    features = FT.daily_features(daily, config)
    return S.etl_profile(daily, features, S.sku_summary(daily))


def approx_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, approximate distinct SKUs and stores, and date range of raw sales."""
    return S.approx_sales_profile(read_sales(spark, root))


def history_gate_offenders(
    spark: SparkSession, root: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """SKUs with too few raw rows for a forecast, ranked by id."""
    return S.history_gate_offenders(read_sales(spark, root), config.min_history_rows)


def stream_daily_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily features, built by following the sales table as a stream; with the same ``store`` a later call goes on from there."""
    store = store or fresh_output(spark, "sales-features")
    start_feature_stream(spark, table_path(root, "store_sales") + "*", store, f"{store}/_stream_checkpoint").awaitTermination()
    return read_features(spark, store)


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of each SKU's promotion days beside those of ordinary days near them."""
    return P.promotion_uplift(C.daily_sales(read_sales(spark, root)))
