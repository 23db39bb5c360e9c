"""tillcast: retail demand analytics and forecasting as Spark DataFrame jobs.

The package validates and cleans sales tables, builds lag, rolling and calendar
features, fits one forecasting model across all products, backtests it, and
turns multi-day forecasts into revenue outlooks, trend labels, restock
priorities and answers to planning questions.  Every operator is a lazy
``DataFrame -> DataFrame`` function; nothing loops over products on the driver.
"""

from tillcast.config import ForecastConfig, DEFAULT_CONFIG

__all__ = ["ForecastConfig", "DEFAULT_CONFIG"]
__version__ = "0.1.0"
