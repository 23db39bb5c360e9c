"""Frozen parameters shared by the ETL, the forecaster and the reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    """Sizes of the windows, horizons and gates used throughout the package.

    ``block_rows`` bounds how many rows of one series a single task sorts: series
    are cut into blocks of that many rows, which overlap by the longest look-back,
    so one hot product cannot pin a whole window to one task.
    """

    window: int = 14            # past values a model reads
    horizon: int = 14           # days forecast ahead
    holdout: int = 14           # last rows of a series kept back for the backtest
    history: int = 60           # rows of history shown beside a forecast
    min_history_rows: int = 30  # raw rows per SKU the ingest gate asks for
    min_train_rows: int = 20    # series rows needed to contribute training windows
    lags: tuple[int, ...] = (1, 7)
    rolling: int = 7
    train_fraction: float = 0.8
    trend_threshold: float = 0.08     # relative week-over-week change for rising / softening
    dashboard_threshold: float = 5.0  # percent change for up / down on the dashboard
    block_rows: int = 1 << 20

    @property
    def min_forecast_rows(self) -> int:
        """A series needs a full seed window plus the holdout to be backtested."""
        return self.window + self.holdout


DEFAULT_CONFIG = ForecastConfig()
