"""Trailing and forward window features over a dense daily panel.

All frames count rows, which equal days because the panel has no gaps.
Frames that share the pair partitioning and day ordering are evaluated by one
``Window`` node after one shuffle by pair; trailing frames accept partial
windows at a pair's start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import near_zero


def by_pair(key: str = "pair_id", order: str = "event_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trail(n: int, key: str = "pair_id", order: str = "event_date") -> WindowSpec:
    """The current row and up to ``n - 1`` preceding rows of the same pair."""
    return by_pair(key, order).rowsBetween(-(n - 1), 0)


def ahead(n: int, key: str = "pair_id", order: str = "event_date") -> WindowSpec:
    """The next 1 to ``n`` rows of the same pair, excluding the current row."""
    return by_pair(key, order).rowsBetween(1, n)


def rolling_sum_col(c: str, n: int) -> Column:
    return F.sum(c).over(trail(n)).cast("bigint")


def rolling_mean_col(c: str, n: int) -> Column:
    return near_zero(F.avg(c).over(trail(n)))


def rolling_std_col(c: str, n: int) -> Column:
    """Trailing sample standard deviation; 0 for a one-row frame."""
    return near_zero(F.coalesce(F.stddev_samp(c).over(trail(n)), F.lit(0.0)))


def momentum_col(c: str) -> Column:
    """Today minus the previous day of the same pair; 0 on the first day."""
    return near_zero(F.coalesce(F.col(c) - F.lag(c).over(by_pair()), F.lit(0.0))) + F.lit(0.0)


def baseline_col(c: str = "conflict_events", n: int = settings.BASELINE_WINDOW,
                 scale: int = settings.BASELINE_SCALE) -> Column:
    """Trailing n-day mean times ``scale`` (events per week), in that order."""
    return F.avg(c).over(trail(n)) * F.lit(float(scale))


def forward_sum_col(c: str = "conflict_events", n: int = settings.HORIZON) -> Column:
    return F.coalesce(F.sum(c).over(ahead(n)), F.lit(0)).cast("bigint")


def forward_mean_col(c: str = "avg_tone", n: int = settings.HORIZON) -> Column:
    return near_zero(F.coalesce(F.avg(c).over(ahead(n)), F.lit(0.0)))


def rolling_event_sums(panel: DataFrame, windows: Sequence[int] = settings.SUM_WINDOWS) -> DataFrame:
    return panel.select("event_date", "pair_id",
                        *[rolling_sum_col("total_events", n).alias(f"events_{n}d_sum") for n in windows])


def rolling_means(panel: DataFrame, n: int = settings.MEAN_WINDOW) -> DataFrame:
    return panel.select("event_date", "pair_id",
                        rolling_mean_col("avg_tone", n).alias(f"tone_{n}d_mean"),
                        rolling_mean_col("avg_goldstein", n).alias(f"goldstein_{n}d_mean"))


def goldstein_momentum(panel: DataFrame) -> DataFrame:
    return panel.select("event_date", "pair_id",
                        momentum_col("avg_goldstein").alias("goldstein_momentum"))


def tone_volatility(panel: DataFrame, n: int = settings.MEAN_WINDOW) -> DataFrame:
    return panel.select("event_date", "pair_id", rolling_std_col("avg_tone", n).alias(f"tone_{n}d_std"))


def weekly_baseline(panel: DataFrame, n: int = settings.BASELINE_WINDOW) -> DataFrame:
    return panel.select("event_date", "pair_id", baseline_col("conflict_events", n).alias("baseline_weekly"))


def forward_outcomes(panel: DataFrame, horizon: int = settings.HORIZON) -> DataFrame:
    return panel.select("event_date", "pair_id",
                        forward_sum_col("conflict_events", horizon).alias("future_volume"),
                        forward_mean_col("avg_tone", horizon).alias("future_tone"))


def feature_columns(panel: DataFrame) -> DataFrame:
    """The panel plus the eight model features and the two forward outcomes,
    all in one select so they share one window shuffle."""
    return panel.select(
        *panel.columns,
        *[rolling_sum_col("total_events", n).alias(f"events_{n}d_sum") for n in settings.SUM_WINDOWS],
        rolling_mean_col("avg_tone", settings.MEAN_WINDOW).alias("tone_7d_mean"),
        rolling_mean_col("avg_goldstein", settings.MEAN_WINDOW).alias("goldstein_7d_mean"),
        momentum_col("avg_goldstein").alias("goldstein_momentum"),
        rolling_std_col("avg_tone", settings.MEAN_WINDOW).alias("tone_7d_std"),
        baseline_col().alias("baseline_weekly"),
        forward_sum_col().alias("future_volume"),
        forward_mean_col().alias("future_tone"),
    )


def multi_window_features(panel: DataFrame, windows: Sequence[int] = settings.SUM_WINDOWS) -> DataFrame:
    """Event sums and impact-score and tone means at every window size."""
    cols = []
    for n in windows:
        cols += [rolling_sum_col("total_events", n).alias(f"events_{n}d_sum"),
                 rolling_mean_col("avg_goldstein", n).alias(f"goldstein_{n}d_mean"),
                 rolling_mean_col("avg_tone", n).alias(f"tone_{n}d_mean")]
    return panel.select("event_date", "pair_id", *cols)


def long_baselines(panel: DataFrame, n: int = settings.BASELINE_WINDOW) -> DataFrame:
    """Unscaled trailing means of conflict events and tone."""
    return panel.select("event_date", "pair_id",
                        rolling_mean_col("conflict_events", n).alias(f"conflict_{n}d_mean"),
                        rolling_mean_col("avg_tone", n).alias(f"tone_{n}d_mean"))
