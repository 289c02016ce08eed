"""Escalation labels over the windowed panel.

The current label is the OR of two rules: a breakout of next-week conflict
volume over the pair's baseline, dampened by the data-set median baseline
(``alpha``), and a hostility floor (next-week volume at or above the 75th
percentile baseline ``v_critical`` with next-week tone at or below -4).  The
last 8 days of the data set are masked because their next week is not yet
known.  The thresholds are data-set-wide scalars computed by one global
aggregate and attached as scalar subqueries, so no row-level join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import near_zero
from dyadflow.operators import windows as W


def thresholds(windowed: DataFrame, q_alpha: float = settings.Q_ALPHA,
               q_critical: float = settings.Q_CRITICAL,
               horizon: int = settings.HORIZON) -> DataFrame:
    """One row: ``alpha`` and ``v_critical`` (exact, linearly interpolated
    quantiles of ``baseline_weekly`` over every panel row), the last day and
    the first masked day.

    ``percentile`` keeps a map of distinct values, which stays small: the
    baseline is an integer count over at most 30 days, times 7.
    """
    q = F.percentile("baseline_weekly", F.array(F.lit(q_alpha), F.lit(q_critical)))
    return (windowed.agg(q.alias("_q"), F.max("event_date").alias("last_date"))
                    .select(F.col("_q")[0].alias("alpha"), F.col("_q")[1].alias("v_critical"),
                            "last_date", F.date_sub("last_date", horizon).alias("mask_from")))


def approx_thresholds(windowed: DataFrame, q_alpha: float = settings.Q_ALPHA,
                      q_critical: float = settings.Q_CRITICAL, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the baseline (rank error at most 1/accuracy of
    the rows), for panels too large to hold the distinct values."""
    q = F.percentile_approx("baseline_weekly", [q_alpha, q_critical], accuracy)
    return windowed.agg(q.alias("_q")).select(F.col("_q")[0].alias("alpha_approx"),
                                              F.col("_q")[1].alias("v_critical_approx"))


def breakout_col(alpha: Column | float, gamma: float = settings.GAMMA,
                 vb: str = "baseline_weekly", vf: str = "future_volume") -> Column:
    """1 when (Vf - Vb) / (Vb + alpha) > gamma; with a zero denominator, 1
    exactly when Vf > 0."""
    alpha = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    den = F.col(vb) + alpha
    ratio = F.try_divide(F.col(vf) - F.col(vb), den)
    return (F.when(den == 0, F.col(vf) > 0)
             .otherwise(ratio > F.lit(gamma))).cast("int")


def hostility_col(v_critical: Column | float, t_critical: float = settings.T_CRITICAL,
                  vf: str = "future_volume", tf: str = "future_tone") -> Column:
    """1 when Vf >= v_critical and Tf (to 9 decimals) <= t_critical."""
    v_critical = v_critical if isinstance(v_critical, Column) else F.lit(float(v_critical))
    return ((F.col(vf) >= v_critical) & (F.round(tf, 9) <= F.lit(t_critical))).cast("int")


def with_thresholds(windowed: DataFrame, scalars: DataFrame | None = None) -> tuple[Column, Column, Column]:
    """``alpha``, ``v_critical`` and ``mask_from`` as scalar-subquery columns.

    Pass ``scalars`` (one row, as returned by :func:`thresholds`) to freeze the
    thresholds of an earlier run, so old labels do not move as data arrives.
    """
    t = thresholds(windowed) if scalars is None else scalars
    one = t.select(F.struct("alpha", "v_critical", "mask_from")).scalar()
    return one["alpha"], one["v_critical"], one["mask_from"]


def escalation_frame(windowed: DataFrame, scalars: DataFrame | None = None,
                     gamma: float = settings.GAMMA, t_critical: float = settings.T_CRITICAL) -> DataFrame:
    """The windowed panel plus ``breakout``, ``hostility`` and the masked ``label``."""
    alpha, v_critical, mask_from = with_thresholds(windowed, scalars)
    flagged = windowed.select(*windowed.columns,
                              breakout_col(alpha, gamma).alias("breakout"),
                              hostility_col(v_critical, t_critical).alias("hostility"))
    return flagged.withColumn(
        "label",
        F.when(F.col("event_date") < mask_from,
               F.greatest("breakout", "hostility")).cast("int"))


def labels_as_known(windowed: DataFrame, horizon: int = settings.HORIZON) -> DataFrame:
    """``windowed`` plus ``last_date`` and ``label`` where ``pair_id`` also holds a state of knowledge
    (see :func:`panel.rollup_as_known`): each state has thresholds and masked days of its own."""
    q = F.percentile("baseline_weekly", F.array(F.lit(settings.Q_ALPHA), F.lit(settings.Q_CRITICAL)))
    states = windowed.groupBy(F.col("pair_id.known_on").alias("_known")).agg(q.alias("_q"), F.max("event_date").alias("last_date"))
    flags = F.greatest(breakout_col(F.col("_q")[0]), hostility_col(F.col("_q")[1]))
    known = F.when(F.col("event_date") < F.date_sub("last_date", horizon), flags).cast("int")
    return (windowed.join(states, F.col("pair_id.known_on") == F.col("_known"))
                    .select(*windowed.columns, "last_date", known.alias("label")))


def with_baseline_and_outcomes(panel: DataFrame) -> DataFrame:
    """Panel plus baseline, forward volume and forward tone (one window pass)."""
    return panel.select(*panel.columns,
                        W.baseline_col().alias("baseline_weekly"),
                        W.forward_sum_col().alias("future_volume"),
                        W.forward_mean_col().alias("future_tone"))


def legacy_frame(per_pair_panel: DataFrame, alpha: float = settings.FIXED_ALPHA,
                 gamma: float = settings.GAMMA, delta: float = settings.CRASH_DELTA,
                 t_critical: float = settings.CRASH_T_CRITICAL,
                 min_volume: int = settings.CRASH_MIN_VOLUME) -> DataFrame:
    """The older rules on a per-pair panel: the breakout with a constant
    dampener and the sentiment crash (next-week tone well below the 30-day
    tone, below a floor, at real volume)."""
    f = per_pair_panel.select(
        *per_pair_panel.columns,
        W.baseline_col().alias("baseline_weekly"),
        W.forward_sum_col().alias("future_volume"),
        W.forward_mean_col().alias("future_tone"),
        W.rolling_mean_col("avg_tone", settings.BASELINE_WINDOW).alias("tone_30d_mean"))
    tf = F.round("future_tone", 9)
    crash = ((F.round(F.col("future_tone") - F.col("tone_30d_mean"), 9) < F.lit(-delta))
             & (tf < F.lit(t_critical))
             & (F.col("future_volume") >= F.lit(min_volume))).cast("int")
    return f.select(*f.columns, breakout_col(alpha, gamma).alias("fixed_breakout"),
                    crash.alias("tone_crash"))


def legacy_labels(per_pair_panel: DataFrame, horizon: int = settings.HORIZON, **rule_args) -> DataFrame:
    """Older escalation label: fixed breakout OR tone crash, masked on the
    last ``horizon + 1`` days of the whole data set."""
    f = legacy_frame(per_pair_panel, **rule_args)
    mask_from = f.select(F.date_sub(F.max("event_date"), horizon)).scalar()
    return f.select("event_date", "pair_id",
                    F.when(F.col("event_date") < mask_from,
                           F.greatest("fixed_breakout", "tone_crash")).cast("int").alias("legacy_label"))


def with_sigma(panel: DataFrame, window: int = settings.BASELINE_WINDOW,
               k: float = settings.SIGMA_K, horizon: int = settings.HORIZON,
               flag: str = "sigma") -> DataFrame:
    """Add the first, rejected rule: next-week conflict volume above the
    30-day mean plus k standard deviations of the trailing 7-day conflict
    sum (both sides weekly).  Adds ``mean30``, ``std30`` and ``flag``."""
    cols = panel.columns
    if "future_volume" not in cols:
        panel = panel.withColumn("future_volume", W.forward_sum_col("conflict_events", horizon))
    s7 = panel.withColumn("_s7", F.sum("conflict_events").over(W.trail(horizon)))
    stats = s7.select(*panel.columns,
                      W.rolling_mean_col("_s7", window).alias("mean30"),
                      W.rolling_std_col("_s7", window).alias("std30"))
    bar = F.round(F.col("mean30") + F.lit(k) * F.col("std30"), 9)
    return stats.withColumn(flag, (F.col("future_volume") > bar).cast("int"))


def sigma_frame(panel: DataFrame, **kw) -> DataFrame:
    """Per panel row: forward volume, the 30-day mean and deviation of the
    weekly conflict sum, and the sigma flag."""
    return with_sigma(panel, flag="sigma_flag", **kw).select(
        "event_date", "pair_id", "future_volume", "mean30", "std30", "sigma_flag")


def base_rate(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Labelled rows, positives and their share in percent (null if none)."""
    return labelled.agg(F.count(label).alias("labelled_rows"),
                        F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("positives")) \
                   .select(F.col("labelled_rows").cast("bigint"), "positives",
                           F.when(F.col("labelled_rows") > 0,
                                  F.lit(100.0) * F.col("positives") / F.col("labelled_rows"))
                            .alias("base_rate_pct"))


def class_distribution(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Rows and percentage per label value over the labelled rows."""
    known = labelled.filter(F.col(label).isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    return (known.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.col(label).cast("int").alias("label"), "row_count",
                         (F.lit(100.0) * F.col("row_count") / total).alias("pct")))
