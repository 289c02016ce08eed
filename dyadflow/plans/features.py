"""Jobs from the raw event feed to the daily feature and label table.

Flow: clean the feed -> roll up per (day, pair) -> densify to a gap-free
panel -> trailing features and forward outcomes in one window pass -> two
data-set-wide thresholds -> rule flags and the masked label.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import pair_key, utc_day
from dyadflow.operators import cleaning, labels, panel, windows
from dyadflow.session import fresh_path, materialize
from dyadflow.sources.store import commit_next
from dyadflow.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "event_date", "pair_id", "total_events", "conflict_events", "avg_goldstein", "avg_tone",
    "total_mentions", "events_3d_sum", "events_7d_sum", "events_14d_sum", "tone_7d_mean",
    "goldstein_7d_mean", "goldstein_momentum", "tone_7d_std", "baseline_weekly", "label",
)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_events")


def clean_events_of(raw: DataFrame, as_of: dt.date = settings.DEFAULT_AS_OF,
                    days_back: int = settings.DAYS_BACK, codes=settings.WATCHED_CODES) -> DataFrame:
    return cleaning.clean_events(raw, settings.cutoff_text(as_of, days_back), codes)


def rollup_of(raw: DataFrame, **kw) -> DataFrame:
    """The daily rollup, computed once and checkpointed.

    Everything downstream (pair list, day range, panel, windows, thresholds)
    reads this small table, so the event feed is scanned exactly once per
    job however many branches the plan has."""
    return materialize(panel.daily_rollup(clean_events_of(raw, **kw)))


def global_panel_of(raw: DataFrame, **kw) -> DataFrame:
    return panel.dense_panel_global(rollup_of(raw, **kw))


def per_pair_panel_of(raw: DataFrame, **kw) -> DataFrame:
    return panel.dense_panel_per_pair(rollup_of(raw, **kw))


def labelled_frame_of(raw: DataFrame, scalars: DataFrame | None = None, **kw) -> DataFrame:
    """Panel + features + forward outcomes + rule flags + masked label.

    The windowed panel is checkpointed: the thresholds pass and the labelling
    pass both read it."""
    windowed = materialize(windows.feature_columns(global_panel_of(raw, **kw)))
    return labels.escalation_frame(windowed, scalars)


def feature_table_of(raw: DataFrame, **kw) -> DataFrame:
    """The 16-column feature and label table (forward outcomes and rule flags
    dropped so they can never leak into a model)."""
    return labelled_frame_of(raw, **kw).select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------- jobs

def clean_events(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Typed, filtered events between two different watched actors."""
    return clean_events_of(raw_events(spark, data_dir), **kw)


def filter_watched_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose two actors are both watched codes of ``actor_codes``."""
    codes = read_table(spark, data_dir, "actor_codes").filter(F.col("watched")).select("code")
    return cleaning.filter_actors(raw_events(spark, data_dir), codes)


def filter_since(spark: SparkSession, data_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                 days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Feed rows whose raw day text is on or after the look-back cutoff."""
    return cleaning.filter_since(raw_events(spark, data_dir), settings.cutoff_text(as_of, days_back))


def cleaning_report(spark: SparkSession, data_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                    days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Rows removed by each cleaning rule, in the order the rules apply."""
    return cleaning.cleaning_report(raw_events(spark, data_dir), settings.cutoff_text(as_of, days_back))


def pair_events(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Clean events with a direction-free pair key and a conflict flag."""
    return cleaning.pair_events(clean_events(spark, data_dir, **kw))


def daily_rollup(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """One row per day and pair with at least one clean event."""
    return rollup_of(raw_events(spark, data_dir), **kw)


def dense_panel_global(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Gap-free daily series of every observed pair over the data set's range."""
    return global_panel_of(raw_events(spark, data_dir), **kw)


def dense_panel_per_pair(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Gap-free daily series per pair over its own first to last active day."""
    return per_pair_panel_of(raw_events(spark, data_dir), **kw)


def rolling_event_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_event_sums(dense_panel_global(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_means(dense_panel_global(spark, data_dir))


def goldstein_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.goldstein_momentum(dense_panel_global(spark, data_dir))


def tone_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.tone_volatility(dense_panel_global(spark, data_dir))


def weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.weekly_baseline(dense_panel_global(spark, data_dir))


def forward_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.forward_outcomes(dense_panel_global(spark, data_dir))


def multi_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums and means over 3, 7 and 14 trailing days on the per-pair panel."""
    return windows.multi_window_features(dense_panel_per_pair(spark, data_dir))


def long_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled 30-day means of conflict events and tone on the per-pair panel."""
    return windows.long_baselines(dense_panel_per_pair(spark, data_dir))


def global_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """alpha, v_critical, the last day and the first masked day."""
    return labels.thresholds(labels.with_baseline_and_outcomes(dense_panel_global(spark, data_dir)))


def approx_global_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate alpha and v_critical, for panels too large to sort."""
    return labels.approx_thresholds(labels.with_baseline_and_outcomes(dense_panel_global(spark, data_dir)))


def label_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    f = labels.escalation_frame(labels.with_baseline_and_outcomes(dense_panel_global(spark, data_dir)))
    return f.select("event_date", "pair_id", "baseline_weekly", "future_volume", "breakout")


def label_hostility(spark: SparkSession, data_dir: str) -> DataFrame:
    f = labels.escalation_frame(labels.with_baseline_and_outcomes(dense_panel_global(spark, data_dir)))
    return f.select("event_date", "pair_id", "future_volume", "future_tone", "hostility")


def escalation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    f = labels.escalation_frame(labels.with_baseline_and_outcomes(dense_panel_global(spark, data_dir)))
    return f.select("event_date", "pair_id", "breakout", "hostility", "label")


def fixed_breakout_label(spark: SparkSession, data_dir: str) -> DataFrame:
    f = labels.legacy_frame(dense_panel_per_pair(spark, data_dir))
    return f.select("event_date", "pair_id", "baseline_weekly", "future_volume", "fixed_breakout")


def tone_crash_label(spark: SparkSession, data_dir: str) -> DataFrame:
    f = labels.legacy_frame(dense_panel_per_pair(spark, data_dir))
    return f.select("event_date", "pair_id", "future_tone", "tone_30d_mean", "future_volume", "tone_crash")


def legacy_escalation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.legacy_labels(dense_panel_per_pair(spark, data_dir))


def sigma_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.sigma_frame(dense_panel_global(spark, data_dir))


def write_feature_table(features: DataFrame, root: str) -> str:
    """Store the feature table as the current version at ``root``, in day order:
    range-partitioned by day and sorted within partitions, so readers of a day
    range touch few files."""
    n = max(1, features.sparkSession.sparkContext.defaultParallelism)
    return commit_next(features.repartitionByRange(n, "event_date").sortWithinPartitions("event_date", "pair_id"), root)


def labelled_features_of(raw: DataFrame, what: str = "feature table", codes=settings.WATCHED_CODES, **kw) -> DataFrame:
    """The feature and label table of ``raw``, its thresholds logged under the name ``what``."""
    rollup = materialize(panel.daily_rollup(clean_events_of(raw, codes=codes, **kw)))
    windowed = materialize(windows.feature_columns(panel.dense_panel_global(rollup)))
    t = labels.thresholds(windowed).first()
    log.info("%s: alpha %.6f, critical weekly volume %.6f, last day %s", what, t["alpha"] or 0.0,
             t["v_critical"] or 0.0, t["last_date"])
    # The three scalars are already on the driver for the report, so they
    # enter the labelling pass as literals instead of a second global pass.
    frozen = raw.sparkSession.createDataFrame([(t["alpha"], t["v_critical"], t["last_date"], t["mask_from"])],
                                              "alpha double, v_critical double, last_date date, mask_from date")
    return labels.escalation_frame(windowed, frozen).select(*FEATURE_COLUMNS)


def store_features(table: DataFrame, root: str) -> DataFrame:
    """Make ``table`` the current feature table at ``root``, log its base rate and read it back."""
    stored = table.sparkSession.read.schema(table.schema).parquet(write_feature_table(table, root))
    rate = labels.base_rate(stored).first()
    log.info("labelled rows %s, escalation base rate %s%%", rate["labelled_rows"], rate["base_rate_pct"])
    return stored


def build_feature_table(spark: SparkSession, data_dir: str, table_path: str | None = None, **kw) -> DataFrame:
    """The daily per-pair feature and escalation-label table.

    Stores the table in day order (under the shared folder unless
    ``table_path`` is given), logs alpha, v_critical and the base rate, and
    returns the stored table."""
    table = labelled_features_of(raw_events(spark, data_dir), **kw)
    return store_features(table, table_path or fresh_path(spark, "feature_table"))


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.base_rate(escalation_labels(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.class_distribution(build_feature_table(spark, data_dir))
