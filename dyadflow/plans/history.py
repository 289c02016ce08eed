"""Jobs that summarise pairs, label history and validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import cleaning, labels, panel, summaries, validation
from dyadflow.plans import features as FJ


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feature table whose label is known."""
    return FJ.build_feature_table(spark, data_dir).filter(F.col("label").isNotNull())


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled days and mean label per pair."""
    return summaries.pair_stats(FJ.build_feature_table(spark, data_dir))


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows numbered 0..n-1 by day, then pair."""
    return validation.chronological_index(labelled_rows(spark, data_dir)) \
                     .select("row_index", "event_date", "pair_id", "label")


def walk_forward_folds(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS) -> DataFrame:
    """Expanding-window row folds over the labelled rows."""
    return validation.walk_forward_folds(validation.chronological_index(labelled_rows(spark, data_dir)), k)


def walk_forward_folds_by_date(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS,
                               gap: int = settings.HORIZON) -> DataFrame:
    """Folds cut on whole days with a gap between training and test days."""
    return validation.walk_forward_folds_by_date(labelled_rows(spark, data_dir), k, gap)


def escalation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive escalation days per pair."""
    return summaries.escalation_episodes(FJ.build_feature_table(spark, data_dir))


def peak_conflict_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three days with most conflict events per pair."""
    return summaries.peak_conflict_days(FJ.daily_rollup(spark, data_dir), k)


def pair_activity_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Event activity of each pair over the look-back window."""
    raw = FJ.raw_events(spark, data_dir)
    return summaries.pair_activity_summary(panel.daily_sums(FJ.clean_events_of(raw, **kw)))


def late_event_profile(spark: SparkSession, data_dir: str, as_of=settings.DEFAULT_AS_OF,
                       days_back: int = settings.DAYS_BACK) -> DataFrame:
    """How late clean events are published after their event day, per pair."""
    raw = FJ.raw_events(spark, data_dir)
    return summaries.late_event_profile(cleaning.surviving_rows(raw, settings.cutoff_text(as_of, days_back)))


def label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and rule, the share of labelled days the rule flags."""
    dense = FJ.dense_panel_global(spark, data_dir)
    frame = labels.escalation_frame(labels.with_baseline_and_outcomes(dense))
    _, _, mask_from = labels.with_thresholds(labels.with_baseline_and_outcomes(dense))
    frame = labels.with_sigma(frame.withColumnRenamed("label", "escalation"))
    return summaries.label_backtest(frame, ["breakout", "hostility", "escalation", "sigma"], mask_from)


def feed_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and re-published event ids per publication day."""
    return summaries.feed_repeats(FJ.raw_events(spark, data_dir))


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, how often the breakout and hostility rules agree on labelled days."""
    windowed = labels.with_baseline_and_outcomes(FJ.dense_panel_global(spark, data_dir))
    _, _, mask_from = labels.with_thresholds(windowed)
    return summaries.label_rule_agreement(labels.escalation_frame(windowed), mask_from)


def weekly_rollup(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Weekly activity per pair (weeks start on Monday)."""
    raw = FJ.raw_events(spark, data_dir)
    return summaries.weekly_rollup(panel.daily_sums(FJ.clean_events_of(raw, **kw)))
