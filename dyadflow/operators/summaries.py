"""Per-pair summaries of events, panels and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadflow.functions import pair_key, utc_day


def pair_stats(features: DataFrame, label: str = "label") -> DataFrame:
    """Per pair: number of labelled days and mean label (the two pair
    statistics the risk model reads).  Pairs without a labelled day are
    absent; consumers give them 0 and 0.0."""
    return (features.filter(F.col(label).isNotNull())
                    .groupBy("pair_id")
                    .agg(F.count(F.lit(1)).alias("pair_freq"), F.avg(label).alias("pair_rate")))


def attach_pair_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``pair_freq`` and ``pair_rate``; unseen pairs get 0 and 0.0.

    The statistics have one row per pair, so the planner broadcasts them when
    the adaptive executor measures them small and shuffles otherwise."""
    joined = df.join(stats.select("pair_id", F.col("pair_freq").alias("_pf"), F.col("pair_rate").alias("_pr")),
                     "pair_id", "left")
    return joined.select(*df.columns,
                         F.coalesce("_pf", F.lit(0)).cast("bigint").alias("pair_freq"),
                         F.coalesce("_pr", F.lit(0.0)).alias("pair_rate"))


def pair_activity_summary(sums: DataFrame) -> DataFrame:
    """Events, conflict events, active days, first and last day, mean tone and
    mentions per pair, from per-(day, pair) sums (already pre-aggregated, so
    a busy pair costs one row per active day here)."""
    return (sums.groupBy("pair_id")
                .agg(F.sum("total_events").cast("bigint").alias("events"),
                     F.sum("conflict_events").cast("bigint").alias("conflict_events"),
                     F.count(F.lit(1)).alias("active_days"),
                     F.min("event_date").alias("first_date"),
                     F.max("event_date").alias("last_date"),
                     (F.sum("sum_tone") / F.sum("total_events")).alias("mean_tone"),
                     F.sum("total_mentions").cast("double").alias("total_mentions")))


def late_event_profile(surviving: DataFrame) -> DataFrame:
    """How many days after the event day each clean row was published, per
    pair: events, late events (published a day or more later), the largest
    lag and the late share."""
    lagged = surviving.select(
        pair_key("actor1_code", "actor2_code").alias("pair_id"),
        F.datediff(utc_day("added_at"), F.col("event_date")).alias("lag_days"))
    return (lagged.groupBy("pair_id")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(F.col("lag_days") >= 1).alias("late_events"),
                       F.max("lag_days").cast("int").alias("max_lag_days"))
                  .withColumn("share_late", F.col("late_events") / F.col("events")))


def peak_conflict_days(rollup: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` days with most conflict events per pair (ties to the earlier
    day).  The rank filter is pushed into the window as a per-group limit."""
    w = Window.partitionBy("pair_id").orderBy(F.desc("conflict_events"), F.asc("event_date"))
    ranked = rollup.select("pair_id", F.row_number().over(w).alias("rank"), "event_date",
                           "conflict_events", "total_events")
    return ranked.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def escalation_episodes(features: DataFrame, label: str = "label") -> DataFrame:
    """Maximal runs of consecutive label-1 days per pair.

    Consecutive days share ``event_date - row_number`` within the pair, so a
    run is one group of a plain aggregation (gaps and islands)."""
    w = Window.partitionBy("pair_id").orderBy("event_date")
    hits = features.filter(F.col(label) == 1).select(
        "pair_id", "event_date", "conflict_events",
        F.date_sub("event_date", F.row_number().over(w).cast("int")).alias("_run"))
    return (hits.groupBy("pair_id", "_run")
                .agg(F.min("event_date").alias("start_date"), F.max("event_date").alias("end_date"),
                     F.sum("conflict_events").cast("bigint").alias("conflict_events"))
                .select("pair_id", "start_date", "end_date",
                        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
                        "conflict_events"))


def label_backtest(frame: DataFrame, rules: Sequence[str], mask_from) -> DataFrame:
    """Share of labelled days each rule flags, per pair and rule.  ``frame``
    holds one 0/1 column per rule; rows on or after ``mask_from`` are left
    out because their next week is unknown."""
    stack = F.stack(F.lit(len(rules)), *[x for r in rules for x in (F.lit(r), F.col(r))])
    long = (frame.filter(F.col("event_date") < mask_from)
                 .select("pair_id", stack.alias("rule", "flag")))
    return (long.groupBy("pair_id", "rule")
                .agg(F.count(F.lit(1)).alias("labelled_days"),
                     F.sum("flag").cast("bigint").alias("flagged_days"))
                .withColumn("share", F.col("flagged_days") / F.col("labelled_days")))


def feed_repeats(raw: DataFrame) -> DataFrame:
    """Per UTC publication day: feed rows, extra exact copies of a row, and
    rows that re-publish an event id first published earlier.

    Both steps are aggregations with a map-side partial step, so a row or
    an id repeated very often costs one partial row per task: identical
    rows collapse to one row with a count, and each id's first publication
    time is a plain ``min``.  Joining the two on the id is a shuffled join
    the adaptive planner can split if one id is hot (or a broadcast when the
    id table is measured small)."""
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    first = raw.groupBy("global_event_id").agg(F.min("added_at").alias("_first"))
    tagged = distinct.join(first, "global_event_id", "left").select(
        "added_at", "_n", (F.col("added_at") > F.col("_first")).alias("_later"))
    return (tagged.groupBy(utc_day("added_at").alias("publish_date"))
                  .agg(F.sum("_n").cast("bigint").alias("rows"),
                       F.sum(F.col("_n") - 1).cast("bigint").alias("exact_copies"),
                       F.sum(F.when(F.col("_later"), F.col("_n")).otherwise(F.lit(0))).cast("bigint")
                        .alias("republished")))


def label_rule_agreement(frame: DataFrame, mask_from, a: str = "breakout", b: str = "hostility") -> DataFrame:
    """Per pair, over days before ``mask_from``: days both rules flag, only
    the first, only the second, and neither; shows which rule drives each
    pair's label."""
    x, y = F.col(a) == 1, F.col(b) == 1
    return (frame.filter(F.col("event_date") < mask_from)
                 .groupBy("pair_id")
                 .agg(F.count(F.lit(1)).alias("labelled_days"),
                      F.count_if(x & y).alias("both"),
                      F.count_if(x & ~y).alias(f"{a}_only"),
                      F.count_if(~x & y).alias(f"{b}_only"),
                      F.count_if(~x & ~y).alias("neither")))


def weekly_rollup(sums: DataFrame) -> DataFrame:
    """Per pair and week (starting Monday): events, conflict events, active
    days, event-weighted mean impact score and tone, and mentions, from the
    per-(day, pair) sums (already pre-aggregated, so cheap at any volume)."""
    week = F.date_trunc("week", F.col("event_date")).cast("date")
    return (sums.groupBy("pair_id", week.alias("week_start"))
                .agg(F.sum("total_events").cast("bigint").alias("events"),
                     F.sum("conflict_events").cast("bigint").alias("conflict_events"),
                     F.count(F.lit(1)).alias("active_days"),
                     (F.sum("sum_goldstein") / F.sum("total_events")).alias("mean_goldstein"),
                     (F.sum("sum_tone") / F.sum("total_events")).alias("mean_tone"),
                     F.sum("total_mentions").cast("double").alias("total_mentions")))
