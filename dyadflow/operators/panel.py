"""Daily rollup and gap-free daily panels per actor pair.

Skew in the feed (one pair can hold a large share of all events) ends at the
rollup: it is a hash aggregation with a map-side partial step, so each task
ships at most one partial row per (day, pair) it saw, and afterwards every
pair has exactly one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import pair_key

MEASURES = ("total_events", "conflict_events", "avg_goldstein", "avg_tone", "total_mentions")
PANEL_COLUMNS = ("event_date", "pair_id") + MEASURES


def daily_sums(clean: DataFrame, min_class: int = settings.CONFLICT_MIN_CLASS, also_by: Sequence[str] = ()) -> DataFrame:
    """Per (day, pair): event count, conflict count and the sums of impact
    score, tone and mentions.  Sums (not means) so rollups of separate batches
    can be merged exactly.  ``also_by`` names further columns to group by."""
    return (clean
            .select("event_date",
                    pair_key("actor1", "actor2").alias("pair_id"),
                    (F.col("quad_class") >= F.lit(float(min_class))).cast("long").alias("_conflict"),
                    "goldstein", "tone", "mentions", *also_by)
            .groupBy("event_date", "pair_id", *also_by)
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.sum("_conflict").alias("conflict_events"),
                 F.sum("goldstein").alias("sum_goldstein"),
                 F.sum("tone").alias("sum_tone"),
                 F.sum("mentions").alias("total_mentions")))


def sums_to_rollup(sums: DataFrame) -> DataFrame:
    """Turn per-key sums into the rollup's unweighted means."""
    return sums.select(
        "event_date", "pair_id",
        F.col("total_events").cast("bigint").alias("total_events"),
        F.col("conflict_events").cast("bigint").alias("conflict_events"),
        (F.col("sum_goldstein") / F.col("total_events")).alias("avg_goldstein"),
        (F.col("sum_tone") / F.col("total_events")).alias("avg_tone"),
        F.col("total_mentions").cast("double").alias("total_mentions"))


def merge_sums(*parts: DataFrame) -> DataFrame:
    """Merge per-key sums of several batches into one row per key."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("event_date", "pair_id")
                 .agg(F.sum("total_events").alias("total_events"),
                      F.sum("conflict_events").alias("conflict_events"),
                      F.sum("sum_goldstein").alias("sum_goldstein"),
                      F.sum("sum_tone").alias("sum_tone"),
                      F.sum("total_mentions").alias("total_mentions")))


def daily_rollup(clean: DataFrame, min_class: int = settings.CONFLICT_MIN_CLASS) -> DataFrame:
    """One row per (day, pair) with at least one event: counts, conflict
    counts, unweighted mean impact score and tone, summed mentions."""
    return sums_to_rollup(daily_sums(clean, min_class))


def _fill(skeleton: DataFrame, rollup: DataFrame) -> DataFrame:
    filled = skeleton.join(rollup, ["pair_id", "event_date"], "left")
    return filled.select(
        "event_date", "pair_id",
        F.coalesce("total_events", F.lit(0).cast("bigint")).alias("total_events"),
        F.coalesce("conflict_events", F.lit(0).cast("bigint")).alias("conflict_events"),
        F.coalesce("avg_goldstein", F.lit(0.0)).alias("avg_goldstein"),
        F.coalesce("avg_tone", F.lit(0.0)).alias("avg_tone"),
        F.coalesce("total_mentions", F.lit(0.0)).alias("total_mentions"))


def dense_panel_global(rollup: DataFrame) -> DataFrame:
    """Every observed pair times every day from the global first to last day;
    empty days carry zeros (means 0.0, not null).

    The day range is one scalar subquery, so no join attaches it; each pair
    expands its own calendar with ``sequence`` and a left join brings in the
    observed days.  Only observed pairs enter, so the panel grows with pairs
    times days, never with events.
    """
    span = rollup.select(F.struct(F.min("event_date").alias("first"),
                                  F.max("event_date").alias("last"))).scalar()
    skeleton = (rollup.select("pair_id").distinct()
                      .select("pair_id", F.explode(F.sequence(span["first"], span["last"])).alias("event_date")))
    return _fill(skeleton, rollup)


def dense_panel_per_pair(rollup: DataFrame) -> DataFrame:
    """A gap-free daily series per pair from its own first to its own last
    active day; empty days carry zeros."""
    spans = rollup.groupBy("pair_id").agg(F.min("event_date").alias("_first"),
                                           F.max("event_date").alias("_last"))
    skeleton = spans.select("pair_id", F.explode(F.sequence("_first", "_last")).alias("event_date"))
    return _fill(skeleton, rollup)


def rollup_as_known(sums: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The daily rollup as it stood at the end of every day from ``first`` to ``last``.

    ``sums`` holds sums per event day, pair and ``added_on``, the day the rows were published.
    ``pair_id`` of the result is a struct of ``known_on`` and ``pair_id``: a pair in one state
    of knowledge is a series of its own for every window, group and join by pair."""
    states = F.explode(F.sequence(F.greatest("added_on", F.lit(first)), F.lit(last)))
    seen = sums.filter(F.col("added_on") <= F.lit(last)).withColumn("known_on", states)
    return sums_to_rollup(merge_sums(seen.withColumn("pair_id", F.struct("known_on", "pair_id"))))


def dense_panel_as_known(rollup: DataFrame) -> DataFrame:
    """The gap-free panel of every state of :func:`rollup_as_known`, each over its own first to last day."""
    spans = rollup.groupBy(F.col("pair_id.known_on").alias("_known")).agg(F.min("event_date").alias("_first"),
                                                                          F.max("event_date").alias("_last"))
    skeleton = (rollup.select("pair_id").distinct().join(spans, F.col("pair_id.known_on") == F.col("_known"))
                      .select("pair_id", F.explode(F.sequence("_first", "_last")).alias("event_date")))
    return _fill(skeleton, rollup)
