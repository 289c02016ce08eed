"""Keeping stored tables current as new feed rows arrive.

Both tables are versioned (see ``sources.store``): a merge writes a new
committed version, so readers never see a half-merged table and nothing is
deleted in place.

* The daily rollup stores per-key sums, so new rows merge exactly: a key
  present in both gets the sums of old and new rows together.  It also notes
  how many rows of each publication time it holds; days that a time gained
  rows for since then are added up again.
* The feature table depends on data-set-wide thresholds and trailing
  windows, so new rows can change any row; it is recomputed and merged by
  key, keeping unchanged rows, replacing changed ones, inserting new keys and
  dropping keys no longer produced.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import cleaning, panel
from dyadflow.plans import features as FJ
from dyadflow.session import broadcast_if_small, fresh_path, materialize
from dyadflow.sources.store import commit_next, commit_version, latest_version, new_version_id, read_version, write_new

log = logging.getLogger(__name__)

KEYS = ("event_date", "pair_id")
SPLIT_AT = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
SUMS_SCHEMA = ("event_date date, pair_id string, total_events bigint, conflict_events bigint, "
               "sum_goldstein double, sum_tone double, total_mentions double, slots string")

def with_slot(raw: DataFrame) -> DataFrame:
    """Add ``slot``, the publication time in microseconds, -1 where it is unknown."""
    return raw.withColumn("slot", F.coalesce(F.unix_micros("added_at"), F.lit(-1)))


def arrived_before(raw: DataFrame, at: dt.datetime) -> DataFrame:
    return raw.filter(F.col("added_at") < F.lit(at))


def arrived_since(raw: DataFrame, at: dt.datetime) -> DataFrame:
    return raw.filter(F.col("added_at") >= F.lit(at))


def merge_sums(current: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Keys in both get their sums added; new keys are inserted."""
    return panel.merge_sums(current, new_sums)


def merge_by_key(current: DataFrame, fresh: DataFrame, keys: Sequence[str] = KEYS) -> tuple[DataFrame, DataFrame]:
    """Merge a recomputed table into the stored one by key.

    Rows are compared by a hash of their values: unchanged rows are kept from
    the stored table, changed and new keys come from ``fresh``, and keys
    missing from ``fresh`` are dropped.  Returns the merged table and a
    one-row count of inserted, updated, unchanged and deleted keys."""
    values = [c for c in fresh.columns if c not in keys]
    h = F.xxhash64(*[F.col(c) for c in values])
    old = current.select(*keys, h.alias("_old"))
    new = fresh.select("*", h.alias("_new"))
    joined = new.join(old, list(keys), "full_outer")
    stats = joined.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & (F.col("_old") != F.col("_new"))).alias("updated"),
        F.count_if(F.col("_old") == F.col("_new")).alias("unchanged"),
        F.count_if(F.col("_new").isNull()).alias("deleted"))
    same = new.select(*keys, "_new").join(old, list(keys)).filter(F.col("_old") == F.col("_new"))
    kept = current.join(same.select(*keys), list(keys), "left_semi")
    changed = new.join(old, list(keys), "left").filter(F.col("_old").isNull() | (F.col("_old") != F.col("_new")))
    merged = kept.unionByName(changed.select(*fresh.columns))
    return merged, stats


def rows_per_slot(raw: DataFrame) -> DataFrame:
    """(slot, rows): feed rows per publication time."""
    return with_slot(raw).groupBy("slot").agg(F.count(F.lit(1)).alias("rows"))


def merge_arrivals(sums: DataFrame, held: DataFrame, raw: DataFrame, cutoff: str) -> DataFrame | None:
    """Per-key ``sums`` brought up to the feed ``raw``; ``None`` if nothing arrived.

    ``held`` counts the rows of each publication time that are in ``sums``. Rows of new times
    are added to their keys. A time that gained rows since does not tell which of them are new,
    so the days of its events are added up again from the whole feed."""
    known = held.withColumnRenamed("rows", "had")
    grown = materialize(rows_per_slot(raw).join(known, "slot", "left").filter("had is null or rows > had"), "grown_slots")
    first, late = grown.agg(F.min("slot"), F.count("had")).first()
    if first is None:
        return None
    # The plain comparison reaches the scan, so files of older times are skipped.
    recent = raw if first < 0 else raw.filter(F.col("added_at") >= F.timestamp_micros(F.lit(first)))
    marked = cleaning.surviving_rows(with_slot(recent), cutoff)
    arrived = cleaning.typed_events(marked.join(broadcast_if_small(grown.select("slot", "had")), "slot"), keep=["had"])
    if not late:
        return merge_sums(sums, panel.daily_sums(arrived))
    days = materialize(arrived.filter("had is not null").select("event_date").distinct(), "late_days")
    log.info("%d publication times gained rows; %d days are added up again", late, days.count())
    days = broadcast_if_small(days)
    again = cleaning.clean_events(raw, cutoff).join(days, "event_date", "left_semi")
    added = arrived.join(days, "event_date", "left_anti")
    return panel.merge_sums(sums.join(days, "event_date", "left_anti"), panel.daily_sums(added), panel.daily_sums(again))


def upsert_daily_panel(spark: SparkSession, data_dir: str, work_root: str | None = None,
                       split_at: dt.datetime = SPLIT_AT, as_of=settings.DEFAULT_AS_OF,
                       days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Store the rollup of rows published before ``split_at``, then merge all
    other rows; returns the merged rollup.

    Each version names the table of row counts that belongs to it (``slots``), so
    a later run adds exactly what the feed gained, also under old publication times."""
    root = work_root or fresh_path(spark, "daily_panel")
    cutoff = settings.cutoff_text(as_of, days_back)
    raw = FJ.raw_events(spark, data_dir)

    def store(sums: DataFrame, rows: DataFrame) -> None:
        name = new_version_id("s")
        write_new(rows_per_slot(rows), os.path.join(root, "slots", name))
        commit_next(sums.withColumn("slots", F.lit(name)), root)

    if latest_version(spark, root) is None:
        before = arrived_before(raw, split_at)
        store(panel.daily_sums(cleaning.clean_events(before, cutoff)), before)
    current = read_version(spark, root, SUMS_SCHEMA)
    name = current.agg(F.max("slots")).first()[0]
    if name is None:  # a table without rows names no counts
        store(panel.daily_sums(cleaning.clean_events(raw, cutoff)), raw)
    else:
        held = spark.read.schema("slot bigint, rows bigint").parquet(os.path.join(root, "slots", name))
        merged = merge_arrivals(current.drop("slots"), held, raw, cutoff)
        if merged is not None:
            store(merged, raw)
    return panel.sums_to_rollup(read_version(spark, root, SUMS_SCHEMA).drop("slots"))


def upsert_feature_table(spark: SparkSession, data_dir: str, work_root: str | None = None,
                         split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Store the feature table of rows published before ``split_at``, then
    merge the table recomputed from all rows; returns the merged table."""
    root = work_root or fresh_path(spark, "feature_table")
    raw = FJ.raw_events(spark, data_dir)
    head = latest_version(spark, root)
    if head is None:
        commit_version(FJ.feature_table_of(arrived_before(raw, split_at)), root, 0)
        head = (0, None)
    current = read_version(spark, root)
    merged, stats = merge_by_key(current, FJ.feature_table_of(raw))
    log.info("feature table merge: %s", stats.first().asDict())
    commit_version(merged, root, head[0] + 1)
    return read_version(spark, root)
