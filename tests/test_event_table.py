"""The stored event table: windows that move, late and repaired files, and the features made from it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dyadflow.plans import collect, event_table, features
from dyadflow.sources import store
from tests.conftest import data_dir

RUNS = (dt.date(2024, 3, 31), dt.date(2024, 5, 31), dt.date(2024, 6, 30))


def rows_of(df):
    return sorted(map(str, df.collect()))


def copy_until(spark, source, target, day):
    """The feed's tables as they were at the end of ``day``."""
    lines = spark.read.parquet(os.path.join(source, "feed_manifest.parquet"))
    name = F.element_at(F.split(F.element_at(F.split(F.trim("line"), r"\s+"), -1), "/"), -1)
    lines.where(F.substring(name, 1, 8) <= day.strftime("%Y%m%d")).write.parquet(os.path.join(target, "feed_manifest.parquet"))
    archives = spark.read.parquet(os.path.join(source, "feed_archives.parquet"))
    archives.where(F.to_date("modification_time") <= F.lit(day)).write.parquet(os.path.join(target, "feed_archives.parquet"))


def test_every_run_equals_a_fresh_collection(spark, scratch):
    source, root = data_dir("sf0.1"), os.path.join(scratch, "table")
    for day in RUNS[:2]:
        seen = os.path.join(scratch, day.isoformat())
        copy_until(spark, source, seen, day)
        got = event_table.advance_event_window(spark, seen, root, runs=(day,))
        assert rows_of(got) == rows_of(collect.collect_events(spark, seen, as_of=day))
    want = rows_of(collect.collect_events(spark, source))
    for _ in range(2):
        assert rows_of(event_table.advance_event_window(spark, source, root, runs=RUNS[2:])) == want and want
    assert rows_of(event_table.advance_event_window(spark, source)) == want


def test_status_names_the_run_that_read_each_file(spark, scratch):
    source = data_dir("sf0.1")
    got = {r.file_name: r for r in event_table.event_table_status(spark, source, scratch).collect()}
    want = {r.url.split("/")[-1]: r.status for r in collect.archive_status(spark, source).collect()}
    assert {f: r.status for f, r in got.items()} == want
    days = {r.read_on for r in got.values() if r.status in event_table.READ}
    assert days == set(RUNS)
    # A file is read by a run of its own day or later, and a missing one by none.
    assert all(r.read_on is None if r.status == "missing" else r.read_on.strftime("%Y%m%d") >= f[:8] for f, r in got.items())


def test_damaged_and_missing_files_are_taken_in_later(spark, scratch):
    source, root = data_dir("sf0.1"), os.path.join(scratch, "table")
    spark.read.parquet(os.path.join(source, "feed_manifest.parquet")).write.parquet(os.path.join(scratch, "a", "feed_manifest.parquet"))
    archives = spark.read.parquet(os.path.join(source, "feed_archives.parquet"))
    part = F.pmod(F.xxhash64("path"), F.lit(3))
    # Made up for the test: a third of the archives is missing at first and a third is cut short.
    archives.where(part > 0).withColumn("content", F.when(part == 1, F.expr("substring(content, 1, 20)")).otherwise(F.col("content"))) \
            .write.parquet(os.path.join(scratch, "a", "feed_archives.parquet"))
    first = event_table.advance_event_window(spark, os.path.join(scratch, "a"), root, runs=RUNS[2:]).count()
    parts = set(os.listdir(os.path.join(root, "rows")))
    got = event_table.advance_event_window(spark, source, root, runs=RUNS[2:])
    assert 0 < first < got.count() and rows_of(got) == rows_of(collect.collect_events(spark, source))
    [new] = set(os.listdir(os.path.join(root, "rows"))) - parts
    again = spark.read.parquet(os.path.join(root, "rows", new)).select("file_name").distinct()
    kept = archives.where(part == 2).select(F.element_at(F.split("path", "/"), -1).alias("file_name"))
    assert again.join(kept, "file_name").count() == 0


def test_features_come_from_the_collected_events(spark, scratch):
    for _ in range(2):
        got = event_table.features_from_collected_events(spark, data_dir("sf0.1"), scratch)
    events = store.read_version(spark, os.path.join(scratch, "events"), collect.EVENT_SCHEMA)
    clean = features.clean_events_of(events.withColumn("global_event_id", F.lit(1)))
    assert rows_of(events) == rows_of(collect.collect_events(spark, data_dir("sf0.1")))
    assert got.agg(F.sum("total_events")).first()[0] == clean.count() > 0
    stored = store.read_version(spark, os.path.join(scratch, "features"), store.FEATURE_TABLE_SCHEMA)
    assert stored.columns == got.columns and rows_of(stored) == rows_of(got)
    span = got.agg(F.countDistinct("event_date"), F.countDistinct("pair_id"), F.count(F.lit(1))).first()
    assert span[0] * span[1] == span[2]


def test_no_surviving_event_leaves_the_tables_alone(spark, scratch):
    event_table.features_from_collected_events(spark, data_dir("sf0.1"), scratch)
    before = [store.latest_version(spark, os.path.join(scratch, t)) for t in ("events", "features")]
    got = event_table.features_from_collected_events(spark, data_dir("sf0.1"), scratch, as_of=dt.date(2030, 1, 1))
    assert got.isEmpty() and before == [store.latest_version(spark, os.path.join(scratch, t)) for t in ("events", "features")]


def test_archive_contents_are_not_shuffled(spark):
    d = data_dir("sf0.01")
    plan = collect._archives_named(spark, d, collect._selected(spark, d, RUNS[2], 180))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
