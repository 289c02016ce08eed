"""Streaming ingest: restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import cleaning, panel
from dyadflow.sources.tables import SCHEMAS
from dyadflow.streaming import feed
from tests.conftest import data_dir


def _land_in_parts(src: str, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files ordered by publication time."""
    table = pq.read_table(src).sort_by("added_at")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


CUTOFF = settings.cutoff_text()


def test_ingest_restarts_exactly_once(spark, scratch):
    d = data_dir("odd")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _land_in_parts(os.path.join(d, "news_events.parquet"), staged, 5)
    sink, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    for upto in (2, 2, 4, 5):
        _stage(paths, landing, upto)
        source = feed.stream_table(spark, landing, SCHEMAS["news_events"], files_per_batch=1)
        feed.ingest_events(source, sink, ckpt, CUTOFF)
    got = spark.read.schema(feed.CLEAN_SCHEMA).parquet(sink)
    raw = spark.read.schema(SCHEMAS["news_events"]).parquet(os.path.join(d, "news_events.parquet"))
    expected = cleaning.clean_events(raw, CUTOFF)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rollup_stream_counts_late_rows(spark, scratch):
    d = data_dir("sf0.01")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _land_in_parts(os.path.join(d, "news_events.parquet"), staged, 4)
    table, ckpt = os.path.join(scratch, "rollup"), os.path.join(scratch, "ckpt")
    for upto in (1, 3, 4):
        _stage(paths, landing, upto)
        source = feed.stream_table(spark, landing, SCHEMAS["news_events"], files_per_batch=1)
        feed.maintain_rollup(source, table, ckpt, CUTOFF)
    from dyadflow.sources.store import read_version
    got = panel.sums_to_rollup(read_version(spark, table, feed.ROLLUP_SUMS_SCHEMA))
    raw = spark.read.schema(SCHEMAS["news_events"]).parquet(os.path.join(d, "news_events.parquet"))
    expected = panel.daily_rollup(cleaning.clean_events(raw, CUTOFF))
    j = got.alias("g").join(expected.alias("e"), ["event_date", "pair_id"], "full_outer")
    row = j.agg(F.count_if(F.col("g.total_events").isNull() | F.col("e.total_events").isNull()).alias("missing"),
                F.count_if(F.col("g.total_events") != F.col("e.total_events")).alias("counts"),
                F.count_if(F.col("g.conflict_events") != F.col("e.conflict_events")).alias("conflict"),
                F.max(F.abs(F.col("g.avg_tone") - F.col("e.avg_tone"))).alias("tone"),
                F.max(F.abs(F.col("g.total_mentions") - F.col("e.total_mentions"))).alias("mentions")).first()
    assert row["missing"] == row["counts"] == row["conflict"] == 0
    assert row["tone"] < 1e-9 and row["mentions"] < 1e-6


def test_archive_stream_processes_each_file_once(spark, scratch):
    d = data_dir("sf0.01")
    root = os.path.join(scratch, "arch")
    first = feed.stream_collect_archives(spark, d, work_root=root)
    again = feed.stream_collect_archives(spark, d, work_root=root)
    assert first.count() == again.count() > 0
    keys = again.select("path", "line_no")
    assert keys.distinct().count() == keys.count()
    status = feed.archive_statuses(spark, root)
    assert status.count() == 8
    assert set(r.status for r in status.collect()) == {"ok", "empty", "unreadable"}


def test_continuous_trigger_returns_a_running_query(spark, scratch):
    d = data_dir("sf0.001")
    source = feed.stream_table(spark, os.path.join(d, "news_events.parquet"), SCHEMAS["news_events"])
    sink, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    query = feed.ingest_events(source, sink, ckpt, CUTOFF, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = spark.read.schema(feed.CLEAN_SCHEMA).parquet(sink)
    raw = spark.read.schema(SCHEMAS["news_events"]).parquet(os.path.join(d, "news_events.parquet"))
    assert got.count() == cleaning.clean_events(raw, CUTOFF).count()
