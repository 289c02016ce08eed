"""Jobs run again: on tables stored as folders, with new rows and late files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dyadflow.operators import trees
from dyadflow.plans import collect, features, maintenance, training
from dyadflow.sources import store
from dyadflow.streaming import feed
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_streams_read_folders_that_grow(spark, scratch):
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "news_events.parquet"))
    part = F.pmod(F.xxhash64("global_event_id"), F.lit(2))
    folder, root = os.path.join(scratch, "news_events.parquet"), os.path.join(scratch, "work")
    for k in (0, 1):
        events.where(part == k).repartition(2).write.mode("append").parquet(folder)
        clean = feed.stream_ingest_events(spark, scratch, os.path.join(root, "clean"))
        assert rows_of(clean) == rows_of(features.clean_events(spark, scratch).select(*clean.columns))
        rollup = feed.stream_daily_rollup(spark, scratch, os.path.join(root, "rollup"))
        assert_same_rows(rollup.toPandas(), features.daily_rollup(spark, scratch).toPandas())


def test_upsert_adds_each_row_once(spark, scratch):
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "news_events.parquet"))
    folder, root = os.path.join(scratch, "news_events.parquet"), os.path.join(scratch, "panel")
    late = F.col("added_at") >= F.lit("2024-06-15").cast("timestamp")
    for share in (~late, F.lit(False), late):
        events.where(share).write.mode("append").parquet(folder)
        got = maintenance.upsert_daily_panel(spark, scratch, root)
        assert_same_rows(got.toPandas(), features.daily_rollup(spark, scratch).toPandas())


def test_late_archives_are_collected_on_the_next_run(spark, scratch):
    source = data_dir("sf0.01")
    spark.read.parquet(os.path.join(source, "feed_manifest.parquet")).write.parquet(os.path.join(scratch, "feed_manifest.parquet"))
    archives = spark.read.parquet(os.path.join(source, "feed_archives.parquet"))
    folder, root = os.path.join(scratch, "feed_archives.parquet"), os.path.join(scratch, "events")
    archives.limit(0).write.parquet(folder)
    assert collect.resume_collect_after_stop(spark, scratch, root).count() == 0
    archives.write.mode("append").parquet(folder)
    got = collect.resume_collect_after_stop(spark, scratch, root)
    assert got.count() > 0 and rows_of(got) == rows_of(collect.collect_events(spark, source))


def test_event_table_has_one_current_version(spark, scratch):
    for _ in range(2):
        events = collect.collect_events(spark, data_dir("sf0.01"), scratch)
    assert rows_of(store.read_version(spark, scratch, collect.EVENT_SCHEMA)) == rows_of(events)


def test_training_runs_twice_in_one_folder(spark, scratch):
    paths = set()
    for _ in range(2):
        training.train_risk_model(spark, data_dir("sf0.001"), scratch, k=2, n_trees=1)
        paths.add(training.current_bundle(spark, scratch))
    assert len(paths) == 2


@pytest.mark.parametrize("lost", [0, 1])
def test_damaged_model_is_refused(spark, lost):
    d = data_dir("sf0.001")
    nodes = spark.read.parquet(os.path.join(d, "tree_nodes.parquet")).where(~((F.col("tree_id") == 3) & (F.col("node_id") == lost)))
    with pytest.raises(ValueError, match="tree 3 lacks"):
        trees.load_tree_model(nodes, spark.read.parquet(os.path.join(d, "model_features.parquet")))
