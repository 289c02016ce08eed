"""Upserts of the stored rollup and feature table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dyadflow.plans import features, maintenance
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_daily_panel_equals_full_rollup(spark, folder, scratch):
    d = data_dir(folder)
    got = maintenance.upsert_daily_panel(spark, d, work_root=os.path.join(scratch, "p"))
    assert got.count() == got.select("event_date", "pair_id").distinct().count()
    assert_same_rows(got.toPandas(), features.daily_rollup(spark, d).toPandas())


def test_rows_published_later_under_merged_times_are_added(spark, scratch):
    source, root = data_dir("sf0.01"), os.path.join(scratch, "p")
    feed = spark.read.parquet(os.path.join(source, "news_events.parquet"))
    part = F.pmod(F.xxhash64("global_event_id"), F.lit(50))
    # The same publication times arrive in three portions, the last of them without a time.
    for k, rows in enumerate((feed.where(part > 1), feed.where(part > 0), feed.unionByName(feed.where(part == 0).withColumn("added_at", F.lit(None).cast("timestamp"))))):
        seen = os.path.join(scratch, str(k))
        rows.write.parquet(os.path.join(seen, "news_events.parquet"))
        for _ in range(2):
            got = maintenance.upsert_daily_panel(spark, seen, work_root=root)
        assert_same_rows(got.toPandas(), features.daily_rollup(spark, seen).toPandas())
    assert len(os.listdir(os.path.join(root, "slots"))) == 4


def test_upsert_feature_table_equals_full_table(spark, scratch):
    d = data_dir("sf0.01")
    got = maintenance.upsert_feature_table(spark, d, work_root=os.path.join(scratch, "f"))
    assert got.count() == got.select("event_date", "pair_id").distinct().count()
    assert_same_rows(got.toPandas(), features.build_feature_table(spark, d).toPandas())


def test_merge_by_key_counts(spark):
    old = spark.createDataFrame([("2024-01-01", "A-B", 1.0), ("2024-01-02", "A-B", 2.0), ("2024-01-03", "A-B", 3.0)],
                                "event_date string, pair_id string, v double")
    new = spark.createDataFrame([("2024-01-01", "A-B", 1.0), ("2024-01-02", "A-B", 9.0), ("2024-01-04", "A-B", 4.0)],
                                "event_date string, pair_id string, v double")
    merged, stats = maintenance.merge_by_key(old, new)
    assert stats.first().asDict() == {"inserted": 1, "updated": 1, "unchanged": 1, "deleted": 1}
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in new.collect())
