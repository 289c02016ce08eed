"""Stored tables: exchange formats and versioned commits."""

from __future__ import annotations

import os

import pytest

from dyadflow.plans import collect, features
from dyadflow.sources import store
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_event_and_feature_tables_round_trip(spark, scratch, fmt):
    d = data_dir("sf0.01")
    events = collect.collect_events(spark, d, table_root=os.path.join(scratch, "collected"))
    path = store.write_table(events, os.path.join(scratch, f"events.{fmt}"), fmt)
    back = store.read_table_at(spark, path, store.EVENT_TABLE_SCHEMA, fmt)
    assert_same_rows(back.toPandas(), events.toPandas())
    table = features.build_feature_table(spark, d)
    path = store.write_table(table, os.path.join(scratch, f"features.{fmt}"), fmt)
    back = store.read_table_at(spark, path, store.FEATURE_TABLE_SCHEMA, fmt)
    assert back.schema.simpleString() == table.schema.simpleString()
    assert_same_rows(back.toPandas(), table.toPandas(), tol=1e-12)


def test_versions_are_read_newest_first(spark, scratch):
    root = os.path.join(scratch, "versioned")
    assert store.read_version(spark, root) is None
    for v in range(3):
        store.commit_version(spark.createDataFrame([(v,)], "v int"), root, v)
    store.commit_version(spark.createDataFrame([(2,)], "v int"), root, 2)
    assert [r.v for r in store.read_version(spark, root).collect()] == [2]
    assert sorted(r.v for r in store.read_committed(spark, root, "v int").collect()) == [0, 1, 2]


def test_existing_folders_are_never_overwritten(spark, scratch):
    path = store.write_table(spark.createDataFrame([(1,)], "v int"), os.path.join(scratch, "t"))
    with pytest.raises(Exception):
        store.write_table(spark.createDataFrame([(2,)], "v int"), path)


def test_collection_can_store_csv(spark, scratch):
    d = data_dir("sf0.01")
    as_csv = collect.collect(spark, d, os.path.join(scratch, "csv"), fmt="csv")
    as_parquet = collect.collect(spark, d, os.path.join(scratch, "pq"))
    assert as_csv.table_path and os.listdir(as_csv.table_path)
    assert any(name.endswith(".csv") for name in os.listdir(as_csv.table_path))
    assert_same_rows(as_csv.events.toPandas(), as_parquet.events.toPandas())
