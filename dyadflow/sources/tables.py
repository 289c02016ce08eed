"""Reading the feed tables with declared schemas.

Every table is one Parquet dataset named after the table inside a data
folder.  Schemas are declared, never inferred, and only the columns an
operator selects are read (Catalyst prunes the scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

NEWS_EVENTS = ("global_event_id bigint, sql_date string, actor1_code string, "
               "actor2_code string, quad_class string, goldstein string, "
               "num_mentions string, avg_tone string, added_at timestamp, "
               "source_file string, source_url string")
FEED_ARCHIVES = "path string, modification_time timestamp, length bigint, content binary"
FEED_MANIFEST = "line string"
ACTOR_CODES = "code string, name string, watched boolean"
MODEL_FEATURES = "feature_index int, feature string"
TREE_NODES = ("tree_id int, tree_weight double, node_id int, prediction double, "
              "raw_count bigint, left_child int, right_child int, "
              "feature_index int, threshold double")

SCHEMAS = {
    "news_events": NEWS_EVENTS,
    "feed_archives": FEED_ARCHIVES,
    "feed_manifest": FEED_MANIFEST,
    "actor_codes": ACTOR_CODES,
    "model_features": MODEL_FEATURES,
    "tree_nodes": TREE_NODES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
