"""The model bundle: fitted pipeline, feature order and pair statistics,
saved and loaded together.  Scoring refuses to run when a part is missing."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.sources.store import try_read

PARTS = ("model", "features", "pair_stats")


@dataclass
class Bundle:
    model: PipelineModel
    features: list[str]
    pair_stats: DataFrame


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str:
    """Write the three parts under ``path`` (a new folder)."""
    bundle.model.save(os.path.join(path, "model"))
    spark.createDataFrame(list(enumerate(bundle.features)), "feature_index int, feature string") \
         .coalesce(1).write.parquet(os.path.join(path, "features"))
    bundle.pair_stats.write.parquet(os.path.join(path, "pair_stats"))
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle; raise ``FileNotFoundError`` naming any missing part."""
    feats = try_read(spark, os.path.join(path, "features"))
    stats = try_read(spark, os.path.join(path, "pair_stats"))
    try:
        model = PipelineModel.load(os.path.join(path, "model"))
    except Exception:
        model = None
    missing = [n for n, v in zip(PARTS, (model, feats, stats)) if v is None]
    if missing:
        raise FileNotFoundError(f"model bundle at {path} lacks {', '.join(missing)}")
    names = [r["feature"] for r in feats.orderBy("feature_index").collect()]
    return Bundle(model, names, stats)


def gbt_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The boosted trees of a saved bundle as a node table (tree, weight,
    node, prediction, training count, children, split feature, threshold),
    the layout the stored-model scorer and explainer read."""
    gbt = os.path.join(path, "model", "stages", "*GBT*")
    nodes = spark.read.parquet(os.path.join(gbt, "data"))
    weights = spark.read.parquet(os.path.join(gbt, "treesMetadata")).select(
        F.col("_1").alias("treeID"), F.col("_3").alias("tree_weight"))
    n = nodes.select("treeID", F.col("nodeData.*"))
    leaf = F.col("leftChild") < 0
    return n.join(weights, "treeID").select(
        F.col("treeID").cast("int").alias("tree_id"), "tree_weight",
        F.col("id").cast("int").alias("node_id"), F.col("prediction").cast("double"),
        F.col("rawCount").cast("bigint").alias("raw_count"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature_index"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).cast("double").alias("threshold"))
