"""The whole early-warning flow in one run.

collect the window's events from the feed archives -> build the feature
and label table from the event feed -> validate walk-forward and fit the
classifier -> score the last day -> rank -> explain each ranked pair.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import report, summaries, trees
from dyadflow.plans import collect
from dyadflow.plans import features as FJ
from dyadflow.plans import training
from dyadflow.session import fresh_path, materialize
from dyadflow.sources.bundle import gbt_tree_nodes, load_bundle
from dyadflow.sources.store import FEATURE_TABLE_SCHEMA, read_version

log = logging.getLogger(__name__)


def end_to_end_early_warning(spark: SparkSession, data_dir: str, work_root: str | None = None,
                             k: int = settings.TOP_K, **fit_kw) -> DataFrame:
    """Run every stage and return the ranked watchlist of the last day, each
    pair with its strongest driver (feature and contribution) from the
    trained model's explanation."""
    root = work_root or fresh_path(spark, "early_warning")
    collected = collect.collect(spark, data_dir, os.path.join(root, "events"))
    log.info("files: %s", {r["status"]: r["count"] for r in collected.status.groupBy("status").count().collect()})
    report_folds = training.train_risk_model(spark, data_dir, os.path.join(root, "training"), **fit_kw)
    aucs = [r["auc"] for r in report_folds.collect() if r["auc"] is not None]
    log.info("mean fold ROC AUC: %s", sum(aucs) / len(aucs) if aucs else None)
    bundle_path = training.current_bundle(spark, os.path.join(root, "training"))
    bundle = load_bundle(spark, bundle_path)
    model = trees.StoredModel(
        gbt_tree_nodes(spark, bundle_path),
        spark.createDataFrame(list(enumerate(bundle.features)), "feature_index int, feature string"))
    features = read_version(spark, os.path.join(root, "training", "features"), FEATURE_TABLE_SCHEMA)
    snapshot = report.latest_snapshot(features)
    if snapshot.isEmpty():
        raise RuntimeError("no feature rows on the last day to score")
    scored = materialize(trees.score(summaries.attach_pair_stats(snapshot, bundle.pair_stats), model))
    ranked = report.top_risk(scored, k)
    watch = report.watchlist(ranked, scored)
    drivers = report.waterfall(trees.explain(scored.join(ranked.select("pair_id"), "pair_id", "left_semi"), model))
    top_driver = drivers.filter(F.col("position") == 1).select(
        F.col("pair_id").alias("corridor"), F.col("feature").alias("top_driver"),
        F.col("contribution").alias("top_driver_contribution"))
    return watch.join(top_driver, "corridor", "left").orderBy("rank")
