"""Jobs that score the feature table with the stored risk model and build
the risk report from the scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import report, summaries, trees, validation
from dyadflow.plans import features as FJ
from dyadflow.session import fresh_path, materialize
from dyadflow.sources.tables import read_table

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ("pair_id", "event_date", "baseline_weekly", "tone_7d_mean", "total_events",
                    "pair_freq", "pair_rate", "probability")


def stored_model(spark: SparkSession, data_dir: str) -> trees.StoredModel:
    """The stored model; raises when its trees or its feature order are missing."""
    model = trees.StoredModel(read_table(spark, data_dir, "tree_nodes"),
                              read_table(spark, data_dir, "model_features"))
    if not model.spans or not model.features:
        raise FileNotFoundError("the stored model has no trees or no feature order")
    return model


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table: scoring reads it for the rows and again for
    the pair statistics, without recomputing it."""
    return FJ.build_feature_table(spark, data_dir)


def scored_features(features: DataFrame, model: trees.TreeModel | trees.StoredModel) -> DataFrame:
    """Feature rows plus pair statistics, margin and probability."""
    with_stats = summaries.attach_pair_stats(features, summaries.pair_stats(features))
    return trees.score(with_stats, model)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_features(feature_table(spark, data_dir), stored_model(spark, data_dir))


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model margin and probability of every feature-table row."""
    return scored(spark, data_dir).select("event_date", "pair_id", "label", "margin", "probability")


def latest_snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's probability on the data set's last day, with context."""
    return report.latest_snapshot(scored(spark, data_dir)).select(*SNAPSHOT_COLUMNS)


def risk_kpis(spark: SparkSession, data_dir: str, alert: float = settings.ALERT_LEVEL) -> DataFrame:
    return report.risk_kpis(latest_snapshot_scores(spark, data_dir), alert)


def top_risk(spark: SparkSession, data_dir: str, k: int = settings.TOP_K) -> DataFrame:
    return report.top_risk(latest_snapshot_scores(spark, data_dir), k)


def threat_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.with_tier(latest_snapshot_scores(spark, data_dir).select("pair_id", "probability"))


def daily_top_risk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return report.daily_top(score_panel(spark, data_dir), k)


def alert_day_counts(spark: SparkSession, data_dir: str, alert: float = settings.ALERT_LEVEL) -> DataFrame:
    return report.alert_day_counts(score_panel(spark, data_dir), alert)


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.tier_transitions(score_panel(spark, data_dir))


def pair_history(spark: SparkSession, data_dir: str, pair_id: str = "CHN-TWN") -> DataFrame:
    """Day-by-day activity, baseline, label and stored-model risk of one pair."""
    return scored(spark, data_dir).filter(F.col("pair_id") == F.lit(pair_id)).select(
        "event_date", "total_events", "conflict_events", "baseline_weekly", "label", "probability")


def roc_auc_by_fold(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS) -> DataFrame:
    """Walk-forward ROC AUC of the stored model on each row fold."""
    s = scored(spark, data_dir).filter(F.col("label").isNotNull())
    tagged, folds = validation.row_folds(validation.chronological_index(s), k)
    auc = validation.roc_auc(tagged.filter(F.col("fold").isNotNull()))
    return folds.join(auc, "fold", "left").select("fold", "test_rows", "auc")


def explain_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature additive explanation of every scored row's log-odds."""
    model = stored_model(spark, data_dir)
    features = feature_table(spark, data_dir)
    rows = summaries.attach_pair_stats(features, summaries.pair_stats(features))
    return trees.explain(rows, model).select("event_date", "pair_id", "feature", "value",
                                             "contribution", "base_value")


def explain_watchlist_pairs(spark: SparkSession, data_dir: str, k: int = settings.EXPLAIN_K) -> DataFrame:
    """Waterfall data of the ``k`` riskiest pairs on the last day."""
    model = stored_model(spark, data_dir)
    snap = report.latest_snapshot(scored_features(feature_table(spark, data_dir), model))
    top = report.top_risk(snap, k).select("pair_id")
    chosen = snap.join(top, "pair_id", "left_semi")
    return report.waterfall(trees.explain(chosen, model))


def risk_watchlist(spark: SparkSession, data_dir: str, k: int = settings.TOP_K,
                   explain_k: int = settings.EXPLAIN_K, explain_path: str | None = None) -> DataFrame:
    """The scoring job: score the last day with the stored model, log the
    headline figures, store the explanations of the ``explain_k`` riskiest
    pairs and return the formatted watchlist of the ``k`` riskiest.

    Stops with an error when the model or the last day's rows are missing."""
    model = stored_model(spark, data_dir)
    snap_full = materialize(report.latest_snapshot(scored_features(feature_table(spark, data_dir), model)))
    if snap_full.isEmpty():
        raise RuntimeError("no feature rows on the last day to score")
    kpis = report.risk_kpis(snap_full).first()
    log.info("pairs monitored %s, critical alerts %s, riskiest pair %s (%.4f)", kpis["pairs_monitored"],
             kpis["critical_alerts"], kpis["top_pair"], kpis["top_probability"])
    chosen = snap_full.join(report.top_risk(snap_full, explain_k).select("pair_id"), "pair_id", "left_semi")
    target = explain_path or fresh_path(spark, "watchlist_explanations")
    report.waterfall(trees.explain(chosen, model)).write.parquet(target)
    log.info("explanations of the top %d pairs stored at %s", explain_k, target)
    snap = snap_full.select(*SNAPSHOT_COLUMNS)
    return report.watchlist(report.top_risk(snap, k), snap)
