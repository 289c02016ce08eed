"""Training jobs: fit the escalation classifier, validate it walk-forward
and save the model bundle.

The labelled feature rows are numbered in time order (day, then pair) and
cut into expanding folds; every fold trains only on rows before its test
rows.  The folds are fitted side by side, each distributed over the
cluster; only the fitted model and per-fold metrics come back.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import model as M
from dyadflow.operators import summaries, validation
from dyadflow.plans import features as FJ
from dyadflow.session import fresh_path, materialize, side_by_side
from dyadflow.sources.bundle import Bundle, load_bundle, save_bundle
from dyadflow.sources.store import commit_next, new_version_id, read_version

log = logging.getLogger(__name__)

FOLD_SCHEMA = "fold int, train_rows bigint, test_rows bigint, test_positives bigint, auc double"


def indexed_training_rows(features: DataFrame) -> DataFrame:
    """Labelled rows with the pair statistics of all labelled rows (the
    default scope; see :func:`cross_validate` for per-fold statistics) and
    their chronological row number."""
    labelled = features.filter(F.col("label").isNotNull())
    with_stats = summaries.attach_pair_stats(labelled, summaries.pair_stats(features))
    return materialize(validation.chronological_index(with_stats))


def fit_risk_model(spark: SparkSession, data_dir: str, **fit_kw) -> DataFrame:
    """Fit on all labelled pair-days; return each training row's probability."""
    rows = indexed_training_rows(FJ.build_feature_table(spark, data_dir))
    model = M.fit(rows, **fit_kw)
    return M.predict(model, rows).select("event_date", "pair_id", F.col("label").cast("int"), "probability")


def _classes(df: DataFrame) -> int:
    return df.agg(F.countDistinct("label")).first()[0]


def fold_sets(tagged: DataFrame, fold: int, train_rows: int, stats_scope: str = "all") -> tuple[DataFrame, DataFrame]:
    """Training rows (every row numbered below ``train_rows``) and test rows
    of one fold.  With ``stats_scope="train_fold"`` both get pair statistics
    computed from the training rows only (absent pairs get 0 and 0.0)."""
    train = tagged.filter(F.col("row_index") < F.lit(train_rows))
    test = tagged.filter(F.col("fold") == fold)
    if stats_scope == "train_fold":
        stats = summaries.pair_stats(train)
        train = summaries.attach_pair_stats(train.drop("pair_freq", "pair_rate"), stats)
        test = summaries.attach_pair_stats(test.drop("pair_freq", "pair_rate"), stats)
    elif stats_scope != "all":
        raise ValueError(f"unknown stats_scope {stats_scope!r}")
    return train, test


def cross_validate(rows: DataFrame, k: int = settings.N_FOLDS, stats_scope: str = "all",
                   **fit_kw) -> DataFrame:
    """Walk-forward validation over chronologically indexed labelled rows.

    ``stats_scope="all"`` keeps the pair statistics computed from every
    labelled row (they then include the test rows' labels, so AUCs are
    optimistic); ``"train_fold"`` recomputes them from each fold's training
    rows only, for an honest AUC.  A fold whose training or test rows hold
    one class gets a null AUC.
    """
    spark = rows.sparkSession
    tagged, folds = validation.row_folds(rows, k)
    tagged = materialize(tagged)

    def validate(bounds) -> tuple:
        fold, train_n, test_n = bounds
        train, test = fold_sets(tagged, fold, train_n, stats_scope)
        positives = test.agg(F.coalesce(F.sum("label"), F.lit(0))).first()[0]
        auc = None
        if train_n > 0 and test_n > 0 and _classes(train) == 2 and _classes(test) == 2:
            model = M.fit(train, **fit_kw)
            scored = M.predict(model, test).withColumn("fold", F.lit(fold))
            auc = validation.roc_auc(scored).first()["auc"]
        return fold, int(train_n), int(test_n), int(positives), auc

    reports = side_by_side(spark, validate, folds.select("fold", "train_rows", "test_rows").orderBy("fold").collect())
    report = spark.createDataFrame(reports, FOLD_SCHEMA)
    aucs = [r[4] for r in reports if r[4] is not None]
    log.info("mean fold ROC AUC: %s", sum(aucs) / len(aucs) if aucs else None)
    return report


def cross_validate_model(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS, **fit_kw) -> DataFrame:
    """Walk-forward validation with pair statistics from all labelled rows."""
    rows = indexed_training_rows(FJ.build_feature_table(spark, data_dir))
    return cross_validate(rows, k, "all", **fit_kw)


def cross_validate_no_leak(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS, **fit_kw) -> DataFrame:
    """Walk-forward validation with pair statistics from each fold's training rows."""
    rows = indexed_training_rows(FJ.build_feature_table(spark, data_dir))
    return cross_validate(rows, k, "train_fold", **fit_kw)


def train_risk_model(spark: SparkSession, data_dir: str, work_root: str | None = None,
                     k: int = settings.N_FOLDS, **fit_kw) -> DataFrame:
    """The training job: store the feature table, read it back, validate
    walk-forward, refit on every labelled row and save the bundle (model,
    feature order, pair statistics).  Returns the fold report."""
    root = work_root or fresh_path(spark, "training")
    features = FJ.build_feature_table(spark, data_dir, table_path=os.path.join(root, "features"))
    rows = indexed_training_rows(features)
    balance = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    log.info("class balance of labelled rows: %s", balance)
    report = materialize(cross_validate(rows, k, "all", **fit_kw))
    publish_bundle(M.fit(rows, **fit_kw), features, root)
    return report


def publish_bundle(model: PipelineModel, features: DataFrame, work_root: str) -> str:
    """Save the model, its feature order and the pair statistics of ``features``
    together, and make them the current bundle of ``work_root``."""
    spark = features.sparkSession
    bundle = Bundle(model, list(settings.MODEL_FEATURES), summaries.pair_stats(features))
    path = save_bundle(spark, bundle, os.path.join(work_root, "bundle", new_version_id()))
    commit_next(spark.createDataFrame([(path,)], "path string"), os.path.join(work_root, "current_bundle"))
    return path


def current_bundle(spark: SparkSession, work_root: str) -> str:
    """Folder of the newest bundle that :func:`train_risk_model` saved there."""
    saved = read_version(spark, os.path.join(work_root, "current_bundle"), "path string")
    if saved is None:
        raise FileNotFoundError(f"no model bundle below {work_root}")
    return saved.first()["path"]


def score_with_bundle(spark: SparkSession, bundle_path: str, rows: DataFrame) -> DataFrame:
    """Score feature rows with a saved bundle (unseen pairs get 0 and 0.0)."""
    b = load_bundle(spark, bundle_path)
    with_stats = summaries.attach_pair_stats(rows.drop("pair_freq", "pair_rate"), b.pair_stats)
    return M.predict(b.model, with_stats, b.features)


def date_fold_sets(features: DataFrame, k: int = settings.N_FOLDS, gap: int = settings.HORIZON) -> list[tuple[int, DataFrame, DataFrame]]:
    """(fold, training rows, test rows) of folds cut on whole days, ``gap`` days apart.

    The pair statistics of both come from the training rows alone."""
    tagged, folds = validation.date_folds(features.filter(F.col("label").isNotNull()), k, gap)
    tagged = materialize(tagged)
    sets = []
    for r in folds.orderBy("fold").collect():
        train = tagged.filter(F.col("date_no") < F.lit(r["train_end"]))
        stats = summaries.pair_stats(train)
        sets.append((r["fold"], *(summaries.attach_pair_stats(d, stats) for d in (train, tagged.filter(F.col("fold") == r["fold"])))))
    return sets


def out_of_fold_scores(features: DataFrame, k: int = settings.N_FOLDS, gap: int = settings.HORIZON, **fit_kw) -> DataFrame:
    """Every test row scored once, by a model that saw only days before it.

    A fold whose training rows hold one class is left out with its test rows."""
    spark = features.sparkSession
    columns = "event_date date, pair_id string, label int, fold int, probability double"

    def run(fold_set) -> DataFrame | None:
        fold, train, test = fold_set
        if _classes(train) < 2:
            log.warning("fold %s is left out: its training rows hold one class", fold)
            return None
        scored = M.predict(M.fit(train, **fit_kw), test)
        return materialize(scored.select("event_date", "pair_id", F.col("label").cast("int"), F.lit(fold).cast("int").alias("fold"), "probability"), "fold_scores")

    scores = spark.createDataFrame([], columns)
    for part in side_by_side(spark, run, date_fold_sets(features, k, gap)):
        scores = scores if part is None else scores.unionByName(part)
    return scores


CANDIDATES = ((2, 0.05), (2, 0.1), (4, 0.05), (4, 0.1))


def tune_risk_model(spark: SparkSession, data_dir: str, work_root: str | None = None, k: int = settings.N_FOLDS,
                    candidates: Sequence[tuple[int, float]] = CANDIDATES, **fit_kw) -> DataFrame:
    """Choose tree depth and learning rate by walk-forward validation on whole days, then
    refit the best on all labelled rows and save it as the current bundle of ``work_root``.

    Every candidate is fitted on the same folds, whose pair statistics come from their training
    rows alone; a fold where either side holds one class is not scored. Returns a row per
    candidate. The largest mean AUC is chosen, ties going to the earlier candidate."""
    root = work_root or fresh_path(spark, "tuning")
    features = FJ.build_feature_table(spark, data_dir, table_path=os.path.join(root, "features"))
    folds = [(fold, materialize(train, "fold"), materialize(test, "fold")) for fold, train, test in date_fold_sets(features, k)]
    folds = [f for f in folds if _classes(f[1]) == 2 and _classes(f[2]) == 2]

    def validate(task) -> float:
        (depth, step), (fold, train, test) = task
        scored = M.predict(M.fit(train, depth=depth, step=step, **fit_kw), test)
        return validation.roc_auc(scored.withColumn("fold", F.lit(fold))).first()["auc"]

    aucs = side_by_side(spark, validate, [(c, f) for c in candidates for f in folds])
    n = len(folds)
    means = [sum(aucs[i * n:(i + 1) * n]) / n if n else None for i in range(len(candidates))]
    best = max(range(len(candidates)), key=lambda i: (means[i] or 0.0, -i))
    depth, step = candidates[best]
    log.info("chosen: depth %s, learning rate %s, mean AUC %s over %s folds", depth, step, means[best], n)
    publish_bundle(M.fit(indexed_training_rows(features), depth=depth, step=step, **fit_kw), features, root)
    return spark.createDataFrame(
        [(i + 1, *candidates[i], n, means[i], i == best) for i in range(len(candidates))],
        "candidate int, max_depth int, learning_rate double, folds_scored int, mean_auc double, chosen boolean")
