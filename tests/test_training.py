"""Boosted-tree training: laws that hold whatever the learned values."""

from __future__ import annotations

import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import model as M
from dyadflow.operators import trees, validation
from dyadflow.plans import training
from dyadflow.session import side_by_side
from dyadflow.sources.bundle import Bundle, gbt_tree_nodes, load_bundle, save_bundle
from tests.conftest import data_dir

# Fewer trees than the production default keep the suite fast; the laws
# checked here do not depend on the number of trees.
FAST = {"n_trees": 8}


def _planted(spark, n=600, seed=3):
    """Random feature rows whose label is set by one feature (made up for the test)."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(settings.MODEL_FEATURES)))
    y = (x[:, 1] > 0.3).astype(int)
    rows = [(int(i), *map(float, x[i]), int(y[i])) for i in range(n)]
    cols = ", ".join(f"{c} double" for c in settings.MODEL_FEATURES)
    return spark.createDataFrame(rows, f"row_index long, {cols}, label int")


def test_planted_signal_is_learned(spark):
    df = _planted(spark)
    model = M.fit(df, **FAST)
    scored = M.predict(model, df).withColumn("fold", F.lit(1))
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert validation.roc_auc(scored).first().auc > 0.95


def test_same_data_same_model(spark):
    df = _planted(spark)
    a = M.predict(M.fit(df, **FAST), df).select("row_index", F.col("probability").alias("a"))
    b = M.predict(M.fit(df, **FAST), df).select("row_index", F.col("probability").alias("b"))
    assert a.join(b, "row_index").filter(F.col("a") != F.col("b")).count() == 0


def test_leaky_columns_are_refused():
    with pytest.raises(ValueError):
        M.classifier_pipeline(list(settings.MODEL_FEATURES) + ["future_volume"])


def test_bundle_round_trip_and_missing_part(spark, scratch):
    df = _planted(spark)
    model = M.fit(df, **FAST)
    stats = spark.createDataFrame([("A-B", 3, 0.5)], "pair_id string, pair_freq bigint, pair_rate double")
    path = save_bundle(spark, Bundle(model, list(settings.MODEL_FEATURES), stats), os.path.join(scratch, "b"))
    loaded = load_bundle(spark, path)
    a = M.predict(model, df).select("row_index", F.col("probability").alias("a"))
    b = M.predict(loaded.model, df).select("row_index", F.col("probability").alias("b"))
    assert a.join(b, "row_index").filter(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0
    assert loaded.features == list(settings.MODEL_FEATURES)
    exported = trees.load_tree_model(gbt_tree_nodes(spark, path), spark.createDataFrame(
        list(enumerate(settings.MODEL_FEATURES)), "feature_index int, feature string"))
    c = trees.score(df, exported).select("row_index", F.col("probability").alias("c"))
    assert a.join(c, "row_index").filter(F.abs(F.col("a") - F.col("c")) > 1e-9).count() == 0
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, os.path.join(scratch, "nowhere"))


def test_cross_validation_reports_every_fold(spark):
    df = _planted(spark, n=300)
    report = training.cross_validate(df, 5, **FAST).orderBy("fold").collect()
    assert [r.fold for r in report] == [1, 2, 3, 4, 5]
    assert [r.train_rows for r in report] == [50, 100, 150, 200, 250]
    assert all(r.auc is None or 0.0 <= r.auc <= 1.0 for r in report)
    one_class = df.withColumn("label", F.lit(0))
    assert all(r.auc is None for r in training.cross_validate(one_class, 5, **FAST).collect())


def test_all_folds_run_at_the_same_time(spark):
    together = threading.Barrier(settings.N_FOLDS, timeout=20)
    assert sorted(side_by_side(spark, lambda _: together.wait(), range(settings.N_FOLDS))) == list(range(settings.N_FOLDS))


def test_leak_free_statistics_come_from_training_rows(spark):
    # Pair A is labelled 1 early and 0 late; pair C appears only in test rows.
    rows = [(i, "A", 1 if i < 6 else 0) for i in range(12)] + [(12 + i, "C", 1) for i in range(6)]
    df = spark.createDataFrame(rows, "row_index long, pair_id string, label int") \
              .withColumn("event_date", F.lit("2024-01-01").cast("date")) \
              .withColumn("pair_freq", F.lit(99).cast("bigint")).withColumn("pair_rate", F.lit(0.5))
    tagged, folds = validation.row_folds(df, 5)
    bounds = {r.fold: r.train_rows for r in folds.collect()}
    for fold in range(1, 6):
        train, test = training.fold_sets(tagged, fold, bounds[fold], "train_fold")
        train_rows = [r for r in rows if r[0] < bounds[fold]]
        for pair in ("A", "C"):
            labels = [r[2] for r in train_rows if r[1] == pair]
            want = (len(labels), sum(labels) / len(labels)) if labels else (0, 0.0)
            got = {(r.pair_freq, r.pair_rate) for r in test.filter(F.col("pair_id") == pair).collect()}
            assert got <= {want}
    with pytest.raises(ValueError):
        training.fold_sets(tagged, 1, bounds[1], "everything")


def test_tuning_chooses_and_saves_the_best_candidate(spark, scratch):
    got = training.tune_risk_model(spark, data_dir("sf0.001"), scratch, k=2, n_trees=2).orderBy("candidate").collect()
    assert [(r.candidate, r.max_depth, r.learning_rate) for r in got] == [(1, 2, 0.05), (2, 2, 0.1), (3, 4, 0.05), (4, 4, 0.1)]
    assert len({r.folds_scored for r in got}) == 1 and got[0].folds_scored > 0
    assert all(0 <= r.mean_auc <= 1 for r in got)
    best = [r for r in got if r.chosen]
    assert best == [max(got, key=lambda r: (r.mean_auc, -r.candidate))]
    saved = load_bundle(spark, training.current_bundle(spark, scratch)).model.stages[-1]
    assert saved.getOrDefault("maxDepth") == best[0].max_depth and saved.getOrDefault("stepSize") == best[0].learning_rate
