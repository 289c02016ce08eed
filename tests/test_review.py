"""Review jobs: reference SQL where it can state the result, laws where models are trained."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.plans import event_table, features, flow, review, review_sql, scoring, training
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

# Fewer trees than the production default keep the suite fast; the laws hold for any number.
FAST = {"n_trees": 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(review.label_revisions, review_sql.LABEL_REVISIONS_SQL),
                                     (review.screen_unwatched_pairs, review_sql.SCREEN_UNWATCHED_PAIRS_SQL),
                                     (event_table.resolve_republished_events, review_sql.RESOLVE_REPUBLISHED_EVENTS_SQL),
                                     (review.watchlist_articles, review_sql.WATCHLIST_ARTICLES_SQL)])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    assert len(got) > 0
    assert_same_rows(got, duck_for(d).execute(sql).fetchdf())


def test_changes_add_up_to_the_change_in_risk(spark):
    d = data_dir("sf0.01")
    got = review.risk_change_drivers(spark, d)
    scores = scoring.score_panel(spark, d).select("event_date", "pair_id", "margin", "probability").toPandas()
    now = scores.event_date.max()
    before = now - dt.timedelta(days=7)
    margin = {(r.event_date, r.pair_id): (r.margin, r.probability) for r in scores.itertuples()}
    pairs = got.groupBy("pair_id").agg(F.sum("contribution_change").alias("change"), F.count(F.lit(1)).alias("n"),
                                       F.max("probability_before").alias("b"), F.max("probability_now").alias("a")).collect()
    assert len(pairs) == scores.pair_id.nunique()
    for r in pairs:
        (old, b), (new, a) = margin[before, r.pair_id], margin[now, r.pair_id]
        assert r.n == len(settings.MODEL_FEATURES) and abs(r.change - 2 * (new - old)) < 1e-6 and abs(r.b - b) + abs(r.a - a) < 1e-9
    same = got.where("value_before = value_now").groupBy("pair_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("contribution_change")).alias("c"))
    assert same.where("n = 15 AND c > 0").isEmpty()


def test_watchlist_ranks_every_pair_from_the_saved_bundle(spark, scratch):
    d = data_dir("sf0.001")
    got = review.trained_model_watchlist(spark, d, scratch, **FAST).orderBy("rank").collect()
    table = features.build_feature_table(spark, d)
    today = table.where(F.col("event_date") == table.select(F.max("event_date")).scalar())
    assert sorted(r.pair_id for r in got) == sorted(r.pair_id for r in today.collect())
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert [(-r.probability, r.pair_id) for r in got] == sorted((-r.probability, r.pair_id) for r in got)
    bundle = training.current_bundle(spark, scratch)
    fitted = {r.pair_id: r.probability for r in training.score_with_bundle(spark, bundle, today).collect()}
    assert all(abs(fitted[r.pair_id] - r.probability) < 1e-9 and r.driver in settings.MODEL_FEATURES for r in got)


@pytest.mark.parametrize("part", ["model", "features", "pair_stats"])
def test_an_incomplete_bundle_stops_the_watchlist(spark, scratch, part):
    table = features.build_feature_table(spark, data_dir("sf0.001"))
    model = training.M.fit(training.indexed_training_rows(table), n_trees=1)
    path = training.publish_bundle(model, table, scratch)
    copy = shutil.copytree(path, os.path.join(scratch, "incomplete"), ignore=shutil.ignore_patterns(part))
    with pytest.raises(FileNotFoundError, match=part):
        review.watchlist_from_bundle(spark, copy, table)


def test_alerts_are_checked_once_per_scored_day(spark):
    d = data_dir("sf0.01")
    table = features.build_feature_table(spark, d)
    scores = training.out_of_fold_scores(table, **FAST)
    assert scores.count() == scores.select("event_date", "pair_id").distinct().count() > 0
    got = review.alert_outcomes(scores).collect()
    labels = {(r.event_date, r.pair_id): r.label for r in table.collect()}
    days = {}
    for r in scores.collect():
        assert labels[r.event_date, r.pair_id] == r.label and 0 <= r.probability <= 1
        days.setdefault(r.pair_id, []).append((r.label, r.probability > 0.25))
    for r in got:
        own = days[r.pair_id]
        assert (r.days, r.hits, r.false_alarms, r.misses) == (len(own), own.count((1, True)), own.count((0, True)), own.count((1, False)))
        assert r.escalation_days == r.hits + r.misses and r.detection_rate == (r.hits / r.escalation_days if r.escalation_days else None)


def test_training_rows_end_a_gap_before_the_test_days(spark):
    for fold, train, test in training.date_fold_sets(features.build_feature_table(spark, data_dir("sf0.001"))):
        last, first = train.select(F.max("date_no")).first()[0], test.select(F.min("date_no")).first()[0]
        assert first - last == settings.HORIZON + 1
        freq = {r.pair_id: r.n for r in train.groupBy("pair_id").agg(F.count("label").alias("n")).collect()}
        assert all(r.pair_freq == freq.get(r.pair_id, 0) for r in test.collect())


def test_models_are_compared_on_the_newest_days(spark):
    d = data_dir("sf0.01")
    r = review.compare_retrained_model(spark, d, **FAST).first()
    folds = training.date_fold_sets(features.build_feature_table(spark, d))
    assert (r.train_rows, r.test_rows) == tuple(x.count() for x in folds[-1][1:])
    assert 0 <= r.stored_auc <= 1 and 0 <= r.retrained_auc <= 1 and r.retrained_better == (r.retrained_auc > r.stored_auc)


def test_the_whole_flow_runs_twice_in_one_folder(spark, scratch):
    d = data_dir("sf0.001")
    runs = [flow.end_to_end_early_warning(spark, d, scratch, n_trees=1).collect() for _ in range(2)]
    assert len(runs[0]) == len({r.corridor for r in runs[1]}) == len(runs[1]) > 0


def test_drift_equals_brute_force(spark):
    got = {r.measure: r for r in review.model_drift_report(spark, data_dir("sf0.01")).collect()}
    rows = scoring.scored(spark, data_dir("sf0.01")).toPandas()
    old = rows.label.notna()
    assert set(got) == {*settings.MODEL_FEATURES, "probability"} - {"pair_freq", "pair_rate"}
    for name, r in got.items():
        v = rows[name].astype(float).round(9)
        a, b = np.sort(v[old]), np.sort(v[~old])
        gap = max(abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)) for x in set(v))
        assert abs(r.distance - gap) < 1e-9 and abs(r.learned_mean - rows[name][old].mean()) < 1e-6 and abs(r.current_mean - rows[name][~old].mean()) < 1e-6


def test_calibration_is_monotone_and_keeps_the_mean(spark, scratch):
    d, path = data_dir("sf0.01"), os.path.join(scratch, "calibration")
    got = review.calibrate_risk_scores(spark, d, path).orderBy("probability").collect()
    assert len(got) > 1 and all(0 <= r.calibrated <= 1 for r in got) and [r.calibrated for r in got] == sorted(r.calibrated for r in got)
    learned = scoring.score_panel(spark, d).where("label IS NOT NULL").select(F.round("probability", 9).alias("score"), "label")
    means = review.IsotonicRegressionModel.load(path).transform(learned).agg(F.avg("calibrated"), F.avg("label")).first()
    assert abs(means[0] - means[1]) < 1e-9
    # Pooling neighbours by hand: (0.1: 1, 0.2: 0, 0.3: 0) fall together, 0.5 stands alone, 0.4 lies half way.
    scores = spark.createDataFrame([(0.1, 1), (0.2, 0), (0.3, 0), (0.5, 1), (0.9, None)], "probability double, label int")
    model = review.fit_calibration(scores, os.path.join(scratch, "small"))
    asked = spark.createDataFrame([(0.0,), (0.2,), (0.4,), (0.9,)], "score double")
    assert [round(r.calibrated, 9) for r in model.transform(asked).collect()] == [round(x, 9) for x in (1 / 3, 1 / 3, 2 / 3, 1)]
