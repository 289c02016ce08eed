"""Hand-derived golden cases for labels, folds, AUC and the report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dyadflow.functions import decimal_text, rint_round, threat_tier
from dyadflow.operators import labels, report, validation, windows

D0 = dt.date(2024, 1, 1)


def _panel(spark, spec, days):
    """spec: pair -> (active days, conflict events, tone, goldstein); other days zero."""
    rows = []
    for pair, (active, conflict, tone, gold) in spec.items():
        for d in range(1, days + 1):
            on = active is None or d in active
            rows.append((D0 + dt.timedelta(days=d - 1), pair, conflict if on else 0, conflict if on else 0,
                         float(gold) if on else 0.0, float(tone) if on else 0.0, 0.0))
    return spark.createDataFrame(rows, "event_date date, pair_id string, total_events bigint, "
                                       "conflict_events bigint, avg_goldstein double, avg_tone double, "
                                       "total_mentions double")


def test_windows_and_labels(spark):
    panel = _panel(spark, {"RUS-UKR": (None, 10, -5, -8), "CHN-TWN": ({5}, 40, -7, -6),
                           "IND-PAK": ({5}, 10, -1, 2)}, 12)
    framed = labels.escalation_frame(windows.feature_columns(panel))
    t = labels.thresholds(windows.feature_columns(panel)).first()
    assert t.alpha == pytest.approx(26.727273, abs=1e-6) and t.v_critical == pytest.approx(70.0)
    got = {(r.pair_id, r.event_date.day): r for r in framed.collect()}
    c4, c5, c6, c12 = (got[("CHN-TWN", d)] for d in (4, 5, 6, 12))
    assert (c4.future_volume, c4.future_tone, c4.breakout, c4.hostility, c4.label) == (40, pytest.approx(-1.0), 1, 0, 1)
    assert (c5.events_3d_sum, c5.events_7d_sum, c5.events_14d_sum) == (40, 40, 40)
    assert c5.tone_7d_mean == pytest.approx(-1.4) and c5.tone_7d_std == pytest.approx(3.130495, abs=1e-6)
    assert c5.goldstein_momentum == pytest.approx(-6) and c5.baseline_weekly == pytest.approx(56)
    assert c5.label is None
    assert c6.goldstein_momentum == pytest.approx(6) and c6.baseline_weekly == pytest.approx(46.666667, abs=1e-6)
    assert c12.baseline_weekly == pytest.approx(23.333333, abs=1e-6) and c12.events_14d_sum == 40
    i4 = got[("IND-PAK", 4)]
    assert (i4.future_volume, i4.breakout, i4.label) == (10, 0, 0)
    assert i4.future_tone == pytest.approx(-0.142857, abs=1e-6)
    r1, r6, r12 = (got[("RUS-UKR", d)] for d in (1, 6, 12))
    assert (r1.baseline_weekly, r1.future_volume, r1.hostility, r1.label) == (70, 70, 1, 1)
    assert (r6.events_3d_sum, r6.events_7d_sum, r6.future_volume, r6.hostility) == (30, 60, 60, 0)
    assert (r12.events_7d_sum, r12.events_14d_sum, r12.future_volume) == (70, 120, 0)
    labelled = [r for r in framed.collect() if r.label is not None]
    assert sorted({r.event_date.day for r in labelled}) == [1, 2, 3, 4]
    assert sum(r.label for r in labelled) == 8


def test_zero_denominator(spark):
    panel = _panel(spark, {"A-B": ({18}, 1, 0, 0)}, 20)
    framed = labels.escalation_frame(windows.feature_columns(panel))
    got = {r.event_date.day: r.label for r in framed.collect()}
    assert [got[d] for d in range(1, 11)] == [0] * 10
    assert [got[d] for d in (11, 12)] == [1, 1]
    assert all(got[d] is None for d in range(13, 21))


def test_auc_golden_and_one_class(spark):
    rows = [(1, 0.1, 0), (1, 0.4, 0), (1, 0.4, 1), (1, 0.8, 1), (2, 0.3, 1), (2, 0.5, 1)]
    df = spark.createDataFrame(rows, "fold int, probability double, label int")
    got = {r.fold: r.auc for r in validation.roc_auc(df).collect()}
    assert got[1] == pytest.approx(0.875) and got[2] is None


def test_row_folds(spark):
    df = spark.range(20).select(F.col("id").alias("row_index"), F.lit(D0).alias("event_date"),
                                F.lit(1).alias("label"))
    tagged, folds = validation.row_folds(df, 5)
    ranges = {}
    for r in tagged.filter(F.col("fold").isNotNull()).collect():
        ranges.setdefault(r.fold, []).append(r.row_index)
    assert {f: (min(v), max(v) + 1) for f, v in ranges.items()} == {1: (5, 8), 2: (8, 11), 3: (11, 14),
                                                                  4: (14, 17), 5: (17, 20)}
    assert [r.train_rows for r in folds.orderBy("fold").collect()] == [5, 8, 11, 14, 17]


def test_tiers_alerts_and_formatting(spark):
    probs = [0.149, 0.15, 0.25, 0.35, 0.65, 0.651]
    df = spark.createDataFrame([(f"P{i}", p) for i, p in enumerate(probs)], "pair_id string, probability double")
    assert [r.t for r in df.select(threat_tier("probability").alias("t")).collect()] == [1, 2, 2, 3, 3, 4]
    assert report.risk_kpis(df).first().critical_alerts == 3
    text = spark.createDataFrame([(12.25, 0.456, 7.0)], "b double, p double, c double").select(
        decimal_text(rint_round("b", 1)).alias("b"), decimal_text(rint_round(F.col("p") * 100, 1)).alias("p"),
        decimal_text(rint_round("c", 1)).alias("c")).first()
    assert (text.b, text.p, text.c) == ("12.2", "45.6", "7.0")
