"""Properties of the cleaning, panel and window operators on generated feeds."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import cleaning, labels, panel, windows
from dyadflow.plans import collect, collect_sql, features, history
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CUTOFF = "20240102"
CODES = list(settings.WATCHED_CODES) + ["USA", "", None]
SCHEMA = ("global_event_id bigint, sql_date string, actor1_code string, actor2_code string, "
          "quad_class string, goldstein string, num_mentions string, avg_tone string")

# Generated feed rows (made up for the tests): days around the cutoff, some
# invalid, codes inside and outside the watch list, and junk measures.
days = st.sampled_from(["20240101", "20240102", "20240103", "20240105", "20240110", "20240230", "", None])
measure = st.sampled_from(["1", "3", "4", "-2.5", "1e1", "NaN", "", None, "x"])
row = st.tuples(st.integers(0, 50), days, st.sampled_from(CODES), st.sampled_from(CODES),
                measure, measure, measure, measure)
feeds = st.lists(row, min_size=1, max_size=40)
SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@hsettings(**SETTINGS)
@given(feeds)
def test_direction_does_not_matter(spark, rows):
    swapped = [(r[0], r[1], r[3], r[2], *r[4:]) for r in rows]
    a = panel.daily_rollup(cleaning.clean_events(_rows(spark, rows), CUTOFF))
    b = panel.daily_rollup(cleaning.clean_events(_rows(spark, swapped), CUTOFF))
    assert_same_rows(a.toPandas(), b.toPandas())


@hsettings(**SETTINGS)
@given(feeds)
def test_dense_panel_shape_and_totals(spark, rows):
    clean = cleaning.clean_events(_rows(spark, rows), CUTOFF)
    rollup = panel.daily_rollup(clean)
    dense = panel.dense_panel_global(rollup)
    n_pairs = rollup.select("pair_id").distinct().count()
    if n_pairs == 0:
        assert dense.count() == 0
        return
    lo, hi = rollup.agg(F.min("event_date"), F.max("event_date")).first()
    assert dense.count() == n_pairs * ((hi - lo).days + 1)
    assert dense.select("event_date", "pair_id").distinct().count() == dense.count()
    totals = dense.agg(F.sum("total_events"), F.sum("conflict_events")).first()
    assert totals[0] == clean.count()
    assert totals[1] == clean.filter(F.col("quad_class") >= 3).count()


@hsettings(**SETTINGS)
@given(feeds, feeds)
def test_later_days_do_not_change_trailing_features(spark, rows, later):
    # Rows of the second feed are moved after every day of the first.
    moved = [(r[0], "20240301", *r[2:]) for r in later]
    base = windows.feature_columns(panel.dense_panel_per_pair(
        panel.daily_rollup(cleaning.clean_events(_rows(spark, rows), CUTOFF))))
    grown = windows.feature_columns(panel.dense_panel_per_pair(
        panel.daily_rollup(cleaning.clean_events(_rows(spark, rows + moved), CUTOFF))))
    trailing = ["event_date", "pair_id", "events_3d_sum", "events_7d_sum", "events_14d_sum",
                "tone_7d_mean", "goldstein_7d_mean", "goldstein_momentum", "tone_7d_std", "baseline_weekly"]
    a = base.select(*trailing)
    b = grown.select(*trailing).join(a.select("event_date", "pair_id"), ["event_date", "pair_id"], "left_semi")
    assert_same_rows(b.toPandas(), a.toPandas())


def test_results_do_not_depend_on_partitioning(spark):
    raw = features.raw_events(spark, data_dir("sf0.01"))
    one = labels.escalation_frame(windows.feature_columns(panel.dense_panel_global(
        panel.daily_rollup(cleaning.clean_events(raw.coalesce(1), CUTOFF)))))
    many = labels.escalation_frame(windows.feature_columns(panel.dense_panel_global(
        panel.daily_rollup(cleaning.clean_events(raw.repartition(13), CUTOFF)))))
    assert_same_rows(one.toPandas(), many.toPandas())


def test_approximate_thresholds_rank_error(spark):
    d = data_dir("sf0.01")
    approx = features.approx_global_thresholds(spark, d).first()
    vb = [r.baseline_weekly for r in features.weekly_baseline(spark, d).collect()]
    n = len(vb)
    for value, q in ((approx.alpha_approx, 0.5), (approx.v_critical_approx, 0.75)):
        assert any(abs(v - value) < 1e-9 for v in vb)
        below = sum(v < value - 1e-9 for v in vb)
        at_or_below = sum(v <= value + 1e-9 for v in vb)
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_select_feed_files_matches_sql(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        expected = duck_for(d).execute(collect_sql.SELECT_FEED_FILES_SQL).fetchdf()
        assert_same_rows(collect.select_feed_files(spark, d).toPandas(), expected)


def test_stage_counts_agree_with_jobs(spark):
    d = data_dir("sf0.01")
    counts = {r.stage: r.row_count for r in collect.stage_counts(spark, d).collect()}
    assert counts["files_selected"] == collect.select_feed_files(spark, d).count()
    assert counts["files_read"] == collect.archive_status(spark, d).filter(F.col("status") == "ok").count()
    assert counts["events_clean"] == features.clean_events(spark, d).count()
    assert counts["panel_rows"] == features.dense_panel_global(spark, d).count()
    assert counts["labelled_rows"] == history.labelled_rows(spark, d).count()
    assert counts["events_collected"] == collect.collect_frames(spark, d)[0].count()


scored_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from([0.1, 0.2, 0.5, 0.5000000000001, 0.9]),
                                 st.integers(0, 1)), min_size=1, max_size=30)


@hsettings(**SETTINGS)
@given(scored_rows)
def test_auc_matches_pair_count(spark, rows):
    from dyadflow.operators import validation
    df = spark.createDataFrame(rows, "fold int, probability double, label int")
    got = {r.fold: r.auc for r in validation.roc_auc(df).collect()}
    for fold in {r[0] for r in rows}:
        pos = [round(p, 12) for f, p, y in rows if f == fold and y == 1]
        neg = [round(p, 12) for f, p, y in rows if f == fold and y == 0]
        if not pos or not neg:
            assert got[fold] is None
            continue
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert abs(got[fold] - wins / (len(pos) * len(neg))) < 1e-12
