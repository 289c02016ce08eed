"""Feature and label jobs against their reference SQL, on the scale-0.01
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dyadflow.plans import feature_sql as S
from dyadflow.plans import features as J
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    ("clean_events", S.CLEAN_EVENTS_SQL),
    ("filter_watched_actors", S.FILTER_WATCHED_ACTORS_SQL),
    ("filter_since", S.FILTER_SINCE_SQL),
    ("cleaning_report", S.CLEANING_REPORT_SQL),
    ("pair_events", S.PAIR_EVENTS_SQL),
    ("daily_rollup", S.DAILY_ROLLUP_SQL),
    ("dense_panel_global", S.DENSE_PANEL_GLOBAL_SQL),
    ("dense_panel_per_pair", S.DENSE_PANEL_PER_PAIR_SQL),
    ("rolling_event_sums", S.ROLLING_EVENT_SUMS_SQL),
    ("rolling_means", S.ROLLING_MEANS_SQL),
    ("goldstein_momentum", S.GOLDSTEIN_MOMENTUM_SQL),
    ("tone_volatility", S.TONE_VOLATILITY_SQL),
    ("weekly_baseline", S.WEEKLY_BASELINE_SQL),
    ("forward_outcomes", S.FORWARD_OUTCOMES_SQL),
    ("multi_window_features", S.MULTI_WINDOW_FEATURES_SQL),
    ("long_baselines", S.LONG_BASELINES_SQL),
    ("global_thresholds", S.GLOBAL_THRESHOLDS_SQL),
    ("label_breakout", S.LABEL_BREAKOUT_SQL),
    ("label_hostility", S.LABEL_HOSTILITY_SQL),
    ("escalation_labels", S.ESCALATION_LABELS_SQL),
    ("fixed_breakout_label", S.FIXED_BREAKOUT_LABEL_SQL),
    ("tone_crash_label", S.TONE_CRASH_LABEL_SQL),
    ("legacy_escalation_labels", S.LEGACY_ESCALATION_LABELS_SQL),
    ("sigma_label", S.SIGMA_LABEL_SQL),
    ("build_feature_table", S.BUILD_FEATURE_TABLE_SQL),
    ("base_rate", S.BASE_RATE_SQL),
    ("class_distribution", S.CLASS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    actual = getattr(J, name)(spark, d).toPandas()
    expected = duck_for(d).execute(sql).fetchdf()
    assert_same_rows(actual, expected)
