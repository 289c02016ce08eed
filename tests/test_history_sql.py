"""Summary and validation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from dyadflow.plans import history as J
from dyadflow.plans import history_sql as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    ("pair_stats", S.PAIR_STATS_SQL),
    ("chronological_index", S.CHRONOLOGICAL_INDEX_SQL),
    ("walk_forward_folds", S.WALK_FORWARD_FOLDS_SQL),
    ("walk_forward_folds_by_date", S.WALK_FORWARD_FOLDS_BY_DATE_SQL),
    ("escalation_episodes", S.ESCALATION_EPISODES_SQL),
    ("peak_conflict_days", S.PEAK_CONFLICT_DAYS_SQL),
    ("pair_activity_summary", S.PAIR_ACTIVITY_SUMMARY_SQL),
    ("late_event_profile", S.LATE_EVENT_PROFILE_SQL),
    ("label_backtest", S.LABEL_BACKTEST_SQL),
    ("feed_repeats_report", S.FEED_REPEATS_REPORT_SQL),
    ("label_rule_agreement", S.LABEL_RULE_AGREEMENT_SQL),
    ("weekly_rollup", S.WEEKLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    actual = getattr(J, name)(spark, d).toPandas()
    expected = duck_for(d).execute(sql).fetchdf()
    assert_same_rows(actual, expected)
