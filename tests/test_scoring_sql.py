"""Stored-model scoring and report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from dyadflow.plans import scoring as J
from dyadflow.plans import scoring_sql as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    ("score_panel", S.SCORE_PANEL_SQL),
    ("latest_snapshot_scores", S.LATEST_SNAPSHOT_SCORES_SQL),
    ("risk_kpis", S.RISK_KPIS_SQL),
    ("top_risk", S.TOP_RISK_SQL),
    ("threat_tier", S.THREAT_TIER_SQL),
    ("risk_watchlist", S.RISK_WATCHLIST_SQL),
    ("daily_top_risk", S.DAILY_TOP_RISK_SQL),
    ("alert_day_counts", S.ALERT_DAY_COUNTS_SQL),
    ("tier_transitions", S.TIER_TRANSITIONS_SQL),
    ("pair_history", S.PAIR_HISTORY_SQL),
    ("roc_auc_by_fold", S.ROC_AUC_BY_FOLD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    actual = getattr(J, name)(spark, d).toPandas()
    expected = duck_for(d).execute(sql).fetchdf()
    assert_same_rows(actual, expected)
