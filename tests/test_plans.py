"""Physical-plan checks: what makes the jobs hold up on a large feed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dyadflow.operators import cleaning, panel, windows
from dyadflow.plans import features, history, scoring
from tests.conftest import data_dir

CUTOFF = "20240102"


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cleaning_filters_reach_the_scan(spark):
    raw = features.raw_events(spark, data_dir("sf0.01"))
    plan = plan_text(panel.daily_rollup(cleaning.clean_events(raw, CUTOFF)))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "In(actor1_code" in pushed and "In(actor2_code" in pushed
    assert "GreaterThanOrEqual(sql_date,20240102)" in pushed
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "source_url" not in schema and "added_at" not in schema


def test_rollup_aggregates_before_the_shuffle(spark):
    raw = features.raw_events(spark, data_dir("sf0.01"))
    plan = plan_text(panel.daily_rollup(cleaning.clean_events(raw, CUTOFF)))
    body = plan.split("\n\n")[0]
    order = [line for line in body.splitlines() if "HashAggregate" in line or "Exchange" in line]
    assert len(order) >= 3 and "HashAggregate" in order[-1] and "Exchange" in order[-2]
    assert "partial_count" in plan


def test_windows_are_partitioned_by_pair(spark):
    raw = features.raw_events(spark, data_dir("sf0.01"))
    dense = panel.dense_panel_global(panel.daily_rollup(cleaning.clean_events(raw, CUTOFF)))
    plan = plan_text(windows.feature_columns(dense))
    specs = re.findall(r"windowspecdefinition\(([^,]+),", plan)
    assert specs and all("pair_id" in s for s in specs)


@pytest.mark.parametrize("job", [features.build_feature_table, history.feed_repeats_report,
                                 history.late_event_profile, scoring.score_panel])
def test_no_row_at_a_time_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan


def test_event_feed_scanned_once_by_feature_job(spark):
    # The rollup is stored once; the panel, thresholds and labels read it.
    raw = features.raw_events(spark, data_dir("sf0.01"))
    rollup = features.rollup_of(raw)
    plan = plan_text(windows.feature_columns(panel.dense_panel_global(rollup)))
    assert "news_events" not in plan
