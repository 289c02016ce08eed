"""Event-level jobs on a feed with a hot pair and a hot event id."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dyadflow.plans import feature_sql, features, history, history_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def hot_feed(tmp_path_factory):
    """A made-up feed: RUS/UKR holds about 40% of rows and one event id is
    re-published hundreds of times with changing mentions."""
    rng = random.Random(11)
    codes = ["ISR", "IRN", "RUS", "UKR", "IND", "PAK", "CHN", "TWN", "USA"]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(6000):
        if rng.random() < 0.4:
            a, b = rng.sample(["RUS", "UKR"], 2)
        else:
            a, b = rng.choice(codes), rng.choice(codes)
        day = dt.date(2024, 1, 2) + dt.timedelta(days=rng.randrange(60))
        added = start + dt.timedelta(days=(day - dt.date(2024, 1, 1)).days + rng.randrange(3), minutes=15 * rng.randrange(96))
        event_id = 7 if i % 15 == 0 else 1000 + i
        rows.append((event_id, day.strftime("%Y%m%d"), a, b, str(rng.randint(1, 4)), f"{rng.uniform(-10, 10):.1f}",
                     str(rng.randint(1, 20)), f"{rng.uniform(-8, 4):.6f}", added,
                     added.strftime("%Y%m%d%H%M%S") + ".export.CSV.zip", "https://example.invalid/a"))
    rows += rows[:300]
    names = ["global_event_id", "sql_date", "actor1_code", "actor2_code", "quad_class", "goldstein",
             "num_mentions", "avg_tone", "added_at", "source_file", "source_url"]
    table = pa.table({n: [r[k] for r in rows] for k, n in enumerate(names)})
    folder = tmp_path_factory.mktemp("hot")
    pq.write_table(table, os.path.join(folder, "news_events.parquet"))
    return str(folder)


CASES = [
    ("daily_rollup", features.daily_rollup, feature_sql.DAILY_ROLLUP_SQL),
    ("build_feature_table", features.build_feature_table, feature_sql.BUILD_FEATURE_TABLE_SQL),
    ("pair_activity_summary", history.pair_activity_summary, history_sql.PAIR_ACTIVITY_SUMMARY_SQL),
    ("late_event_profile", history.late_event_profile, history_sql.LATE_EVENT_PROFILE_SQL),
    ("feed_repeats_report", history.feed_repeats_report, history_sql.FEED_REPEATS_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_keys_match_sql(spark, hot_feed, name, job, sql):
    assert_same_rows(job(spark, hot_feed).toPandas(), duck_for(hot_feed).execute(sql).fetchdf())
