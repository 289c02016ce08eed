"""The alert log equals scoring each day's state on its own, however the stream is cut."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import report
from dyadflow.plans import features, scoring
from dyadflow.streaming import alerts
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FIRST, LAST = dt.date(2024, 6, 21), dt.date(2024, 6, 30)


def test_alerts_are_logged_without_hindsight(spark, scratch):
    d = data_dir("sf0.01")
    for name in ("tree_nodes", "model_features"):
        spark.read.parquet(os.path.join(d, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    start = F.lit(FIRST.isoformat()).cast("timestamp")
    events = features.raw_events(spark, d).withColumn("added_at", F.greatest("added_at", start))
    folder, root = os.path.join(scratch, "news_events.parquet"), os.path.join(scratch, "work")
    # The second cut lies within a day, the third run brings nothing new.
    cuts = ["2024-06-01", "2024-06-24 00:00:00", "2024-06-26 10:00:00", "2024-06-26 10:00:00", "2024-07-02"]
    for lo, hi in zip(cuts, cuts[1:]):
        part = events.where((F.col("added_at") >= F.lit(lo).cast("timestamp")) & (F.col("added_at") < F.lit(hi).cast("timestamp")))
        part.write.mode("append").parquet(folder)
        got = alerts.live_alert_log(spark, scratch, root)

    model, before, expected = scoring.stored_model(spark, d), set(), []
    for n in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=n)
        known = events.where(F.col("added_at") < F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp"))
        today = report.latest_snapshot(scoring.scored_features(features.feature_table_of(known), model))
        rows = today.where(F.col("probability") > settings.ALERT_LEVEL).select("pair_id", "event_date", "probability").collect()
        expected += [(day, *r) for r in rows if r.pair_id not in before]
        before = {r.pair_id for r in rows}
    assert len({e[0] for e in expected}) > 1
    assert_same_rows(got.toPandas(), spark.createDataFrame(expected, alerts.ALERT_SCHEMA).toPandas())
    assert_same_rows(alerts.live_alert_log(spark, scratch).toPandas(), got.toPandas())


def test_no_events_raise_no_alert(spark, scratch):
    d = data_dir("sf0.001")
    for name in ("tree_nodes", "model_features"):
        spark.read.parquet(os.path.join(d, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    features.raw_events(spark, d).where("false").write.parquet(os.path.join(scratch, "news_events.parquet"))
    assert alerts.live_alert_log(spark, scratch).count() == 0
