"""A log of alerts as they were raised, kept while the feed arrives.

Every alert rests only on what was published by the end of its day: the last event day,
windows, thresholds and pair statistics of that state. The stream keeps small sums per
publication day, event day and pair. Once rows of a later day arrive, a day is closed: it is
scored and appended to the log, whose version number is that day. A replayed micro-batch finds
its days logged already, so none is lost or repeated. Files must arrive in publication order;
rows that are published for a closed day after all count from the next open day on.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import utc_day
from dyadflow.operators import cleaning, labels, panel, summaries, trees, windows
from dyadflow.plans.scoring import stored_model
from dyadflow.session import fresh_path, materialize
from dyadflow.sources.store import commit_version, latest_version, read_committed, read_version
from dyadflow.sources.tables import SCHEMAS, table_path
from dyadflow.streaming import feed

SUMS_SCHEMA = feed.ROLLUP_SUMS_SCHEMA + ", added_on date"
ALERT_SCHEMA = "alert_date date, pair_id string, event_date date, probability double"
EPOCH = dt.date(1970, 1, 1)
DAY = dt.timedelta(days=1)


def days_on_alert(sums: DataFrame, model: trees.TreeModel | trees.StoredModel, first: dt.date, last: dt.date,
                  alert: float = settings.ALERT_LEVEL) -> DataFrame:
    """Pairs whose risk was above ``alert`` at the end of each day from ``first`` to ``last``."""
    rollup = materialize(panel.rollup_as_known(sums, first, last), "known_rollup")
    windowed = materialize(windows.feature_columns(panel.dense_panel_as_known(rollup)), "known_panel")
    labelled = labels.labels_as_known(windowed)
    today = labelled.filter(F.col("event_date") == F.col("last_date"))
    scored = trees.score(summaries.attach_pair_stats(today, summaries.pair_stats(labelled)), model)
    return scored.filter(F.col("probability") > F.lit(alert)).select(
        F.col("pair_id.known_on").alias("alert_date"), F.col("pair_id.pair_id").alias("pair_id"), "event_date", "probability")


def alerts_raised(on_alert: DataFrame) -> DataFrame:
    """The first day of every run of days that a pair was on alert."""
    day_before = on_alert.select(F.date_add("alert_date", 1).alias("alert_date"), "pair_id")
    return on_alert.join(day_before, ["alert_date", "pair_id"], "left_anti").select("alert_date", "pair_id", "event_date", "probability")


def _last_day(sums: DataFrame | None) -> dt.date | None:
    return None if sums is None else sums.agg(F.max("added_on")).first()[0]


def _first_open_day(spark: SparkSession, log_root: str, sums: DataFrame) -> dt.date:
    head = latest_version(spark, log_root)
    return sums.agg(F.min("added_on")).first()[0] if head is None else EPOCH + DAY * (head[0] + 1)


def follow_alerts(source: DataFrame, root: str, cutoff: str, model: trees.TreeModel,
                  alert: float = settings.ALERT_LEVEL, every: str | None = None):
    """Keep the sums and the log below ``root`` current while feed rows arrive from ``source``."""
    sums_root, log_root = os.path.join(root, "sums"), os.path.join(root, "log")
    merge = feed.merge_updates(sums_root, SUMS_SCHEMA, ("event_date", "pair_id", "added_on"))

    def step(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        spark = batch.sparkSession
        sums = read_version(spark, sums_root, SUMS_SCHEMA)
        newest = _last_day(sums)
        if newest is not None:
            first, closed = _first_open_day(spark, log_root, sums), newest - DAY
            if first <= closed:
                commit_version(days_on_alert(sums, model, first, closed, alert), log_root, (closed - EPOCH).days)

    clean = cleaning.typed_events(cleaning.surviving_rows(source.filter(F.col("added_at").isNotNull()), cutoff),
                                  keep=[utc_day("added_at").alias("added_on")])
    sums = panel.daily_sums(clean, also_by=["added_on"])
    return feed.run_available(sums.writeStream.outputMode("update").foreachBatch(step), os.path.join(root, "checkpoint"), every)


def live_alert_log(spark: SparkSession, data_dir: str, work_root: str | None = None, files_per_batch: int | None = None,
                   as_of: dt.date = settings.DEFAULT_AS_OF, days_back: int = settings.DAYS_BACK,
                   alert: float = settings.ALERT_LEVEL) -> DataFrame:
    """Every alert as it was raised at the end of its day, without hindsight.

    Runs once over what has arrived; a later run with the same ``work_root`` resumes. The last
    day may still grow, so it is scored for the result but not yet logged."""
    root = work_root or fresh_path(spark, "alerts")
    model = stored_model(spark, data_dir)
    source = feed.stream_table(spark, table_path(data_dir, "news_events"), SCHEMAS["news_events"], files_per_batch)
    follow_alerts(source, root, settings.cutoff_text(as_of, days_back), model, alert)
    on_alert = read_committed(spark, os.path.join(root, "log"), ALERT_SCHEMA)
    sums = read_version(spark, os.path.join(root, "sums"), SUMS_SCHEMA)
    today = _last_day(sums)
    if today is not None:
        on_alert = on_alert.unionByName(days_on_alert(sums, model, today, today, alert))
    return alerts_raised(materialize(on_alert, "on_alert"))
