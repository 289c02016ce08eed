"""The stored event table: kept current from run to run, and read by the feature job.

The table at ``root`` is a set of row parts plus a file log. Each run writes one part
with the rows of newly read files, and then commits a new version of the log: every file
of the window with its status, the part that holds its rows and how often the master list
names it. Readers take the rows that the current log points to. So a run reads and writes
only what is new, expired files and days drop out without being rewritten, and a run that
stops before its commit leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import cleaning
from dyadflow.plans import collect as C
from dyadflow.plans import features as FJ
from dyadflow.session import broadcast_if_small, fresh_path, materialize
from dyadflow.sources import archives as A
from dyadflow.sources import manifest as M
from dyadflow.sources.store import FEATURE_TABLE_SCHEMA, commit_next, new_version_id, read_version, write_new
from dyadflow.sources.tables import read_table

log = logging.getLogger(__name__)

FILE_LOG_SCHEMA = ("file_name string, status string, members int, lines bigint, listed bigint, "
                   "part string, complete_since string, window_since string, read_on date")
READ = ("ok", "empty")


def file_log(spark: SparkSession, root: str) -> DataFrame:
    """The files of the current window with their status; empty before the first run."""
    current = read_version(spark, os.path.join(root, "files"), FILE_LOG_SCHEMA)
    return spark.createDataFrame([], FILE_LOG_SCHEMA) if current is None else current


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table as the last run left it."""
    files = file_log(spark, root).filter(F.col("status") == "ok")
    parts = [os.path.join(root, "rows", r["part"]) for r in files.select("part").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], C.EVENT_SCHEMA)
    rows = spark.read.schema(f"file_name string, part string, {C.EVENT_SCHEMA}").parquet(*parts)
    live = files.select("file_name", "part", "window_since", F.explode(F.sequence(F.lit(1), F.col("listed"))).alias("_copy"))
    return (rows.join(broadcast_if_small(live), ["file_name", "part"])
                .filter(F.col("sql_date") >= F.col("window_since")).select(*C.EVENT_COLUMNS))


def advance(spark: SparkSession, manifest: DataFrame, archives: DataFrame, root: str, as_of: dt.date,
            days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Bring the event table at ``root`` to the window of ``as_of``; returns the file log.

    Reads only archives that are not in the table yet, missing and unreadable ones of earlier
    runs included. A file counts as collected only from the day on that its run kept, so a
    window that moves back in time reads its files again."""
    cutoff = settings.cutoff_text(as_of, days_back)
    listed = M.select_feed_files(manifest, as_of, days_back).groupBy("file_name").agg(F.count(F.lit(1)).alias("listed"))
    known = file_log(spark, root).filter(F.col("status").isin(*READ) & (F.col("complete_since") <= cutoff))
    known = known.drop("listed", "window_since")
    named = archives.withColumn("file_name", M.basename("path"))
    fresh = broadcast_if_small(listed.join(known, "file_name", "left_anti").select("file_name"))
    expanded = materialize(C.kept_expansion(A.expand_archives(named.join(fresh, "file_name", "left_semi")), cutoff))
    part = new_version_id("p")
    rows = A.archive_lines(expanded).select(M.basename("path").alias("file_name"), F.lit(part).alias("part"), *C.EVENT_COLUMNS)
    write_new(rows, os.path.join(root, "rows", part))
    read = A.archive_summaries(expanded).select(
        M.basename("path").alias("file_name"), "status", "members", "lines", F.lit(part).alias("part"), F.lit(cutoff).alias("complete_since"), F.lit(as_of).alias("read_on"))
    files = (listed.join(known.unionByName(read), "file_name", "left")
             .select("file_name", F.coalesce("status", F.lit("missing")).alias("status"), "members", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                     "listed", "part", "complete_since", F.lit(cutoff).alias("window_since"), "read_on"))
    commit_next(files, os.path.join(root, "files"))
    current = file_log(spark, root)
    log.info("window since %s: files %s", cutoff, {r["status"]: r["count"] for r in current.groupBy("status").count().collect()})
    return current


RUNS = (dt.date(2024, 3, 31), dt.date(2024, 5, 31), settings.DEFAULT_AS_OF)


def advance_event_window(spark: SparkSession, data_dir: str, table_root: str | None = None,
                         runs: Sequence[dt.date] = RUNS,
                         days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Replay the runs of ``runs`` on one event table and return it as the last one left it.

    Every run but the last sees only what the feed had listed and published by its day."""
    root = table_root or fresh_path(spark, "event_window")
    manifest, archives = read_table(spark, data_dir, "feed_manifest"), read_table(spark, data_dir, "feed_archives")
    for as_of in runs:
        lines, files = manifest, archives
        if as_of != runs[-1]:
            url = M.last_token("line")
            lines = manifest.filter(F.coalesce(F.substring(M.basename(url), 1, 8) <= as_of.strftime("%Y%m%d"), F.lit(False)))
            midnight = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            files = archives.filter(F.col("modification_time") < F.lit(midnight))
        advance(spark, lines, files, root, as_of, days_back)
    return stored_events(spark, root)


def event_table_status(spark: SparkSession, data_dir: str, table_root: str | None = None,
                       runs: Sequence[dt.date] = RUNS, days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Every file of the event table's window after ``runs``: its status, its lines, how often the
    master list names it and the day of the run that read it last (null if it is still missing)."""
    root = table_root or fresh_path(spark, "event_window")
    advance_event_window(spark, data_dir, root, runs, days_back)
    return file_log(spark, root).select("file_name", "status", "lines", "listed", "read_on")


def features_from_collected_events(spark: SparkSession, data_dir: str, work_root: str | None = None,
                                   as_of: dt.date = settings.DEFAULT_AS_OF, days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Collect the feed archives into the event table, then build the feature table from it.

    Both tables have a fixed address below ``work_root`` and one current version there. If
    no event survives the cleaning rules, both stay as they are and the result is empty."""
    root = work_root or fresh_path(spark, "collected")
    found, status = C.collect_frames(spark, data_dir, as_of, days_back)
    found = materialize(found, "collected_events")
    log.info("files: %s", {r["status"]: r["count"] for r in status.groupBy("status").count().collect()})
    if FJ.clean_events_of(_as_feed(found), as_of, days_back).isEmpty():
        log.warning("no event survives; the stored tables stay as they are")
        return spark.createDataFrame([], FEATURE_TABLE_SCHEMA)
    commit_next(found, os.path.join(root, "events"))
    events = read_version(spark, os.path.join(root, "events"), C.EVENT_SCHEMA)
    table = FJ.labelled_features_of(_as_feed(events), "collected events", as_of=as_of, days_back=days_back)
    return FJ.store_features(table, os.path.join(root, "features"))


def _as_feed(events: DataFrame) -> DataFrame:
    """Collected events as feed rows; the collected table keeps no event ids."""
    return events.withColumn("global_event_id", F.lit(None).cast("bigint"))


def resolve_republished_events(spark: SparkSession, data_dir: str, table_root: str | None = None,
                               as_of: dt.date = settings.DEFAULT_AS_OF, days_back: int = settings.DAYS_BACK) -> DataFrame:
    """The event table with one row per event: the version published last, if it passes the cleaning rules.

    ``publications`` counts the times the feed published the event. Of versions published at
    the same time the greatest counts, compared column by column as text."""
    raw = FJ.raw_events(spark, data_dir)
    # First per publication, so an event repeated very often is pre-aggregated and needs no distinct count.
    versions = raw.groupBy("global_event_id", "added_at").agg(F.max(F.struct(*C.EVENT_COLUMNS)).alias("version"))
    current = versions.groupBy("global_event_id").agg(F.max(F.struct("added_at", "version")).alias("last"), F.count(F.lit(1)).alias("publications"))
    kept = cleaning.surviving_rows(current.select("global_event_id", "last.version.*", "publications"), settings.cutoff_text(as_of, days_back))
    events = cleaning.typed_events(kept, keep=["publications"])
    return spark.read.schema(events.schema).parquet(commit_next(events, table_root or fresh_path(spark, "unique_events")))
