"""Collecting the look-back window of watched events from the feed archives.

Flow: pick the window's export files from the master list, expand each
selected archive's first member (once, in Spark tasks), keep lines whose two
actors are watched and whose day text is on or after the cutoff, and store
the event table.  A file the master list names twice contributes twice; a
missing or unreadable file contributes nothing and is reported.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.operators import cleaning
from dyadflow.operators.validation import chronological_index
from dyadflow.plans import features as FJ
from dyadflow.session import broadcast_if_small, fresh_path, materialize
from dyadflow.sources import archives as A
from dyadflow.sources import manifest as M
from dyadflow.sources.store import commit_next, new_version_id, read_table_at, try_read, write_new
from dyadflow.sources.tables import read_table

log = logging.getLogger(__name__)

EVENT_COLUMNS = settings.LAYOUT_FIELDS
EVENT_SCHEMA = ", ".join(f"{c} string" for c in EVENT_COLUMNS)


def _selected(spark: SparkSession, data_dir: str, as_of, days_back) -> DataFrame:
    return M.select_feed_files(read_table(spark, data_dir, "feed_manifest"), as_of, days_back)


def _archives_named(spark: SparkSession, data_dir: str, names: DataFrame) -> DataFrame:
    """Archives whose basename is among ``names.file_name``.

    The feed has 96 files a day, so the names of decades fit a broadcast (its size is
    checked); the archives' contents then stay where they are read."""
    arch = read_table(spark, data_dir, "feed_archives").withColumn("file_name", M.basename("path"))
    return arch.join(broadcast_if_small(names.select("file_name").distinct()), "file_name", "left_semi")


def keep_watched_window(lines: DataFrame, cutoff: str,
                        codes: Sequence[str] = settings.WATCHED_CODES) -> DataFrame:
    """Lines whose two actor fields are watched codes and whose day text is
    on or after the cutoff."""
    return lines.filter(cleaning.watched_rule(codes) & cleaning.since_rule(cutoff))


def kept_expansion(expanded: DataFrame, cutoff: str,
                   codes: Sequence[str] = settings.WATCHED_CODES) -> DataFrame:
    """Status rows plus only the lines a collection keeps, so what is
    materialized is the (small) watched share of the window, not every line."""
    return expanded.filter(F.col("line_no").isNull()
                           | (cleaning.watched_rule(codes) & cleaning.since_rule(cutoff)))


def _status_of(selected: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per distinct selected url: status (missing when no archive), member
    count, line count and how many master-list lines select it."""
    urls = selected.groupBy("url", "file_name").agg(F.count(F.lit(1)).alias("listed"))
    s = summaries.withColumn("file_name", M.basename("path")).drop("path")
    j = urls.join(s, "file_name", "left")
    status = F.coalesce("status", F.lit("missing"))
    return j.select("url", status.alias("status"),
                    F.when(status.isin("ok", "empty"), F.col("members")).cast("int").alias("members"),
                    F.when(status == "ok", F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("lines"),
                    "listed")


@dataclass
class Collected:
    events: DataFrame
    status: DataFrame
    table_path: str | None


def collect_frames(spark: SparkSession, data_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                   days_back: int = settings.DAYS_BACK, layout: Sequence[int] = settings.JOB_LAYOUT):
    """Lazy events and per-file status of one collection run (nothing written)."""
    cutoff = settings.cutoff_text(as_of, days_back)
    selected = _selected(spark, data_dir, as_of, days_back)
    expanded = A.expand_archives(_archives_named(spark, data_dir, selected), layout)
    lines = A.archive_lines(expanded).withColumn("file_name", M.basename("path"))
    kept = keep_watched_window(lines, cutoff)
    events = kept.join(selected.select("file_name"), "file_name").select(*EVENT_COLUMNS)
    return events, _status_of(selected, A.archive_summaries(expanded))


def collect(spark: SparkSession, data_dir: str, table_root: str | None = None,
            as_of: dt.date = settings.DEFAULT_AS_OF, days_back: int = settings.DAYS_BACK,
            layout: Sequence[int] = settings.JOB_LAYOUT, fmt: str = "parquet") -> Collected:
    """Run one collection: expand the selected archives once (stored),
    report every file's status, and write the event table as the current version
    under ``table_root`` (Parquet, or headered CSV with ``fmt="csv"``)
    unless no event survives."""
    cutoff = settings.cutoff_text(as_of, days_back)
    selected = _selected(spark, data_dir, as_of, days_back)
    expanded = materialize(kept_expansion(
        A.expand_archives(_archives_named(spark, data_dir, selected), layout), cutoff))
    lines = A.archive_lines(expanded).withColumn("file_name", M.basename("path"))
    events = lines.join(selected.select("file_name"), "file_name").select(*EVENT_COLUMNS)
    status = _status_of(selected, A.archive_summaries(expanded))
    for r in status.filter(F.col("status") != "ok").collect():
        log.warning("skipped %s: %s", r["url"], r["status"])
    if events.isEmpty():
        return Collected(events, status, None)
    root = table_root or fresh_path(spark, "event_table")
    path = commit_next(events, root, fmt)
    return Collected(read_table_at(spark, path, EVENT_SCHEMA, fmt), status, path)


# ---------------------------------------------------------------- jobs

def select_feed_files(spark: SparkSession, data_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                      days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Export files of the look-back window named by the master list."""
    return _selected(spark, data_dir, as_of, days_back).select("url", "file_date")


def parse_feed_archives(spark: SparkSession, data_dir: str,
                        layout: Sequence[int] = settings.JOB_LAYOUT) -> DataFrame:
    """Every archive's first-member lines, projected to the seven fields."""
    return A.archive_lines(A.expand_archives(read_table(spark, data_dir, "feed_archives"), layout))


def archive_status(spark: SparkSession, data_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                   days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Whether each selected file was fetched and readable, and its lines."""
    selected = _selected(spark, data_dir, as_of, days_back)
    summaries = A.archive_summaries(
        A.expand_archives(_archives_named(spark, data_dir, selected), with_lines=False))
    return _status_of(selected, summaries)


def feed_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: export files listed, fetched, readable and their lines."""
    listed = M.listed_files(read_table(spark, data_dir, "feed_manifest")) \
              .select("url", "file_name", "file_date").distinct()
    summaries = A.archive_summaries(
        A.expand_archives(_archives_named(spark, data_dir, listed), with_lines=False)) \
        .withColumn("file_name", M.basename("path"))
    j = listed.join(summaries, "file_name", "left")
    readable = F.col("status") == "ok"
    return j.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.col("path")).alias("fetched"),
        F.count_if(readable).alias("readable"),
        F.coalesce(F.sum(F.when(readable, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"))


def collect_events(spark: SparkSession, data_dir: str, table_root: str | None = None, **kw) -> DataFrame:
    """Collect the window's watched events and store them as the event table."""
    return collect(spark, data_dir, table_root, **kw).events


def collect_events_codebook_layout(spark: SparkSession, data_dir: str, table_root: str | None = None,
                                   **kw) -> DataFrame:
    """As :func:`collect_events`, reading class, impact score and mentions at
    the public codebook positions."""
    return collect(spark, data_dir, table_root, layout=settings.CODEBOOK_LAYOUT, **kw).events


# ------------------------------------------------------- resumable collection

LEDGER_SCHEMA = "file_name string, status string, members int, lines bigint, batch string"


def _batch_archives(archives: DataFrame, files: DataFrame) -> DataFrame:
    """The archives of ``files`` (``paths``), spread over the cluster.

    The range of paths lets the scan skip files and row groups without any of them.  Neighbours
    are stored together, so without the spread a few tasks would expand the whole batch."""
    paths = files.select(F.explode("paths").alias("path"))
    first, last, n = paths.agg(F.min("path"), F.max("path"), F.count("path")).first()
    found = archives.filter(F.col("path").between(first, last)).join(broadcast_if_small(paths), "path", "left_semi")
    return found.repartition(min(n, 2 * archives.sparkSession.sparkContext.defaultParallelism), "path")


def collect_resumable(spark: SparkSession, data_dir: str, table_root: str | None = None,
                      files_per_batch: int = 64, max_batches: int | None = None,
                      as_of: dt.date = settings.DEFAULT_AS_OF, days_back: int = settings.DAYS_BACK,
                      layout: Sequence[int] = settings.JOB_LAYOUT) -> tuple[DataFrame, DataFrame]:
    """Collect file by file so that a stopped run can be restarted.

    Files that have arrived are processed in batches, by name.  The first batch
    takes ``files_per_batch`` files, and each later one as many as the call has
    finished by then (never fewer than ``files_per_batch``): a long backlog needs
    few batches, and a stop costs no more files than are already stored.  Files
    still missing are reported once the rest is done, and collected by a later
    run, once they are there.  A batch first writes its rows to
    ``rows/batch=<id>`` and then commits by writing its files' status to
    ``ledger/batch=<id>``.  A restart skips every file in the ledger, and
    readers take rows only of committed batches, so rows written by a batch
    that stopped before its commit are ignored and redone: each file's rows
    appear exactly once.  ``max_batches`` bounds the work of one call (the
    rest is left for the next).  Returns the event table so far and the
    ledger (per-file status).
    """
    root = table_root or fresh_path(spark, "resumable_events")
    rows_dir, ledger_dir = os.path.join(root, "rows"), os.path.join(root, "ledger")
    cutoff = settings.cutoff_text(as_of, days_back)
    selected = materialize(_selected(spark, data_dir, as_of, days_back), "selected")
    names = selected.select("file_name").distinct()
    archives = read_table(spark, data_dir, "feed_archives")
    ledger = try_read(spark, ledger_dir, LEDGER_SCHEMA)
    arrived = archives.select(M.basename("path").alias("file_name"), "path").join(names, "file_name", "left_semi")
    if ledger is not None:
        arrived = arrived.join(ledger.select("file_name"), "file_name", "left_anti")
    files = arrived.groupBy("file_name").agg(F.collect_set("path").alias("paths")) \
                   .withColumn("file_date", F.substring("file_name", 1, 8))
    pending = materialize(chronological_index(files, "file_date", "file_name"), "pending")
    waiting, start, done = pending.count(), 0, 0
    while start < waiting and (max_batches is None or done < max_batches):
        end = start + max(files_per_batch, start)
        batch_files = pending.filter(F.col("row_index").between(start, end - 1))
        expanded = materialize(kept_expansion(A.expand_archives(_batch_archives(archives, batch_files), layout), cutoff))
        lines = A.archive_lines(expanded).withColumn("file_name", M.basename("path"))
        rows = lines.join(selected.select("file_name"), "file_name").select(*EVENT_COLUMNS)
        batch = new_version_id("b")
        write_new(rows, os.path.join(rows_dir, f"batch={batch}"))
        summaries = A.archive_summaries(expanded).withColumn("file_name", M.basename("path"))
        status = (batch_files.select("file_name").join(summaries, "file_name", "left")
                  .select("file_name", F.coalesce("status", F.lit("missing")).alias("status"),
                          F.col("members").cast("int"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
        write_new(status, os.path.join(ledger_dir, f"batch={batch}"))
        start, done = end, done + 1
    finished = max_batches is None or done < max_batches
    ledger = try_read(spark, ledger_dir, LEDGER_SCHEMA)
    if ledger is None:
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    events = committed_events(spark, root)
    if not finished:
        return events, ledger
    present = archives.select(M.basename("path").alias("file_name"))
    missing = names.join(present, "file_name", "left_anti").join(ledger, "file_name", "left_anti")
    return events, ledger.unionByName(missing.select(
        "file_name", F.lit("missing").alias("status"), F.lit(None).cast("int").alias("members"),
        F.lit(0).cast("bigint").alias("lines"), F.lit(None).cast("string").alias("batch")))


def committed_events(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows of committed batches only."""
    ledger = try_read(spark, os.path.join(table_root, "ledger"), LEDGER_SCHEMA)
    rows = try_read(spark, os.path.join(table_root, "rows"), EVENT_SCHEMA + ", batch string")
    if ledger is None or rows is None:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return rows.join(ledger.select("batch").distinct(), "batch", "left_semi").select(*EVENT_COLUMNS)


def resume_collect_after_stop(spark: SparkSession, data_dir: str, table_root: str | None = None,
                              files_per_batch: int = 2, max_batches: int | None = None, **kw) -> DataFrame:
    """The resumable collection run to completion (or for ``max_batches``)."""
    return collect_resumable(spark, data_dir, table_root, files_per_batch, max_batches, **kw)[0]


def stage_counts(spark: SparkSession, data_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                 days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Row counts at each stage, from listed files to labelled rows."""
    selected = _selected(spark, data_dir, as_of, days_back)
    cutoff = settings.cutoff_text(as_of, days_back)
    expanded = materialize(kept_expansion(
        A.expand_archives(_archives_named(spark, data_dir, selected)), cutoff))
    events = A.archive_lines(expanded).withColumn("file_name", M.basename("path")) \
              .join(selected.select("file_name"), "file_name")
    status = _status_of(selected, A.archive_summaries(expanded))
    raw = FJ.raw_events(spark, data_dir)
    clean = FJ.clean_events_of(raw, as_of=as_of, days_back=days_back)
    labelled = FJ.labelled_frame_of(raw, as_of=as_of, days_back=days_back)
    stages = [
        ("files_selected", selected.select(F.count(F.lit(1)))),
        ("files_read", status.filter(F.col("status") == "ok").select(F.count(F.lit(1)))),
        ("events_collected", events.select(F.count(F.lit(1)))),
        ("events_clean", clean.select(F.count(F.lit(1)))),
        ("panel_rows", labelled.select(F.count(F.lit(1)))),
        ("labelled_rows", labelled.select(F.count("label"))),
    ]
    out = None
    for name, df in stages:
        one = df.select(F.lit(name).alias("stage"), F.col(df.columns[0]).cast("bigint").alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out
