"""Continuous ingest of the event feed and of feed archives.

Each job is a Structured Streaming query with a checkpoint, so a stopped
and restarted job resumes from its last committed offsets:

* cleaned events are appended through the file sink, whose commit log makes
  every micro-batch visible exactly once;
* the daily rollup is a stateful aggregation without a watermark (a late
  row, however late, updates its own day; the state holds one row per day
  and pair), merged into a versioned table after every micro-batch;
* archives are expanded once per micro-batch and their kept lines and file
  statuses are committed as that batch's version of two append-only tables;
  a replayed batch writes a second attempt of the same version, and readers
  take one attempt per version.

``run_available`` drives a query with the available-now trigger: it
processes everything that has arrived, in micro-batches, and stops.  Pass
``every`` to the builders to run them continuously on a processing-time
trigger instead (for example every 15 minutes, the feed's publishing
interval).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dyadflow import settings
from dyadflow.operators import cleaning, panel
from dyadflow.session import fresh_path, ship_package
from dyadflow.sources import archives as A
from dyadflow.sources.store import commit_version, read_committed, read_version
from dyadflow.sources.tables import SCHEMAS, table_path

ROLLUP_SUMS_SCHEMA = ("event_date date, pair_id string, total_events bigint, conflict_events bigint, "
                      "sum_goldstein double, sum_tone double, total_mentions double")
CLEAN_SCHEMA = ("global_event_id bigint, event_date date, actor1 string, actor2 string, quad_class double, "
                "goldstein double, mentions double, tone double")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files as a stream, oldest file first.

    ``path`` is a folder the files land in, or one Parquet file, which is
    streamed by watching its folder for that file name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Process everything available now, in micro-batches, then stop; or,
    with ``every`` (such as ``"15 minutes"``), start a continuously running
    query on that processing-time trigger and return its handle."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return None


# ------------------------------------------------------------ clean events

def ingest_events(source: DataFrame, sink: str, checkpoint: str, cutoff: str,
                  codes: Sequence[str] = settings.WATCHED_CODES, every: str | None = None):
    """Clean streaming feed rows and append them to the event table at ``sink``."""
    clean = cleaning.clean_events(source, cutoff, codes)
    return run_available(clean.writeStream.format("parquet").option("path", sink).outputMode("append"),
                         checkpoint, every)


def stream_ingest_events(spark: SparkSession, data_dir: str, work_root: str | None = None,
                         files_per_batch: int | None = None, as_of=settings.DEFAULT_AS_OF,
                         days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Clean the feed as it arrives and append to an event table; returns the
    table (restarting with the same ``work_root`` resumes where it stopped)."""
    root = work_root or fresh_path(spark, "stream_events")
    sink, ckpt = os.path.join(root, "events"), os.path.join(root, "checkpoint")
    source = stream_table(spark, table_path(data_dir, "news_events"), SCHEMAS["news_events"], files_per_batch)
    ingest_events(source, sink, ckpt, settings.cutoff_text(as_of, days_back))
    return spark.read.schema(CLEAN_SCHEMA).parquet(sink)


# ------------------------------------------------------------ daily rollup

def merge_updates(table_root: str, schema: str = ROLLUP_SUMS_SCHEMA, keys: Sequence[str] = ("event_date", "pair_id")):
    """A ``foreachBatch`` function that replaces the updated keys in the table at ``table_root``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_version(batch.sparkSession, table_root, schema)
        # Read twice below; without this the stateful aggregation would run twice.
        merged = batch.persist()
        try:
            if current is not None:
                merged = current.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
            commit_version(merged, table_root, batch_id + 1)
        finally:
            batch.unpersist()
    return merge


def maintain_rollup(source: DataFrame, table_root: str, checkpoint: str, cutoff: str,
                    every: str | None = None):
    """Keep per-(day, pair) sums current as rows arrive.

    The aggregation runs in update mode: each micro-batch emits the full new
    sums of the keys it touched, which replace those keys in the stored
    table.  No watermark is set, so rows of any lateness are counted."""
    sums = panel.daily_sums(cleaning.clean_events(source, cutoff))
    return run_available(sums.writeStream.outputMode("update").foreachBatch(merge_updates(table_root)),
                         checkpoint, every)


def stream_daily_rollup(spark: SparkSession, data_dir: str, work_root: str | None = None,
                        files_per_batch: int | None = None, as_of=settings.DEFAULT_AS_OF,
                        days_back: int = settings.DAYS_BACK) -> DataFrame:
    """The per-day, per-pair rollup maintained from the feed stream."""
    root = work_root or fresh_path(spark, "stream_rollup")
    table, ckpt = os.path.join(root, "rollup"), os.path.join(root, "checkpoint")
    source = stream_table(spark, table_path(data_dir, "news_events"), SCHEMAS["news_events"], files_per_batch)
    maintain_rollup(source, table, ckpt, settings.cutoff_text(as_of, days_back))
    sums = read_version(spark, table, ROLLUP_SUMS_SCHEMA)
    if sums is None:
        sums = spark.createDataFrame([], ROLLUP_SUMS_SCHEMA)
    return panel.sums_to_rollup(sums)


# ------------------------------------------------------------ archives

LINE_SCHEMA = "path string, line_no int, " + ", ".join(f"{f} string" for f in settings.LAYOUT_FIELDS)
STATUS_SCHEMA = "path string, status string, members int, lines bigint"


def _commit_archive_batch(root: str, cutoff: str, codes: Sequence[str]):
    def commit(batch: DataFrame, batch_id: int) -> None:
        expanded = batch.persist()
        try:
            kept = A.archive_lines(expanded).filter(cleaning.watched_rule(codes) & cleaning.since_rule(cutoff))
            commit_version(kept, os.path.join(root, "lines"), batch_id)
            commit_version(A.archive_summaries(expanded), os.path.join(root, "status"), batch_id)
        finally:
            expanded.unpersist()
    return commit


def ingest_archives(source: DataFrame, root: str, checkpoint: str, cutoff: str,
                    layout: Sequence[int] = settings.JOB_LAYOUT,
                    codes: Sequence[str] = settings.WATCHED_CODES, every: str | None = None):
    """Expand arriving archives once per micro-batch and commit their kept
    lines and file statuses under the batch id."""
    ship_package(source.sparkSession)
    expanded = A.expand_archives(source, layout)
    return run_available(expanded.writeStream.foreachBatch(_commit_archive_batch(root, cutoff, codes)),
                         checkpoint, every)


def stream_collect_archives(spark: SparkSession, data_dir: str, work_root: str | None = None,
                            files_per_batch: int | None = None, as_of=settings.DEFAULT_AS_OF,
                            days_back: int = settings.DAYS_BACK) -> DataFrame:
    """Watched lines of the look-back window from archives as they arrive,
    with their path and line number."""
    root = work_root or fresh_path(spark, "stream_archives")
    ckpt = os.path.join(root, "checkpoint")
    source = stream_table(spark, table_path(data_dir, "feed_archives"), SCHEMAS["feed_archives"], files_per_batch)
    ingest_archives(source, os.path.join(root, "out"), ckpt, settings.cutoff_text(as_of, days_back))
    return read_committed(spark, os.path.join(root, "out", "lines"), LINE_SCHEMA)


def archive_statuses(spark: SparkSession, work_root: str) -> DataFrame:
    """Per-file status reported by :func:`stream_collect_archives`."""
    return read_committed(spark, os.path.join(work_root, "out", "status"), STATUS_SCHEMA)
