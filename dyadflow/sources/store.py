"""Durable tables the jobs write: one new folder per write, never
overwritten in place, so a reader always sees a complete version and no job
deletes data it did not just create."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as _F


def new_version_id(prefix: str = "v") -> str:
    """A fresh identifier that partition discovery reads as text."""
    return f"{prefix}{uuid.uuid4().hex}"


def try_read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or ``None`` when it does not exist yet."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` to a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


# ----------------------------------------------------------- versioned tables
#
# A versioned table is a folder with ``data/version=<n>/attempt=<id>`` parts
# and a commit log ``_log/version=<n>/attempt=<id>``.  A version counts only
# once its log record exists, so a write that stopped half way is never
# read; replaying the same version (as a restarted micro-batch does) writes a
# second attempt with the same content, and readers take one attempt.

_LOG_SCHEMA = "version bigint, attempt string"


def commit_version(df: DataFrame, root: str, version: int, fmt: str = "parquet") -> str:
    """Write ``df`` as ``version`` of the table at ``root`` and commit it."""
    attempt = new_version_id("a")
    part = os.path.join(root, "data", f"version={version}", f"attempt={attempt}")
    write_table(df, part, fmt)
    spark = df.sparkSession
    spark.createDataFrame([(int(version), attempt)], _LOG_SCHEMA).coalesce(1) \
         .write.mode("errorifexists").parquet(os.path.join(root, "_log", f"version={version}", f"attempt={attempt}"))
    return part


def commit_next(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Commit ``df`` as the new current version of the table at ``root``."""
    head = latest_version(df.sparkSession, root)
    return commit_version(df, root, 0 if head is None else head[0] + 1, fmt)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, attempt) of the newest committed version, or ``None``."""
    log = try_read(spark, os.path.join(root, "_log"), "version bigint, attempt string")
    if log is None:
        return None
    row = log.groupBy("version").agg(_F.min("attempt").alias("attempt")) \
             .orderBy(_F.desc("version")).first()
    return None if row is None else (int(row["version"]), row["attempt"])


def read_version(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of the table at ``root``."""
    head = latest_version(spark, root)
    if head is None:
        return None
    version, attempt = head
    part = os.path.join(root, "data", f"version={version}", f"attempt={attempt}")
    return spark.read.parquet(part) if schema is None else read_table_at(spark, part, schema, fmt)


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every committed version of an append-only table (one attempt each),
    as one DataFrame; empty when nothing is committed yet."""
    log = try_read(spark, os.path.join(root, "_log"), _LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], schema)
    heads = log.groupBy("version").agg(_F.min("attempt").alias("attempt")).collect()
    paths = [os.path.join(root, "data", f"version={r['version']}", f"attempt={r['attempt']}") for r in heads]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# ------------------------------------------------------ exchange formats

EVENT_TABLE_SCHEMA = ("sql_date string, actor1_code string, actor2_code string, quad_class string, "
                      "goldstein string, num_mentions string, avg_tone string")
FEATURE_TABLE_SCHEMA = ("event_date date, pair_id string, total_events bigint, conflict_events bigint, "
                        "avg_goldstein double, avg_tone double, total_mentions double, events_3d_sum bigint, "
                        "events_7d_sum bigint, events_14d_sum bigint, tone_7d_mean double, "
                        "goldstein_7d_mean double, goldstein_momentum double, tone_7d_std double, "
                        "baseline_weekly double, label int")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a table to a new folder as Parquet (default) or headered CSV."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def read_table_at(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with its declared schema;
    dates in CSV are ``yyyy-MM-dd`` and every column type is fixed, never
    inferred."""
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown format {fmt!r}")
