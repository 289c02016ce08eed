"""Selecting feed files from the feed's master list.

Each master-list line is ``SIZE MD5 URL``; the URL's basename starts with
the file's ``yyyyMMddHHmmss`` slot.  Selection is a filter over a text
DataFrame, so it runs wherever the list is read from (a table, or
``spark.read.text`` over the downloaded list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadflow import settings


def last_token(line: str | Column) -> Column:
    """Last whitespace-separated token of a line (null for a blank line)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.nullif(F.regexp_extract(c, r"(\S+)\s*$", 1), F.lit(""))


def basename(path: str | Column) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def listed_files(lines: DataFrame, marker: str = settings.EXPORT_MARKER, line: str = "line") -> DataFrame:
    """Lines naming a file of the marker's kind with an all-digit day: one row
    per line (repeats kept) with ``url``, ``file_date`` and ``file_name``."""
    url = last_token(line)
    named = (lines.filter(F.col(line).contains(marker))
                  .select(url.alias("url"))
                  .filter(F.col("url").isNotNull())
                  .withColumn("file_name", basename("url"))
                  .withColumn("file_date", F.substring("file_name", 1, 8)))
    return named.filter(F.col("file_date").rlike(r"^[0-9]+$"))


def select_feed_files(lines: DataFrame, as_of=settings.DEFAULT_AS_OF, days_back: int = settings.DAYS_BACK,
                      marker: str = settings.EXPORT_MARKER, line: str = "line") -> DataFrame:
    """Files of the look-back window: ``file_date >= cutoff`` as text, with
    no upper bound (a later file can still hold events of the window)."""
    cutoff = settings.cutoff_text(as_of, days_back)
    return listed_files(lines, marker, line).filter(F.col("file_date") >= F.lit(cutoff))
