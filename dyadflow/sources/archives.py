"""Expanding zipped feed archives into event lines.

An archive is one row of a binary-file table (path, modification time,
length, content), as ``spark.read.format("binaryFile")`` returns it.  ZIPs
do not split, so each archive is read whole by one task; a task handles the
archives of its input split and yields one Arrow batch per archive, so
memory stays bounded by the largest file.

One pass gives both the event lines and one status row per archive:
``ok``, ``empty`` (first member has no line) or ``unreadable`` (not a ZIP,
damaged, or no member).  A bad file yields its status row and no lines; the
job goes on.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.session import ship_package

FIELDS = settings.LAYOUT_FIELDS
EXPANDED_SCHEMA = ("path string, status string, members int, lines bigint, line_no int, "
                   + ", ".join(f"{f} string" for f in FIELDS))


def read_first_member(content: bytes | None) -> tuple[str, int | None, bytes]:
    """Status, member count and the bytes of the first member."""
    if content is None:
        return "unreadable", None, b""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = z.namelist()
            if not names:
                return "unreadable", None, b""
            data = z.read(names[0])
            return ("ok" if data else "empty"), len(names), data
    except Exception:
        return "unreadable", None, b""


def split_lines(data: bytes) -> list[str]:
    """Newline-separated lines; a final newline does not start a line."""
    if not data:
        return []
    text = data.decode("utf-8", errors="replace")
    lines = text.split("\n")
    if text.endswith("\n"):
        lines.pop()
    return lines


def project_fields(lines: Sequence[str], positions: Sequence[int]) -> dict[str, pd.Series]:
    """Tab-separated fields at ``positions``; empty or absent fields are null."""
    parts = pd.Series(list(lines), dtype=object).str.split("\t")
    out = {}
    for name, pos in zip(FIELDS, positions):
        col = parts.str[pos]
        out[name] = col.where(col.notna() & (col != ""), None)
    return out


def count_lines(data: bytes) -> int:
    """Number of lines without decoding; a final newline adds no line."""
    if not data:
        return 0
    return data.count(b"\n") + (0 if data.endswith(b"\n") else 1)


def _expand(batches: Iterator[pd.DataFrame], positions: Sequence[int], with_lines: bool):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            status, members, data = read_first_member(content)
            lines = split_lines(data) if with_lines and status == "ok" else []
            n_lines = len(lines) if with_lines else count_lines(data)
            if status == "ok" and n_lines == 0:
                status = "empty"
            summary = {"path": [path], "status": [status], "members": [members],
                       "lines": [n_lines], "line_no": [None]}
            summary.update({f: [None] for f in FIELDS})
            yield pd.DataFrame(summary).astype({"members": "Int32", "line_no": "Int32"})
            if with_lines and lines:
                n = len(lines)
                rows = {"path": [path] * n, "status": [None] * n, "members": [None] * n,
                        "lines": [None] * n, "line_no": range(1, n + 1)}
                rows.update(project_fields(lines, positions))
                yield pd.DataFrame(rows).astype({"members": "Int32", "lines": "Int64", "line_no": "Int32"})


def expand_archives(archives: DataFrame, layout: Sequence[int] = settings.JOB_LAYOUT,
                    with_lines: bool = True) -> DataFrame:
    """One status row per archive (``line_no`` null) plus, when
    ``with_lines``, one row per line of its first member with the seven
    fields at ``layout``'s positions as raw text."""
    ship_package(archives.sparkSession)
    positions = tuple(layout)
    return archives.select("path", "content").mapInPandas(
        lambda it: _expand(it, positions, with_lines), EXPANDED_SCHEMA)


def archive_lines(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("line_no").isNotNull()).select("path", "line_no", *FIELDS)


def archive_summaries(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("line_no").isNull()).select("path", "status", "members", "lines")
