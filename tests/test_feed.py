"""Feed-file selection, archive expansion and collection."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.plans import collect
from dyadflow.sources import archives as A
from dyadflow.sources import manifest as M
from tests.conftest import data_dir


def test_manifest_selection_golden(spark):
    # Made-up master-list lines for the test.
    lines = ["10 aa file:///x/20240103000000.export.CSV.zip",
             "10 bb file:///x/20240102234500.export.CSV.zip",
             "10 cc file:///x/20240104000000.mentions.CSV.zip",
             "10 dd file:///x/latest00.export.CSV.zip",
             "", "   ",
             "10 aa file:///x/20240103000000.export.CSV.zip",
             "file:///x/20240105000000.export.CSV.zip"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = M.select_feed_files(df, as_of=dt.date(2024, 1, 10), days_back=7).select("url", "file_date").collect()
    assert sorted((r.url, r.file_date) for r in got) == [
        ("file:///x/20240103000000.export.CSV.zip", "20240103"),
        ("file:///x/20240103000000.export.CSV.zip", "20240103"),
        ("file:///x/20240105000000.export.CSV.zip", "20240105")]


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _line(values: dict[int, str], n: int = 61) -> str:
    return "\t".join(values.get(i, "") for i in range(n))


def test_expand_archives_statuses_and_fields(spark):
    # Field i of the first row holds the text of i, to check both layouts.
    full = "\t".join(str(i) for i in range(61))
    short = "\t".join(str(i) for i in range(20))
    good = _zip([("a.CSV", (full + "\n" + short + "\n").encode())])
    two = _zip([("b.CSV", (full + "\n").encode()), ("b.bak", b"ignored\n")])
    no_newline = _zip([("c.CSV", full.encode())])
    empty = _zip([("d.CSV", b"")])
    truncated = good[: len(good) // 2]
    rows = [("p/good", good), ("p/two", two), ("p/nonl", no_newline), ("p/empty", empty),
            ("p/trunc", truncated), ("p/html", b"<html>error</html>")]
    df = spark.createDataFrame(rows, "path string, content binary")
    expanded = A.expand_archives(df).cache()
    status = {r.path: (r.status, r.members, r.lines) for r in A.archive_summaries(expanded).collect()}
    assert status == {"p/good": ("ok", 1, 2), "p/two": ("ok", 2, 1), "p/nonl": ("ok", 1, 1),
                      "p/empty": ("empty", 1, 0), "p/trunc": ("unreadable", None, 0),
                      "p/html": ("unreadable", None, 0)}
    lines = {(r.path, r.line_no): r for r in A.archive_lines(expanded).collect()}
    assert set(lines) == {("p/good", 1), ("p/good", 2), ("p/two", 1), ("p/nonl", 1)}
    first = lines[("p/good", 1)]
    assert [first[f] for f in settings.LAYOUT_FIELDS] == ["1", "7", "17", "30", "31", "32", "34"]
    assert [lines[("p/good", 2)][f] for f in settings.LAYOUT_FIELDS] == ["1", "7", "17", None, None, None, None]
    book = {r.line_no: r for r in A.archive_lines(A.expand_archives(df, settings.CODEBOOK_LAYOUT))
            .filter(F.col("path") == "p/good").collect()}
    assert [book[1][f] for f in settings.LAYOUT_FIELDS] == ["1", "7", "17", "29", "30", "31", "34"]


def _brute_force_lines(folder):
    """Every archive's first-member lines, read with plain Python."""
    out = {}
    for r in pq.read_table(os.path.join(folder, "feed_archives.parquet")).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                data = z.read(z.namelist()[0])
        except Exception:
            continue
        text = data.decode("utf-8", errors="replace")
        lines = text.split("\n")
        if text.endswith("\n"):
            lines.pop()
        if not text:
            lines = []
        out[r["path"]] = lines
    return out


def _field(line, pos):
    parts = line.split("\t")
    return parts[pos] if pos < len(parts) and parts[pos] != "" else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collect_events_matches_brute_force(spark, folder, scratch):
    d = data_dir(folder)
    lines = _brute_force_lines(d)
    manifest = [r["line"] for r in pq.read_table(os.path.join(d, "feed_manifest.parquet")).to_pylist()]
    by_name = {p.rsplit("/", 1)[-1]: p for p in lines}
    expected = []
    for line in manifest:
        if line is None or "export.CSV.zip" not in line or not line.split():
            continue
        name = line.split()[-1].rsplit("/", 1)[-1]
        if not name[:8].isdigit() or name[:8] < "20240102" or name not in by_name:
            continue
        for text in lines[by_name[name]]:
            row = tuple(_field(text, p) for p in settings.JOB_LAYOUT)
            if row[1] in settings.WATCHED_CODES and row[2] in settings.WATCHED_CODES \
                    and row[0] is not None and row[0] >= "20240102":
                expected.append(row)
    got = collect.collect_events(spark, d, table_root=scratch)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    parsed = collect.parse_feed_archives(spark, d)
    assert parsed.count() == sum(len(v) for v in lines.values())


def test_resume_after_stops_equals_one_shot(spark, scratch):
    d = data_dir("sf0.01")
    one_shot = sorted(tuple(r) for r in collect.collect_events(spark, d, table_root=os.path.join(scratch, "one")).collect())
    root = os.path.join(scratch, "resumable")
    first, ledger = collect.collect_resumable(spark, d, root, files_per_batch=2, max_batches=1)
    assert ledger.count() == 2
    collect.collect_resumable(spark, d, root, files_per_batch=2, max_batches=1)
    final, ledger = collect.collect_resumable(spark, d, root, files_per_batch=2)
    assert sorted(tuple(r) for r in final.collect()) == one_shot
    assert ledger.count() == ledger.select("file_name").distinct().count() == 8
    again, _ = collect.collect_resumable(spark, d, root, files_per_batch=2)
    assert again.count() == len(one_shot)


def test_long_backlog_takes_few_batches(spark, scratch):
    # Made-up feed: every archive of the small feed under 8 names, 7 minutes apart.
    d = data_dir("sf0.01")
    archives = spark.read.parquet(os.path.join(d, "feed_archives.parquet"))
    slot = F.concat(F.regexp_extract("path", r"(\d{10})\d{4}\.export", 1), F.format_string("%02d00", F.col("k")))
    copies = archives.crossJoin(spark.range(8).select((F.col("id") * 7).alias("k"))) \
                     .withColumn("path", F.concat(F.lit("file:/data/feed/v2/"), slot, F.lit(".export.CSV.zip")))
    copies.select(*archives.columns).write.parquet(os.path.join(scratch, "feed_archives.parquet"))
    copies.select(F.concat(F.lit("1 made-up "), "path").alias("line")).write.parquet(os.path.join(scratch, "feed_manifest.parquet"))
    one_shot = collect.collect_events(spark, scratch, os.path.join(scratch, "one"))
    events, ledger = collect.collect_resumable(spark, scratch, os.path.join(scratch, "many"), files_per_batch=2)
    files = ledger.count()
    assert files > 40 and files == ledger.select("file_name").distinct().count()
    assert ledger.select("batch").distinct().count() <= 6
    assert sorted(map(str, events.collect())) == sorted(map(str, one_shot.collect()))


def test_resume_ignores_uncommitted_batch(spark, scratch, monkeypatch):
    d = data_dir("sf0.01")
    root = os.path.join(scratch, "crash")
    real = collect.write_new
    calls = {"n": 0}

    def crash_on_first_ledger(df, path):
        calls["n"] += 1
        if "ledger" in path and calls["n"] == 2:
            raise RuntimeError("stopped before the commit")
        return real(df, path)

    monkeypatch.setattr(collect, "write_new", crash_on_first_ledger)
    with pytest.raises(RuntimeError):
        collect.collect_resumable(spark, d, root, files_per_batch=4)
    monkeypatch.setattr(collect, "write_new", real)
    assert collect.committed_events(spark, root).count() == 0
    final, _ = collect.collect_resumable(spark, d, root, files_per_batch=4)
    one_shot = collect.collect_events(spark, d, table_root=os.path.join(scratch, "one"))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in one_shot.collect())


def test_nothing_written_when_no_event_survives(spark, scratch):
    result = collect.collect(spark, data_dir("sf0.01"), os.path.join(scratch, "t"), as_of=dt.date(2030, 1, 1))
    assert result.table_path is None and result.events.count() == 0
    assert not os.path.exists(os.path.join(scratch, "t"))


def test_archive_status_and_coverage(spark):
    d = data_dir("sf0.01")
    st = {r.url.rsplit("/", 1)[-1]: (r.status, r.members, r.lines, r.listed)
          for r in collect.archive_status(spark, d).collect()}
    lines = _brute_force_lines(d)
    for name, (status, members, n, listed) in st.items():
        path = "file:/data/feed/v2/" + name
        if status == "missing":
            assert path not in {p for p in lines} and n == 0 and members is None
        elif status == "ok":
            assert n == len(lines[path]) > 0
        assert listed >= 1
    cov = collect.feed_coverage_by_day(spark, d).collect()
    assert all(r.listed >= r.fetched >= r.readable for r in cov)
    assert sum(r.lines for r in cov) == sum(len(v) for v in lines.values())
