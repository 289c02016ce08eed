"""Removes long passages that an earlier document already holds.

Every window of ``WINDOW`` words has exactly one winnowed anchor. Only windows whose
anchor two documents share can repeat; these are hashed and grouped, and overlapping
repeated windows merge into maximal repeats. None is missed and no pairs of documents
are listed. Null and short
texts have no windows and stay whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.session import materialize, ship_package

WINDOW, SEED = 50, 10


def _rolling(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for j in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[j:len(out) + j]
    return out


def words_and_hashes(text: str | None) -> tuple[list[bytes], np.ndarray]:
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return words, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_anchors(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes, and for each window the position of its smallest seed."""
    seeds, span = _rolling(h, SEED), WINDOW - SEED + 1
    if len(seeds) < span:
        return seeds, np.zeros(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(seeds, span)
    return seeds, view.argmin(axis=1) + np.arange(len(view))


def _anchors(batches):
    with np.errstate(over="ignore"):
        for b in batches:
            ids, keys = [], []
            for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                seeds, at = window_anchors(words_and_hashes(t)[1])
                found = np.unique(seeds[np.unique(at)]) if len(at) else seeds[:0]
                ids.append(np.full(len(found), d, np.int64))
                keys.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys))], ["doc_id", "anchor"])


def _windows(batches):
    with np.errstate(over="ignore"):
        for b in batches:
            for d, t, shared in zip(*(b.column(i).to_pylist() for i in range(3))):
                h = words_and_hashes(t)[1]
                seeds, at = window_anchors(h)
                start = np.flatnonzero(np.isin(seeds[at].view(np.int64), np.array(shared, np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), d, np.int64)), pa.array(start.astype(np.int32)),
                                                  pa.array(_rolling(h, WINDOW)[start].view(np.int64))], ["doc_id", "start", "window"])


def _cut(batches):
    for b in batches:
        n, gone, texts = [], [], []
        for t, starts in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
            words = (t or "").encode("utf-8", "surrogatepass").split()
            edge = np.zeros(len(words) + 1, np.int64)
            for s in starts or ():
                edge[s] += 1
                edge[s + WINDOW] -= 1
            keep = np.cumsum(edge)[:-1] == 0
            n.append(len(words))
            gone.append(int((~keep).sum()))
            texts.append(b" ".join(w for w, k in zip(words, keep) if k).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_text"])


def drop_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    anchors = materialize(docs.mapInArrow(_anchors, "doc_id long, anchor long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("anchor")
    seeds = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    windows = materialize(docs.join(seeds, "doc_id").mapInArrow(_windows, "doc_id long, start int, window long"), "windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("window", "lo")
    again = windows.join(first, "window").where("doc_id > lo").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return docs.join(again, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps, as a digest."""
    out = drop_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
