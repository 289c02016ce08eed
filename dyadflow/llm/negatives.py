"""Hard negatives for contrastive training, mined with a multiway hyperplane tree.

The split points of a two-level tree are chosen from ``SAMPLE`` rows; every row then
belongs to its nearest split point. A split point keeps the range of its distances to
the rows of each sibling. A window of scores around an anchor is an annulus of
distances, so a leaf is left out when, for any split point, annulus and range cannot
meet. All other leaves are compared with the anchor exactly; no row is missed.

Rows without id, label or vector, or with a null or non-finite component, take no part.
Shorter vectors count as padded with zeros. Of rows with one id the smallest (label,
vector) counts. Ties in score go to the smaller id. Other columns are ignored, and an
empty table gives an empty result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadflow.session import materialize, ship_package

FANOUT, SAMPLE = 8, 2048
ROWS, ANCHORS = 65_536, 16_384  # most rows and anchors that one task compares at once
SLACK = 1e-3  # for rounding in distances
QUERY = "vec_id long, label long, v array<double>, low array<double>, high array<double>"
FOUND = pa.schema([("vec_id", pa.int64()), ("window", pa.int32()), ("found", pa.int64()), ("score", pa.int64())])
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column) -> np.ndarray:
    """A list column whose lists have one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * x @ points.T
    return np.sqrt(np.maximum(square, 0))


def _spread(x: np.ndarray) -> np.ndarray:
    """Up to ``FANOUT`` different rows of ``x``, each as far as possible from those before it."""
    chosen, gap = [0], _distances(x, x[:1])[:, 0]
    while len(chosen) < FANOUT and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


class Tree:
    """Split points of both levels; a leaf is a split point of the second."""

    def __init__(self, sample: np.ndarray):
        self.top = _spread(sample)
        home = _distances(sample, self.top).argmin(1)
        below = [_spread(sample[home == i]) for i in range(len(self.top))]
        self.points = np.concatenate(below)
        self.parent = np.repeat(np.arange(len(below)), [len(b) for b in below])
        self.siblings = np.full((len(below), FANOUT), -1)
        for i in range(len(below)):
            own = np.flatnonzero(self.parent == i)
            self.siblings[i, :len(own)] = own

    def measure(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(x, self.top), _distances(x, self.points)

    def around(self, top: np.ndarray, below: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Distances to the split points of the first level and to those below ``home``."""
        own = self.siblings[home]
        near = np.where(own < 0, np.nan, np.take_along_axis(below, own, 1))
        return np.hstack([np.pad(top, ((0, 0), (0, FANOUT - top.shape[1])), constant_values=np.nan), near])

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each row, and its distances to the split points around it."""
        top, below = self.measure(x)
        home = top.argmin(1)
        return np.where(self.parent == home[:, None], below, np.inf).argmin(1), self.around(top, below, home)


def _slices(batches, size: int = 1000):
    for b in batches:
        for i in range(0, b.num_rows, size):
            yield b.slice(i, size)


def _best(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores of each row; ties go to the left."""
    if score.shape[1] > k:
        masked = np.where(allowed, score, -np.inf)
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    q, x = np.nonzero(allowed)
    order = np.lexsort((x, -score[q, x], q))
    q, x = q[order], x[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], x[first]


def _fits(a, b, same: bool) -> np.ndarray:
    """Which rows of ``b`` may answer which queries of ``a``."""
    (ids, labels), (other_ids, other_labels) = ((t["vec_id"].to_numpy(), t["label"].to_numpy()) for t in (a, b))
    return ((labels[:, None] == other_labels) == same) & (ids[:, None] != other_ids)


def _search(queries: DataFrame, placed: DataFrame, index, same: bool, k: int) -> DataFrame:
    """(vec_id, window, found, score): the k best rows in each score window of each query.

    ``queries`` holds vec_id, label, v and the arrays ``low`` and ``high`` of its windows;
    ``same`` asks for rows of the query's own label, otherwise for those of other labels."""
    leaves = index.value[2]
    parts = -(-max(leaf.n for leaf in leaves) // ROWS)
    chunks = max(1, -(-queries.count() // ANCHORS))

    def route(batches):
        """Add the cells (parts of leaves) that may hold an answer."""
        tree, sample, leaves = index.value
        known = _matrix(sample["v"])
        for b in _slices(batches):
            x, low, high = (_matrix(b[c]) for c in ("v", "low", "high"))
            score, ok, low = x @ known.T, _fits(b, sample, same), low.copy()
            if score.shape[1] >= k:
                # The sample's own answers show how good the k-th answer is at least.
                for w in range(low.shape[1]):
                    seen = np.where(ok & (score >= low[:, w, None]) & (score <= high[:, w, None]), score, -np.inf)
                    low[:, w] = np.maximum(low[:, w], np.partition(seen, -k, axis=1)[:, -k])
            norm, (top, below) = (x * x).sum(1), tree.measure(x)
            open_ = np.zeros((len(x), len(leaves)), bool)
            for j, leaf in enumerate(leaves):
                outer = np.sqrt(np.maximum(norm + leaf.longest - 2 * low.min(1), 0))[:, None] + SLACK
                inner = np.sqrt(np.maximum(norm + leaf.shortest - 2 * high.max(1), 0))[:, None] - SLACK
                d, near, far = tree.around(top, below, np.full(len(x), tree.parent[leaf.leaf])), np.array(leaf.near), np.array(leaf.far)
                open_[:, j] = ~((d - far > outer) | (near - d > outer) | (d + far < inner)).any(1)
            of = np.array([leaf.leaf for leaf in leaves])
            chunk = b["vec_id"].to_numpy() % chunks
            cells = [((of[o][:, None] * parts + np.arange(parts)) * chunks + c).ravel() for o, c in zip(open_, chunk)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cells, pa.list_(pa.int64()))], [*b.schema.names, "cells"])

    def compare(left, right):
        right = right.sort_by("vec_id")
        x, out = _matrix(right["v"]), []
        for b in _slices(left.to_batches() if len(right) else [], 64):
            score, ok, low, high = _matrix(b["v"]) @ x.T, _fits(b, right, same), _matrix(b["low"]), _matrix(b["high"])
            for w in range(low.shape[1]):
                q, i = _best(score, ok & (score >= low[:, w, None]) & (score <= high[:, w, None]), k)
                out.append(pa.table([b["vec_id"].take(pa.array(q)), pa.array(np.full(len(q), w, np.int32)), right["vec_id"].take(pa.array(i)).combine_chunks(),
                                     pa.array(score[q, i].astype(np.int64))], FOUND))
        return pa.concat_tables(out) if out else FOUND.empty_table()

    asked = queries.mapInArrow(route, f"{QUERY}, cells array<long>").withColumn("cell", F.explode("cells")).drop("cells")
    part = F.col("leaf") * parts + F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    rows = placed.select("vec_id", "label", "v", F.explode(F.sequence(part * chunks, part * chunks + chunks - 1)).alias("cell"))
    hits = asked.groupBy("cell").cogroup(rows.groupBy("cell")).applyInArrow(compare, "vec_id long, window int, found long, score long")
    best = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found")
    return hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of the rows (vec_id, label, embedding) for which ``anchors`` holds.

    Components count in whole 1/256, so that scores (inner products) are exact integers. An
    anchor's positives are its best other rows of the same label. The negatives of a positive
    are the best rows of other labels that score ``low`` to ``high`` percent of the positive's score."""
    spark = rows.sparkSession
    ship_package(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
             .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("v")))
    width = clean.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return spark.createDataFrame([], RESULT)
    clean = clean.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.label", F.concat("r.v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("r.v"))).alias("v"))
    clean = materialize(clean, "vectors")
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    tree = Tree(_matrix(sample["v"]))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches):
        for b in _slices(batches):
            x = _matrix(b["v"])
            leaf, near = shared.value.place(x)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf), pa.array(list(near)), pa.array((x * x).sum(1))], [*b.schema.names, "leaf", "near", "norm"])

    placed = materialize(clean.mapInArrow(place, "vec_id long, label long, v array<double>, leaf long, near array<double>, norm double"), "placed")
    ends = [F.array(*[f(F.col("near")[i]) for i in range(2 * FANOUT)]).alias(name) for f, name in ((F.min, "near"), (F.max, "far"))]
    leaves = placed.groupBy("leaf").agg(F.count("*").alias("n"), F.min("norm").alias("shortest"), F.max("norm").alias("longest"), *ends).collect()
    index = spark.sparkContext.broadcast((tree, sample, leaves))

    chosen = placed.where(anchors).select("vec_id", "label", "v")
    every = chosen.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    friends = materialize(_search(every, placed, index, True, positives), "positives")
    # Row k of an anchor's positives has window k; a window that stays unused is empty.
    scores = friends.where("score >= 0").groupBy(F.col("vec_id").alias("a")).agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("s"))
    ranks = F.sequence(F.lit(1), F.lit(positives))
    asked = (chosen.join(scores, F.col("vec_id") == F.col("a")).select(
        "vec_id", "label", "v", F.transform(ranks, lambda i: F.coalesce(F.ceil(F.col("s")[i] * low / 100).cast("double"), F.lit(float("inf")))).alias("low"),
        F.transform(ranks, lambda i: F.coalesce(F.floor(F.col("s")[i] * high / 100).cast("double"), F.lit(float("-inf")))).alias("high")))
    foes = _search(materialize(asked, "windows"), placed, index, False, negatives).select(
        F.col("vec_id").alias("anchor_id"), (F.col("window") + 1).alias("at"), F.col("place").alias("rank"), F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    friends = friends.select(F.col("vec_id").alias("anchor_id"), F.col("place").alias("at"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return foes.join(friends, ["anchor_id", "at"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
