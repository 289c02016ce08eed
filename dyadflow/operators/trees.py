"""A stored boosted-tree model: scoring as a column expression and exact
per-feature explanations.

The model is a node table (tree, node, prediction, training count, children,
split feature and threshold; rows with ``value <= threshold`` go left).  Its
size is bounded by trees times nodes per tree, independent of the data.  It is
read in slices of whole trees, whose margins and contributions add up, so the
driver never holds the nodes of more than one slice.

Scoring is a pandas UDF that walks all trees level by level in numpy.
Explanations use path-dependent TreeSHAP (Lundberg et al., 2020): for each
leaf, its path's distinct features ``P``, the training-count share ``z_j``
of the branches it takes on feature ``j`` and whether the row follows all of
them (``o_j``).  The leaf adds ``v * prod(z)`` to the base value and, to a
feature ``i`` of ``P``, ``v * (o_i - z_i) * sum_S w(|S|) prod_{S} o prod_{P-S-i} z``
with Shapley weights ``w``.  Because ``o`` is binary, each leaf's terms are a
table indexed by the row's bit pattern, precomputed once; rows are explained
in Arrow batches by ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadflow.session import ship_package

SLICE_NODES = 1_000_000


@dataclass
class Node:
    prediction: float
    count: float
    left: int | None
    right: int | None
    feature: int | None
    threshold: float | None


@dataclass
class Tree:
    weight: float
    nodes: dict[int, Node] = field(default_factory=dict)


@dataclass
class TreeModel:
    """Trees plus the feature names in input-vector order."""
    features: list[str]
    trees: list[Tree]

    @property
    def n_features(self) -> int:
        return len(self.features)

    def slices(self) -> Iterator[TreeModel]:
        yield self


class StoredModel:
    """A stored model of any size, read in slices of whole trees with about
    ``slice_nodes`` nodes each."""

    def __init__(self, tree_nodes: DataFrame, model_features: DataFrame, slice_nodes: int = SLICE_NODES):
        self.nodes, self.inputs = tree_nodes, model_features
        self.features = feature_names(model_features)
        self.spans: list[tuple[int, int]] = []
        room = 0
        for tree, n in tree_nodes.groupBy("tree_id").count().orderBy("tree_id").collect():
            if tree is None:
                raise ValueError("the model has nodes that belong to no tree")
            if n > room:
                self.spans.append((tree, tree))
                room = slice_nodes
            self.spans[-1] = (self.spans[-1][0], tree)
            room -= n

    def slices(self) -> Iterator[TreeModel]:
        for first, last in self.spans:
            yield load_tree_model(self.nodes.filter(F.col("tree_id").between(first, last)), self.inputs)


def feature_names(model_features: DataFrame) -> list[str]:
    """The model's inputs in vector order."""
    feats = model_features.dropDuplicates(["feature_index"]).orderBy("feature_index").collect()
    if [r["feature_index"] for r in feats] != list(range(len(feats))):
        raise ValueError("model feature indexes must run 0..n-1")
    return [r["feature"] for r in feats]


def load_tree_model(tree_nodes: DataFrame, model_features: DataFrame) -> TreeModel:
    """Read all trees of ``tree_nodes`` into the driver.

    Rows equal in (tree, node) are copies, so one of each is kept.  A tree
    without a root, or a split that points at a node without a row, is an
    error: the scores of the rest would be wrong without a sign of it."""
    rows = tree_nodes.dropDuplicates(["tree_id", "node_id"]).collect()
    trees: dict[int, Tree] = {}
    for r in rows:
        t = trees.setdefault(r["tree_id"], Tree(weight=float(r["tree_weight"])))
        t.nodes[r["node_id"]] = Node(float(r["prediction"]), float(r["raw_count"]),
                                     r["left_child"], r["right_child"], r["feature_index"],
                                     None if r["threshold"] is None else float(r["threshold"]))
    for k, t in trees.items():
        lost = {c for n in t.nodes.values() for c in (n.left, n.right) if c is not None and c >= 0} - t.nodes.keys()
        if lost or 0 not in t.nodes:
            raise ValueError(f"tree {k} lacks nodes {sorted(lost | ({0} - t.nodes.keys()))}")
    return TreeModel(feature_names(model_features), [trees[k] for k in sorted(trees)])


def _is_leaf(node: Node) -> bool:
    """A node ends the walk unless it has a complete split: both children,
    a feature and a threshold.  A damaged split therefore acts as a leaf and
    contributes its own prediction, instead of failing the whole job."""
    return (node.left is None or node.right is None or node.left < 0 or node.right < 0
            or node.feature is None or node.threshold is None)


def node_arrays(model: TreeModel) -> dict[str, np.ndarray]:
    """The model as flat numpy arrays over all nodes of all trees: split
    feature (-1 at a leaf), threshold, global child indexes, leaf output
    (tree weight times prediction), plus each tree's root and the depth."""
    feat, thr, left, right, out, roots = [], [], [], [], [], []
    depth = 0
    for tree in model.trees:
        base = len(feat)
        ids = sorted(tree.nodes)
        pos = {nid: base + k for k, nid in enumerate(ids)}
        roots.append(pos[0])
        for nid in ids:
            node = tree.nodes[nid]
            leaf = _is_leaf(node)
            feat.append(-1 if leaf else int(node.feature))
            thr.append(0.0 if leaf else float(node.threshold))
            left.append(pos[nid] if leaf else pos[node.left])
            right.append(pos[nid] if leaf else pos[node.right])
            out.append(tree.weight * node.prediction if leaf else 0.0)
        stack = [(0, 0)]
        while stack:
            nid, d = stack.pop()
            node = tree.nodes[nid]
            depth = max(depth, d)
            if not _is_leaf(node):
                stack += [(node.left, d + 1), (node.right, d + 1)]
    return {"feat": np.array(feat, dtype=np.int64), "thr": np.array(thr),
            "left": np.array(left, dtype=np.int64), "right": np.array(right, dtype=np.int64),
            "out": np.array(out), "roots": np.array(roots, dtype=np.int64),
            "depth": np.array(depth)}


def margins(x: np.ndarray, arrays: Mapping[str, np.ndarray]) -> np.ndarray:
    """Margins of a batch of rows: every tree walked one level at a time for
    all rows at once.  ``value <= threshold`` goes left; NaN goes right."""
    n = x.shape[0]
    roots = arrays["roots"]
    cur = np.broadcast_to(roots, (n, roots.size)).copy()
    rows = np.arange(n)[:, None]
    feat, thr, left, right = arrays["feat"], arrays["thr"], arrays["left"], arrays["right"]
    for _ in range(int(arrays["depth"])):
        f = feat[cur]
        split = f >= 0
        v = x[rows, np.where(split, f, 0)]
        go_left = v <= thr[cur]
        cur = np.where(split, np.where(go_left, left[cur], right[cur]), cur)
    return arrays["out"][cur].sum(axis=1)


def probability_column(margin: Column) -> Column:
    """Positive-class probability of a boosted-tree margin: sigmoid(2 m)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def feature_values(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Input vector in model order; a name missing from ``df`` reads as 0."""
    present = set(df.columns)
    return [F.col(n).cast("double") if n in present else F.lit(0.0) for n in names]


def margin_column(df: DataFrame, model: TreeModel | StoredModel) -> Column:
    """Margin of the stored model as an Arrow-batched pandas UDF.

    A nested CASE expression per tree is exact too, but a hundred of them
    exceed the JVM's 64 KB method limit inside whole-stage code generation;
    walking the flat node arrays in numpy costs a few vector operations per
    tree level for a whole batch."""
    spark = df.sparkSession
    ship_package(spark)
    values = F.struct(*[v.alias(f"f{i}") for i, v in enumerate(feature_values(df, model.features))])

    def margin_of(part: TreeModel) -> Column:
        shared = spark.sparkContext.broadcast(node_arrays(part))

        @F.pandas_udf("double")
        def tree_margin(x: pd.DataFrame) -> pd.Series:
            return pd.Series(margins(x.to_numpy(dtype=float), shared.value))

        return tree_margin(values)

    return reduce(Column.__add__, map(margin_of, model.slices()))


def score(df: DataFrame, model: TreeModel | StoredModel) -> DataFrame:
    """``df`` plus ``margin`` and ``probability`` from the stored model."""
    return (df.withColumn("margin", margin_column(df, model))
              .withColumn("probability", probability_column(F.col("margin"))))


# --------------------------------------------------------------- explanation

@dataclass
class _Leaf:
    value: float
    feats: list[int]
    conds: list[list[tuple[bool, float]]]
    base: float
    table: np.ndarray


def _shapley_weight(s: int, d: int) -> float:
    return math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)


def _leaf_table(value: float, z: list[float]) -> np.ndarray:
    d = len(z)
    table = np.zeros((d, 1 << d))
    for pattern in range(1 << d):
        o = [(pattern >> j) & 1 for j in range(d)]
        for i in range(d):
            others = [j for j in range(d) if j != i]
            acc = 0.0
            for size in range(d):
                for subset in combinations(others, size):
                    term = _shapley_weight(size, d)
                    for j in others:
                        term *= o[j] if j in subset else z[j]
                    acc += term
            table[i, pattern] = value * (o[i] - z[i]) * acc
    return table


def leaves_of(model: TreeModel, scale: float = 2.0) -> list[_Leaf]:
    """Every leaf with its path summary; leaf values are in log-odds,
    ``scale * weight * prediction``."""
    out: list[_Leaf] = []
    for tree in model.trees:
        stack = [(0, [])]
        while stack:
            node_id, path = stack.pop()
            node = tree.nodes[node_id]
            if _is_leaf(node):
                feats: list[int] = []
                conds: list[list[tuple[bool, float]]] = []
                z: list[float] = []
                for feat, go_left, thr, ratio in path:
                    if feat not in feats:
                        feats.append(feat)
                        conds.append([])
                        z.append(1.0)
                    k = feats.index(feat)
                    conds[k].append((go_left, thr))
                    z[k] *= ratio
                value = scale * tree.weight * node.prediction
                base = value * float(np.prod(z)) if z else value
                out.append(_Leaf(value, feats, conds, base, _leaf_table(value, z)))
                continue
            for child, go_left in ((node.left, True), (node.right, False)):
                ratio = tree.nodes[child].count / node.count if node.count else 0.0
                stack.append((child, path + [(node.feature, go_left, node.threshold, ratio)]))
    return out


def contributions(x: np.ndarray, leaves: list[_Leaf]) -> tuple[np.ndarray, float]:
    """Per-row Shapley contributions (rows x features) and the base value."""
    n, _ = x.shape
    phi = np.zeros_like(x, dtype=float)
    base = 0.0
    rows = np.arange(n)
    for leaf in leaves:
        base += leaf.base
        if not leaf.feats:
            continue
        pattern = np.zeros(n, dtype=np.int64)
        for k, (feat, conds) in enumerate(zip(leaf.feats, leaf.conds)):
            ok = np.ones(n, dtype=bool)
            col = x[:, feat]
            for go_left, thr in conds:
                ok &= (col <= thr) if go_left else ~(col <= thr)
            pattern |= ok.astype(np.int64) << k
        for k, feat in enumerate(leaf.feats):
            phi[rows, feat] += leaf.table[k, pattern]
    return phi, base


EXPLAIN_SCHEMA = ("event_date date, pair_id string, feature_index int, feature string, "
                  "value double, contribution double, base_value double")


def explain(df: DataFrame, model: TreeModel | StoredModel, keys: Sequence[str] = ("event_date", "pair_id")) -> DataFrame:
    """One row per input row and model feature: the feature value, its
    additive contribution to the log-odds and the model's base value.

    ``base_value + sum(contribution) = 2 * margin`` for every row."""
    spark = df.sparkSession
    ship_package(spark)
    names = list(model.features)
    shared = [spark.sparkContext.broadcast(leaves_of(part)) for part in model.slices()]
    values = feature_values(df, names)
    slim = df.select(*keys, *[v.alias(f"_f{i}") for i, v in enumerate(values)])
    cols = [f"_f{i}" for i in range(len(names))]

    def run(batches):
        d = len(names)
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            parts = [contributions(x, leaves.value) for leaves in shared]
            phi, base = sum(p for p, _ in parts), sum(b for _, b in parts)
            n = len(pdf)
            out = {k: np.repeat(pdf[k].to_numpy(), d) for k in keys}
            out.update({
                "feature_index": np.tile(np.arange(d, dtype=np.int32), n),
                "feature": np.tile(np.array(names, dtype=object), n),
                "value": x.reshape(-1),
                "contribution": phi.reshape(-1),
                "base_value": np.full(n * d, base),
            })
            yield pd.DataFrame(out)

    return slim.mapInPandas(run, EXPLAIN_SCHEMA)
