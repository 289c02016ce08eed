"""Stored tree model: scoring and TreeSHAP explanations."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dyadflow.operators import trees as T
from dyadflow.plans import scoring
from tests.conftest import data_dir


def _model_frames(spark, rows, features):
    nodes = spark.createDataFrame(rows, T_NODES)
    feats = spark.createDataFrame(list(enumerate(features)), "feature_index int, feature string")
    return nodes, feats


T_NODES = ("tree_id int, tree_weight double, node_id int, prediction double, raw_count bigint, "
           "left_child int, right_child int, feature_index int, threshold double")

# One tree with log-odds leaves 0, 0 and 4 (prediction is half the log-odds).
GOLDEN = [
    (0, 1.0, 0, 0.0, 100, 1, 2, 0, 0.5),
    (0, 1.0, 1, 0.0, 50, None, None, None, None),
    (0, 1.0, 2, 0.0, 50, 3, 4, 1, 0.5),
    (0, 1.0, 3, 0.0, 25, None, None, None, None),
    (0, 1.0, 4, 2.0, 25, None, None, None, None),
]


def test_golden_contributions(spark):
    nodes, feats = _model_frames(spark, GOLDEN, ["x0", "x1"])
    model = T.load_tree_model(nodes, feats)
    x = np.array([[1.0, 1.0], [1.0, 0.0]])
    phi, base = T.contributions(x, T.leaves_of(model))
    assert base == pytest.approx(1.0)
    assert phi[0].tolist() == pytest.approx([1.5, 1.5])
    assert phi[1].tolist() == pytest.approx([0.5, -1.5])
    assert T.margins(x, T.node_arrays(model)).tolist() == pytest.approx([2.0, 0.0])


def _random_model(rng, n_trees=3, depth=3, n_features=4):
    rows = []
    for t in range(n_trees):
        next_id = [0]

        def grow(d, count):
            nid = next_id[0]
            next_id[0] += 1
            if d == depth or count < 4:
                rows.append((t, 0.1 if t else 1.0, nid, float(rng.normal()), count, None, None, None, None))
                return nid
            idx = len(rows)
            rows.append(None)
            left_count = int(rng.integers(1, count))
            left = grow(d + 1, left_count)
            right = grow(d + 1, count - left_count)
            rows[idx] = (t, 0.1 if t else 1.0, nid, float(rng.normal()), count, left, right,
                         int(rng.integers(0, n_features)), float(rng.normal()))
            return nid
        grow(0, 200)
    return rows


def _brute_force(model, x):
    """Shapley values of f(S) by enumerating every subset of features."""
    d = model.n_features

    def f(subset):
        total = 0.0
        for tree in model.trees:
            def walk(nid):
                node = tree.nodes[nid]
                if T._is_leaf(node):
                    return 2 * tree.weight * node.prediction
                if node.feature in subset:
                    nxt = node.left if x[node.feature] <= node.threshold else node.right
                    return walk(nxt)
                lc, rc = tree.nodes[node.left].count, tree.nodes[node.right].count
                return (lc * walk(node.left) + rc * walk(node.right)) / node.count
            total += walk(0)
        return total

    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for size in range(d):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d)
                phi[i] += w * (f(set(s) | {i}) - f(set(s)))
    return phi, f(set())


def test_matches_brute_force_shapley(spark):
    rng = np.random.default_rng(7)
    nodes, feats = _model_frames(spark, _random_model(rng), ["a", "b", "c", "d"])
    model = T.load_tree_model(nodes, feats)
    leaves = T.leaves_of(model)
    x = rng.normal(size=(12, 4))
    phi, base = T.contributions(x, leaves)
    margins = T.margins(x, T.node_arrays(model))
    for r in range(len(x)):
        expected, expected_base = _brute_force(model, x[r])
        assert phi[r] == pytest.approx(expected, abs=1e-9)
        assert base == pytest.approx(expected_base, abs=1e-9)
        assert base + phi[r].sum() == pytest.approx(2 * margins[r], abs=1e-9)


def test_explanations_add_up_to_margin(spark):
    d = data_dir("sf0.01")
    explained = scoring.explain_contributions(spark, d)
    totals = explained.groupBy("event_date", "pair_id").agg(
        (F.first("base_value") + F.sum("contribution")).alias("total"), F.count("*").alias("n"))
    margins = scoring.score_panel(spark, d)
    joined = totals.join(margins, ["event_date", "pair_id"]).select(
        F.max(F.abs(F.col("total") - 2 * F.col("margin"))).alias("err"), F.min("n"), F.max("n"),
        F.count("*").alias("rows")).first()
    assert joined["err"] < 1e-9
    assert joined["min(n)"] == joined["max(n)"] == 15
    assert joined["rows"] == margins.count()


def test_waterfall_shape(spark):
    w = scoring.explain_watchlist_pairs(spark, data_dir("sf0.01")).toPandas()
    assert w.groupby("pair_id").size().eq(10).all()
    assert w["pair_id"].nunique() == 10
    rest = w[w.position == 10]
    assert (rest.feature == "6 other features").all() and rest.value.isna().all()
    snap = scoring.score_panel(spark, data_dir("sf0.01"))
    last = snap.agg(F.max("event_date")).first()[0]
    margins = {r.pair_id: r.margin for r in snap.filter(F.col("event_date") == last).collect()}
    for _, r in w[w.position == 1].iterrows():
        assert r.running_total == pytest.approx(2 * margins[r.pair_id], abs=1e-9)


def test_many_slices_equal_one(spark):
    rng = np.random.default_rng(3)
    nodes, feats = _model_frames(spark, _random_model(rng, n_trees=7), ["a", "b", "c", "d"])
    x = spark.createDataFrame([(dt.date(2024, 1, 1), f"p{i}", *map(float, rng.normal(size=4))) for i in range(40)],
                              "event_date date, pair_id string, a double, b double, c double, d double")
    one, many = T.StoredModel(nodes, feats), T.StoredModel(nodes, feats, slice_nodes=20)
    assert len(one.spans) == 1 < len(many.spans)
    assert sum(len(part.trees) for part in many.slices()) == 7
    for result, columns in ((T.score, ["margin"]), (T.explain, ["contribution", "base_value"])):
        a, b = (result(x, m).toPandas()[columns].to_numpy() for m in (one, many))
        assert len(a) and a == pytest.approx(b, abs=1e-12)
