"""Hard negatives, collocations, scores and near-duplicate groups against brute force, with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dyadflow.llm import near, negatives, phrases, scores

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Invented texts with frequent phrases, punctuation, repeated rows, nulls and odd white space."""
    rng = random.Random(7)
    words = "the The old harbour Étoile lies north of town and is a quiet place to x1".split()
    made = [" ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", ".", "\t", "\n", " "]) for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    return [*made, made[0], made[0], None, "", " \n ", ".", "word"]


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    made = [(i, int(rng.integers(3)), rng.normal(0, 0.2, 6).tolist()) for i in range(300)]
    made += [(300 + i, i % 3, made[10][2]) for i in range(40)]  # ties
    odd = [(900, None, [1.0]), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan")]), (904, 1, [float("inf")]), (905, 1, []), (None, 1, [1.0])]
    df = spark.createDataFrame(made + odd + made[:5], "vec_id long, label int, embedding array<double>").withColumn("v", F.lit("clashing"))
    got = sorted(tuple(r) for r in negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect())
    v = np.floor(256 * np.array([x for *_, x in made])).astype(int)
    want = []
    for i in range(0, len(made), 10):
        s = v @ v[i]
        order = sorted(range(len(made)), key=lambda j: (-s[j], j))
        for p in [j for j in order if made[j][1] == made[i][1] and j != i][:5]:
            foes = [j for j in order if made[j][1] != made[i][1] and 50 * s[p] <= 100 * s[j] <= 95 * s[p]][:3]
            want += [(i, p, k, j, s[p], s[j]) for k, j in enumerate(foes, 1)]
    assert got == sorted(want) and got
    assert negatives.mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_leaves_that_cannot_hold_an_answer_are_left_out():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(100 * k, 1, (50, 4)) for k in range(8)])
    tree = negatives.Tree(x)
    leaf, around = tree.place(x)
    assert len(set(leaf)) > 8 and around.shape == (400, 2 * negatives.FANOUT)
    own = np.linalg.norm(x - tree.points[leaf], axis=1)
    assert np.allclose(np.nanmin(np.abs(around - own[:, None]), axis=1), 0, atol=1e-3)


def test_collocations_equal_brute_force(spark, texts):
    rows = [(t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit(1))
    f, total, want = {}, Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            f.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in f.items():
        ranked = []
        for p, a in c.items():
            longer = max((n for q, n in c.items() if len(q) == 3 and n >= 10 and len(p) == 2 and p in (q[:2], q[1:])), default=0)
            if len(p) > 1 and a >= 10 and not (longer and 100 * longer >= 50 * a):
                score, k = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:20], 1)]
    assert sorted(tuple(r) for r in phrases.collocations(df, top=20).collect()) == sorted(want) and want
    assert phrases.collocations(df.limit(0)).isEmpty()


def test_windows_of_many_different_words_are_counted_alike(monkeypatch):
    rng = random.Random(2)
    text = [" ".join(str(rng.randrange(9)) for _ in range(500)).encode(), b"a b. c"]
    few = [list(x) for x in phrases.count_windows(text)]
    monkeypatch.setattr(phrases, "PACKED", 1)
    assert few == [list(x) for x in phrases.count_windows(text)] and sum(few[4]) == 503


def test_scores_equal_brute_force(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("use", F.lit("clashing"))
    got = {r.doc_id: r for r in scores.score_texts(df, F.col("doc_id") % 5 != 2).collect()}
    tokens = [re.findall(r"[^ \t-\r]+", (t or "").translate(LOWER)) + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    n = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in t)
        r = got.pop(i)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 2, len(t), sum(counts[w] > 0 for w in t), n)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    assert not got and scores.score_texts(df.limit(0), F.lit(True)).isEmpty()
    assert scores.score_texts(df, F.lit(False)).count() == len(texts)


def test_likely_words_score_higher(spark):
    rows = [(i, "the old harbour lies north of town " * 5) for i in range(40)]
    df = spark.createDataFrame([*rows, (100, "the old harbour"), (101, "harbour old the")], "doc_id long, text string")
    got = {r.doc_id: r for r in scores.score_texts(df, F.col("doc_id") < 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score) and got[100].score > got[101].score + 2


def test_weights_are_learned_where_they_help():
    weights = scores.learn_weights(np.array([3, 3, 5]), np.array([0.0, 900.0, 0.0]), np.array([50.0, 50.0, 50.0]), np.array([10, 1000, 1000]))
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1 and np.allclose(weights.sum(1), 1)


def test_texts_are_not_shuffled_to_find_candidates(spark, capsys):
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(20)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the ids were too many for the planner
    try:
        near._sets_of(docs, docs.where("doc_id < 3").select("doc_id").distinct()).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_duplicate_groups_equal_brute_force(spark):
    """A large group of copies edited so far that most pairs lie near the limit."""
    rng, base = random.Random(4), [f"w{i}" for i in range(90)]
    made = []
    for i in range(260):
        words = list(base)
        for at in rng.sample(range(90), rng.randrange(0, 5)):
            words[at] = f"e{rng.randrange(40)}"
        made.append(" ".join(words))
    made += [made[3], made[3].upper(), None, "", "two words", "TWO  words", " ".join(f"z{i}" for i in range(60))]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()}
    sets = []
    for text in made:
        w = (text or "").translate(LOWER).split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(made)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}
    assert len({find(i) for i in range(260)}) > 10
