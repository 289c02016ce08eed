"""Language identification from averaged hashed subword embeddings.

A linear softmax over mean n-gram embeddings is trained by stochastic gradient
descent in numpy on a bounded sample of rows. Spark tasks count the n-grams of their
whole texts, so a row has a bounded size however long its text is. Scores are softened by
a temperature fitted on rows held back from training. These also set the score below which
a prediction is not accepted: one in a hundred right ones scores lower.

Texts without a letter, null ones included, are ``und`` with score 0, and so is every text
if no row has a label. Repeated rows get equal predictions, other columns are ignored, and
an empty table gives an empty result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.session import ship_package

BUCKETS, DIMS, SAMPLE = 1 << 15, 16, 4000


def _grams(text: str) -> np.ndarray:
    """Bucket of every run of one to three bytes."""
    b = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    two = b[:-1] * np.uint32(257) + b[1:]
    three = two[:-1] * np.uint32(257) + b[2:]
    return np.concatenate([(x * np.uint32(2654435761)) >> np.uint32(17) for x in (b, two, three)])


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text fills, and how often."""
    return np.unique(_grams(text), return_counts=True)


def train(texts: list[str], langs: list[str], **settings):
    """The model of ``train_on_counts`` for texts at hand."""
    kept = [(t, k) for t, k in zip(texts, langs) if t]
    return train_on_counts([count_grams(t) for t, _ in kept], [k for _, k in kept], **settings)


def train_on_counts(counts: list[tuple[np.ndarray, np.ndarray]], langs: list[str], epochs: int = 5, rate: float = 0.5, seed: int = 1):
    """(sorted languages, scores per bucket and language, temperature, lowest accepted score)."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    emb, out = rng.normal(0, 0.1, (BUCKETS, DIMS)), np.zeros((DIMS, len(names)))
    rows = [(ids, n, names.index(k)) for (ids, n), k in zip(counts, langs)]
    held, rows = rows[::10], [r for i, r in enumerate(rows) if i % 10] or rows
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, n, k = rows[i]
            share = n / n.sum()
            mean = share @ emb[ids]
            z = mean @ out
            p = np.exp(z - z.max())
            p /= p.sum()
            p[k] -= 1
            grad = out @ p
            out -= rate * np.outer(mean, p)
            emb[ids] -= rate * 50 * share[:, None] * grad
    table = emb @ out

    right = [k for *_, k in held]

    def chances(temp):
        z = np.array([(n / n.sum()) @ table[ids] for ids, n, _ in held]) / temp
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    if not held:
        return names, table, 1.0, 0.0
    temp = min((0.25, 0.5, 1.0, 2.0, 4.0), key=lambda t: -np.mean(np.log(chances(t)[np.arange(len(held)), right] + 1e-300)))
    p = chances(temp)
    sure = p.max(axis=1)[p.argmax(axis=1) == right]
    return names, table, temp, float(np.quantile(sure, 0.01)) if len(sure) else 0.0


def predict(docs: DataFrame, model) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names, table, temp, lowest = model.value
        for b in batches:
            lang, score = [], []
            for t in b.column(1).to_pylist():
                if not names or not t or not any(map(str.isalpha, t)):
                    lang.append("und")
                    score.append(0.0)
                    continue
                n = np.bincount(_grams(t), minlength=BUCKETS)
                z = (n @ table) / n.sum() / temp
                p = np.exp(z - z.max())
                p /= p.sum()
                lang.append(names[p.argmax()])
                score.append(float(p.max()))
            accepted = [k != "und" and p >= lowest for k, p in zip(lang, score)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def sample_counts(docs: DataFrame, size: int = SAMPLE) -> DataFrame:
    """(lang, ids, n): n-gram counts of the whole texts of at most ``size`` labelled rows."""
    ship_package(docs.sparkSession)

    def run(batches):
        for b in batches:
            found = [count_grams(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                                              pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))], ["lang", "ids", "n"])

    rows = docs.where(F.col("lang").isNotNull() & (F.col("text") != "")).select("doc_id", "lang", "text")
    # The rows are picked by their ids alone; only then are their texts read. At most ``size`` ids are broadcast.
    picked = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return rows.join(F.broadcast(picked), "doc_id", "left_semi").select("lang", "text").mapInArrow(run, "lang string, ids array<int>, n array<int>")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for all documents; a quarter of them never trains the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    # At most SAMPLE rows of counts reach the driver for training.
    rows = sample_counts(docs.where(~held)).toArrow()
    counts = [(i.values.to_numpy(), n.values.to_numpy()) for i, n in zip(rows["ids"], rows["n"])]
    model = train_on_counts(counts, rows["lang"].to_pylist())
    return predict(docs, model).withColumn("held_out", held).select("doc_id", "held_out", "lang_pred", "score", "accepted")
