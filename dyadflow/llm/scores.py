"""Scores texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: their pair's relative
frequency, the word's relative frequency, and an even share for every word. The weights
depend on how often the first word was seen. They are learned by expectation-maximisation
on a part of the training texts that is left out of the counts, and then used with the
counts of all training texts.

Texts are packed into blocks of hashed words. Each block sends its distinct words and pairs
to the shards that add up the counts, and gets the totals back in the same order. So no
task holds more than one block or one shard, and a frequent word costs one entry per block.

A null text counts as empty and still has its end token. Repeated rows are scored, and
counted, each time. Other columns are ignored, and an empty table gives an empty result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.session import materialize, ship_package

FLUSH = 8_000_000  # bytes of text in a block
SHARD = 2_000_000  # most entries that one shard adds up
COUNTED, WEIGHING, SCORED = 0, 1, 2  # what a text is used for, besides being scored
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
STEP = 4  # likelihood ratios are told apart by a quarter of a doubling when weights are learned
BLOCK = "block long, use long, doc_ids array<long>, lengths array<long>, codes binary, words binary"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(x: np.ndarray) -> bytes:
    """The numbers byte plane by byte plane; the many zeros of small ones compress well."""
    return x.reshape(-1, 1).view(np.uint8).T.tobytes()


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _blocks(batches):
    from xxhash import xxh3_64_intdigest
    held, number = {}, TaskContext.get().partitionId() << 32

    def block(use, ids, texts):
        nonlocal number
        number += 1
        # A line feed ends each text; the first one only gives the first word something to follow.
        text = b"\n " + b" \n ".join(t.translate(FOLD) for t in texts) + b" \n"
        found = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten()
        found = found.filter(pc.not_equal(found, pa.scalar(b"", pa.large_binary()))).dictionary_encode()
        codes = found.indices.to_numpy().astype(np.uint32)
        words = np.fromiter(map(xxh3_64_intdigest, found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
        lengths = np.diff(np.flatnonzero(codes == 0))
        return pa.RecordBatch.from_pylist([{"block": number, "use": use, "doc_ids": ids, "lengths": lengths, "codes": _pack(codes), "words": _pack(words)}], SCHEMA)

    for b in batches:
        for doc_id, use, text in zip(b["doc_id"].to_pylist(), b["use"].to_pylist(), b["text"].cast(pa.binary())):
            ids, texts, size = held.get(use, ([], [], 0))
            ids.append(doc_id)
            texts.append(text.as_py())
            held[use] = (ids, texts, size + len(texts[-1]))
            if held[use][2] > FLUSH:
                yield block(use, *held.pop(use)[:2])
    for use, (ids, texts, _) in held.items():
        yield block(use, ids, texts)


SCHEMA = pa.schema([("block", pa.int64()), ("use", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()), ("words", pa.binary())])


def _entries(codes: bytes, words: bytes):
    """For words, then for pairs: the sorted keys and the key number of each token."""
    codes, words = _unpack(codes, np.uint32), _unpack(words, np.uint64)
    order = np.argsort(words)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    with np.errstate(over="ignore"):
        pairs = ((words ^ (words >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15))[codes[:-1]] + words[codes[1:]]
    return (words[order], rank[codes]), np.unique(pairs, return_inverse=True)


def _requests(shards: int):
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)

    def send(batches):
        for b in batches:
            for block, use, codes, words in zip(*(b[c].to_pylist() for c in ("block", "use", "codes", "words"))):
                rows = []
                for size, (keys, at) in enumerate(_entries(codes, words), 1):
                    n = np.bincount(at[1:] if size == 1 else at, minlength=len(keys)) if use != SCORED else np.zeros(len(keys), np.int64)
                    cut = [0, *np.searchsorted(keys, edges), len(keys)]
                    rows += [(block, use, size, i, _pack(np.diff(keys[lo:hi], prepend=np.uint64(0))), _pack(n[lo:hi])) for i, (lo, hi) in enumerate(zip(cut, cut[1:])) if lo < hi]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "use", "size", "shard", "keys", "n"])

    return send


def _totals(sent: pa.Table) -> pa.Table:
    """Answer each request with the counts in all training texts and in the weighing part."""
    keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in sent["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    n, part = np.concatenate([_unpack(x, np.int64) for x in sent["n"].to_pylist()]), np.repeat(sent["use"].to_numpy(), [len(k) for k in keys])
    known, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(at, n, len(known)).astype(np.int64)
    weighing = np.bincount(at, n * (part == WEIGHING), len(known)).astype(np.int64)
    new = np.zeros(len(at), np.int64)
    new[first] = total > 0
    split = [np.split(x, ends) for x in (total[at], weighing[at], new)]
    return pa.table([sent["block"], sent["size"], sent["shard"], *(pa.array([_pack(x) for x in s]) for s in split[:2]), pa.array([int(x.sum()) for x in split[2]])],
                    ["block", "size", "shard", "total", "weighing", "new"])


def _counts(block: pa.Table, answers: pa.Table, without_weighing: bool):
    """Per token: the counts of its word, of the word before it, and of their pair."""
    answers = answers.sort_by([("size", "ascending"), ("shard", "ascending")])
    (_, word), (_, pair) = _entries(block["codes"][0].as_py(), block["words"][0].as_py())
    found = []
    for size in (1, 2):
        own = answers.filter(pc.equal(answers["size"], size))
        n = [np.concatenate([_unpack(x, np.int64) for x in own[c].to_pylist()]) for c in ("total", "weighing")]
        found.append(n[0] - n[1] if without_weighing else n[0])
    return found[0][word[1:]], found[0][word[:-1]], found[1][pair]


def _estimates(word, before, pair, tokens: int, vocabulary: int):
    """The pair's and the word's relative frequency, an even share, and the bucket of the word before."""
    return pair / np.maximum(before, 1), word / max(tokens, 1), 1 / (vocabulary + 1), np.log2(before + 1).astype(np.int64)


def learn_weights(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of (pair, word, even share) for each bucket, by expectation-maximisation.

    ``pair`` and ``word`` are estimates relative to the even share, ``n`` how often they occur."""
    weights = np.full((64, 3), 1 / 3)
    estimates = np.stack([pair, word, np.ones(len(n))], 1)
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (n / share.sum(1))[:, None]
        # One made-up token per estimate keeps every weight above zero.
        sums = 1 + np.stack([np.bincount(bucket, share[:, k], 64) for k in range(3)], 1)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every text, learned from the texts for which ``learn`` holds.

    ``base_score`` is that of single words with one added to each count."""
    spark = docs.sparkSession
    ship_package(spark)
    use = F.when(~F.coalesce(learn, F.lit(False)), SCORED).when(F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0, WEIGHING).otherwise(COUNTED)
    blocks = materialize(docs.select("doc_id", use.alias("use"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_blocks, BLOCK), "blocks")
    sizes = {r.use: r.n for r in blocks.groupBy("use").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n")).collect()}
    tokens = sizes.get(COUNTED, 0) + sizes.get(WEIGHING, 0)
    shards = 1 + 2 * sum(sizes.values()) // SHARD
    sent = blocks.select("block", "use", "codes", "words").mapInArrow(_requests(shards), "block long, use long, size long, shard long, keys binary, n binary")
    answers = materialize(sent.groupBy("size", "shard").applyInArrow(_totals, "block long, size long, shard long, total binary, weighing binary, new long"), "totals")
    vocabulary = answers.where("size = 1").agg(F.coalesce(F.sum("new"), F.lit(0))).first()[0]

    def ratios(block, own):
        pair, word, even, bucket = _estimates(*_counts(block, own, True), sizes.get(COUNTED, 0), vocabulary)
        with np.errstate(divide="ignore"):
            bins = np.stack([bucket, *(np.maximum(np.rint(STEP * np.log2(p / even)), -999).astype(np.int64) for p in (pair, word))])
        bins, n = np.unique(bins, axis=1, return_counts=True)
        return pa.table([*map(pa.array, bins), pa.array(n)], ["bucket", "pair", "word", "n"])

    def score(block, own):
        word, before, pair = _counts(block, own, False)
        pair, single, even, bucket = _estimates(word, before, pair, tokens, vocabulary)
        mix = weights[bucket]
        ids, lengths = block["doc_ids"][0].values, block["lengths"][0].values
        start = np.cumsum(lengths.to_numpy()) - lengths.to_numpy()
        sums = [np.add.reduceat(x, start) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / (tokens + vocabulary + 1)), np.log10(mix[:, 0] * pair + mix[:, 1] * single + mix[:, 2] * even))]
        n = len(ids)
        return pa.table([ids, pa.array([block["use"][0].as_py() == SCORED] * n), lengths, pa.array(sums[0]), pa.array([tokens] * n, pa.int64()), *map(pa.array, sums[1:])],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    part = blocks.where(F.col("use") == WEIGHING)
    own = answers.join(part.select("block"), "block", "left_semi")
    bins = part.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(ratios, "bucket long, pair long, word long, n long")
    bins = np.array(bins.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect(), np.int64).reshape(-1, 4).T
    likelihoods = [np.where(b == -999, 0, 2.0 ** (b / STEP)) for b in bins[1:3]]
    weights = learn_weights(bins[0], *likelihoods, bins[3])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, RESULT)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one in seven is held out of the training texts."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
