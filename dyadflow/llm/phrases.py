"""Collocations: phrases of two or three words that stand together more often than chance.

Only the longest windows (three words, padded at the end of a piece) are counted in the
texts. ROLLUP then sums them over ever shorter prefixes, which gives the counts of all
shorter phrases and of single words.

A null text has no words and a null group counts as ``und``. Repeated rows count each time,
other columns are ignored, and an empty table gives an empty result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.session import materialize, ship_package

FLUSH = 8_000_000  # bytes of text counted at once
SHARD = 12_000_000  # bytes of text whose windows one task adds up at once
COLUMNS = ["lang", "w1", "w2", "w3", "n"]
WINDOWS = "lang string, w1 string, w2 string, w3 string, n long"
PACKED = 2 ** 21  # so many different words, and three of them fit one 64-bit number
# Lower-case A-Z; punctuation and line ends all become a line feed, which ends a piece.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def count_windows(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words, and the distinct windows of three of them (by number) with their counts.

    Word 0 is the empty one that pads windows at the end of a piece."""
    text = b"\n".join(texts).translate(FOLD).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten().dictionary_encode()
    names = words.dictionary.to_pylist()
    # Code 0 ends a piece; empty words between two spaces go.
    code = np.array([0 if w == b"\n" else -1 if not w else i + 1 for i, w in enumerate(names)], np.int64)[words.indices.to_numpy()]
    code = np.append(code[code >= 0], [0, 0])
    first, second, third = code[:-2], code[1:-1], np.where(code[1:-1] > 0, code[2:], 0)
    size, lead = len(names) + 1, first > 0
    pairs, third = (first * size + second)[lead], third[lead]
    if size < PACKED:
        windows, n = np.unique(pairs * size + third, return_counts=True)
        pairs = windows // size
    else:  # too many different words for one number
        known, pairs = np.unique(pairs, return_inverse=True)
        windows, n = np.unique(pairs * size + third, return_counts=True)
        pairs = known[windows // size]
    words = pa.concat_arrays([pa.array([b""], pa.large_binary()), words.dictionary]).cast(pa.large_string()).cast(pa.string())
    return words, pairs // size, pairs % size, windows % size, n


def _parcels(words: pa.Array, first, second, third, n, shards: int):
    """(shard, parcel) rows; windows with the same first two words go to one shard.

    A parcel holds a table of windows whose words are written once and compressed."""
    from xxhash import xxh3_64_intdigest
    with np.errstate(over="ignore"):
        known = np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
        shard = (((known[first] ^ (known[first] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + known[second]) >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        columns = []
        for code in (first, second, third):
            own, at = np.unique(code[part], return_inverse=True)
            columns.append(pa.DictionaryArray.from_arrays(pa.array(at.astype(np.int32)), words.take(pa.array(own))))
        table, sink = pa.table([*columns, pa.array(n[part])], COLUMNS[1:]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        yield int(shard[part[0]]), sink.getvalue().to_pybytes()


def _count(shards: int):
    def run(batches):
        held, size = {}, 0

        def flush():
            for lang, texts in held.items():
                words, *windows = count_windows(texts)
                if len(windows[0]):
                    to, parcels = zip(*_parcels(words, *windows, shards))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(to), pa.string()), pa.array(to, pa.int64()), pa.array(parcels, pa.binary())], ["lang", "shard", "parcel"])

        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"].cast(pa.binary())):
                held.setdefault(lang, []).append(text.as_py())
                size += len(held[lang][-1])
                if size > FLUSH:
                    yield from flush()
                    held, size = {}, 0
        yield from flush()

    return run


def _merge(parcels: pa.Table, least: int) -> pa.Table:
    """Add up the equal windows of one language's parcels, and blank the endings that occur too rarely to be reported.

    These matter only to the sums of their prefixes."""
    seen = pa.concat_tables([pa.ipc.open_stream(p.as_buffer()).read_all() for p in parcels["parcel"]]).unify_dictionaries().combine_chunks()
    first, second, third = (seen[c].chunk(0) for c in COLUMNS[1:4])
    a, b, c = (x.indices.to_numpy().astype(np.int64) for x in (first, second, third))
    width, depth = len(second.dictionary), len(third.dictionary)
    pair, at = np.unique(a * width + b, return_inverse=True)
    window, at = np.unique(at * depth + c, return_inverse=True)
    n = np.bincount(at, seen["n"].to_numpy()).astype(np.int64)
    lead, often = window // depth, n >= least
    of_pair = np.bincount(lead, n).astype(np.int64)
    rest = np.bincount(lead, n * ~often, len(pair)).astype(np.int64)
    known = np.flatnonzero((of_pair >= least) & (rest > 0))
    rare = np.flatnonzero(of_pair < least)
    start = np.flatnonzero(np.diff(pair[rare] // width, prepend=-1))
    sums = np.add.reduceat(of_pair[rare], start) if len(start) else np.zeros(0, np.int64)

    def rows(head, w2, w3, count):
        blank = pa.array([""] * len(count), pa.string())
        return pa.table([pa.array([parcels["lang"][0].as_py()] * len(count), pa.string()), first.dictionary.take(pa.array(head)), blank if w2 is None else second.dictionary.take(pa.array(w2)),
                         blank if w3 is None else third.dictionary.take(pa.array(w3)), pa.array(count)], COLUMNS)

    return pa.concat_tables([rows(pair[lead[often]] // width, pair[lead[often]] % width, window[often] % depth, n[often]),
                             rows(pair[known] // width, pair[known] % width, None, rest[known]), rows(pair[rare[start]] // width, None, None, sums)])


def phrase_counts(docs: DataFrame, group: str = "lang", least: int = 10) -> DataFrame:
    """(lang, size, phrase, n) of every phrase of one to three words that occurs ``least`` times.

    A row of size 0 counts all words of the group."""
    ship_package(docs.sparkSession)
    docs = docs.where(F.col("text").isNotNull()).select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("lang"), "text")
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD
    seen = docs.mapInArrow(_count(shards), "lang string, shard long, parcel binary").groupBy("lang", "shard").applyInArrow(lambda t: _merge(t, least), WINDOWS)
    seen = seen.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"))
    sums = seen.rollup("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    sums = sums.withColumn("size", F.expr("CASE level WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 7 THEN 0 END"))
    last = F.expr("CASE size WHEN 3 THEN w3 WHEN 2 THEN w2 WHEN 1 THEN w1 WHEN 0 THEN lang END")
    return sums.where((last != "") & ((F.col("n") >= least) | (F.col("size") == 0))).select("lang", "size", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "n")


def collocations(docs: DataFrame, group: str = "lang", least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group by score.

    A phrase that occurs ``a`` times is cut where ``a * a / (l * r)`` is lowest, ``l`` and ``r`` being the
    counts of both sides. It goes if a longer phrase around it has at least ``inside`` percent of its
    count. Ties are decided by ``a``, then by the phrase."""
    counts = materialize(phrase_counts(docs, group, least), "phrases")
    words = F.split("phrase", " ")
    found = counts.where("size >= 2").select("lang", "phrase", F.col("n").alias("a"), "size")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"), F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("right"))
    sides = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    sides = sides.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals keep the products exact beyond 64 bits.
    score = F.expr("(1000000 * (cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0)))) div (cast(l AS decimal(15, 0)) * cast(r AS decimal(15, 0)))")
    best = sides.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    around = found.where("size = 3").select("lang", "a", F.explode(F.array(*[F.array_join(F.slice(words, i, 2), " ") for i in (1, 2)])).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
