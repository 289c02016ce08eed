"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard.

Two mixing permutations make all signature values: the first scatters the
shingles, the second is applied at circular shifts.

Every bucket compares its texts with one centre. Texts that this leaves apart are told
by how they differ from the centre: two similar texts that both differ much from it must
differ in nearly the same shingles. So only texts that share one of their rarest
differences are compared, and a large group of copies costs no comparison of all pairs.

Null and empty texts have no shingles and link to nothing. Repeated rows get equal
results, other columns are ignored, and an empty table gives an empty result."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.session import broadcast_if_small, materialize, ship_package

BANDS, ROWS = 20, 4  # a pair at 0.85 is missed with a chance of 4e-7


def _mix(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(a)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(b)
    return x ^ (x >> np.uint32(16))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Distinct 64-bit hashes of the word shingles; a short text is one shingle."""
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    w = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    h = np.zeros(len(w) - size + 1, np.uint64)
    for j in range(size):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + w[j:len(h) + j]
    return np.unique(h)


def signature(sh: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash values of a non-empty shingle set."""
    first = _mix((sh ^ (sh >> np.uint64(32))).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = np.arange(size, dtype=np.uint32)[:, None] * np.uint32(0x9E3779B1)
    # All shifts of a slice at once; slices keep the table of a long text small.
    return np.min([_mix(first[i:i + 512] + shifts, 0x21F0AAAD, 0xD35A2D97).min(axis=1) for i in range(0, len(first), 512)], axis=0)


def _sketch(batches):
    with np.errstate(over="ignore"):
        for b in batches:
            ids, keys, counts, bands = b.column(0), [], [], []
            for t in b.column(1).to_pylist():
                sh = shingles(t)
                keys.append(hashlib.md5(b" ".join((t or "").encode("utf-8", "surrogatepass").lower().split())).digest())
                counts.append(len(sh))
                bands.append(np.ascontiguousarray(signature(sh).reshape(BANDS, ROWS)).view(np.int64)
                             @ np.array([1, 0x9E3779B97F4A7], np.int64) if len(sh) else None)
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), pa.array(counts, pa.int64()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "copy", "n_shingles", "bands"])


def _sets(batches):
    with np.errstate(over="ignore"):
        for b in batches:
            sets = [shingles(t).view(np.int64) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "s"])


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingles of the texts named in ``ids``; while these are few enough to broadcast, no text is shuffled."""
    return docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi").mapInArrow(_sets, "id long, s array<long>")


def _beside(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the shingles of both as ``sa`` and ``sb``."""
    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    both = _beside(pairs, sets).select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("i"), (F.size("sa") + F.size("sb")).alias("n"))
    return both.where(100 * F.col("i") >= percent * (F.col("n") - F.col("i"))).select("a", "b")


def _apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar, out of ``members`` (a, b, root) with centre ``a``.

    Texts x and y with the differences D(x) and D(y) from their centre are similar only if these
    share (e(x) + e(y)) / 2 elements, where e(x) = |D(x)| - r |x| and r = (100 - percent) / (100 + percent).
    Then they also share one of the rarest |D(x)| - (e(x) + e(y)) / 2 + 1. As e(y) is only known
    by class, each text lists these elements once for every class that can hold a partner."""
    r = (100 - percent) / (100 + percent)
    differ = _beside(members, sets).select(
        "a", "b", "root", F.concat(F.array_except("sa", "sb"), F.array_except("sb", "sa")).alias("d"), F.size("sb").alias("n"), F.greatest(F.lit(3.0), r * F.size("sa") / 2).alias("width"))
    differ = materialize(differ.dropDuplicates(["a", "b"]), "differences")
    each = differ.select("a", "b", F.explode("d").alias("s"))
    common = each.groupBy("a", "s").agg(F.count("*").alias("df")).where("df > 1")
    rare = each.join(common, ["a", "s"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("shared"))
    x = differ.join(rare, ["a", "b"]).withColumn("e", F.size("d") - r * F.col("n"))
    reach = F.sequence(F.floor((F.col("e") - 2 * r * F.col("n") * 100 / percent) / F.col("width")), F.floor((F.col("e") + 2 * r * F.col("n")) / F.col("width")))
    x = x.withColumn("own", F.floor(F.col("e") / F.col("width"))).withColumn("other", F.explode(reach))
    least = F.greatest(F.lit(1), F.ceil((F.col("e") + F.col("width") * F.col("other")) / 2 - 1e-6))
    # Differences of one text only come first in the order, but cannot be shared.
    take = F.size("shared") - least + 1
    listed = x.withColumn("take", take).where("take > 0").select(
        "a", "b", "root", "e", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.size("shared").alias("k"),
        F.posexplode(F.expr("slice(shared.s, 1, int(take))")).alias("at", "s"))
    # From their first common element on, both must still have enough elements left to share.
    listed = materialize(listed.withColumn("left", F.col("k") - F.col("at")).drop("k", "at"), "rarest")
    left, right = listed.alias("x"), listed.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("a", "s", "low", "high")]
    enough = F.least("x.left", "y.left") >= (F.col("x.e") + F.col("y.e")) / 2 - 1e-6
    met = left.join(right, [*same, F.col("x.b") < F.col("y.b"), F.col("x.root") != F.col("y.root"), enough])
    return met.select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, root): the smallest id reachable, by neighbour minima and pointer jumps."""
    both = materialize(edges.union(edges.select("b", "a")).distinct(), "edges")
    label = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(label, both.b == label.id).groupBy("a").agg(F.min("root").alias("m"))
        step = label.join(near, label.id == near.a).select("id", F.col("root").alias("old"), F.least("root", "m").alias("mid"))
        jump = label.select(F.col("id").alias("mid"), F.col("root").alias("far"))
        new = materialize(step.join(jump, "mid", "left").select("id", "old", F.least("mid", "far").alias("root")), "labels")
        if new.where("old != root").isEmpty():
            return new.select("id", "root")
        label = new.select("id", "root")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``."""
    ship_package(docs.sparkSession)
    sk = materialize(docs.select("doc_id", "text").mapInArrow(_sketch, "doc_id long, copy binary, n_shingles long, bands array<long>"), "sketch")
    reps = sk.where("n_shingles > 0").groupBy("copy").agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands"))
    slots = reps.select("rep", F.posexplode("bands").alias("band", "key"))
    sizes = slots.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(slots.join(sizes, ["band", "key"]), "members")
    # The text with the most neighbours is the centre of its buckets.
    weight = members.groupBy("rep").agg(F.sum("n").alias("weight"))
    centre = members.join(weight, "rep").groupBy("band", "key").agg(F.max(F.struct("weight", (-F.col("rep")).alias("id"))).alias("c"))
    members = materialize(members.join(centre, ["band", "key"]).select("band", "key", "rep", (-F.col("c.id")).alias("a")), "members")
    ids = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = materialize(_sets_of(docs, ids), "sets")
    links = materialize(_confirmed(members.where("a != rep").select("a", F.col("rep").alias("b")).distinct(), sets, percent), "links")
    root = components(links)
    placed = members.join(root, members.rep == root.id, "left").select("band", "key", "a", "rep", F.coalesce("root", "rep").alias("root"))
    open_ = placed.groupBy("band", "key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("band", "key")
    rest = placed.join(open_, ["band", "key"]).where("a != rep").select("a", F.col("rep").alias("b"), "root").distinct()
    links = links.union(_confirmed(materialize(_apart(rest, sets, percent), "pairs"), sets, percent))
    root = components(links)
    named = reps.select(F.col("copy").alias("c"), "rep").join(root, F.col("rep") == root.id, "left").select("c", F.coalesce("root", "rep").alias("root"))
    out = sk.join(named, (sk["copy"] == named.c) & (sk.n_shingles > 0), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
