"""Finds benchmark passages inside documents with SimHash windows.

Windows as long as a benchmark item are cut wherever a document shares a word
shingle with one; elsewhere none can be similar. Their SimHash is split into
blocks: two fingerprints within ``BLOCKS - 1`` bits agree in at least one block.
Weighted (counted) five-word shingles then decide exactly. Null texts and items
under five words have no shingles and never match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.quality import words_of
from dyadflow.session import materialize

BLOCKS, WIDTH, RADIUS = 4, 16, 15
VARIANTS = [m for m in range(2 ** WIDTH) if m.bit_count() <= RADIUS // BLOCKS]


def _shingles(df: DataFrame) -> DataFrame:
    df = df.withColumn("w", F.transform(words_of(F.lower("text")), lambda x: F.xxhash64(x)))
    return df.withColumn("s", F.expr("transform(slice(w, 1, greatest(size(w) - 4, 0)), (x, i) -> xxhash64(x, w[i+1], w[i+2], w[i+3], w[i+4]))"))


def _blocks(df: DataFrame) -> DataFrame:
    """Add ``f``, the 64 bit SimHash of the words, and its blocks."""
    bits = "transform(sequence(0, 63), b -> if(2 * aggregate(v, 0L, (a, x) -> a + (shiftright(x, b) & 1L)) > size(v), shiftleft(1L, b), 0L))"
    df = df.withColumn("f", F.expr(f"aggregate({bits}, 0L, (a, x) -> a | x)"))
    return df.withColumn("blocks", F.expr(f"transform(sequence(0, {BLOCKS - 1}), k -> shiftright(f, k * {WIDTH}) & {2 ** WIDTH - 1}L)"))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity), the best window of each pair."""
    items = _blocks(_shingles(items.select("item_id", "text")).withColumn("v", F.col("w"))).select("item_id", "s", "f", "blocks")
    items = materialize(items, "items").where("size(s) > 0")
    seeds = items.select(F.size("s").alias("n"), F.posexplode("s").alias("at", "h")).distinct()
    docs = docs.select("doc_id", "text")
    hashed = _shingles(docs).select("doc_id", "s")
    # An outer explode keeps Spark from filtering on the size of "s" first, which
    # would compute every word hash again for each shingle.
    starts = (hashed.select("doc_id", F.posexplode_outer("s").alias("pos", "h")).join(seeds, "h")
              .select("doc_id", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "n").distinct()
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("cuts")))
    # Only the few documents with a start are hashed again, so no arrays are shuffled.
    cut = _shingles(docs.join(starts, "doc_id")).select("doc_id", F.expr("explode(transform(cuts, c -> struct(slice(w, c.start + 1, c.n + 4) as v, slice(s, c.start + 1, c.n) as s)))").alias("c"))
    windows = materialize(_blocks(cut.select("doc_id", "c.v", F.col("c.s").alias("ws"))).select("doc_id", "ws", F.col("f").alias("g"), F.col("blocks").alias("wb")).distinct(), "windows")
    index = (items.select("item_id", "f", F.posexplode("blocks").alias("k", "block")).withColumn("flip", F.explode(F.lit(VARIANTS)))
             .select("item_id", "f", "k", F.col("block").bitwiseXOR(F.col("flip")).alias("bits")))
    near = windows.select("doc_id", "ws", "g", F.posexplode("wb").alias("k", "bits")).join(index, ["k", "bits"])
    near = near.where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= RADIUS).select("doc_id", "ws", "item_id")
    near = near.join(items.select("item_id", "s"), "item_id").where(F.arrays_overlap("s", "ws"))
    both = F.expr("aggregate(array_intersect(s, ws), 0, (a, x) -> a + least(size(filter(s, y -> y = x)), size(filter(ws, y -> y = x))))")
    near = near.withColumn("i", both).withColumn("similarity", F.col("i") / (F.size("s") + F.size("ws") - F.col("i")))
    return near.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
