"""Removes lines that a large share of one site's pages repeat.

Null texts stay null; rows without a source form one site of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Site notices often stand on about a tenth of the pages only.
MAX_SHARE = 0.07
MIN_PAGES = 3


def drop_boilerplate(docs: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with boilerplate lines cut from the text.

    A line goes if more than ``max_share`` of its site's pages hold it and at
    least ``min_pages`` do. Pages with the same text count once, so copies of a page
    keep their text. Only hashes are shuffled before the last join."""
    site = F.coalesce(F.col("source").cast("string"), F.lit(""))
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    page = F.xxhash64("text").alias("_page")
    lines = docs.select("doc_id", site.alias("_site"), page, F.explode(keys).alias("_line"))
    totals = docs.select(site.alias("_site"), page).groupBy("_site").agg(F.count_distinct("_page").alias("_pages"))
    common = (lines.groupBy("_site", "_line").agg(F.count_distinct("_page").alias("_n")).where(F.col("_n") >= min_pages)
              .join(totals, "_site").where(F.col("_n") > max_share * F.col("_pages")).select("_site", "_line"))
    cut = lines.join(common, ["_site", "_line"]).groupBy("doc_id", "_site").agg(F.collect_set("_line").alias("_cut"))
    cut = cut.withColumnsRenamed({"doc_id": "_doc", "_site": "_cut_site"})
    out = docs.join(cut, docs.doc_id.eqNullSafe(F.col("_doc")) & (site == F.col("_cut_site")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_cut", F.xxhash64(x))), "\n")
    return out.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(left)).select(*docs.columns)


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its site's boilerplate lines removed."""
    return drop_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
