"""Rule-based quality filter, compiled into Spark expressions.

A null text counts as empty. Extra columns and repeated rows pass through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.session import materialize

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that it for with der die das und den von zu mit ein ist "
              "le la les de des et en un une que du el los las se y para no").split()
SYMBOLS = "#*$%&|<>"

# (measure, lowest allowed, highest allowed); None leaves a side open.
THRESHOLDS = (
    ("n_words", 50, None),
    ("repeat_ratio", None, 0.5),
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; no text gives no words."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that the threshold table names."""
    text = F.coalesce("text", F.lit(""))
    bare = text
    for c in SYMBOLS:
        bare = F.replace(bare, F.lit(c), F.lit(""))
    df = docs.withColumns({"_w": words_of(F.col("text")), "n_symbols": (F.length(text) - F.length(bare)).cast("long"),
                           "_lines": F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(F.translate(x, "\t\x0b\x0c\r", "    "))) > 0)})
    df = df.withColumns({
        "n_words": F.size("_w").cast("long"), "word_chars": F.length(F.array_join("_w", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_h": F.transform("_w", lambda x: F.xxhash64(x))})
    # Equal three-word windows become neighbours once sorted by hash.
    df = df.withColumn("_t", F.sort_array(F.expr(
        "transform(slice(_h, 1, greatest(size(_h) - 2, 0)), (x, i) -> struct(xxhash64(x, _h[i + 1], _h[i + 2]) as h, i as p))")))
    df = df.withColumn("_p", F.sort_array(F.expr(
        "transform(filter(_t, (x, i) -> (i > 0 and x.h = get(_t, i - 1).h) or coalesce(x.h = get(_t, i + 1).h, false)), x -> x.p)")))
    df = df.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(_p, (p, i) -> least(3, coalesce(get(_p, i + 1) - p, 3))), 0L, (a, x) -> a + x)"))
    n = F.greatest("n_words", F.lit(1))
    stops = F.size(F.filter("_w", lambda x: F.lower(x).isin(*STOP_WORDS)))
    return df.withColumns({
        "repeat_ratio": F.col("n_repeat_words") / n, "mean_word_chars": F.col("word_chars") / n,
        "symbol_ratio": F.col("n_symbols") / n, "stop_ratio": stops / n,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1))}).drop("_w", "_h", "_t", "_p", "_lines")


def passes(thresholds=THRESHOLDS) -> Column:
    """One condition out of the threshold table."""
    ok = F.lit(True)
    for name, low, high in thresholds:
        ok = ok & (F.col(name) >= low if low is not None else F.lit(True)) & (F.col(name) <= high if high is not None else F.lit(True))
    return ok


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    df = measure(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     failed.alias("base_failed"), (~failed & passes()).alias("kept"), "symbol_ratio", "stop_ratio", "dup_line_ratio")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    own = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("_row", F.col("text"))
    # Stored first: a filter pushed below the measures would compute them again and again.
    judged = materialize(measure(own).select("_row", passes().alias("_ok")), "judged")
    return judged.where("_ok").select("_row.*")
