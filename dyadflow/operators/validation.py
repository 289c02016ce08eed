"""Time-ordered validation: row numbering, walk-forward folds and exact AUC.

A fold never trains on rows after its test rows.  Row folds number labelled
rows by (day, pair); date folds cut on whole days and leave a gap so that
training labels, which look a week ahead, cannot see test days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.session import broadcast_if_small, materialize


def chronological_index(rows: DataFrame, order: str = "event_date", tie: str = "pair_id") -> DataFrame:
    """Number rows 0..n-1 by (day, pair) without a global sort.

    Per-day counts (one row per day) get a running offset; each row adds its
    rank within its day.  Only the per-day table, bounded by the calendar,
    passes through a single-partition window; the rows themselves are ranked
    inside their day's partition.
    """
    per_day = rows.groupBy(order).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    offsets = per_day.select(order, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(order).orderBy(tie)
    return (rows.join(broadcast_if_small(offsets), order)
                .withColumn("row_index", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
                .drop("_offset"))


def _fold_frame(spark, k: int) -> DataFrame:
    return spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))


def row_folds(indexed: DataFrame, k: int = settings.N_FOLDS) -> tuple[DataFrame, DataFrame]:
    """Expanding-window folds on row numbers.

    With ``s = n // (k + 1)`` and ``b = n - k * s``, fold i tests rows
    ``[b + (i-1)s, b + is)`` and trains on every earlier row.  Returns the
    rows with a ``fold`` column (null outside test ranges) and a per-fold
    frame with ``train_rows`` and the test range bounds.
    """
    n = indexed.select(F.count(F.lit(1))).scalar()
    s = F.floor(n / F.lit(k + 1)).cast("bigint")
    b = n - F.lit(k) * s
    fold = F.when((s > 0) & (F.col("row_index") >= b),
                  (F.floor((F.col("row_index") - b) / s) + 1).cast("int"))
    tagged = indexed.withColumn("fold", fold)
    folds = _fold_frame(indexed.sparkSession, k).select(
        "fold",
        (b + (F.col("fold") - 1) * s).cast("bigint").alias("train_rows"),
        s.alias("test_rows"))
    return tagged, folds


def walk_forward_folds(indexed: DataFrame, k: int = settings.N_FOLDS, label: str = "label") -> DataFrame:
    """Per fold: training rows, test rows, positives and the test day range."""
    tagged, folds = row_folds(indexed, k)
    stats = (tagged.filter(F.col("fold").isNotNull()).groupBy("fold")
                   .agg(F.sum(label).cast("bigint").alias("test_positives"),
                        F.min("event_date").alias("test_first_date"),
                        F.max("event_date").alias("test_last_date")))
    return (folds.join(stats, "fold", "left")
                 .select("fold", "train_rows", "test_rows",
                         F.coalesce("test_positives", F.lit(0)).cast("bigint").alias("test_positives"),
                         "test_first_date", "test_last_date"))


def date_folds(rows: DataFrame, k: int = settings.N_FOLDS, gap: int = settings.HORIZON,
               day: str = "event_date") -> tuple[DataFrame, DataFrame]:
    """Folds cut on whole days with a ``gap`` of days between training and
    test.  Returns the rows tagged with ``date_no`` and ``fold``, and the fold
    frame with ``train_end`` (exclusive day number) and the test day range."""
    days = rows.select(day).distinct()
    numbered = days.select(day, (F.row_number().over(Window.orderBy(day)) - 1).alias("date_no"))
    m = days.select(F.count(F.lit(1))).scalar()
    s = F.floor(m / F.lit(k + 1)).cast("bigint")
    b = m - F.lit(k) * s
    tagged = (rows.join(broadcast_if_small(numbered), day)
                  .withColumn("fold", F.when((s > 0) & (F.col("date_no") >= b),
                                             (F.floor((F.col("date_no") - b) / s) + 1).cast("int"))))
    folds = _fold_frame(rows.sparkSession, k).select(
        "fold",
        (b + (F.col("fold") - 1) * s).alias("test_lo"),
        (b + F.col("fold") * s).alias("test_hi"),
        (b + (F.col("fold") - 1) * s - F.lit(gap)).alias("train_end"))
    return tagged, folds


def walk_forward_folds_by_date(rows: DataFrame, k: int = settings.N_FOLDS,
                               gap: int = settings.HORIZON) -> DataFrame:
    """Per fold: training rows (days numbered below test start minus gap),
    test rows, last training day and the test day range."""
    tagged, folds = date_folds(rows, k, gap)
    per_day = tagged.groupBy("event_date", "date_no").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("date_no").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.select("date_no", "event_date", F.sum("_n").over(running).alias("_cum"))
    test = (tagged.filter(F.col("fold").isNotNull()).groupBy("fold")
                  .agg(F.count(F.lit(1)).alias("test_rows"),
                       F.min("event_date").alias("test_first_date"),
                       F.max("event_date").alias("test_last_date")))
    train = folds.join(broadcast_if_small(cum), cum.date_no == folds.train_end - 1, "left") \
                 .select("fold", F.coalesce("_cum", F.lit(0)).cast("bigint").alias("train_rows"),
                         F.col("event_date").alias("train_last_date"))
    return (train.join(test, "fold", "left")
                 .select("fold", "train_rows", F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
                         "train_last_date", "test_first_date", "test_last_date"))


def running_totals(df: DataFrame, by: str, order: str, sums: dict[str, str]) -> DataFrame:
    """``df`` plus, for each ``new: column`` of ``sums``, the total of ``column`` over the rows
    of the same ``by`` with a smaller ``order`` (which must be distinct within ``by``).

    Rows are split into ranges first. Each range adds up its own rows, and a small table of
    range totals gives what lies below it, so one large group is not one task."""
    ranged = materialize(df.repartitionByRange(by, order).withColumn("_range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy(by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(by, "_range").agg(*[F.sum(c).alias(new) for new, c in sums.items()])
    totals = totals.select(by, "_range", *[F.coalesce(F.sum(new).over(below), F.lit(0)).alias(f"_{new}") for new in sums])
    own = ranged.withColumns({new: F.coalesce(F.sum(c).over(inside), F.lit(0)) for new, c in sums.items()})
    joined = own.join(totals, [by, "_range"])
    return joined.select(*df.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in sums])


def roc_auc(scored: DataFrame, by: str = "fold", score: str = "probability", label: str = "label",
            digits: int = 12) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; null for a one-class group.

    Scores are grouped first (rounded to ``digits`` decimals so float noise
    cannot split a tie), then each distinct score counts the negatives below
    it with a running sum.  Work and memory grow with distinct scores, not
    with pairs of rows.
    """
    per_score = (scored.select(by, F.round(score, digits).alias("_s"), F.col(label).cast("long").alias("_y"))
                       .groupBy(by, "_s")
                       .agg(F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg")))
    scored_pairs = running_totals(per_score, by, "_s", {"_below": "_neg"}).select(
        by, "_pos", "_neg", (F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_wins"))
    return (scored_pairs.groupBy(by)
                        .agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"), F.sum("_wins").alias("_W"))
                        .select(by, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                           F.col("_W") / (F.col("_P") * F.col("_N"))).alias("auc")))
