"""Cleaning raw feed rows into typed events between two watched actors.

The rules run in a fixed order: missing actor, unwatched actor, look-back
cutoff (as text, so a recent file cannot bring back old days), strict day
parse, self pair.  Each rule is a plain ``filter`` so Catalyst pushes the
actor and cutoff predicates into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import lenient_double, pair_key, strict_day
from dyadflow.session import broadcast_if_small

CLEAN_COLUMNS = ("global_event_id", "event_date", "actor1", "actor2", "quad_class",
                 "goldstein", "mentions", "tone")


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def missing_actor_rule(a1: str = "actor1_code", a2: str = "actor2_code") -> Column:
    """True for rows that keep both actor codes (null or empty is missing)."""
    return _present(a1) & _present(a2)


def watched_rule(codes: Iterable[str] = settings.WATCHED_CODES,
                 a1: str = "actor1_code", a2: str = "actor2_code") -> Column:
    """True when both actors are listed (exact, case-sensitive)."""
    codes = list(codes)
    return F.col(a1).isin(codes) & F.col(a2).isin(codes)


def since_rule(cutoff: str, c: str = "sql_date") -> Column:
    """True when the raw day text is on or after the cutoff text (null fails)."""
    return F.col(c) >= F.lit(cutoff)


def drop_missing_actors(df: DataFrame, a1: str = "actor1_code", a2: str = "actor2_code") -> DataFrame:
    return df.filter(missing_actor_rule(a1, a2))


def filter_actors(df: DataFrame, codes: Iterable[str] | DataFrame = settings.WATCHED_CODES,
                  a1: str = "actor1_code", a2: str = "actor2_code") -> DataFrame:
    """Keep rows whose two actors are both listed.

    ``codes`` is either a literal list (pushed into the scan as IN filters) or
    a one-column DataFrame of codes, which is semi-joined on both actors; the
    code list is a small dimension table, broadcast after its size is checked.
    """
    if isinstance(codes, DataFrame):
        listed = broadcast_if_small(codes.select(F.col(codes.columns[0]).alias("_code")).distinct())
        df = df.join(listed, F.col(a1) == F.col("_code"), "left_semi")
        return df.join(listed, F.col(a2) == F.col("_code"), "left_semi")
    return df.filter(F.col(a1).isNotNull() & F.col(a2).isNotNull() & watched_rule(codes, a1, a2))


def filter_since(df: DataFrame, cutoff: str, c: str = "sql_date") -> DataFrame:
    """Keep rows whose raw day text is >= ``cutoff`` (no parsing, no upper bound)."""
    return df.filter(since_rule(cutoff, c))


def parse_days(df: DataFrame, c: str = "sql_date", out: str = "event_date") -> DataFrame:
    """Parse ``yyyyMMdd`` strictly into a date column and drop rows that fail."""
    return df.withColumn(out, strict_day(c)).filter(F.col(out).isNotNull())


def drop_self_pairs(df: DataFrame, a1: str = "actor1_code", a2: str = "actor2_code") -> DataFrame:
    return df.filter(F.col(a1) != F.col(a2))


def typed_events(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Project filtered raw rows to the typed event schema, plus the columns
    ``keep``; unparseable measures become 0.0 and still count in means."""
    return df.select(
        F.col("global_event_id").cast("bigint").alias("global_event_id"),
        "event_date",
        F.col("actor1_code").alias("actor1"),
        F.col("actor2_code").alias("actor2"),
        lenient_double("quad_class").alias("quad_class"),
        lenient_double("goldstein").alias("goldstein"),
        lenient_double("num_mentions").alias("mentions"),
        lenient_double("avg_tone").alias("tone"),
        *keep,
    )


def surviving_rows(raw: DataFrame, cutoff: str,
                   codes: Iterable[str] = settings.WATCHED_CODES) -> DataFrame:
    """Raw rows that pass every cleaning rule, all columns kept, plus a
    parsed ``event_date``."""
    return (raw.transform(drop_missing_actors)
               .transform(lambda d: filter_actors(d, codes))
               .transform(lambda d: filter_since(d, cutoff))
               .transform(parse_days)
               .transform(drop_self_pairs))


def clean_events(raw: DataFrame, cutoff: str,
                 codes: Iterable[str] = settings.WATCHED_CODES) -> DataFrame:
    """Typed events between two different watched actors on or after the cutoff.

    Repeated rows and repeated ids are kept: the feed re-publishes events and
    each publication is counted, as the daily volumes expect.
    """
    return typed_events(surviving_rows(raw, cutoff, codes))


def cleaning_report(raw: DataFrame, cutoff: str,
                    codes: Iterable[str] = settings.WATCHED_CODES) -> DataFrame:
    """Rows each cleaning rule removes, in the order the rules apply.

    One pass over the feed: every row is tagged with the first rule that
    rejects it (or none) and the tags are counted in a single partial
    aggregation, so the report costs one scan however many rules there are.
    """
    step = (F.when(~missing_actor_rule(), F.lit(1))
             .when(~watched_rule(codes), F.lit(2))
             .when(F.col("sql_date").isNull() | ~since_rule(cutoff), F.lit(3))
             .when(strict_day("sql_date").isNull(), F.lit(4))
             .when(F.col("actor1_code") == F.col("actor2_code"), F.lit(5))
             .otherwise(F.lit(0)))
    tally = raw.select(step.alias("first_failed")).groupBy("first_failed").count()
    spark = raw.sparkSession
    rules = spark.createDataFrame(
        [(0, "input"), (1, "missing_actor"), (2, "unwatched_actor"),
         (3, "before_cutoff"), (4, "bad_date"), (5, "self_pair")],
        "step int, rule string")
    total = tally.select(F.sum("count")).scalar()
    # The tally has one row per rule (at most six), so broadcasting it is safe.
    counted = rules.join(F.broadcast(tally), rules.step == tally.first_failed, "left")
    removed = F.when(F.col("step") == 0, F.lit(0)).otherwise(F.coalesce(F.col("count"), F.lit(0)))
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (counted.select("step", "rule", removed.cast("bigint").alias("rows_removed"))
                   .withColumn("rows_left",
                               (F.coalesce(total, F.lit(0)) - F.sum("rows_removed").over(upto)).cast("bigint")))


def pair_events(clean: DataFrame, min_class: int = settings.CONFLICT_MIN_CLASS) -> DataFrame:
    """Clean events with a direction-free ``pair_id`` and a 0/1 conflict flag."""
    return clean.select(
        "global_event_id", "event_date",
        pair_key("actor1", "actor2").alias("pair_id"),
        (F.col("quad_class") >= F.lit(float(min_class))).cast("int").alias("is_conflict"),
        "goldstein", "tone", "mentions",
    )
