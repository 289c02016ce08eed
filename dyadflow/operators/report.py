"""Risk report tables: latest snapshot, ranking, KPIs, tiers, watchlist and
explanation waterfalls, plus per-day views over the whole scored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import decimal_text, rint_round, threat_tier

# Scores equal to this many decimals rank as ties (broken by pair id), so
# float noise in a sum of tree outputs cannot reorder equal risks.
RANK_DIGITS = 12


def _risk_order(score: str = "probability"):
    return [F.desc(F.round(score, RANK_DIGITS)), F.asc("pair_id")]


def latest_snapshot(df: DataFrame, day: str = "event_date") -> DataFrame:
    """Rows on the data set's last day (not each pair's own last row)."""
    last = df.select(F.max(day)).scalar()
    return df.filter(F.col(day) == last)


def top_risk(snapshot: DataFrame, k: int = settings.TOP_K, score: str = "probability") -> DataFrame:
    """The ``k`` highest scores, ties to the smaller pair id, ranked from 1.

    ``orderBy().limit()`` plans as a top-k per partition plus one merge, so
    no task sorts the full snapshot; the rank is numbered on the k rows."""
    top = snapshot.orderBy(*_risk_order(score)).limit(k)
    w = Window.orderBy(*_risk_order(score))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pair_id", score)


def risk_kpis(snapshot: DataFrame, alert: float = settings.ALERT_LEVEL) -> DataFrame:
    """Pairs monitored, alerts strictly above ``alert`` and the riskiest pair."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("pairs_monitored"),
        F.count_if(F.col("probability") > F.lit(alert)).alias("critical_alerts"),
        F.min_by("pair_id", F.struct(-F.round("probability", RANK_DIGITS), F.col("pair_id"))).alias("top_pair"),
        F.max("probability").alias("top_probability"))


def with_tier(df: DataFrame, edges=settings.TIER_EDGES) -> DataFrame:
    return df.withColumn("tier", threat_tier("probability", edges))


def watchlist(top: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The formatted watchlist: corridor, baseline as ``12.3 /week``, risk as
    ``45.6%`` (both rounded half to even), 7-day tone to 2 decimals, and
    today's events."""
    ctx = snapshot.select("pair_id", "baseline_weekly", "tone_7d_mean", "total_events")
    joined = top.join(ctx, "pair_id", "left")
    return joined.select(
        "rank",
        F.col("pair_id").alias("corridor"),
        F.concat(decimal_text(rint_round("baseline_weekly", 1), 1), F.lit(" /week")).alias("baseline"),
        F.concat(decimal_text(rint_round(F.col("probability") * 100.0, 1), 1), F.lit("%")).alias("risk"),
        rint_round("tone_7d_mean", 2).alias("tone_7d"),
        F.col("total_events").alias("events_today"))


def waterfall(explained: DataFrame, max_display: int = 10) -> DataFrame:
    """Data behind a waterfall chart per explained row: the largest
    contributions by absolute size (ties by feature index), the rest summed in
    a final ``N other features`` row, and the running total from the base
    value (position 1 carries the full log-odds)."""
    w = Window.partitionBy("pair_id").orderBy(F.desc(F.abs("contribution")), F.asc("feature_index"))
    ranked = explained.withColumn("_rn", F.row_number().over(w)) \
                      .withColumn("_nf", F.count(F.lit(1)).over(Window.partitionBy("pair_id")))
    position = F.least(F.col("_rn"), F.lit(max_display)).cast("int")
    grouped = (ranked.groupBy("pair_id", position.alias("position"))
                     .agg(F.count(F.lit(1)).alias("_k"), F.first("feature").alias("_feature"),
                          F.first("value").alias("_value"), F.sum("contribution").alias("contribution"),
                          F.first("base_value").alias("_base"), F.max("_nf").alias("_nf")))
    is_rest = (F.col("position") == max_display) & (F.col("_nf") > max_display)
    rest_name = F.format_string("%d other features", F.col("_nf") - F.lit(max_display - 1))
    down = Window.partitionBy("pair_id").orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, 0)
    return grouped.select(
        "pair_id", "position",
        F.when(is_rest, rest_name).otherwise(F.col("_feature")).alias("feature"),
        F.when(is_rest, F.lit(None).cast("double")).otherwise(F.col("_value")).alias("value"),
        "contribution",
        (F.col("_base") + F.sum("contribution").over(down)).alias("running_total"))


def daily_top(scored: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the ``k`` pairs with the highest probability."""
    w = Window.partitionBy("event_date").orderBy(*_risk_order())
    ranked = scored.select("event_date", F.row_number().over(w).cast("int").alias("rank"),
                           "pair_id", "probability")
    return ranked.filter(F.col("rank") <= k)


def alert_day_counts(scored: DataFrame, alert: float = settings.ALERT_LEVEL) -> DataFrame:
    """Per pair: days scored, alert days, the first alert day, the top score."""
    hot = F.col("probability") > F.lit(alert)
    return scored.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.count_if(hot).alias("alert_days"),
        F.min(F.when(hot, F.col("event_date"))).alias("first_alert_date"),
        F.max("probability").alias("max_probability"))


def tier_transitions(scored: DataFrame, edges=settings.TIER_EDGES) -> DataFrame:
    """Days on which a pair's threat tier differs from its previous day."""
    w = Window.partitionBy("pair_id").orderBy("event_date")
    tiers = scored.select("pair_id", "event_date", threat_tier("probability", edges).alias("to_tier"))
    moves = tiers.withColumn("from_tier", F.lag("to_tier").over(w))
    return (moves.filter(F.col("from_tier").isNotNull() & (F.col("from_tier") != F.col("to_tier")))
                 .select("pair_id", "event_date", F.col("from_tier").cast("int"), F.col("to_tier").cast("int")))
