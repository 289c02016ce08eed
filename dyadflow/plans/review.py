"""Jobs that review the risk model and its labels: what alerts were worth, how labels and
risks changed, whether a new model is better, and which other pairs deserve watching."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow import settings
from dyadflow.functions import near_zero, pair_key, threat_tier
from dyadflow.operators import model as M
from dyadflow.operators import cleaning, report, summaries, trees, validation
from dyadflow.plans import features as FJ
from dyadflow.plans import scoring, training
from dyadflow.session import broadcast_if_small, fresh_path, materialize
from dyadflow.sources.bundle import gbt_tree_nodes, load_bundle
from dyadflow.sources.tables import read_table

log = logging.getLogger(__name__)


def watchlist_from_bundle(spark: SparkSession, bundle_path: str, features: DataFrame) -> DataFrame:
    """All pairs of the last day of ``features`` by risk, each with its strongest driver.

    Needs nothing but the saved bundle; stops if a part of it or the day's rows are missing."""
    bundle = load_bundle(spark, bundle_path)
    names = spark.createDataFrame(list(enumerate(bundle.features)), "feature_index int, feature string")
    model = trees.StoredModel(gbt_tree_nodes(spark, bundle_path), names)
    today = materialize(summaries.attach_pair_stats(report.latest_snapshot(features), bundle.pair_stats), "snapshot")
    if today.isEmpty():
        raise RuntimeError("no feature rows on the last day to score")
    scored = materialize(trees.score(today, model), "scored")
    kpis = report.risk_kpis(scored).first()
    log.info("pairs monitored %s, alerts %s, riskiest pair %s", kpis["pairs_monitored"], kpis["critical_alerts"], kpis["top_pair"])
    # Of equally large contributions that of the earlier feature counts.
    driver = trees.explain(today, model).groupBy("pair_id").agg(
        F.min_by(F.struct("feature", "contribution"), F.struct(-F.abs("contribution"), F.col("feature_index"))).alias("top"))
    order = Window.orderBy(F.desc("probability"), "pair_id")
    return scored.join(driver, "pair_id").select(
        F.row_number().over(order).cast("int").alias("rank"), "pair_id", "event_date", "baseline_weekly", "tone_7d_mean", "total_events", "probability",
        F.col("top.feature").alias("driver"), F.col("top.contribution").alias("driver_contribution"))


def trained_model_watchlist(spark: SparkSession, data_dir: str, work_root: str | None = None, **fit_kw) -> DataFrame:
    """Fit the risk model, save its bundle and rank the latest day with the reloaded bundle."""
    root = work_root or fresh_path(spark, "trained_watchlist")
    features = FJ.build_feature_table(spark, data_dir)
    training.publish_bundle(M.fit(training.indexed_training_rows(features), **fit_kw), features, root)
    return watchlist_from_bundle(spark, training.current_bundle(spark, root), features)


def alert_outcomes(scores: DataFrame, alert: float = settings.ALERT_LEVEL) -> DataFrame:
    """Per pair: scored days, escalations, and the alerts that hit, erred or were missing."""
    raised, escalated = F.col("probability") > F.lit(alert), F.col("label") == 1
    return scores.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(escalated).alias("escalation_days"), F.count_if(raised & escalated).alias("hits"),
        F.count_if(raised & ~escalated).alias("false_alarms"), F.count_if(~raised & escalated).alias("misses"),
        F.try_divide(F.count_if(raised & escalated), F.count_if(escalated)).alias("detection_rate"), F.avg("probability").alias("mean_probability"))


def verify_alerts(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS, gap: int = settings.HORIZON, **fit_kw) -> DataFrame:
    """Check the alerts of walk-forward models against what followed, per pair.

    Logs how often the days of each threat tier escalated, next to the mean probability."""
    scores = training.out_of_fold_scores(FJ.build_feature_table(spark, data_dir), k, gap, **fit_kw)
    tiers = scores.groupBy(threat_tier("probability").alias("tier")).agg(F.avg("probability").alias("mean"), F.avg("label").alias("share"))
    for r in tiers.orderBy("tier").collect():
        log.info("tier %s: mean probability %.3f, escalated %.3f", r["tier"], r["mean"], r["share"])
    return alert_outcomes(scores)


def compare_retrained_model(spark: SparkSession, data_dir: str, k: int = settings.N_FOLDS, gap: int = settings.HORIZON, **fit_kw) -> DataFrame:
    """Score the newest labelled days with the stored model and with one trained on earlier days."""
    stored = scoring.stored_model(spark, data_dir)
    fold, train, test = training.date_fold_sets(FJ.build_feature_table(spark, data_dir), k, gap)[-1]
    counts = [d.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first() for d in (train, test)]
    scores = [trees.score(test, stored)]
    if 0 < counts[0][1] < counts[0][0]:
        scores.append(M.predict(M.fit(train, **fit_kw), test))
    aucs = [validation.roc_auc(s.withColumn("fold", F.lit(fold))).first() for s in scores]
    old, new = [None if a is None else a["auc"] for a in (*aucs, None)[:2]]
    row = (counts[0][0], counts[1][0], counts[1][1], old, new, None if old is None or new is None else new > old)
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, test_positives bigint, stored_auc double, retrained_auc double, retrained_better boolean")


def label_revisions(spark: SparkSession, data_dir: str,
                    published_at: dt.datetime = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Per pair, how many labels published at ``published_at`` differ from today's.

    Later feed rows fill in late events and shift the thresholds; both sets are logged."""
    raw = FJ.raw_events(spark, data_dir)
    known = FJ.labelled_features_of(raw.filter(F.col("added_at") < F.lit(published_at)), "published labels")
    today = FJ.labelled_features_of(raw, "revised labels").select("event_date", "pair_id", F.col("label").alias("revised"))
    both = known.filter(F.col("label").isNotNull()).select("event_date", "pair_id", "label").join(today, ["event_date", "pair_id"], "left")
    changed = ~F.col("label").eqNullSafe(F.col("revised"))
    return both.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("published_days"), F.count_if((F.col("label") == 0) & (F.col("revised") == 1)).alias("raised"),
        F.count_if((F.col("label") == 1) & (F.col("revised") == 0)).alias("withdrawn"), F.count_if(~changed).alias("unchanged"),
        F.min(F.when(changed, F.col("event_date"))).alias("first_changed_date"))


def risk_change_drivers(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per pair and feature, how much it moved the stored model's log-odds over the last ``days`` days."""
    model = scoring.stored_model(spark, data_dir)
    features = FJ.build_feature_table(spark, data_dir)
    now = features.select(F.max("event_date")).scalar()
    ends = features.filter(F.col("event_date").isin(now, F.date_sub(now, days)))
    ends = materialize(trees.score(summaries.attach_pair_stats(ends, summaries.pair_stats(features)), model), "ends")
    last = ends.select(F.max("event_date")).scalar()
    each = trees.explain(ends, model).join(ends.select("event_date", "pair_id", "probability"), ["event_date", "pair_id"]).withColumn("latest", F.col("event_date") == last)
    each = materialize(each, "contributions")
    sides = [each.filter(side).select("pair_id", "feature", *[F.col(c).alias(f"{c}_{name}") for c in ("value", "contribution", "probability")])
             for side, name in ((~F.col("latest"), "before"), (F.col("latest"), "now"))]
    return sides[0].join(sides[1], ["pair_id", "feature"]).select(
        "pair_id", "feature", "value_before", "value_now", near_zero(F.col("contribution_now") - F.col("contribution_before")).alias("contribution_change"),
        "probability_before", "probability_now")


def screen_unwatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the escalation label to the pairs of all known countries, watched or not."""
    codes = read_table(spark, data_dir, "actor_codes")
    table = FJ.labelled_features_of(FJ.raw_events(spark, data_dir), "all known countries", codes=codes.select("code"))
    pairs = table.groupBy("pair_id").agg(
        F.sum("total_events").alias("events"), F.sum("conflict_events").alias("conflict_events"), F.count("label").alias("labelled_days"),
        F.count_if(F.col("label") == 1).alias("escalation_days"), F.max(F.when(F.col("label") == 1, F.col("event_date"))).alias("last_escalation_date"))
    watched = broadcast_if_small(codes.filter("watched").select(F.col("code").alias("_code")).distinct())
    first, second = F.substring_index("pair_id", "-", 1), F.substring_index("pair_id", "-", -1)
    both = pairs.select("pair_id").join(watched, first == F.col("_code"), "left_semi").join(watched, second == F.col("_code"), "left_semi")
    return pairs.join(both.withColumn("watched", F.lit(True)), "pair_id", "left").select(
        "pair_id", F.coalesce("watched", F.lit(False)).alias("watched"), "events", "conflict_events", "labelled_days", "escalation_days",
        F.try_divide("escalation_days", "labelled_days").alias("escalation_share"), "last_escalation_date")


def watchlist_articles(spark: SparkSession, data_dir: str, pairs: int = settings.EXPLAIN_K, articles: int = 5, days: int = 7) -> DataFrame:
    """The most-mentioned articles on the last week's conflict events of the riskiest pairs.

    An event counts once per article, with its largest number of mentions."""
    snapshot = materialize(scoring.latest_snapshot_scores(spark, data_dir), "snapshot")
    top = report.top_risk(snapshot, pairs).select("pair_id")
    day = snapshot.select(F.max("event_date")).scalar()
    raw = FJ.raw_events(spark, data_dir).filter(F.col("source_url").rlike(r"\S"))
    events = cleaning.typed_events(cleaning.surviving_rows(raw, settings.cutoff_text()), keep=["source_url"])
    events = events.filter((F.col("quad_class") >= settings.CONFLICT_MIN_CLASS) & F.col("event_date").between(F.date_sub(day, days - 1), day))
    # The watchlist has a fixed length, so it is broadcast.
    found = events.withColumn("pair_id", pair_key("actor1", "actor2")).join(F.broadcast(top), "pair_id")
    each = found.groupBy("pair_id", "source_url", "global_event_id").agg(F.max("mentions").alias("mentions"))
    each = each.groupBy("pair_id", "source_url").agg(F.count(F.lit(1)).alias("events"), F.sum("mentions").alias("mentions"))
    order = Window.partitionBy("pair_id").orderBy(F.desc("mentions"), "source_url")
    ranked = each.withColumn("position", F.row_number().over(order).cast("int")).filter(F.col("position") <= articles)
    return ranked.select("pair_id", "position", "source_url", "events", "mentions")


def drift(rows: DataFrame, measures: list[str], learned: str = "learned") -> DataFrame:
    """Per measure: the means of learned and other rows, and the largest gap between their distributions."""
    long = rows.select(learned, F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m"))
    long = long.select(learned, "m.*")
    means = long.groupBy("measure").agg(*[near_zero(F.avg(F.when(side, F.col("value")))).alias(name) for side, name in ((F.col(learned), "learned_mean"), (~F.col(learned), "current_mean"))],
                                        F.count_if(learned).alias("_l"), F.count_if(~F.col(learned)).alias("_c"))
    per_value = long.groupBy("measure", (F.round("value", 9) + 0.0).alias("value")).agg(F.count_if(learned).alias("l"), F.count_if(~F.col(learned)).alias("c"))
    upto = validation.running_totals(per_value, "measure", "value", {"below_l": "l", "below_c": "c"})
    gap = F.abs(F.try_divide(F.col("below_l") + F.col("l"), F.col("_l")) - F.try_divide(F.col("below_c") + F.col("c"), F.col("_c")))
    distance = upto.join(means, "measure").groupBy("measure").agg(F.max(gap).alias("distance"))
    return means.join(distance, "measure").select("measure", "learned_mean", "current_mean", "distance")


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the days being scored still look like those the model learns from, per feature.

    The pair statistics are the same on every day of a pair and are left out."""
    model = scoring.stored_model(spark, data_dir)
    scored = scoring.scored_features(scoring.feature_table(spark, data_dir), model)
    names = [f for f in model.features if f not in ("pair_freq", "pair_rate")]
    values = [v.alias(f) for f, v in zip(model.features, trees.feature_values(scored, model.features)) if f in names]
    rows = materialize(scored.select(F.col("label").isNotNull().alias("learned"), "probability", *values), "drift")
    return drift(rows, [*names, "probability"])


def fit_calibration(scores: DataFrame, path: str) -> IsotonicRegressionModel | None:
    """The never-decreasing function from scores to escalation rates, saved at ``path``; none without labels."""
    learned = scores.filter(F.col("label").isNotNull()).select(F.round("probability", 9).alias("score"), F.col("label").cast("double").alias("label"))
    if learned.isEmpty():
        return None
    IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="calibrated").fit(learned).save(path)
    return IsotonicRegressionModel.load(path)


def calibrate_risk_scores(spark: SparkSession, data_dir: str, calibration_path: str | None = None) -> DataFrame:
    """The latest day's scores as observed escalation rates, with the threat tiers of both.

    The calibration is saved, so that later scoring runs can load and apply it."""
    scores = materialize(scoring.scored(spark, data_dir), "scores")
    model = fit_calibration(scores, calibration_path or fresh_path(spark, "calibration"))
    today = report.latest_snapshot(scores).select("pair_id", "probability", F.round("probability", 9).alias("score"))
    today = today.withColumn("calibrated", F.lit(None).cast("double")) if model is None else model.transform(today)
    return today.select("pair_id", "probability", "calibrated", threat_tier("probability").alias("tier"), threat_tier(F.round("calibrated", 9)).alias("calibrated_tier"))
