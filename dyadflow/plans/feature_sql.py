"""Reference SQL (DuckDB dialect) for the feature and label jobs.

Each constant is a complete query over the feed tables, registered as views
under their table names.  The test suite runs them in DuckDB and compares the
results with the Spark jobs, so the two formulations check each other.
Constants build on earlier ones through common table expressions.
"""

CUTOFF = "20240102"
WATCHED = "('ISR','IRN','RUS','UKR','IND','PAK','CHN','TWN')"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') "
            f"THEN TRY_CAST({c} AS DOUBLE) END, 0.0)")


_DAY = "CASE WHEN regexp_full_match(sql_date, '[0-9]{8}') THEN CAST(try_strptime(sql_date, '%Y%m%d') AS DATE) END"

SURVIVING_ROWS_SQL = f"""
SELECT *, {_DAY} AS event_date FROM news_events
WHERE actor1_code IS NOT NULL AND actor1_code <> '' AND actor2_code IS NOT NULL AND actor2_code <> ''
  AND actor1_code IN {WATCHED} AND actor2_code IN {WATCHED}
  AND sql_date >= '{CUTOFF}' AND {_DAY} IS NOT NULL AND actor1_code <> actor2_code
"""

CLEAN_EVENTS_SQL = f"""
SELECT global_event_id, event_date, actor1_code AS actor1, actor2_code AS actor2,
       {_num('quad_class')} AS quad_class, {_num('goldstein')} AS goldstein,
       {_num('num_mentions')} AS mentions, {_num('avg_tone')} AS tone
FROM ({SURVIVING_ROWS_SQL})
"""

FILTER_WATCHED_ACTORS_SQL = """
SELECT * FROM news_events
WHERE actor1_code IN (SELECT code FROM actor_codes WHERE watched)
  AND actor2_code IN (SELECT code FROM actor_codes WHERE watched)
"""

FILTER_SINCE_SQL = f"SELECT * FROM news_events WHERE sql_date >= '{CUTOFF}'"

CLEANING_REPORT_SQL = f"""
WITH tagged AS (
  SELECT CASE
    WHEN actor1_code IS NULL OR actor1_code = '' OR actor2_code IS NULL OR actor2_code = '' THEN 1
    WHEN actor1_code NOT IN {WATCHED} OR actor2_code NOT IN {WATCHED} THEN 2
    WHEN sql_date IS NULL OR sql_date < '{CUTOFF}' THEN 3
    WHEN ({_DAY}) IS NULL THEN 4
    WHEN actor1_code = actor2_code THEN 5
    ELSE 0 END AS s FROM news_events),
rules(step, rule) AS (VALUES (0,'input'),(1,'missing_actor'),(2,'unwatched_actor'),
                            (3,'before_cutoff'),(4,'bad_date'),(5,'self_pair')),
removed AS (
  SELECT r.step, r.rule,
         CASE WHEN r.step = 0 THEN 0 ELSE (SELECT count(*) FROM tagged t WHERE t.s = r.step) END AS rows_removed
  FROM rules r)
SELECT step, rule, CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST((SELECT count(*) FROM news_events) - sum(rows_removed) OVER (ORDER BY step) AS BIGINT) AS rows_left
FROM removed
"""

PAIR_EVENTS_SQL = f"""
SELECT global_event_id, event_date, least(actor1, actor2) || '-' || greatest(actor1, actor2) AS pair_id,
       CAST(quad_class >= 3 AS INTEGER) AS is_conflict, goldstein, tone, mentions
FROM ({CLEAN_EVENTS_SQL})
"""

DAILY_ROLLUP_SQL = f"""
SELECT event_date, pair_id, CAST(count(*) AS BIGINT) AS total_events,
       CAST(sum(is_conflict) AS BIGINT) AS conflict_events,
       avg(goldstein) AS avg_goldstein, avg(tone) AS avg_tone, sum(mentions) AS total_mentions
FROM ({PAIR_EVENTS_SQL}) GROUP BY event_date, pair_id
"""


def _dense(skeleton: str) -> str:
    return f"""
WITH r AS ({DAILY_ROLLUP_SQL}), s AS ({skeleton})
SELECT s.event_date, s.pair_id,
       CAST(COALESCE(r.total_events, 0) AS BIGINT) AS total_events,
       CAST(COALESCE(r.conflict_events, 0) AS BIGINT) AS conflict_events,
       COALESCE(r.avg_goldstein, 0.0) AS avg_goldstein, COALESCE(r.avg_tone, 0.0) AS avg_tone,
       COALESCE(r.total_mentions, 0.0) AS total_mentions
FROM s LEFT JOIN r ON r.pair_id = s.pair_id AND r.event_date = s.event_date
"""


DENSE_PANEL_GLOBAL_SQL = _dense("""
SELECT p.pair_id, CAST(d.generate_series AS DATE) AS event_date
FROM (SELECT DISTINCT pair_id FROM r) p,
     generate_series((SELECT min(event_date) FROM r), (SELECT max(event_date) FROM r), INTERVAL 1 DAY) d
""")

DENSE_PANEL_PER_PAIR_SQL = _dense("""
SELECT pair_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date
FROM (SELECT pair_id, min(event_date) AS lo, max(event_date) AS hi FROM r GROUP BY pair_id)
""")

_W = "OVER (PARTITION BY pair_id ORDER BY event_date ROWS BETWEEN {} PRECEDING AND CURRENT ROW)"
_F = "OVER (PARTITION BY pair_id ORDER BY event_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)"


def _w(n: int) -> str:
    return _W.format(n - 1)


WINDOWED_SQL = f"""
SELECT *,
  CAST(sum(total_events) {_w(3)} AS BIGINT) AS events_3d_sum,
  CAST(sum(total_events) {_w(7)} AS BIGINT) AS events_7d_sum,
  CAST(sum(total_events) {_w(14)} AS BIGINT) AS events_14d_sum,
  avg(avg_tone) {_w(7)} AS tone_7d_mean,
  avg(avg_goldstein) {_w(7)} AS goldstein_7d_mean,
  COALESCE(avg_goldstein - lag(avg_goldstein) OVER (PARTITION BY pair_id ORDER BY event_date), 0.0) AS goldstein_momentum,
  COALESCE(stddev_samp(avg_tone) {_w(7)}, 0.0) AS tone_7d_std,
  avg(conflict_events) {_w(30)} * 7 AS baseline_weekly,
  CAST(COALESCE(sum(conflict_events) {_F}, 0) AS BIGINT) AS future_volume,
  COALESCE(avg(avg_tone) {_F}, 0.0) AS future_tone
FROM ({DENSE_PANEL_GLOBAL_SQL})
"""

ROLLING_EVENT_SUMS_SQL = f"SELECT event_date, pair_id, events_3d_sum, events_7d_sum, events_14d_sum FROM ({WINDOWED_SQL})"
ROLLING_MEANS_SQL = f"SELECT event_date, pair_id, tone_7d_mean, goldstein_7d_mean FROM ({WINDOWED_SQL})"
GOLDSTEIN_MOMENTUM_SQL = f"SELECT event_date, pair_id, goldstein_momentum FROM ({WINDOWED_SQL})"
TONE_VOLATILITY_SQL = f"SELECT event_date, pair_id, tone_7d_std FROM ({WINDOWED_SQL})"
WEEKLY_BASELINE_SQL = f"SELECT event_date, pair_id, baseline_weekly FROM ({WINDOWED_SQL})"
FORWARD_OUTCOMES_SQL = f"SELECT event_date, pair_id, future_volume, future_tone FROM ({WINDOWED_SQL})"

MULTI_WINDOW_FEATURES_SQL = f"""
SELECT event_date, pair_id,
  CAST(sum(total_events) {_w(3)} AS BIGINT) AS events_3d_sum,
  avg(avg_goldstein) {_w(3)} AS goldstein_3d_mean, avg(avg_tone) {_w(3)} AS tone_3d_mean,
  CAST(sum(total_events) {_w(7)} AS BIGINT) AS events_7d_sum,
  avg(avg_goldstein) {_w(7)} AS goldstein_7d_mean, avg(avg_tone) {_w(7)} AS tone_7d_mean,
  CAST(sum(total_events) {_w(14)} AS BIGINT) AS events_14d_sum,
  avg(avg_goldstein) {_w(14)} AS goldstein_14d_mean, avg(avg_tone) {_w(14)} AS tone_14d_mean
FROM ({DENSE_PANEL_PER_PAIR_SQL})
"""

LONG_BASELINES_SQL = f"""
SELECT event_date, pair_id, avg(conflict_events) {_w(30)} AS conflict_30d_mean,
       avg(avg_tone) {_w(30)} AS tone_30d_mean
FROM ({DENSE_PANEL_PER_PAIR_SQL})
"""

GLOBAL_THRESHOLDS_SQL = f"""
SELECT quantile_cont(baseline_weekly, 0.5) AS alpha, quantile_cont(baseline_weekly, 0.75) AS v_critical,
       max(event_date) AS last_date, CAST(max(event_date) - INTERVAL 7 DAY AS DATE) AS mask_from
FROM ({WINDOWED_SQL})
"""

LABELLED_SQL = f"""
WITH w AS ({WINDOWED_SQL}), t AS ({GLOBAL_THRESHOLDS_SQL}),
f AS (
  SELECT w.*, t.mask_from,
    CASE WHEN baseline_weekly + t.alpha = 0 THEN CAST(future_volume > 0 AS INTEGER)
         ELSE CAST((future_volume - baseline_weekly) / (baseline_weekly + t.alpha) > 0.4e0 AS INTEGER) END AS breakout,
    CAST(future_volume >= t.v_critical AND round(future_tone, 9) <= -4.0e0 AS INTEGER) AS hostility
  FROM w, t)
SELECT *, CASE WHEN event_date < mask_from THEN greatest(breakout, hostility) END AS label FROM f
"""

LABEL_BREAKOUT_SQL = f"SELECT event_date, pair_id, baseline_weekly, future_volume, breakout FROM ({LABELLED_SQL})"
LABEL_HOSTILITY_SQL = f"SELECT event_date, pair_id, future_volume, future_tone, hostility FROM ({LABELLED_SQL})"
ESCALATION_LABELS_SQL = f"SELECT event_date, pair_id, breakout, hostility, label FROM ({LABELLED_SQL})"

BUILD_FEATURE_TABLE_SQL = f"""
SELECT event_date, pair_id, total_events, conflict_events, avg_goldstein, avg_tone, total_mentions,
       events_3d_sum, events_7d_sum, events_14d_sum, tone_7d_mean, goldstein_7d_mean,
       goldstein_momentum, tone_7d_std, baseline_weekly, label
FROM ({LABELLED_SQL})
"""

LEGACY_FRAME_SQL = f"""
WITH p AS ({DENSE_PANEL_PER_PAIR_SQL}),
w AS (SELECT *, avg(conflict_events) {_w(30)} * 7 AS baseline_weekly,
             CAST(COALESCE(sum(conflict_events) {_F}, 0) AS BIGINT) AS future_volume,
             COALESCE(avg(avg_tone) {_F}, 0.0) AS future_tone,
             avg(avg_tone) {_w(30)} AS tone_30d_mean FROM p)
SELECT *,
  CASE WHEN baseline_weekly + 35 = 0 THEN CAST(future_volume > 0 AS INTEGER)
       ELSE CAST((future_volume - baseline_weekly) / (baseline_weekly + 35) > 0.4e0 AS INTEGER) END AS fixed_breakout,
  CAST(round(future_tone - tone_30d_mean, 9) < -1.5e0 AND round(future_tone, 9) < -5.0e0
       AND future_volume >= 25 AS INTEGER) AS tone_crash
FROM w
"""

FIXED_BREAKOUT_LABEL_SQL = f"SELECT event_date, pair_id, baseline_weekly, future_volume, fixed_breakout FROM ({LEGACY_FRAME_SQL})"
TONE_CRASH_LABEL_SQL = f"SELECT event_date, pair_id, future_tone, tone_30d_mean, future_volume, tone_crash FROM ({LEGACY_FRAME_SQL})"
LEGACY_ESCALATION_LABELS_SQL = f"""
WITH f AS ({LEGACY_FRAME_SQL})
SELECT event_date, pair_id,
       CASE WHEN event_date < (SELECT max(event_date) FROM f) - INTERVAL 7 DAY
            THEN greatest(fixed_breakout, tone_crash) END AS legacy_label
FROM f
"""

SIGMA_LABEL_SQL = f"""
WITH p AS ({DENSE_PANEL_GLOBAL_SQL}),
s AS (SELECT *, sum(conflict_events) {_w(7)} AS s7,
             CAST(COALESCE(sum(conflict_events) {_F}, 0) AS BIGINT) AS future_volume FROM p),
m AS (SELECT *, avg(s7) {_w(30)} AS mean30, COALESCE(stddev_samp(s7) {_w(30)}, 0.0) AS std30 FROM s)
SELECT event_date, pair_id, future_volume, mean30, std30,
       CAST(future_volume > round(mean30 + 2 * std30, 9) AS INTEGER) AS sigma_flag
FROM m
"""

BASE_RATE_SQL = f"""
SELECT CAST(count(label) AS BIGINT) AS labelled_rows, CAST(COALESCE(sum(label), 0) AS BIGINT) AS positives,
       CASE WHEN count(label) > 0 THEN 100.0 * sum(label) / count(label) END AS base_rate_pct
FROM ({LABELLED_SQL})
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT label FROM ({LABELLED_SQL}) WHERE label IS NOT NULL)
SELECT label, CAST(count(*) AS BIGINT) AS row_count, 100.0 * count(*) / (SELECT count(*) FROM l) AS pct
FROM l GROUP BY label
"""
