"""Reference SQL (DuckDB dialect) for the summary and validation jobs."""

from dyadflow.plans.feature_sql import (
    BUILD_FEATURE_TABLE_SQL,
    DAILY_ROLLUP_SQL,
    LABELLED_SQL,
    PAIR_EVENTS_SQL,
    SIGMA_LABEL_SQL,
    SURVIVING_ROWS_SQL,
)

PAIR_STATS_SQL = f"""
SELECT pair_id, CAST(count(*) AS BIGINT) AS pair_freq, avg(label) AS pair_rate
FROM ({BUILD_FEATURE_TABLE_SQL}) WHERE label IS NOT NULL GROUP BY pair_id
"""

CHRONOLOGICAL_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_date, pair_id) - 1 AS BIGINT) AS row_index,
       event_date, pair_id, label
FROM ({BUILD_FEATURE_TABLE_SQL}) WHERE label IS NOT NULL
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH r AS ({CHRONOLOGICAL_INDEX_SQL}),
n AS (SELECT count(*) AS n, count(*) // 6 AS s, count(*) - 5 * (count(*) // 6) AS b FROM r),
f AS (SELECT i AS fold FROM range(1, 6) t(i))
SELECT CAST(f.fold AS INTEGER) AS fold, CAST(n.b + (f.fold - 1) * n.s AS BIGINT) AS train_rows,
       CAST(n.s AS BIGINT) AS test_rows,
       CAST((SELECT COALESCE(sum(label), 0) FROM r WHERE row_index >= n.b + (f.fold - 1) * n.s
                                                     AND row_index < n.b + f.fold * n.s) AS BIGINT) AS test_positives,
       (SELECT min(event_date) FROM r WHERE row_index >= n.b + (f.fold - 1) * n.s AND row_index < n.b + f.fold * n.s) AS test_first_date,
       (SELECT max(event_date) FROM r WHERE row_index >= n.b + (f.fold - 1) * n.s AND row_index < n.b + f.fold * n.s) AS test_last_date
FROM f, n
"""

WALK_FORWARD_FOLDS_BY_DATE_SQL = f"""
WITH r AS (SELECT event_date, pair_id, label FROM ({BUILD_FEATURE_TABLE_SQL}) WHERE label IS NOT NULL),
d AS (SELECT event_date, row_number() OVER (ORDER BY event_date) - 1 AS date_no FROM (SELECT DISTINCT event_date FROM r)),
rd AS (SELECT r.*, d.date_no FROM r JOIN d USING (event_date)),
m AS (SELECT count(*) AS m, count(*) // 6 AS s, count(*) - 5 * (count(*) // 6) AS b FROM d),
f AS (SELECT i AS fold FROM range(1, 6) t(i))
SELECT CAST(f.fold AS INTEGER) AS fold,
       CAST((SELECT count(*) FROM rd WHERE date_no < m.b + (f.fold - 1) * m.s - 7) AS BIGINT) AS train_rows,
       CAST((SELECT count(*) FROM rd WHERE date_no >= m.b + (f.fold - 1) * m.s AND date_no < m.b + f.fold * m.s) AS BIGINT) AS test_rows,
       (SELECT max(event_date) FROM rd WHERE date_no < m.b + (f.fold - 1) * m.s - 7) AS train_last_date,
       (SELECT min(event_date) FROM rd WHERE date_no >= m.b + (f.fold - 1) * m.s AND date_no < m.b + f.fold * m.s) AS test_first_date,
       (SELECT max(event_date) FROM rd WHERE date_no >= m.b + (f.fold - 1) * m.s AND date_no < m.b + f.fold * m.s) AS test_last_date
FROM f, m
"""

ESCALATION_EPISODES_SQL = f"""
WITH h AS (SELECT pair_id, event_date, conflict_events,
                  event_date - CAST(row_number() OVER (PARTITION BY pair_id ORDER BY event_date) AS INTEGER) AS g
           FROM ({BUILD_FEATURE_TABLE_SQL}) WHERE label = 1)
SELECT pair_id, min(event_date) AS start_date, max(event_date) AS end_date,
       CAST(max(event_date) - min(event_date) + 1 AS INTEGER) AS days,
       CAST(sum(conflict_events) AS BIGINT) AS conflict_events
FROM h GROUP BY pair_id, g
"""

PEAK_CONFLICT_DAYS_SQL = f"""
SELECT pair_id, CAST(rank AS INTEGER) AS rank, event_date, conflict_events, total_events FROM (
  SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY conflict_events DESC, event_date) AS rank
  FROM ({DAILY_ROLLUP_SQL})) WHERE rank <= 3
"""

PAIR_ACTIVITY_SUMMARY_SQL = f"""
SELECT pair_id, CAST(count(*) AS BIGINT) AS events, CAST(sum(is_conflict) AS BIGINT) AS conflict_events,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days, min(event_date) AS first_date,
       max(event_date) AS last_date, avg(tone) AS mean_tone, sum(mentions) AS total_mentions
FROM ({PAIR_EVENTS_SQL}) GROUP BY pair_id
"""

LATE_EVENT_PROFILE_SQL = f"""
WITH l AS (SELECT least(actor1_code, actor2_code) || '-' || greatest(actor1_code, actor2_code) AS pair_id,
                  CAST(CAST(timezone('UTC', added_at) AS DATE) - event_date AS INTEGER) AS lag_days
           FROM ({SURVIVING_ROWS_SQL}))
SELECT pair_id, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE lag_days >= 1) AS BIGINT) AS late_events,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days >= 1) / count(*) AS share_late
FROM l GROUP BY pair_id
"""

LABEL_BACKTEST_SQL = f"""
WITH l AS ({LABELLED_SQL}), s AS ({SIGMA_LABEL_SQL}),
j AS (SELECT l.pair_id, l.breakout, l.hostility, greatest(l.breakout, l.hostility) AS escalation, s.sigma_flag AS sigma
      FROM l JOIN s USING (pair_id, event_date) WHERE l.event_date < l.mask_from),
u AS (SELECT pair_id, 'breakout' AS rule, breakout AS flag FROM j
      UNION ALL SELECT pair_id, 'hostility', hostility FROM j
      UNION ALL SELECT pair_id, 'escalation', escalation FROM j
      UNION ALL SELECT pair_id, 'sigma', sigma FROM j)
SELECT pair_id, rule, CAST(count(*) AS BIGINT) AS labelled_days, CAST(sum(flag) AS BIGINT) AS flagged_days,
       sum(flag) / count(*) AS share
FROM u GROUP BY pair_id, rule
"""

FEED_REPEATS_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM news_events
           GROUP BY ALL),
t AS (SELECT added_at, n, added_at > min(added_at) OVER (PARTITION BY global_event_id) AS later FROM d)
SELECT CAST(timezone('UTC', added_at) AS DATE) AS publish_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS exact_copies,
       CAST(sum(CASE WHEN later THEN n ELSE 0 END) AS BIGINT) AS republished
FROM t GROUP BY 1
"""

LABEL_RULE_AGREEMENT_SQL = f"""
SELECT pair_id, CAST(count(*) AS BIGINT) AS labelled_days,
       CAST(count(*) FILTER (WHERE breakout = 1 AND hostility = 1) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE breakout = 1 AND hostility <> 1) AS BIGINT) AS breakout_only,
       CAST(count(*) FILTER (WHERE breakout <> 1 AND hostility = 1) AS BIGINT) AS hostility_only,
       CAST(count(*) FILTER (WHERE breakout <> 1 AND hostility <> 1) AS BIGINT) AS neither
FROM ({LABELLED_SQL}) WHERE event_date < mask_from GROUP BY pair_id
"""

WEEKLY_ROLLUP_SQL = f"""
SELECT pair_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(is_conflict) AS BIGINT) AS conflict_events,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days,
       avg(goldstein) AS mean_goldstein, avg(tone) AS mean_tone, sum(mentions) AS total_mentions
FROM ({PAIR_EVENTS_SQL}) GROUP BY 1, 2
"""
