"""Reference SQL (DuckDB dialect) for the review jobs whose result SQL can state."""

from dyadflow.plans.feature_sql import BUILD_FEATURE_TABLE_SQL, CLEAN_EVENTS_SQL, SURVIVING_ROWS_SQL, WATCHED, _num
from dyadflow.plans.scoring_sql import TOP_RISK_SQL

_PUBLISHED = BUILD_FEATURE_TABLE_SQL.replace("FROM news_events", "FROM (SELECT * FROM news_events WHERE added_at < TIMESTAMP '2024-06-01')")

LABEL_REVISIONS_SQL = f"""
WITH known AS ({_PUBLISHED}), today AS ({BUILD_FEATURE_TABLE_SQL})
SELECT k.pair_id, count(*) AS published_days,
       count(*) FILTER (k.label = 0 AND t.label = 1) AS raised,
       count(*) FILTER (k.label = 1 AND t.label = 0) AS withdrawn,
       count(*) FILTER (k.label = t.label) AS unchanged,
       min(k.event_date) FILTER (k.label IS DISTINCT FROM t.label) AS first_changed_date
FROM known k LEFT JOIN today t USING (event_date, pair_id)
WHERE k.label IS NOT NULL GROUP BY k.pair_id
"""

SCREEN_UNWATCHED_PAIRS_SQL = f"""
WITH f AS ({BUILD_FEATURE_TABLE_SQL.replace(WATCHED, "(SELECT code FROM actor_codes)")}),
w AS (SELECT least(a.code, b.code) || '-' || greatest(a.code, b.code) AS pair_id
      FROM actor_codes a, actor_codes b WHERE a.watched AND b.watched AND a.code < b.code)
SELECT pair_id, pair_id IN (SELECT pair_id FROM w) AS watched,
       CAST(sum(total_events) AS BIGINT) AS events, CAST(sum(conflict_events) AS BIGINT) AS conflict_events,
       count(label) AS labelled_days, count(*) FILTER (label = 1) AS escalation_days,
       count(*) FILTER (label = 1) / nullif(count(label), 0) AS escalation_share,
       max(event_date) FILTER (label = 1) AS last_escalation_date
FROM f GROUP BY pair_id
"""

_CURRENT = """(
  SELECT * FROM (
    SELECT *, (SELECT count(DISTINCT added_at) FROM news_events o WHERE o.global_event_id = n.global_event_id) AS publications
    FROM news_events n)
  QUALIFY row_number() OVER (PARTITION BY global_event_id ORDER BY added_at DESC, sql_date DESC NULLS LAST,
    actor1_code DESC NULLS LAST, actor2_code DESC NULLS LAST, quad_class DESC NULLS LAST, goldstein DESC NULLS LAST,
    num_mentions DESC NULLS LAST, avg_tone DESC NULLS LAST) = 1)"""

RESOLVE_REPUBLISHED_EVENTS_SQL = CLEAN_EVENTS_SQL.replace("AS tone", "AS tone, publications").replace("FROM news_events", f"FROM {_CURRENT}")

WATCHLIST_ARTICLES_SQL = f"""
WITH e AS (SELECT least(actor1_code, actor2_code) || '-' || greatest(actor1_code, actor2_code) AS pair_id,
                  source_url, global_event_id, event_date, {_num('num_mentions')} AS mentions
           FROM ({SURVIVING_ROWS_SQL}) WHERE {_num('quad_class')} >= 3),
day AS (SELECT max(event_date) AS last FROM ({SURVIVING_ROWS_SQL})),
one AS (SELECT pair_id, source_url, global_event_id, max(mentions) AS mentions FROM e, day
        WHERE event_date BETWEEN last - 6 AND last AND trim(source_url) <> ''
          AND pair_id IN (SELECT pair_id FROM ({TOP_RISK_SQL}) WHERE rank <= 10) GROUP BY ALL),
a AS (SELECT pair_id, source_url, count(*) AS events, sum(mentions) AS mentions FROM one GROUP BY ALL)
SELECT pair_id, CAST(row_number() OVER (PARTITION BY pair_id ORDER BY mentions DESC, source_url) AS INTEGER) AS position,
       source_url, events, mentions
FROM a QUALIFY position <= 5
"""
