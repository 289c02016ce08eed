"""Reference SQL (DuckDB dialect) for the stored-model scoring and report jobs.

Scores come from a recursive walk of every tree for every feature-table row,
independent of the Spark implementation's vectorised traversal.
"""

from dyadflow.plans.feature_sql import BUILD_FEATURE_TABLE_SQL
from dyadflow.settings import MODEL_FEATURES

_VALUE = "CASE mf.feature " + " ".join(
    f"WHEN '{n}' THEN CAST(x.{n} AS DOUBLE)" for n in MODEL_FEATURES) + " ELSE 0.0 END"

_SCORED_CTES = f"""
WITH RECURSIVE
f AS ({BUILD_FEATURE_TABLE_SQL}),
ps AS (SELECT pair_id, count(*) AS pair_freq, avg(label) AS pair_rate FROM f WHERE label IS NOT NULL GROUP BY pair_id),
x AS (SELECT f.*, CAST(COALESCE(ps.pair_freq, 0) AS BIGINT) AS pair_freq, COALESCE(ps.pair_rate, 0.0) AS pair_rate
      FROM f LEFT JOIN ps USING (pair_id)),
mf AS (SELECT DISTINCT feature_index, feature FROM model_features),
v AS (SELECT x.event_date, x.pair_id, mf.feature_index, {_VALUE} AS value FROM x, mf),
t0 AS (SELECT DISTINCT * FROM tree_nodes),
t AS (SELECT a.*, (a.left_child IS NOT NULL AND a.right_child IS NOT NULL AND a.feature_index IS NOT NULL
                   AND a.threshold IS NOT NULL
                   AND EXISTS (SELECT 1 FROM t0 b WHERE b.tree_id = a.tree_id AND b.node_id = a.left_child)
                   AND EXISTS (SELECT 1 FROM t0 b WHERE b.tree_id = a.tree_id AND b.node_id = a.right_child)) AS split
      FROM t0 a),
walk(event_date, pair_id, tree_id, node_id) AS (
  SELECT x.event_date, x.pair_id, r.tree_id, 0 FROM x, (SELECT DISTINCT tree_id FROM t WHERE node_id = 0) r
  UNION ALL
  SELECT w.event_date, w.pair_id, w.tree_id,
         CASE WHEN v.value <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN v ON v.event_date = w.event_date AND v.pair_id = w.pair_id AND v.feature_index = n.feature_index
  WHERE n.split),
m AS (SELECT w.event_date, w.pair_id, sum(n.tree_weight * n.prediction) AS margin
      FROM walk w JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
      WHERE NOT n.split GROUP BY w.event_date, w.pair_id),
s AS (SELECT x.*, m.margin, 1.0 / (1.0 + exp(-2.0 * m.margin)) AS probability
      FROM x JOIN m USING (event_date, pair_id)),
snap AS (SELECT * FROM s WHERE event_date = (SELECT max(event_date) FROM s)),
top AS (SELECT CAST(row_number() OVER (ORDER BY round(probability, 12) DESC, pair_id) AS INTEGER) AS rank, pair_id, probability
        FROM snap ORDER BY rank LIMIT 20)
"""

SCORE_PANEL_SQL = _SCORED_CTES + "SELECT event_date, pair_id, label, margin, probability FROM s"

LATEST_SNAPSHOT_SCORES_SQL = _SCORED_CTES + """
SELECT pair_id, event_date, baseline_weekly, tone_7d_mean, total_events, pair_freq, pair_rate, probability FROM snap
"""

RISK_KPIS_SQL = _SCORED_CTES + """
SELECT CAST(count(*) AS BIGINT) AS pairs_monitored,
       CAST(count(*) FILTER (WHERE probability > 0.25) AS BIGINT) AS critical_alerts,
       arg_min(pair_id, (-round(probability, 12), pair_id)) AS top_pair, max(probability) AS top_probability
FROM snap
"""

TOP_RISK_SQL = _SCORED_CTES + "SELECT rank, pair_id, probability FROM top"

THREAT_TIER_SQL = _SCORED_CTES + """
SELECT pair_id, probability,
       CAST(CASE WHEN probability < 0.15 THEN 1 WHEN probability < 0.35 THEN 2
                 WHEN probability <= 0.65 THEN 3 ELSE 4 END AS INTEGER) AS tier
FROM snap
"""

RISK_WATCHLIST_SQL = _SCORED_CTES + """
SELECT top.rank, top.pair_id AS corridor,
       printf('%.1f', round_even(snap.baseline_weekly, 1)) || ' /week' AS baseline,
       printf('%.1f', round_even(top.probability * 100, 1)) || '%' AS risk,
       round_even(snap.tone_7d_mean, 2) AS tone_7d, snap.total_events AS events_today
FROM top JOIN snap USING (pair_id)
"""

DAILY_TOP_RISK_SQL = _SCORED_CTES + """
SELECT event_date, CAST(rank AS INTEGER) AS rank, pair_id, probability FROM (
  SELECT event_date, pair_id, probability,
         row_number() OVER (PARTITION BY event_date ORDER BY round(probability, 12) DESC, pair_id) AS rank FROM s)
WHERE rank <= 3
"""

ALERT_DAY_COUNTS_SQL = _SCORED_CTES + """
SELECT pair_id, CAST(count(*) AS BIGINT) AS days_scored,
       CAST(count(*) FILTER (WHERE probability > 0.25) AS BIGINT) AS alert_days,
       min(event_date) FILTER (WHERE probability > 0.25) AS first_alert_date,
       max(probability) AS max_probability
FROM s GROUP BY pair_id
"""

TIER_TRANSITIONS_SQL = _SCORED_CTES + """
, tiers AS (SELECT pair_id, event_date,
                   CASE WHEN probability < 0.15 THEN 1 WHEN probability < 0.35 THEN 2
                        WHEN probability <= 0.65 THEN 3 ELSE 4 END AS to_tier FROM s),
moves AS (SELECT *, lag(to_tier) OVER (PARTITION BY pair_id ORDER BY event_date) AS from_tier FROM tiers)
SELECT pair_id, event_date, CAST(from_tier AS INTEGER) AS from_tier, CAST(to_tier AS INTEGER) AS to_tier
FROM moves WHERE from_tier IS NOT NULL AND from_tier <> to_tier
"""

PAIR_HISTORY_SQL = _SCORED_CTES + """
SELECT event_date, total_events, conflict_events, baseline_weekly, label, probability
FROM s WHERE pair_id = 'CHN-TWN'
"""

ROC_AUC_BY_FOLD_SQL = _SCORED_CTES + """
, r AS (SELECT row_number() OVER (ORDER BY event_date, pair_id) - 1 AS row_index, label,
               round(probability, 12) AS p FROM s WHERE label IS NOT NULL),
n AS (SELECT count(*) // 6 AS s, count(*) - 5 * (count(*) // 6) AS b FROM r),
tagged AS (SELECT r.*, CAST((row_index - n.b) // n.s + 1 AS INTEGER) AS fold FROM r, n
           WHERE n.s > 0 AND row_index >= n.b),
pairs AS (SELECT a.fold, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins,
                 count(*) AS cnt
          FROM tagged a JOIN tagged b ON a.fold = b.fold AND a.label = 1 AND b.label = 0 GROUP BY a.fold),
folds AS (SELECT CAST(i AS INTEGER) AS fold FROM range(1, 6) t(i))
SELECT folds.fold, CAST(n.s AS BIGINT) AS test_rows, pairs.wins / pairs.cnt AS auc
FROM folds CROSS JOIN n LEFT JOIN pairs ON pairs.fold = folds.fold
"""
