"""DuckDB SQL reference queries for the activity jobs."""

_ACTIVITY_CTE = """
activity AS (
    SELECT o_custkey AS user_id, o_orderdate AS active_at,
           row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate) = 1 AS is_first
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)"""

PERIOD_KPIS = f"""
WITH {_ACTIVITY_CTE},
labelled AS (
    SELECT 'year_month' AS grain, strftime(active_at, '%Y-%m') AS period_label, is_first FROM activity
    UNION ALL SELECT 'month', strftime(active_at, '%m'), is_first FROM activity)
SELECT grain, period_label, count(*) FILTER (is_first) AS new_users, count(*) AS activities
FROM labelled GROUP BY ALL"""

INACTIVE_USERS = f"""
WITH {_ACTIVITY_CTE},
users AS (SELECT max(active_at) AS last_seen, max(last_seen) OVER () AS latest FROM activity GROUP BY user_id)
SELECT count(*) AS unique_users, count(*) FILTER (last_seen < latest - INTERVAL 365 DAY) AS inactive_users,
       100.0 * inactive_users / nullif(unique_users, 0) AS inactive_pct
FROM users"""

TOP_USER_VALUES = """
WITH given AS (
    SELECT o_custkey AS user_id, o_totalprice AS value FROM orders WHERE o_custkey IS NOT NULL AND isfinite(value)),
top AS (
    (SELECT 'frequency' AS ranked_by, user_id FROM given GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 100)
    UNION ALL (SELECT 'average', user_id FROM given GROUP BY user_id ORDER BY avg(value) DESC, user_id LIMIT 100))
SELECT ranked_by, count(DISTINCT user_id) AS top_users, count(value) AS activities, avg(value) AS mean_value,
       stddev_samp(value) AS std_value
FROM (VALUES ('frequency'), ('average')) AS ways(ranked_by)
LEFT JOIN top USING (ranked_by) LEFT JOIN given USING (user_id) GROUP BY ranked_by"""
