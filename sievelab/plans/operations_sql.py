"""DuckDB SQL equivalents of the back-office reports."""

SEGMENT_BALANCES = """
WITH accounts AS (
    SELECT c_mktsegment AS segment, c_nationkey AS nation, c_acctbal AS balance,
           avg(c_acctbal) OVER (PARTITION BY c_mktsegment) AS own, avg(c_acctbal) OVER () AS overall,
           count(c_nationkey) OVER (PARTITION BY c_mktsegment, c_nationkey) AS compatriots
    FROM customer WHERE isfinite(c_acctbal))
SELECT segment, count(*) AS customers, max(own) AS mean_balance, max(overall) AS overall_mean,
       CASE sign(mean_balance - overall_mean) WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS standing,
       100 * avg((balance < 0)::INT) AS pct_in_debt, 100 * avg((balance > own)::INT) AS pct_above_own,
       100 * avg((balance > overall)::INT) AS pct_above_overall,
       first(nation ORDER BY compatriots DESC, nation) AS top_nation
FROM accounts GROUP BY segment"""

RESOLUTION_TIMES = """
WITH shipments AS (SELECT l_orderkey AS o_orderkey, max(l_shipdate) AS shipped FROM lineitem GROUP BY 1),
cases AS (
    SELECT o_orderpriority AS category,
           CASE WHEN o_orderstatus = 'F' THEN (epoch_us(shipped) - epoch_us(o_orderdate)) / 1e6 END AS seconds,
           coalesce(seconds, trunc(avg(seconds) OVER ())) AS filled
    FROM orders LEFT JOIN shipments USING (o_orderkey))
SELECT category, count(*) AS cases, count(*) - count(seconds) AS open_cases, avg(seconds) / 86400 AS mean_days,
       max(seconds) / 86400 AS max_days, avg(filled) / 86400 AS filled_mean_days
FROM cases GROUP BY category"""

FLAGGED_EVENTS = """
SELECT event_id, user_id, ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS local_at,
       dayname(local_at) AS weekday_name,
       coalesce(local_at::TIME > if(weekday_name = 'Saturday', TIME '21:00', TIME '18:00'), false) AS after_hours,
       coalesce(user_id = 0, false) AS zero_id
FROM events WHERE after_hours OR zero_id"""
