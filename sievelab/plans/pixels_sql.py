"""DuckDB SQL equivalents of the pixel jobs that have exact results."""

from sievelab.plans.shared_sql import parse_integer_sql, parse_padded_decimal_sql

_CHANGES_CTE = f"""
lines AS (
    SELECT line_id, regexp_extract_all(raw_line, '[^ ]+') AS field, {parse_integer_sql("field[1]", "INT")} AS x,
           {parse_integer_sql("field[2]", "INT")} AS y, [{parse_padded_decimal_sql("text")} FOR text IN field[3:]] AS series
    FROM pixel_lines),
samples AS (
    SELECT line_id, x, y, list_sum(series) / 240 AS mean_level, unnest(range(240))::INT AS at_no,
           unnest(series) AS level
    FROM lines WHERE x IS NOT NULL AND y IS NOT NULL AND len(series) = 240 AND list_count(series) = 240),
changes AS MATERIALIZED (SELECT *, (level - mean_level) / mean_level AS change FROM samples WHERE mean_level <> 0)"""

SERIES_FEATURES = f"""
WITH {_CHANGES_CTE},
phases AS (SELECT line_id, at_no % 20 AS part, sum(change) AS total FROM changes GROUP BY ALL),
blocks AS (SELECT line_id, at_no // 20 AS part, sum(change) AS total FROM changes GROUP BY ALL),
levels AS (
    SELECT line_id, x, y, min(level) AS min_level, max(level) AS max_level, mean_level, stddev_pop(level) AS std_level,
           stddev_pop(level) > 100 AS varies, stddev_pop(change) > 0.1 AS responsive
    FROM changes GROUP BY line_id, x, y, mean_level)
SELECT * FROM levels
JOIN (SELECT line_id, list(total ORDER BY part) AS phase_sums FROM phases GROUP BY 1) USING (line_id)
JOIN (SELECT line_id, list(total ORDER BY part) AS block_sums FROM blocks GROUP BY 1) USING (line_id)"""

COVARIANCES = f"""
WITH {_CHANGES_CTE}
SELECT a.at_no AS i, b.at_no AS j, avg(a.change) AS mean_i, avg(b.change) AS mean_j,
       covar_pop(a.change, b.change) AS covariance
FROM changes a JOIN changes b USING (line_id) WHERE a.at_no <= b.at_no GROUP BY 1, 2"""
