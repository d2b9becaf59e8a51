"""DuckDB SQL implementations of the student jobs that produce exact results."""

from sievelab.plans.shared_sql import draw

_FEATURES = ["gpa", "admission_test", "classes_missed", "athlete", "greek", "illness"]
_FEATURES += [f"x{index:02d}" for index in range(1, 15)]


def _unpivot_cte(columns: list[str]) -> str:
    """Build the `cells` CTE: one row per student and column, with its `position` and `value` (null unless finite)."""
    return f"""
raw_cells AS (
    SELECT student_id, graduated, unnest({columns}) AS name, unnest(range({len(columns)})) AS position,
           unnest([{", ".join(columns)}]::DOUBLE[]) AS value
    FROM students),
cells AS MATERIALIZED (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM raw_cells)"""


_BINNED_CTE = """
ranged AS (
    SELECT *, min(value) OVER (PARTITION BY name) AS low, max(value) OVER (PARTITION BY name) AS high
    FROM cells WHERE value IS NOT NULL),
binned AS (
    SELECT *, if(high > low, least(floor(10 * (value - low) / (high - low)), 9), 0)::INT AS bin_no FROM ranged)"""

_PAIRS_CTE = """
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, b.position, count(a.value + b.value) AS pair_count,
           nullif(corr(a.value, b.value), 'NaN') AS r
    FROM cells a JOIN cells b USING (student_id) GROUP BY ALL)"""

COLUMN_PROFILE = f"""
WITH {_unpivot_cte(["graduated", *_FEATURES])},
all_cells AS (
    SELECT graduated, name, value, (value + 0)::VARCHAR AS text,
           if(bool_and(value IN (0, 1)) OVER own AND avg(value) OVER own NOT IN (0, 1), 'binary', 'continuous') AS kind
    FROM cells WINDOW own AS (PARTITION BY name)
    UNION ALL SELECT graduated, unnest(['professor', 'hs_code']), NULL, unnest([professor, hs_code]), 'categorical'
    FROM students),
cohorts AS (SELECT *, unnest(['all', if(graduated = 1, 'graduated', 'left')]) AS cohort FROM all_cells)
SELECT name AS column_name, cohort, kind AS column_kind, count(text) AS present_count,
       count(*) - count(text) AS missing_count, missing_count / count(*) AS missing_share,
       count(DISTINCT text) AS distinct_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
       CASE WHEN max(value) > min(value) THEN skewness(value) END AS skew
FROM cohorts GROUP BY name, cohort, kind"""

HISTOGRAMS = f"""
WITH {_unpivot_cte(_FEATURES)}, {_BINNED_CTE}
SELECT name AS feature_name, bin_no, low + bin_no * (high - low) / 10 AS bin_start, count(*) AS value_count
FROM binned GROUP BY ALL"""

CORRELATIONS = f"""
WITH {_unpivot_cte(["graduated", *_FEATURES])}, {_PAIRS_CTE}
SELECT column_a, column_b, pair_count, r,
       CASE WHEN r IS NOT NULL THEN row_number() OVER (PARTITION BY column_a ORDER BY r DESC NULLS LAST, column_b)
       END::INT AS place
FROM pairs WHERE column_a <> column_b"""

OUTLIERS = f"""
WITH {_unpivot_cte(["gpa", "admission_test"])},
bounds AS (
    SELECT name, avg(value) AS mean, stddev_pop(value) AS spread, quantile_cont(value, [0.025, 0.25, 0.75]) AS q
    FROM cells GROUP BY name)
SELECT student_id, name AS measure_name, value AS measured, abs(value - mean) > 3 * spread + 1e-9 AS by_zscore,
       value < q[2] - 1.5 * (q[3] - q[2]) - 1e-9 AS by_iqr, value < q[1] - 1e-9 AS by_percentile
FROM cells JOIN bounds USING (name) WHERE by_zscore OR by_iqr OR by_percentile"""

FEATURE_PRUNING = f"""
WITH {_unpivot_cte(_FEATURES)}, {_PAIRS_CTE},
not_last AS (
    SELECT column_b FROM pairs WHERE r > 0.75 OR column_a = column_b
    QUALIFY position < max(position) OVER (PARTITION BY column_a))
SELECT *, NOT (low_variance OR redundant) AS kept FROM (
    SELECT name AS feature_name, var_pop(value) AS population_variance,
           coalesce(var_pop(value) <= 0.05, true) AS low_variance, name IN (SELECT * FROM not_last) AS redundant
    FROM cells GROUP BY name)"""

UNIVARIATE_SCORES = f"""
WITH {_unpivot_cte(_FEATURES)}, {_BINNED_CTE},
centred AS (
    SELECT name, value, graduated, avg(value) OVER (PARTITION BY name) AS grand, avg(value) OVER class AS own,
           max(value) OVER class > min(value) OVER class AS varies
    FROM binned WINDOW class AS (PARTITION BY name, graduated)),
variance AS (
    SELECT name, sum(pow(own - grand, 2)) / (sum(pow(value - own, 2)) / (count(*) - 2)) AS f_score,
           row_number() OVER (ORDER BY f_score DESC, name) AS place
    FROM centred GROUP BY name HAVING bool_or(varies) AND count(DISTINCT graduated) = 2),
joint AS (
    SELECT name, bin_no, graduated, count(*) / sum(count(*)) OVER (PARTITION BY name, graduated) / 2 AS p
    FROM binned GROUP BY name, bin_no, graduated),
information AS (
    SELECT name, sum(p * ln(p / (bin_p / 2))) AS nats
    FROM (SELECT *, sum(p) OVER (PARTITION BY name, bin_no) AS bin_p FROM joint)
    GROUP BY name HAVING count(DISTINCT graduated) = 2)
SELECT name AS feature_name, f_score, coalesce(place <= 16, false) AS in_best_16, coalesce(nats, 0) AS mutual_info,
       mutual_info > 0.10 AS informative
FROM (SELECT unnest({_FEATURES}) AS name) LEFT JOIN variance USING (name) LEFT JOIN information USING (name)"""

STRATIFIED_SPLIT = """
WITH placed AS (
    SELECT student_id, graduated,
           row_number() OVER (PARTITION BY graduated ORDER BY md5('42:' || student_id), student_id) - 1
               - 3 * count(*) OVER (PARTITION BY graduated) // 10 AS position
    FROM students)
SELECT student_id, graduated, 'train' AS split_name, (position % 5)::INT AS fold_no,
       count(*) OVER () / count(DISTINCT graduated) OVER () / count(*) OVER (PARTITION BY graduated) AS class_weight
FROM placed WHERE position >= 0
UNION ALL SELECT student_id, graduated, 'test', NULL, NULL FROM placed WHERE position < 0"""

FEATURE_MATRIX = f"""
WITH {_unpivot_cte(_FEATURES)},
flagged AS (
    SELECT student_id, name, value FROM cells
    UNION ALL SELECT student_id, 'gpa_low', coalesce(gpa < 2, false)::INT FROM students
    UNION ALL SELECT student_id, 'admtest_low', coalesce(admission_test < 80, false)::INT FROM students),
trainees AS (SELECT student_id FROM students WHERE {draw("student_id")} < 0.7),
fills AS (
    SELECT name, list_sort(list_distinct(list(DISTINCT value))) = [0, 1] AS is_binary,
           CASE WHEN is_binary THEN (avg(value) > 0.5)::INT WHEN name = 'classes_missed' THEN floor(median(value))
                ELSE median(value) END AS fill
    FROM flagged SEMI JOIN trainees USING (student_id) GROUP BY name HAVING 10 * count(value) >= 7 * count(*)),
filled AS (SELECT student_id, name, is_binary, coalesce(value, fill) AS value FROM flagged JOIN fills USING (name)),
categories AS (
    SELECT student_id, name, value, value::INT::VARCHAR AS level FROM filled WHERE name = 'classes_missed'
    UNION ALL SELECT student_id, 'professor', 0, coalesce(professor, 'prof_unknown') FROM students
    WHERE (SELECT 10 * count(professor) >= 7 * count(*) FROM students SEMI JOIN trainees USING (student_id))),
levels AS (
    SELECT name, level FROM categories SEMI JOIN trainees USING (student_id) GROUP BY name, value, level
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY value, level) > 1),
scales AS (
    SELECT name, avg(value) AS mean, if(max(value) > min(value), stddev_pop(value), 0) AS spread
    FROM filled SEMI JOIN trainees USING (student_id) WHERE name <> 'classes_missed' GROUP BY name)
SELECT student_id, name AS feature_name,
       CASE WHEN is_binary THEN value WHEN spread = 0 THEN 0 ELSE (value - mean) / spread END AS feature_value
FROM filled JOIN scales USING (name)
UNION ALL SELECT student_id, name || '=' || levels.level, (categories.level = levels.level)::INT
FROM categories JOIN levels USING (name)"""

FLAG_RATES = f"""
WITH {_unpivot_cte(["athlete", "greek", "illness"])}
SELECT name AS flag_name, graduated, count(*) FILTER (value = 1) AS set_count,
       count(*) FILTER (value = 0) AS unset_count, 100 * set_count / count(*) AS set_pct
FROM cells GROUP BY name, graduated"""
