"""DuckDB SQL equivalents of the click-log jobs that produce exact results."""

from sievelab.plans.shared_sql import three_way_split_sql

_FEATURES_CTE = f"""
cut AS (SELECT line_id, string_split(replace(raw_line, chr(9), ','), ',') AS field FROM ad_log),
features AS (
    SELECT line_id, field[1]::INT AS clicked, {three_way_split_sql("line_id")} AS split_name,
           unnest(range(39))::INT AS field_no, unnest(field[2:]) AS field_text
    FROM cut WHERE len(field) = 40 AND field[1] IN ('0', '1'))"""

FEATURE_DICTIONARY = f"""
WITH {_FEATURES_CTE}
SELECT field_no, field_text, row_number() OVER (ORDER BY field_no, field_text) - 1 AS feature_index,
       count(*) AS impressions, count(*) OVER (PARTITION BY field_no) AS field_levels
FROM features GROUP BY field_no, field_text"""

ONE_HOT_INDICES = f"""
WITH {_FEATURES_CTE},
dictionary AS (
    SELECT field_no, field_text, row_number() OVER (ORDER BY field_no, field_text) - 1 AS number
    FROM features WHERE split_name = 'train' GROUP BY field_no, field_text)
SELECT line_id, clicked, split_name, coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS indices,
       (39 - count(number))::INT AS unseen
FROM features LEFT JOIN dictionary USING (field_no, field_text) GROUP BY ALL"""

HASHED_COUNTS = f"""
WITH {_FEATURES_CTE},
tokens AS (SELECT DISTINCT line_id, clicked, field_text || field_no AS token FROM features),
counts AS (
    SELECT line_id, clicked, ('0x' || right(md5(token), 4))::INT % 32768 AS bucket, count(*)::INT AS n
    FROM tokens GROUP BY ALL)
SELECT line_id, clicked, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS bucket_counts
FROM counts GROUP BY ALL"""

FREQUENCY_CLASSES = f"""
WITH {_FEATURES_CTE},
counts AS (SELECT count(*) AS n FROM features GROUP BY field_no, field_text HAVING n <= 1024)
SELECT (2 ** ceil(log2(n)))::INT AS frequency_class, count(*) AS features FROM counts GROUP BY 1"""

FIXED_SAMPLE = """
SELECT line_id, (row_number() OVER (ORDER BY md5('42:' || line_id), line_id))::INT AS place, raw_line
FROM ad_log QUALIFY place <= 5000"""
