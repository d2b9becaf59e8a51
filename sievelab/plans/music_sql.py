"""DuckDB SQL equivalents of the music jobs that produce exact results."""

from sievelab.plans.shared_sql import parse_integer_sql

_CATALOG_CTE = f"""
cut AS (SELECT *, rtrim(raw_line, chr(9)) AS kept, string_split(kept, chr(9)) AS field FROM artist_lines),
lines AS (
    SELECT *, CASE WHEN kept = '' THEN 0 ELSE len(field) END::INT AS field_count,
           {parse_integer_sql("field[1]")} AS first_id, {parse_integer_sql("field[2]")} AS second_id,
           field_count = 2 AND first_id IS NOT NULL
               AND (file_kind = 'names' OR file_kind = 'aliases' AND second_id IS NOT NULL) AS accepted
    FROM cut),
name_lines AS (SELECT first_id AS id, field[2] AS name FROM lines WHERE accepted AND file_kind = 'names'),
alias_lines AS (SELECT first_id AS id, second_id FROM lines WHERE accepted AND file_kind = 'aliases'),
aliases AS (SELECT id, min(second_id) AS right_id FROM alias_lines GROUP BY id)"""

RATINGS = f"""
WITH {_CATALOG_CTE},
artists AS (
    SELECT coalesce(right_id, id) AS canonical_id, first(name ORDER BY coalesce(right_id, id) <> id, name) AS name
    FROM name_lines LEFT JOIN aliases USING (id) GROUP BY 1)
SELECT user_id, coalesce(right_id, plays.artist_id) AS artist_id, play_count,
       coalesce(name, 'No Artist Data Available') AS artist_name
FROM plays LEFT JOIN aliases ON plays.artist_id = aliases.id
           LEFT JOIN artists ON canonical_id = coalesce(right_id, plays.artist_id)"""

FREQUENT_PLAYS = f"SELECT user_id, artist_id, artist_name, play_count FROM ({RATINGS}) WHERE play_count > 3"

VALIDATED_CATALOG = f"""
WITH {_CATALOG_CTE}
SELECT line_id, file_kind, field_count, accepted, CASE WHEN accepted THEN first_id END AS artist_id,
       CASE WHEN accepted THEN coalesce(right_id, first_id) END AS canonical_id,
       CASE WHEN accepted AND file_kind = 'names' THEN field[2] END AS artist_name
FROM lines LEFT JOIN aliases ON first_id = id"""

ID_RECONCILIATION = f"""
WITH {_CATALOG_CTE},
played AS (SELECT artist_id, count(*) AS n FROM plays GROUP BY 1),
ids AS (
    SELECT artist_id FROM played UNION SELECT id FROM name_lines
    UNION SELECT id FROM alias_lines UNION SELECT second_id FROM alias_lines)
SELECT artist_id, coalesce(n, 0) AS play_rows, artist_id IN (SELECT id FROM name_lines) AS has_name,
       artist_id IN (SELECT id FROM alias_lines) AS is_wrong,
       artist_id IN (SELECT second_id FROM alias_lines) AS is_right
FROM ids LEFT JOIN played USING (artist_id)"""

FIELD_COUNT_DISTRIBUTION = f"WITH {_CATALOG_CTE} SELECT file_kind, field_count, count(*) AS lines FROM lines GROUP BY ALL"
