"""DuckDB SQL that builds the song training table."""

from sievelab.plans.shared_sql import parse_padded_decimal_sql, three_way_split_sql

INTERACTION_FEATURES = f"""
WITH lines AS (
    SELECT line_id, [{parse_padded_decimal_sql("text")} FOR text IN string_split(raw_line, ',')] AS numbers FROM song_lines),
songs AS (
    SELECT line_id, numbers[1] AS year, numbers[2:] AS x
    FROM lines WHERE len(numbers) = 13 AND list_count(numbers) = 13)
SELECT line_id, {three_way_split_sql("line_id")} AS split_name, year - min(year) OVER () AS shifted_year,
       x || flatten([[a * b FOR b IN x] FOR a IN x]) AS features
FROM songs"""
