"""DuckDB SQL equivalents of the section parsing, water-network and task-plan jobs."""

from sievelab.plans.shared_sql import parse_integer_sql

SECTIONS_CTE = r"""
trimmed AS (
    SELECT file_path, line_no, trim(raw_line, ' ' || chr(9) || chr(13)) AS line_text,
           last_value(CASE WHEN line_text[1] = '[' THEN line_text END IGNORE NULLS)
               OVER (PARTITION BY file_path ORDER BY line_no) AS section_name
    FROM network_lines),
lines AS MATERIALIZED (
    SELECT *, regexp_split_to_array(line_text, '[ \t]+') AS field
    FROM trimmed WHERE line_text[1] NOT IN ('', ';', '#', '[') AND section_name IS NOT NULL)"""

TAGGED_LINES = f"""
WITH {SECTIONS_CTE}
SELECT file_path, line_no, section_name, line_text, len(field)::INT AS field_count FROM lines"""

ISOLATION_VALVES = f"""
WITH RECURSIVE {SECTIONS_CTE},
ends AS (
    SELECT section_name, field[1] AS id, unnest([field[2], field[3]]) AS node, unnest([field[3], field[2]]) AS other
    FROM lines WHERE len(field) >= 3),
pipes AS (SELECT * FROM ends WHERE section_name = '[PIPES]'),
valves AS (SELECT id AS valve, node FROM ends WHERE section_name = '[VALVES]'),
wet(pipe_id, node) AS (
    SELECT id, node FROM pipes WHERE id IN (SELECT field[1] FROM lines WHERE section_name = '[Pipe Queries]')
    UNION SELECT pipe_id, other FROM wet JOIN pipes USING (node))
SELECT pipe_id, count(DISTINCT valve) AS valve_count,
       coalesce(string_agg(DISTINCT valve, ', ' ORDER BY valve), '') AS valves
FROM wet LEFT JOIN valves USING (node) GROUP BY pipe_id"""

CRITICAL_PATHS = f"""
WITH RECURSIVE {SECTIONS_CTE},
numbers AS (SELECT section_name, [{parse_integer_sql("text")} FOR text IN field] AS n FROM lines),
whole AS (SELECT * FROM numbers WHERE list_count(n) = len(n)),
tasks AS (SELECT n[1] AS id, max(n[2]) AS cost FROM whole WHERE section_name = '[Tasks]' AND len(n) = 2 GROUP BY 1),
links AS (
    SELECT n[1] AS src, n[2] AS dst, max(n[3]) AS weight FROM whole
    WHERE section_name = '[Links]' AND len(n) = 3 AND n[1] IN (SELECT id FROM tasks) AND n[2] IN (SELECT id FROM tasks)
    GROUP BY 1, 2),
reach(origin, id) AS (SELECT src, dst FROM links UNION SELECT origin, dst FROM reach JOIN links ON src = id),
free AS (
    SELECT * FROM tasks
    WHERE id NOT IN (SELECT id FROM reach WHERE origin IN (SELECT id FROM reach WHERE origin = id))),
walks(id, level, total, previous) AS (
    SELECT id, 0, cost, NULL::BIGINT FROM free WHERE id NOT IN (SELECT dst FROM links)
    UNION SELECT dst, level + 1, total + weight + cost, src
    FROM walks JOIN links ON src = walks.id JOIN free ON free.id = dst)
SELECT id AS task_id, count(level) = 0 AS blocked, max(level) AS task_level, max(total) AS critical_cost,
       first(previous ORDER BY total DESC, previous) AS previous_task
FROM tasks LEFT JOIN walks USING (id) GROUP BY id"""
