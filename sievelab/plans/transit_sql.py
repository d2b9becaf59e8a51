"""DuckDB SQL equivalents of the transit jobs."""

from sievelab.plans.networks_sql import SECTIONS_CTE
from sievelab.plans.shared_sql import parse_decimal_sql, parse_integer_sql

_MAP_CTE = rf"""{SECTIONS_CTE},
stops AS MATERIALIZED (
    SELECT {parse_integer_sql("field[1]")} AS id, min(regexp_replace(line_text, '^[^ \t]+[ \t]+', '')) AS name
    FROM lines WHERE section_name = '[Vertices]' AND len(field) > 1 AND id IS NOT NULL GROUP BY 1),
link_lines AS (
    SELECT {parse_integer_sql("field[1]")} AS src, {parse_integer_sql("field[2]")} AS dst, {parse_decimal_sql("field[3]")} AS seconds
    FROM lines WHERE section_name = '[Edges]' AND len(field) = 3),
links AS MATERIALIZED (
    SELECT src, dst, min(seconds) AS seconds FROM link_lines
    WHERE seconds > 0 AND src <> dst AND src IN (SELECT id FROM stops) AND dst IN (SELECT id FROM stops)
    GROUP BY ALL)"""

_TRAVEL_CTE = f"""{_MAP_CTE},
best(id, cost) USING KEY (id) AS (
    SELECT id, 0::DOUBLE FROM stops WHERE name = 'Ostrevane Central'
    UNION ALL SELECT dst, min(best.cost + seconds)
    FROM best JOIN links ON src = best.id LEFT JOIN recurring.best AS known ON known.id = dst
    WHERE best.cost + seconds < coalesce(known.cost, 'inf') GROUP BY dst),
ways AS (
    SELECT dst AS id, min(src) AS predecessor_id
    FROM links JOIN best a ON a.id = src JOIN best b ON b.id = dst WHERE a.cost + seconds = b.cost GROUP BY dst),
travel AS MATERIALIZED (
    SELECT id AS stop_id, name AS stop_name, cost, predecessor_id
    FROM stops LEFT JOIN best USING (id) LEFT JOIN ways USING (id))"""

TRAVEL_TIMES = f"WITH RECURSIVE {_TRAVEL_CTE} SELECT * FROM travel"

ROUTES = f"""
WITH RECURSIVE {_TRAVEL_CTE},
walked(destination, stop_id, back) AS (
    SELECT stop_name, first(stop_id ORDER BY cost, stop_id), 0 FROM travel
    WHERE cost IS NOT NULL AND stop_name IN (SELECT line_text FROM lines WHERE section_name = '[destination station]')
    GROUP BY stop_name
    UNION ALL SELECT destination, predecessor_id, back + 1
    FROM walked JOIN travel USING (stop_id) WHERE predecessor_id IS NOT NULL)
SELECT destination, max(back) OVER (PARTITION BY destination) - back AS step_no, stop_id, stop_name, predecessor_id,
       name AS predecessor_name, cost
FROM walked JOIN travel USING (stop_id) LEFT JOIN stops ON id = predecessor_id"""

ADJACENCY_LISTS = f"""
WITH {_MAP_CTE},
lists AS (SELECT src AS id, list(dst ORDER BY dst) AS ids, list(seconds ORDER BY dst) AS times FROM links GROUP BY src)
SELECT id AS stop_id, name AS stop_name, count(*) OVER (PARTITION BY name) AS same_name_stops,
       coalesce(ids, []) AS neighbours, coalesce(times, []) AS link_seconds
FROM stops LEFT JOIN lists USING (id)"""

STATION_HOPS = f"""
WITH RECURSIVE {_MAP_CTE},
joins AS MATERIALIZED (
    SELECT DISTINCT a.name AS name, b.name AS onward
    FROM links JOIN stops a ON a.id = src JOIN stops b ON b.id = dst WHERE a.name <> b.name),
seen(name, hops) USING KEY (name) AS (
    SELECT DISTINCT name, 0 FROM stops WHERE name = 'Ostrevane Central'
    UNION ALL SELECT DISTINCT onward, hops + 1 FROM seen JOIN joins USING (name)
    WHERE onward NOT IN (SELECT name FROM recurring.seen))
SELECT min(id) AS station_id, name AS station_name, count(*) AS stops,
       (SELECT count(*) FROM joins WHERE joins.name = stops.name) AS neighbour_stations, min(hops) AS hops
FROM stops LEFT JOIN seen USING (name) GROUP BY name"""

COMPONENTS = f"""
WITH RECURSIVE {_MAP_CTE},
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
least_seen(id, label) USING KEY (id) AS (
    SELECT id, id FROM stops
    UNION ALL SELECT dst, min(least_seen.label)
    FROM least_seen JOIN both_ways ON src = least_seen.id JOIN recurring.least_seen AS known ON known.id = dst
    WHERE least_seen.label < known.label GROUP BY dst)
SELECT id AS stop_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM least_seen"""

DEGREE_RANKING = f"""
WITH {_MAP_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, id))::INT AS place, id AS stop_id, name AS stop_name,
       count(*) AS in_degree
FROM links JOIN stops ON id = dst GROUP BY id, name QUALIFY place <= 10"""

INTERCHANGES = f"""
WITH {_MAP_CTE}
SELECT id AS stop_id, name AS stop_name FROM stops QUALIFY count(*) OVER (PARTITION BY name) > 1"""
