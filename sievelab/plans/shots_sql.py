"""DuckDB versions of the shot jobs expressible in SQL. Neighbour searches are brute force, for small tables only."""

from sievelab.plans.shared_sql import draw

_PAIRS_CTE = """
points AS (SELECT shot_id AS id, ratio21 AS x, ratio31 AS y FROM shots WHERE isfinite(x) AND isfinite(y)),
pairs AS (
    SELECT a.id AS id, b.id AS other, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM points a JOIN points b ON a.id <> b.id)"""

NEAREST_NEIGHBOURS = f"""
WITH {_PAIRS_CTE},
closest AS (SELECT id, min({{'distance': distance, 'other': other}}, 5) AS found FROM pairs GROUP BY id)
SELECT id AS shot_id, generate_subscripts(found, 1)::INT AS place, unnest(found).other AS neighbour_id,
       unnest(found).distance AS distance
FROM closest"""

DISTANCE_CURVE = f"""
SELECT row_number() OVER (ORDER BY distance, shot_id) AS place, shot_id, distance
FROM ({NEAREST_NEIGHBOURS}) AS neighbours WHERE neighbours.place = 5"""

RADIUS_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT id AS shot_a, other AS shot_b, distance
FROM pairs WHERE id < other AND distance <= (SELECT 0.25 / sqrt(count(*)) FROM points)"""

LAPLACIAN_ENTRIES = f"""
WITH nearest AS MATERIALIZED ({NEAREST_NEIGHBOURS}),
links AS (
    SELECT shot_id AS shot_a, neighbour_id AS shot_b, 1 / (distance + 1e-6) AS weight FROM nearest
    UNION SELECT neighbour_id, shot_id, 1 / (distance + 1e-6) FROM nearest)
SELECT *, sum(weight) OVER (PARTITION BY shot_a) AS degree_a, sum(weight) OVER (PARTITION BY shot_b) AS degree_b,
       -weight / sqrt(degree_a * degree_b) AS laplacian
FROM links"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH usable AS (
    SELECT *, {draw("shot_id", 11)} < 0.6 AS trains FROM shots
    WHERE material IS NOT NULL AND isfinite(arch1 + arch2 + arch3) AND least(arch1, arch2, arch3) >= 0),
model AS (
    SELECT material AS predicted, (count(*) + 1) / sum(count(*) + 1) OVER () AS prior,
           sum(arch1 + arch2 + arch3) + 3 AS total,
           (sum(arch1) + 1) / total AS w1, (sum(arch2) + 1) / total AS w2, (sum(arch3) + 1) / total AS w3
    FROM usable WHERE trains GROUP BY material)
SELECT shot_id, material, predicted, ln(prior) + arch1 * ln(w1) + arch2 * ln(w2) + arch3 * ln(w3) AS log_score
FROM usable LEFT JOIN model ON true WHERE NOT trains
QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY log_score DESC, predicted) = 1"""

MATERIAL_STATISTICS = """
WITH areas AS (
    SELECT material, column_name, CASE WHEN isfinite(area) THEN area END AS value
    FROM shots UNPIVOT INCLUDE NULLS (area FOR column_name IN (arch1, arch2, arch3)) WHERE material IS NOT NULL)
SELECT material, column_name, count(value) AS shots, avg(value) AS mean_value, stddev_pop(value) AS population_std,
       min(value) AS min_value, max(value) AS max_value
FROM areas GROUP BY ALL"""

RANGE_SCALED_AREAS = """
WITH cells AS (
    SELECT * FROM (SELECT shot_id, unnest([1, 2, 3]) AS peak, unnest([arch1, arch2, arch3]) AS area FROM shots)
    WHERE isfinite(area)),
scaled AS (
    SELECT scope_name, shot_id, peak,
           (area - min(area) OVER scope) / nullif(max(area) OVER scope - min(area) OVER scope, 0) AS share
    FROM cells, (SELECT unnest(['matrix', 'column']) AS scope_name)
    WINDOW scope AS (PARTITION BY scope_name, if(scope_name = 'column', peak, 0)))
SELECT scope_name, shot_id, max(share) FILTER (peak = 1) AS scaled1, max(share) FILTER (peak = 2) AS scaled2,
       max(share) FILTER (peak = 3) AS scaled3
FROM scaled GROUP BY scope_name, shot_id"""
