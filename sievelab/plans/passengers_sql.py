"""DuckDB SQL equivalents of the passenger jobs that have exact results."""

_TITLE = r"""CASE WHEN regexp_matches(full_name, '(?s),.*\.')
    THEN lower(trim(regexp_extract(full_name, ',([^.]*)\.', 1), ' ')) || '.' END"""

DERIVED_FEATURES = f"""
WITH people AS (
    SELECT * REPLACE (nullif(age, 'NaN') AS age, nullif(fare, 'NaN') AS fare),
           coalesce(nullif([piece[1] FOR piece IN string_split(cabin, ' ') IF piece <> ''], []), ['U']) AS initials
    FROM passengers),
medians AS (
    SELECT pclass, median(age) AS usual_age, median(fare) AS usual_fare
    FROM people WHERE survived IS NOT NULL GROUP BY pclass)
SELECT passenger_id, CASE WHEN age < 16 THEN 'child' ELSE sex END AS person, {_TITLE} AS title,
       if(sib_sp + parch = 0, 'Alone', 'WithFamily') AS family_size, initials[-1] AS deck,
       array_to_string(list_sort(list_distinct(initials)), '') AS decks, coalesce(age, trunc(usual_age)) AS age_filled,
       coalesce(nullif(fare, 0), usual_fare) AS fare_filled, coalesce(embarked, 'S') AS port_filled
FROM people LEFT JOIN medians USING (pclass)"""

CODES_AND_INDICATORS = f"""
WITH people AS (SELECT *, {_TITLE} AS title FROM passengers),
levels AS (
    SELECT list_sort(list_distinct(list(sex))) AS sexes, list_sort(list_distinct(list(embarked))) AS ports,
           list_sort(list_distinct(list(title))) AS titles
    FROM people WHERE survived IS NOT NULL)
SELECT passenger_id, list_position(sexes, sex) - 1 AS sex_code, list_position(ports, embarked) - 1 AS embarked_code,
       list_position(titles, title) - 1 AS title_code,
       list_concat([(level IS NOT DISTINCT FROM sex)::INT FOR level IN sexes],
                   [(level IS NOT DISTINCT FROM embarked)::INT FOR level IN ports],
                   [(level IS NOT DISTINCT FROM title)::INT FOR level IN titles]) AS indicators
FROM people, levels"""

GROUP_STATISTICS = """
WITH measured AS (
    SELECT pclass, measure_name, value, count(*) OVER (PARTITION BY pclass, measure_name, value) AS copies,
           quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY pclass, measure_name) AS q,
           greatest(q[1] - value, value - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM passengers UNPIVOT (value FOR measure_name IN (age, fare)) WHERE isfinite(value))
SELECT pclass, measure_name, count(*) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       first(value ORDER BY copies DESC, value) AS mode_value, max(q[1]) AS q1, max(q[2]) AS median_value,
       max(q[3]) AS q3, min(value) FILTER (inside) AS low_whisker, max(value) FILTER (inside) AS high_whisker
FROM measured GROUP BY pclass, measure_name"""

AGE_DENSITY = """
WITH ages AS (
    SELECT pclass, age, max(age) OVER () AS oldest, max(age) OVER class > min(age) OVER class AS varies,
           stddev_samp(age) OVER class * pow(count(*) OVER class, -0.2) AS width
    FROM passengers WHERE isfinite(age) WINDOW class AS (PARTITION BY pclass)),
grid AS (SELECT *, unnest(range(101))::INT AS grid_no FROM ages WHERE varies)
SELECT pclass, grid_no, grid_no * oldest / 100 AS age_at, max(width) AS bandwidth,
       avg(exp(-pow((grid_no * oldest / 100 - age) / width, 2) / 2) / width / sqrt(2 * pi())) AS density
FROM grid GROUP BY pclass, grid_no, oldest"""

SURVIVAL_CROSSTAB = """
WITH levels AS (
    SELECT unnest(['pclass', 'sex', 'embarked']) AS field_name, unnest([pclass::VARCHAR, sex, embarked]) AS level_name,
           survived
    FROM passengers)
SELECT field_name, level_name, count(*) AS passenger_count, count(*) / (SELECT count(*) FROM passengers) AS row_share,
       count(*) FILTER (survived = 1) AS survivors, count(*) FILTER (survived = 0) AS lost,
       count(*) FILTER (survived IS NULL) AS unlabelled, 100 * avg(survived) AS survival_pct
FROM levels GROUP BY field_name, level_name"""

INCOMPLETE_RECORDS = """
SELECT passenger_id, pclass, age, nullif(fare, 0) AS fare, embarked
FROM passengers WHERE coalesce(isnan(age) OR isnan(fare) OR fare = 0, true) OR embarked IS NULL"""
