"""DuckDB SQL equivalents of the traffic jobs that produce exact results."""

from sievelab.plans.shared_sql import parse_integer_sql

READINGS_CTE = f"""
count_lines AS (SELECT site_id, string_split(raw_line, ',') AS field FROM traffic_lines WHERE file_kind = 'counts'),
readings AS (
    SELECT site_id, try_strptime(field[1], '%m/%d/%Y %H:%M') AS read_at, {parse_integer_sql("field[2]", "INT")} AS cars
    FROM count_lines
    WHERE len(field) = 2 AND regexp_full_match(field[1], '[0-9]+/[0-9]+/[0-9]{{4}} [0-9]+:[0-9]{{2}}')
      AND read_at IS NOT NULL AND cars >= 0)"""

_GAMES_CTE = f"""
game_lines AS (
    SELECT DISTINCT site_id, string_split(raw_line, ',') AS field FROM traffic_lines WHERE file_kind = 'games'),
timed AS (
    SELECT *, try_strptime(field[1] || ' ' || field[2], '%m/%d/%y %H:%M:%S') AS starts_at,
           try_strptime(field[1] || ' ' || field[3], '%m/%d/%y %H:%M:%S') AS clock_end,
           regexp_extract(field[6], '^([WL]) ([0-9]+)-([0-9]+)', ['letter', 'won', 'lost']) AS score
    FROM game_lines
    WHERE len(field) = 6 AND list_bool_and([text SIMILAR TO '([0-9][0-9][/:]?){{3}}' FOR text IN field[:3]])),
games AS (
    SELECT site_id, starts_at, clock_end + to_days((clock_end < starts_at)::INT) AS ends_at,
           starts_at - INTERVAL 1 HOUR AS padded_start, ends_at + INTERVAL 1 HOUR AS padded_end,
           date_diff('second', starts_at, ends_at) / 3600 AS length_hours, {parse_integer_sql("field[4]", "INT")} AS attendance,
           CASE attendance // 10000 WHEN 3 THEN '30-40k' WHEN 4 THEN '40-50k' WHEN 5 THEN '50-60k' END
               AS attendance_band,
           field[5] AS visitor, nullif(score.letter, '') AS outcome, TRY_CAST(score.won AS INT) AS win_score,
           TRY_CAST(score.lost AS INT) AS loss_score, win_score - loss_score AS margin, margin >= 5 AS blowout
    FROM timed WHERE starts_at IS NOT NULL AND clock_end IS NOT NULL)"""


def _game_exists_sql(condition: str, games_table: str = "games") -> str:
    return f"EXISTS (SELECT 1 FROM {games_table} g WHERE g.site_id = readings.site_id AND {condition})"


_SAME_DAY = "starts_at::DATE = read_at::DATE"
_IN_PLAY = _game_exists_sql("read_at BETWEEN starts_at AND ends_at")
_NEAR_PLAY = _game_exists_sql("read_at BETWEEN padded_start AND padded_end")

GAME_FEATURES = f"WITH {_GAMES_CTE} SELECT * FROM games"

EVENT_IMPACT = f"""
WITH {READINGS_CTE}, {_GAMES_CTE}
SELECT *, dayname(read_at) AS weekday_name, monthname(read_at) AS month_name, {_game_exists_sql(_SAME_DAY)} AS game_day,
       {_IN_PLAY} AS in_play, {_NEAR_PLAY} AS near_play, {_game_exists_sql(_SAME_DAY + " AND outcome = 'L'")} AS loss,
       {_game_exists_sql(_SAME_DAY + " AND g.blowout")} AS blowout,
       (SELECT max(g.attendance) FROM games g WHERE g.site_id = readings.site_id AND {_SAME_DAY}) AS attendance
FROM readings"""

GAME_COHORTS = f"""
WITH {READINGS_CTE}, {_GAMES_CTE},
lengths AS (
    SELECT *, date_diff('second', starts_at, ends_at) AS seconds,
           seconds - avg(seconds) OVER (PARTITION BY site_id) AS excess
    FROM games),
flagged AS (
    SELECT site_id, cars, [
        CASE WHEN {_game_exists_sql(_SAME_DAY)} THEN 'game_day' ELSE 'no_game' END,
        CASE WHEN {_game_exists_sql(_SAME_DAY + " AND seconds >= 204 * 60", "lengths")} THEN 'long_game' END,
        CASE WHEN {_game_exists_sql(_SAME_DAY + " AND excess >= -540 AND excess < 540", "lengths")} THEN 'average_game' END,
        CASE WHEN {_IN_PLAY} THEN 'in_play' END,
        CASE WHEN {_NEAR_PLAY} THEN 'near_play' END] AS cohorts
    FROM readings)
SELECT site_id, cohort, count(*) AS readings, avg(cars) AS mean_cars, count(*) FILTER (cars > 30) AS busy_readings
FROM (SELECT *, unnest(cohorts) AS cohort FROM flagged) WHERE cohort IS NOT NULL GROUP BY ALL"""

WEEKDAY_SUMMARY = f"""
WITH {_GAMES_CTE}
SELECT site_id, dayname(starts_at) AS weekday_name, count(*) AS games, avg(length_hours) AS mean_hours,
       avg(attendance) AS mean_attendance, count(*) FILTER (outcome = 'L') AS losses,
       count(*) FILTER (blowout) AS blowouts
FROM games GROUP BY ALL"""
