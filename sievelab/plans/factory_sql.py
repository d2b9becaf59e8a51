"""DuckDB SQL equivalents of the factory jobs that produce exact results."""

from sievelab.plans.shared_sql import parse_decimal_sql, parse_integer_sql

RUNS_CTE = r"""
named AS (
    SELECT *, regexp_extract(
        file_path, '^([^/]+)/data/(PASS|FAIL)/[^/]+/([^/_]+)(?:_[^/]*)?_([0-9]{8}_[0-9]{6})\.csv$',
        ['fixture', 'status', 'unit', 'stamp']) AS part
    FROM run_files),
runs AS (
    SELECT file_path, csv_body, part.fixture AS fixture, part.unit AS unit_name, part.status AS unit_status,
           try_strptime(part.stamp, '%Y%m%d_%H%M%S') AS run_at
    FROM named WHERE run_at IS NOT NULL)"""

_MEASUREMENTS_CTE = f"""{RUNS_CTE},
body_lines AS (
    SELECT *, generate_subscripts(string_split(csv_body, chr(10)), 1) AS line_no,
           string_split(rtrim(unnest(string_split(csv_body, chr(10))), chr(13)), ',') AS field
    FROM runs),
measurements AS (
    SELECT *, field[1] AS test_name, nullif(field[3], '') AS value_text, {parse_decimal_sql("field[3]")} AS value_number
    FROM body_lines WHERE line_no > 1 AND len(field) = 3)"""

UNIT_YIELD = f"""
WITH {RUNS_CTE},
units AS (
    SELECT fixture, count(*) AS n, count(*) FILTER (unit_status = 'PASS') AS passes,
           first(unit_status ORDER BY run_at DESC, unit_status DESC) = 'PASS' AS passed
    FROM runs GROUP BY fixture, unit_name)
SELECT fixture, count(*) AS num_units, sum(n)::BIGINT AS num_tests, sum(passes)::BIGINT AS num_pass_tests,
       num_tests - num_pass_tests AS num_fail_tests,
       num_pass_tests / num_tests AS num_pass_tests_pct, num_fail_tests / num_tests AS num_fail_tests_pct,
       count(*) FILTER (passed) AS num_pass_units, num_units - num_pass_units AS num_fail_units,
       num_pass_units / num_units AS num_pass_units_pct, num_fail_units / num_units AS num_fail_units_pct,
       count(*) FILTER (n > 1) AS num_units_multiple_failures,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS num_tests_multiple_failures,
       count(*) FILTER (passes > 0 AND NOT passed) AS num_units_overlapped_passfail
FROM units GROUP BY fixture"""

MEASUREMENT_TABLE = f"""
WITH {_MEASUREMENTS_CTE}
SELECT file_path, line_no::INT AS line_no, fixture, unit_name, unit_status, run_at, test_name,
       {parse_integer_sql("field[2]", "INT")} AS test_status, value_text, value_number
FROM measurements"""

HOURLY_THROUGHPUT = f"""
WITH {RUNS_CTE},
dated AS (SELECT fixture, run_at::DATE, hour(run_at)::INT AS hour_of_day, count(*) AS n FROM runs GROUP BY ALL),
hours AS (
    SELECT fixture, hour_of_day, sum(n)::BIGINT AS runs, count(*) AS dates, avg(n) AS mean_runs,
           median(n) AS median_runs, stddev_samp(n) AS std_runs
    FROM dated GROUP BY ALL)
SELECT *, avg(runs) OVER whole AS hours_mean, median(runs) OVER whole AS hours_median,
       stddev_samp(runs) OVER whole AS hours_std
FROM hours WINDOW whole AS (PARTITION BY fixture)"""

FAILURE_RANKING = f"""
WITH {_MEASUREMENTS_CTE}
SELECT fixture, (row_number() OVER (PARTITION BY fixture ORDER BY count(*) DESC, test_name))::INT AS place,
       test_name, count(*) AS failures
FROM measurements
WHERE field[3] <> '' AND (field[2] = '1' OR field[3] = 'FAIL') AND test_name <> 'OVERALL_TEST_RESULT'
GROUP BY fixture, test_name QUALIFY place <= 10"""

VOLTAGE_STATISTICS = f"""
WITH {_MEASUREMENTS_CTE}
SELECT fixture, 'voltage' AS rule_name, test_name, count(*) AS readings, avg(value_number) AS mean_value,
       median(value_number) AS median_value, stddev_samp(value_number) AS std_value,
       quantile_cont(value_number, 0.75) - quantile_cont(value_number, 0.25) AS iqr,
       min(value_number) AS min_value, max(value_number) AS max_value
FROM measurements WHERE value_number IS NOT NULL AND regexp_matches(test_name, '^V|BOLT|PWR')
GROUP BY fixture, test_name"""

VOLTAGES_PER_RUN = f"""
WITH {_MEASUREMENTS_CTE}
SELECT file_path, runs.unit_name, runs.unit_status,
       max(value_number) FILTER (test_name = 'VBAT') AS vbat,
       max(value_number) FILTER (test_name = 'VCC_3V3') AS vcc_3v3,
       max(value_number) FILTER (test_name = 'VDD_CORE') AS vdd_core,
       max(value_number) FILTER (test_name = 'PWR_5V0') AS pwr_5v0,
       max(value_number) FILTER (test_name = 'MAIN_PWR_12V') AS main_pwr_12v,
       max(value_number) FILTER (test_name = 'IO_BOLT_RAIL') AS io_bolt_rail
FROM runs LEFT JOIN measurements USING (file_path) GROUP BY ALL"""

RETEST_HISTORY = f"""
WITH {RUNS_CTE}
SELECT file_path, fixture, unit_name, unit_status, run_at, row_number() OVER in_order AS attempt,
       count(*) OVER (PARTITION BY fixture, unit_name) AS attempts,
       date_diff('second', lag(run_at) OVER in_order, run_at) AS wait_seconds, attempt = attempts AS is_latest
FROM runs WINDOW in_order AS (PARTITION BY fixture, unit_name ORDER BY run_at, unit_status, file_path)
QUALIFY attempts > 1"""

FILE_INVENTORY = rf"""
WITH {RUNS_CTE},
found AS (
    SELECT file_path, coalesce(run_files.csv_body, '') AS body, run_at
    FROM run_files LEFT JOIN runs USING (file_path) WHERE regexp_matches(file_path, '^[^/]+/data/'))
SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder, count(run_at) AS runs,
       count(*) - count(run_at) AS stray_files, count(*) FILTER (body = '') AS empty_files,
       sum(len(regexp_extract_all(body, '[^\r\n]+')))::BIGINT AS lines, sum(strlen(body))::BIGINT AS bytes
FROM found GROUP BY ALL"""
