"""Yield, throughput and measurement reports from factory test fixture logs.

Each test run is a file `FIXTURE/data/PASS|FAIL/<folder>/UNIT[_code]_yyyyMMdd_HHmmss.csv` with a header and one
`test,status,value` line per measurement. `source` contains the `run_files` table (`file_path`, `csv_body`), or points
to a single fixture's directory or a parent of fixture directories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievelab.functions.expressions import prevent_inlining
from sievelab.functions.parsing import parse_decimal, parse_integer, parse_time
from sievelab.functions.text import matches_any
from sievelab.functions.times import exact_seconds
from sievelab.operators.ordering import with_running_values, top_k
from sievelab.operators.quantiles import approximate_quantiles, describe
from sievelab.runtime import NoDataError, checkpoint
from sievelab.sources import files
from sievelab.sources.readers import read_file_tree, read_table
from sievelab.sources.sinks import (
    append_new_rows,
    current_timestamp_folder,
    write_delimited,
    write_reports,
)
from sievelab.sources.stages import load_document

__all__ = [
    "factory_report",
    "factory_measurement_ingest",
    "factory_hourly_throughput",
    "factory_failure_ranking",
    "factory_measurement_stats",
    "factory_measurement_pivot",
    "factory_retest_history",
    "factory_quantiles_approx",
    "factory_file_inventory",
]

RUN_PATH_PATTERN = (
    r"\A[^/]+/data/(?:PASS|FAIL)/[^/]+/[^/_]+(?:_[^/]*)?_([0-9]{8}_[0-9]{6})\.csv\z"
)
# This line repeats the run's overall result, so it is not an individual test.
SUMMARY_TEST = "OVERALL_TEST_RESULT"
VOLTAGE_TESTS = (
    "VBAT",
    "VCC_3V3",
    "VDD_CORE",
    "PWR_5V0",
    "MAIN_PWR_12V",
    "IO_BOLT_RAIL",
)
REPORT_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
RUN_COLUMNS = ("fixture", "unit_name", "unit_status", "run_at")


@dataclass(frozen=True)
class Rule:
    """Selects the tests whose name starts with a prefix or contains a pattern; both are regular expressions."""

    name: str
    prefixes: Sequence[str] = ()
    patterns: Sequence[str] = ()


# Report on the voltage rails when there is no rule file.
DEFAULT_RULES = (Rule("voltage", prefixes=("V",), patterns=("BOLT", "PWR")),)


def load_rules(
    spark: SparkSession, source: str, rule_file: str | None = None
) -> Sequence[Rule]:
    """The rules in `rule_file`, else in `source/config/config.json`, else the default.

    The file reads `{"tests": [{"name": ..., "prefix": [...], "pattern": [...]}, ...]}`.
    """
    path = rule_file or f"{source}/config/config.json"
    if not rule_file and not files.exists(spark, path):
        return DEFAULT_RULES
    entries = load_document(spark, path)["tests"]
    return [
        Rule(entry["name"], entry.get("prefix", ()), entry.get("pattern", ()))
        for entry in entries
    ]


def load_run_files(
    spark: SparkSession, source: str, for_bodies: bool = False
) -> DataFrame:
    def read_fixture_dirs() -> DataFrame:
        source_dir = files.qualify_path(spark, source)
        if files.exists(spark, f"{source_dir}/data"):
            run_files = read_file_tree(
                spark, f"{source_dir}/data", source_dir.rpartition("/")[0], for_bodies
            )
        elif files.glob(spark, f"{source_dir}/*/data"):
            run_files = read_file_tree(
                spark, f"{source_dir}/*/data", source_dir, for_bodies
            )
        else:
            raise NoDataError(f"There is no data folder in {source} or its subfolders.")
        return run_files.withColumnRenamed("body", "csv_body")

    return read_table(
        spark, source, "run_files", otherwise=read_fixture_dirs, costly_rows=for_bodies
    )


def _with_run_time(run_files: DataFrame) -> DataFrame:
    timestamp = F.regexp_extract("file_path", RUN_PATH_PATTERN, 1)
    return run_files.withColumn(
        "run_at", prevent_inlining(parse_time(timestamp, "yyyyMMdd_HHmmss"))
    )


def parse_runs(run_files: DataFrame) -> DataFrame:
    """Return valid run files with `fixture`, `unit_name`, `unit_status` and `run_at` parsed from the path."""
    return (
        _with_run_time(run_files)
        .filter("run_at IS NOT NULL")
        .selectExpr(
            "*",
            "substring_index(file_path, '/', 1) AS fixture",
            "substring_index(substring_index(file_path, '/', -1), '_', 1) AS unit_name",
            "split_part(file_path, '/', 3) AS unit_status",
        )
    )


def stray_files(run_files: DataFrame) -> DataFrame:
    """Return the `file_path` and rejection `reason` of each file that is not a valid run."""
    reason = F.when(
        F.col("file_path").rlike(RUN_PATH_PATTERN), "impossible time"
    ).otherwise("not named like a run")
    return (
        _with_run_time(run_files)
        .filter("run_at IS NULL")
        .select("file_path", reason.alias("reason"))
    )


def _split_fields(line: Column) -> Column:
    return F.split(F.rtrim(line, F.lit("\r")), ",")


def _explode_body_lines(runs: DataFrame) -> DataFrame:
    return (
        runs.select(
            "*", F.posexplode(F.split("csv_body", "\n")).alias("line_no", "raw_line")
        )
        .filter("line_no > 0")
        .withColumn("line_no", F.col("line_no") + 1)
        .drop("csv_body")
        .withColumn("fields", prevent_inlining(_split_fields(F.col("raw_line"))))
    )


def parse_measurements(runs: DataFrame) -> DataFrame:
    """Parse each three-field line after the header into a measurement row.

    Adds `line_no`, `test_name`, `status_text`, `value_text` (null if empty) and `value_number` (null unless the
    value is a finite number).
    """
    value = F.get("fields", 2)
    columns = {
        "test_name": F.get("fields", 0),
        "status_text": F.get("fields", 1),
        "value_text": F.nullif(value, F.lit("")),
        "value_number": parse_decimal(value),
    }
    return (
        _explode_body_lines(runs)
        .filter("size(fields) = 3")
        .withColumns(columns)
        .drop("fields", "raw_line")
    )


def load_measurements(spark: SparkSession, source: str) -> DataFrame:
    return parse_measurements(
        parse_runs(load_run_files(spark, source, for_bodies=True))
    )


def find_malformed_lines(runs: DataFrame) -> DataFrame:
    """Return non-blank lines after the header that have the wrong field count, with a rejection `reason`."""
    reason = F.format_string("%d fields instead of 3", F.size("fields")).alias("reason")
    malformed = _explode_body_lines(runs).filter(
        "size(fields) != 3 AND fields != array('')"
    )
    return malformed.select("file_path", "line_no", "raw_line", reason)


def unit_status(runs: DataFrame) -> DataFrame:
    """Compute `runs`, `fail_runs`, `last_run_at` and the latest run's `final_status` per fixture and unit.

    PASS takes precedence when timestamps tie. Every aggregate is a count or a maximum, so the result is
    order-independent and the same aggregation works for batch and streaming input.
    """
    return runs.groupBy("fixture", "unit_name").agg(
        F.count("*").alias("runs"),
        F.expr("count_if(unit_status = 'FAIL') AS fail_runs"),
        F.max("run_at").alias("last_run_at"),
        F.expr(
            "if(max(if(unit_status = 'PASS', run_at, NULL)) = max(run_at), 'PASS', 'FAIL') AS final_status"
        ),
    )


def unit_yield(runs: DataFrame, any_pass: bool = False) -> DataFrame:
    """Compute pass/fail counts and rates for runs and units, plus retest counts, per fixture.

    A unit passes if its latest run does or, with `any_pass`, if any of its runs does.
    """
    metrics = {
        "num_units": "count(*)",
        "num_tests": "sum(runs)",
        "num_pass_tests": "sum(runs - fail_runs)",
        "num_fail_tests": "sum(fail_runs)",
        "num_pass_tests_pct": "sum(runs - fail_runs) / sum(runs)",
        "num_fail_tests_pct": "sum(fail_runs) / sum(runs)",
        "num_pass_units": "count_if(passed)",
        "num_fail_units": "count_if(NOT passed)",
        "num_pass_units_pct": "count_if(passed) / count(*)",
        "num_fail_units_pct": "count_if(NOT passed) / count(*)",
        "num_units_multiple_failures": "count_if(runs > 1)",
        "num_tests_multiple_failures": "sum(if(runs > 1, runs, 0))",
        "num_units_overlapped_passfail": "count_if(runs > fail_runs AND NOT passed)",
    }
    units = unit_status(runs).withColumn(
        "passed", F.expr("runs > fail_runs" if any_pass else "final_status = 'PASS'")
    )
    return units.groupBy("fixture").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    )


def runs_per_hour(runs: DataFrame) -> DataFrame:
    date = F.col("run_at").cast("date").alias("run_date")
    hour = F.hour("run_at").alias("hour_of_day")
    return runs.groupBy("fixture", date, hour).agg(F.count("*").alias("runs"))


def hourly_throughput(hourly_counts: DataFrame) -> DataFrame:
    """Compute total runs and statistics across dates per fixture and hour of day, plus statistics of those totals.

    Each group has only one row per date or per hour of day, so exact medians need little memory.
    """
    hourly_stats = hourly_counts.groupBy("fixture", "hour_of_day").agg(
        F.sum("runs").alias("runs"),
        F.count("*").alias("dates"),
        F.avg("runs").alias("mean_runs"),
        F.median("runs").alias("median_runs"),
        F.stddev_samp("runs").alias("std_runs"),
    )
    fixture_window = Window.partitionBy("fixture")
    summary_aggs = {
        "hours_mean": F.avg,
        "hours_median": F.median,
        "hours_std": F.stddev_samp,
    }
    return hourly_stats.withColumns(
        {name: agg("runs").over(fixture_window) for name, agg in summary_aggs.items()}
    )


def _build_hourly_reports(hourly_counts: DataFrame) -> dict[str, DataFrame]:
    hourly_stats = hourly_throughput(hourly_counts)
    summary_cols = ("hours_mean", "hours_median", "hours_std")
    return {
        "runs_by_date_and_hour": hourly_counts,
        "hourly_statistics": hourly_stats.drop(*summary_cols),
        "hourly_summary": hourly_stats.select("fixture", *summary_cols).distinct(),
    }


def failure_ranking(measurements: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` tests per fixture by failed measurement count, across both passing and failing runs."""
    failed = measurements.filter(
        "value_text IS NOT NULL AND (status_text = '1' OR value_text = 'FAIL')"
    )
    counts = (
        failed.filter(F.col("test_name") != SUMMARY_TEST)
        .groupBy("fixture", "test_name")
        .count()
    )
    ranked = top_k(counts, [F.desc("count"), "test_name"], k, by=["fixture"])
    return ranked.select(
        "fixture", "place", "test_name", F.col("count").alias("failures")
    )


def measurement_stats(measurements: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute exact statistics of numeric values per fixture, rule and matching test, in one pass for all rules."""
    rule_matches = [
        F.when(matches_any("test_name", rule.prefixes, rule.patterns), rule.name)
        for rule in rules
    ]
    rule_names = F.array_distinct(
        F.array_compact(F.array(*rule_matches).cast("array<string>"))
    )
    matched = measurements.filter(F.coalesce(*rule_matches, F.lit(None)).isNotNull())
    return (
        describe(matched, "value_number", ["fixture", "test_name"])
        .filter("value_count > 0")
        .withColumns(
            {"readings": F.col("value_count"), "iqr": F.col("q3") - F.col("q1")}
        )
        .withColumn("rule_name", F.explode(rule_names))
        .select(
            "fixture",
            "rule_name",
            "test_name",
            "readings",
            "mean_value",
            "median_value",
            "std_value",
            "iqr",
            "min_value",
            "max_value",
        )
    )


def pivot_measurements(runs: DataFrame, tests: Sequence[str]) -> DataFrame:
    """Pivot to one row per run with each test's maximum numeric value, using lowercase test names as columns.

    Each input row holds all of a run's lines, so the pivot uses array expressions and avoids a shuffle.
    """

    def get_max_value(test: str) -> Column:
        test_lines = F.filter(
            "lines", lambda line: (line[0] == test) & (F.size(line) == 3)
        )
        return F.array_max(
            F.transform(test_lines, lambda line: parse_decimal(line[2]))
        ).alias(test.lower())

    lines = F.transform(
        F.filter(F.split("csv_body", "\n"), lambda _, i: i > 0), _split_fields
    )
    return runs.withColumn("lines", lines).select(
        "file_path", "unit_name", "unit_status", *map(get_max_value, tests)
    )


def factory_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule_file: str | None = None,
    any_pass: bool = False,
) -> DataFrame:
    """Return unit yield per fixture and, with `output`, write the full set of factory reports.

    Status, hourly, failure and per-rule reports go to `output/logs/fixture=.../logged_at=<date and time>/`, and the
    list of rejected files to `output/set_aside/`. Raises `NoDataError` if there are no valid runs.
    """
    run_files = load_run_files(spark, source, for_bodies=bool(output))
    runs = checkpoint(parse_runs(run_files)) if output else parse_runs(run_files)
    if runs.isEmpty():
        raise NoDataError(
            f"None of the files in {source} is a test run, so there is nothing to report."
        )
    if not output:
        return unit_yield(runs, any_pass)

    status = unit_yield(runs, any_pass)
    measurements = parse_measurements(runs)
    timestamp = current_timestamp_folder()
    reports = {
        "status": status,
        **_build_hourly_reports(runs_per_hour(runs)),
        "failures": failure_ranking(measurements),
        "measurements": measurement_stats(
            measurements, load_rules(spark, source, rule_file)
        ),
    }
    for name, report in reports.items():
        tagged = report.withColumns(
            {"logged_at": F.lit(timestamp), "report": F.lit(name)}
        )
        partition_cols = [
            col
            for col in ("fixture", "logged_at", "report", "rule_name")
            if col in tagged.columns
        ]
        decimals = 2 if name.startswith("hourly") else None
        write_delimited(
            tagged,
            f"{output}/logs",
            decimals=decimals,
            partition_by=partition_cols,
            append=True,
        )
    write_delimited(stray_files(run_files), f"{output}/set_aside/{timestamp}")
    return status


def factory_measurement_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest all measurements into a typed table.

    With `output`, writes the table partitioned by fixture and run date, and quarantines rejected files and malformed
    lines. Writes are idempotent: reloading the same files adds no rows.
    """
    run_files = load_run_files(spark, source, for_bodies=True)
    runs = parse_runs(run_files)
    measurements = (
        parse_measurements(runs)
        .withColumn("test_status", parse_integer("status_text", "int"))
        .select(
            "file_path",
            "line_no",
            *RUN_COLUMNS,
            "test_name",
            "test_status",
            "value_text",
            "value_number",
        )
    )
    if output:
        output_df = measurements.withColumn("run_date", F.col("run_at").cast("date"))
        append_new_rows(
            output_df,
            f"{output}/measurements",
            ["file_path", "line_no"],
            partition_by=["fixture", "run_date"],
        )
        append_new_rows(
            stray_files(run_files), f"{output}/quarantine/files", ["file_path"]
        )
        append_new_rows(
            find_malformed_lines(runs),
            f"{output}/quarantine/lines",
            ["file_path", "line_no"],
        )
    return measurements


def factory_hourly_throughput(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return throughput per fixture and hour of day; optionally write counts by date, statistics and a summary."""
    hourly_counts = runs_per_hour(parse_runs(load_run_files(spark, source)))
    if output:
        hourly_counts = checkpoint(hourly_counts)
        write_reports(output, decimals=2, **_build_hourly_reports(hourly_counts))
    return hourly_throughput(hourly_counts)


def factory_failure_ranking(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the `k` tests that fail most often on each fixture."""
    return failure_ranking(load_measurements(spark, source), k)


def factory_measurement_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Compute measurement statistics for each test that matches a rule; optionally write one report per rule."""
    measurements = load_measurements(spark, source)
    stats = measurement_stats(measurements, load_rules(spark, source, rule_file))
    if output:
        write_delimited(
            stats, f"{output}/measurement_stats", partition_by=["rule_name"]
        )
    return stats


def factory_measurement_pivot(
    spark: SparkSession, source: str, tests: Sequence[str] = VOLTAGE_TESTS
) -> DataFrame:
    """Pivot measurements to one row per run and one column per test, using the voltage tests by default."""
    return pivot_measurements(
        parse_runs(load_run_files(spark, source, for_bodies=True)), tests
    )


def factory_retest_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each retested unit's runs with the attempt number, seconds since the previous attempt and `is_latest`."""
    history = with_running_values(
        parse_runs(load_run_files(spark, source)).select("file_path", *RUN_COLUMNS),
        ["run_at", "unit_status", "file_path"],
        by=["fixture", "unit_name"],
        sums={"attempt": F.lit(1)},
        previous={"previous_at": "run_at"},
    )
    return history.filter("attempt_total > 1").select(
        "file_path",
        *RUN_COLUMNS,
        "attempt",
        F.col("attempt_total").alias("attempts"),
        exact_seconds("previous_at", "run_at").cast("bigint").alias("wait_seconds"),
        F.expr("attempt = attempt_total AS is_latest"),
    )


def factory_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles per test, for datasets too expensive to sort."""
    measurements = load_measurements(spark, source)
    summary = approximate_quantiles(
        measurements, "value_number", REPORT_PERCENTILES, ["test_name"]
    )
    return summary.filter("value_count > 0").withColumnRenamed(
        "value_count", "readings"
    )


def factory_file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count runs, rejected files, empty files, lines and bytes in each directory under a fixture's `data`.

    A directory of empty or rejected files indicates broken fixture uploads, which the yield reports cannot detect.
    """
    data_files = _with_run_time(
        load_run_files(spark, source, for_bodies=True).filter(
            "file_path RLIKE '^[^/]+/data/'"
        )
    )
    body = F.coalesce("csv_body", F.lit(""))
    return data_files.groupBy(
        F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder")
    ).agg(
        F.count("run_at").alias("runs"),
        F.count_if(F.isnull("run_at")).alias("stray_files"),
        F.count_if(body == "").alias("empty_files"),
        F.sum(F.regexp_count(body, F.lit(r"[^\r\n]+"))).alias("lines"),
        F.sum(F.octet_length(body)).alias("bytes"),
    )
