"""Three back-office reports: account balances by segment, case resolution times, and after-hours activity.

`source` is a directory containing the tables listed in each job's docstring, or a delimited file with the listed
columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sievelab.functions import times
from sievelab.functions.numeric import null_to_false, is_finite, percentage
from sievelab.operators.joins import lookup_join, with_global_summary
from sievelab.operators.profiling import histogram, share_above_mean
from sievelab.runtime import checkpoint
from sievelab.sources import files
from sievelab.sources.readers import read_delimited, read_table
from sievelab.sources.sinks import write_reports

__all__ = ["segment_balance_report", "case_resolution_times", "after_hours_audit"]

# Closing hour in local time for each day of the week.
CLOSING_HOURS = dict.fromkeys(times.WEEKDAYS, 18) | {"Saturday": 21}


def segment_report(accounts: DataFrame) -> DataFrame:
    """Return balance statistics, the debt rate and the most frequent `nation` for each `segment`.

    Balances are compared with the segment and overall means. Accounts without a finite `balance` are excluded.
    """
    accounts = accounts.filter(is_finite("balance"))
    pct_in_debt = percentage(F.count_if(F.col("balance") < 0), F.count("*")).alias(
        "pct_in_debt"
    )
    balance_stats = share_above_mean(accounts, "balance", ["segment"], pct_in_debt)
    nation_counts = (
        accounts.filter("nation IS NOT NULL").groupBy("segment", "nation").count()
    )
    top_nations = nation_counts.groupBy("segment").agg(
        F.expr("min_by(nation, struct(-count, nation)) AS top_nation")
    )
    return lookup_join(balance_stats, top_nations, ["segment"]).selectExpr(
        "segment",
        "members AS customers",
        "mean_value AS mean_balance",
        "overall_mean",
        "standing",
        "pct_in_debt",
        "pct_above_own",
        "pct_above_overall",
        "top_nation",
    )


def segment_balance_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each segment's debt rate, most frequent nation, and balances relative to the segment and overall means.

    Reads the table `customer`, or a semicolon-separated file with `c_mktsegment`, `c_nationkey` and `c_acctbal`.
    """
    schema = "c_mktsegment string, c_nationkey int, c_acctbal double"
    customers = read_table(
        spark,
        source,
        "customer",
        otherwise=lambda: read_delimited(spark, source, schema, sep=";"),
    )
    accounts = customers.selectExpr(
        "c_mktsegment AS segment", "c_nationkey AS nation", "c_acctbal AS balance"
    )
    return segment_report(accounts)


def load_cases(spark: SparkSession, source: str) -> DataFrame:
    """Load cases with the columns `category`, `opened_at` and `closed_at`.

    Each order is treated as a case. A finished order is closed on its latest ship date.
    """
    if not files.exists(spark, f"{source}/orders.parquet"):
        return read_delimited(
            spark,
            source,
            "category string, opened_at timestamp_ntz, closed_at timestamp_ntz",
        )
    items = read_table(spark, source, "lineitem")
    last_shipments = items.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.max("l_shipdate").alias("shipped")
    )
    orders = read_table(spark, source, "orders").join(
        last_shipments, "o_orderkey", "left"
    )
    return orders.selectExpr(
        "o_orderpriority AS category",
        "o_orderdate AS opened_at",
        "if(o_orderstatus = 'F', shipped, NULL) AS closed_at",
    )


def resolution_times(cases: DataFrame) -> DataFrame:
    """Return `cases`, `open_cases` and resolution times (`mean_days`, `max_days`) for each `category`.

    `filled_mean_days` includes open cases, imputed with the mean of all closed cases truncated to whole seconds.
    """
    seconds = times.exact_seconds("opened_at", "closed_at")
    day = times.SECONDS_PER_UNIT["day"]
    totals = checkpoint(
        cases.groupBy("category").agg(
            F.count("*").alias("cases"),
            F.count(seconds).alias("closed"),
            F.sum(seconds).alias("seconds"),
            F.max(seconds).alias("longest"),
        )
    )
    return with_global_summary(
        totals,
        totals.selectExpr("sum(seconds) div greatest(sum(closed), 1) AS typical"),
    ).selectExpr(
        "category",
        "cases",
        "cases - closed AS open_cases",
        f"try_divide(double(seconds), closed) / {day} AS mean_days",
        f"double(longest) / {day} AS max_days",
        f"(zeroifnull(double(seconds)) + double(typical) * (cases - closed)) / cases / {day} AS filled_mean_days",
    )


def case_resolution_times(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return total cases, open cases and days to close per category. Write a duration histogram if `output` is set.

    Reads the tables `orders` and `lineitem`, or a CSV file with `category`, `opened_at` and `closed_at`.
    """
    cases = load_cases(spark, source)
    if output:
        cases = checkpoint(cases)
        durations = cases.select(
            times.duration("opened_at", "closed_at", "day").alias("days")
        )
        write_reports(
            output, duration_histogram=histogram(durations, ["days"]).orderBy("bin_no")
        )
    return resolution_times(cases)


def audit_events(
    events: DataFrame, zone: str, closing_hours: Mapping[str, float] = CLOSING_HOURS
) -> DataFrame:
    """Return each event with its local time and the `after_hours` and `zero_id` flags.

    `ts` is either a UTC timestamp or Unix epoch seconds.
    """
    utc = (
        times.from_epoch_seconds("ts")
        if isinstance(events.schema["ts"].dataType, NumericType)
        else F.col("ts")
    )
    return events.withColumn("local_at", times.to_local_time(utc, zone)).select(
        "event_id",
        "user_id",
        "local_at",
        times.calendar_features("local_at")["weekday_name"].alias("weekday_name"),
        times.after_hours("local_at", closing_hours).alias("after_hours"),
        null_to_false(F.col("user_id") == 0).alias("zero_id"),
    )


def after_hours_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zone: str = "America/New_York",
) -> DataFrame:
    """Return events after local closing time or with a zero user ID. Write per-rule counts if `output` is set.

    Reads the table `events`, or a CSV file with `event_id`, `user_id` and `ts` in Unix epoch seconds.
    """
    schema = "event_id bigint, user_id bigint, ts bigint"
    events = read_table(
        spark, source, "events", otherwise=lambda: read_delimited(spark, source, schema)
    )
    audited = audit_events(events, zone)
    if output:
        rule_counts = [
            F.count_if(rule).alias(rule) for rule in ("after_hours", "zero_id")
        ]
        write_reports(
            output,
            audit_counts=audited.agg(F.count("*").alias("checked"), *rule_counts),
        )
    return audited.filter("after_hours OR zero_id")
