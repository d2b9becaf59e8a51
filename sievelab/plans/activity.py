"""Growth, churn and top-user metrics for any activity log.

The transformations take rows of `user_id`, `active_at` and `value`. The jobs read these from the `orders` table in
`source`, using the customer as the user and the order price as the value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.numeric import is_finite, percentage
from sievelab.operators.joins import with_global_summary
from sievelab.runtime import checkpoint
from sievelab.sources.readers import read_table
from sievelab.sources.sinks import write_reports

__all__ = ["user_activity_kpis", "user_inactivity", "top_user_statistics"]

# Date format of the period labels for each reporting grain.
GRAIN_FORMATS = {"year_month": "yyyy-MM", "month": "MM"}


def load_activity(spark: SparkSession, source: str) -> DataFrame:
    orders = read_table(spark, source, "orders").filter("o_custkey IS NOT NULL")
    return orders.selectExpr(
        "o_custkey AS user_id", "o_orderdate AS active_at", "o_totalprice AS value"
    )


def period_kpis(activity: DataFrame) -> DataFrame:
    """Count `new_users` (users first active in the period) and `activities` per `grain` and `period_label`."""
    events = activity.filter("active_at IS NOT NULL").selectExpr(
        "user_id", "trunc(date(active_at), 'month') AS month"
    )
    first_seen = events.groupBy("user_id").agg(F.min("month").alias("month"))
    sum_exprs = [F.sum(metric).alias(metric) for metric in ("new_users", "activities")]
    labels_sql = ", ".join(
        f"'{grain}', date_format(month, '{pattern}')"
        for grain, pattern in GRAIN_FORMATS.items()
    )
    return (
        first_seen.selectExpr("month", "1 AS new_users", "0 AS activities")
        .union(events.selectExpr("month", "0", "1"))
        .groupBy("month")
        .agg(*sum_exprs)
        .selectExpr("*", f"explode(map({labels_sql})) AS (grain, period_label)")
        .groupBy("grain", "period_label")
        .agg(*sum_exprs)
    )


def inactive_users(
    activity: DataFrame, idle_days: int = 365, cutoff: str | None = None
) -> DataFrame:
    """Count users last active strictly before `cutoff`, which defaults to `idle_days` before the latest activity."""
    users = (
        activity.filter("active_at IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("active_at").alias("last_seen"))
    )
    if cutoff:
        users = users.withColumn("cutoff", F.lit(cutoff).cast("timestamp_ntz"))
    else:
        users = with_global_summary(
            users,
            activity.selectExpr(
                f"max(active_at) - INTERVAL {idle_days:d} DAYS AS cutoff"
            ),
        )
    counts = users.selectExpr(
        "count(*) AS unique_users", "count_if(last_seen < cutoff) AS inactive_users"
    )
    return counts.withColumn(
        "inactive_pct", percentage("inactive_users", "unique_users")
    )


def top_user_values(activity: DataFrame, n: int = 100) -> DataFrame:
    """Compute the mean and sample standard deviation of the top `n` users' values, ranked by frequency and by average.

    The statistics are pooled from per-user moments to avoid rescanning the log after selecting the top users.
    """
    user_stats = (
        activity.filter(is_finite("value"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("frequency"),
            F.avg("value").alias("average"),
            F.var_pop("value").alias("variance"),
        )
    )

    def compute_pooled_stats(ranked_by: str) -> DataFrame:
        top_users = user_stats.orderBy(F.desc(ranked_by), "user_id").limit(n)
        return top_users.selectExpr(
            "*", "sum(frequency * average) OVER () / sum(frequency) OVER () AS mean"
        ).selectExpr(
            f"'{ranked_by}' AS ranked_by",
            "count(*) AS top_users",
            "coalesce(sum(frequency), 0) AS activities",
            "max(mean) AS mean_value",
            "sqrt(try_divide(sum(frequency * (variance + pow(average - mean, 2))), sum(frequency) - 1)) AS std_value",
        )

    return compute_pooled_stats("frequency").union(compute_pooled_stats("average"))


def user_activity_kpis(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report new users and activity volume by year-month and by calendar month.

    If `output` is set, write each KPI, plus the inactivity and top-user reports, to its own directory.
    """
    activity = load_activity(spark, source)
    kpis = period_kpis(activity)
    if output:
        kpis = checkpoint(kpis)
        reports = {
            "inactive_users": inactive_users(activity),
            "top_users": top_user_values(activity),
        }
        for grain in GRAIN_FORMATS:
            periods = kpis.filter(F.col("grain") == grain).orderBy("period_label")
            reports |= {
                f"{kpi}_by_{grain}": periods.select("period_label", kpi)
                for kpi in ("new_users", "activities")
            }
        write_reports(output, **reports)
    return kpis


def user_inactivity(
    spark: SparkSession, source: str, idle_days: int = 365, cutoff: str | None = None
) -> DataFrame:
    """Report the number and percentage of inactive users."""
    return inactive_users(load_activity(spark, source), idle_days, cutoff)


def top_user_statistics(spark: SparkSession, source: str, n: int = 100) -> DataFrame:
    """Report the mean and standard deviation of the top users' values, ranked by frequency and by average."""
    return top_user_values(load_activity(spark, source), n)
