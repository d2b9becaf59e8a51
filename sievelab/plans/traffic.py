"""Measure the impact of stadium games on traffic counts from a nearby road sensor.

`source` contains the `traffic_lines` table (`site_id`, `file_kind`, `raw_line`), or headerless CSV files `counts*` and
`games*`, either at the top level (site 0) or in subdirectories named by site id. All timestamps are wall-clock times.

    counts: M/d/yyyy H:mm,cars    (cars = -1 indicates a sensor outage)
    games:  MM/dd/yy,begin,end,attendance,visitor,score
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.expressions import prevent_inlining
from sievelab.functions.numeric import bin_values
from sievelab.functions.parsing import parse_integer, parse_time
from sievelab.functions.text import score_features
from sievelab.functions.times import (
    MONTHS,
    WEEKDAYS,
    calendar_features,
    duration,
    shift_minutes,
)
from sievelab.operators.joins import interval_join, lookup_join, with_global_summary
from sievelab.operators.learners import forest_classifier, encode_categoricals
from sievelab.operators.sampling import stratified_folds, stratified_split
from sievelab.operators.selection import importance_table, assemble_features
from sievelab.operators.tuning import recursive_elimination
from sievelab.runtime import checkpoint, spread
from sievelab.sources import files
from sievelab.sources.readers import read_lines, read_table
from sievelab.sources.sinks import write_reports

__all__ = [
    "traffic_event_impact",
    "game_features",
    "game_weekday_summary",
    "traffic_game_cohorts",
    "traffic_game_classifier",
    "traffic_feature_elimination",
]

SENSOR_DOWN = -1
# Padding before and after each game to capture spectator traffic, and the attendance bins used for reporting.
PADDING_MINUTES = 60
ATTENDANCE_BREAKS = (30_000, 40_000, 50_000, 60_000)
ATTENDANCE_BANDS = ("30-40k", "40-50k", "50-60k")
READING_FEATURES = (
    "cars",
    "weekday_name",
    "month_name",
    "game_day",
    "in_play",
    "loss",
    "blowout",
    "attendance",
)
_GAME_INTERVALS = {
    "in_play": ("starts_at", "ends_at"),
    "near_play": ("padded_start", "padded_end"),
}


def load_traffic_lines(spark: SparkSession, source: str) -> DataFrame:
    def read_csv_files() -> DataFrame:
        is_single_site = bool(files.glob(spark, source + "/{counts,games}*"))
        lines = read_lines(
            spark, source + ("" if is_single_site else "/*") + "/{counts,games}*"
        )
        site_dir, file_kind = (
            F.regexp_extract("file_path", r".*/([^/]*)/(counts|games)", group)
            for group in (1, 2)
        )
        site_id = F.lit(0) if is_single_site else site_dir
        return lines.select(
            site_id.cast("bigint").alias("site_id"),
            file_kind.alias("file_kind"),
            "raw_line",
        )

    return read_table(
        spark, source, "traffic_lines", otherwise=read_csv_files, costly_rows=True
    )


def _parse_count_lines(lines: DataFrame) -> DataFrame:
    read_at = parse_time(F.substring_index("raw_line", ",", 1), "M/d/yyyy H:mm")
    cars = parse_integer(F.expr("substring(raw_line, instr(raw_line, ',') + 1)"), "int")
    parsed = F.struct(read_at.alias("read_at"), cars.alias("cars"))
    return lines.filter("file_kind = 'counts'").select(
        "site_id", F.inline(F.array(parsed))
    )


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse count lines into `site_id`, `read_at` and `cars`, dropping malformed lines and sensor outages."""
    return _parse_count_lines(lines).filter("read_at IS NOT NULL AND cars >= 0")


def summarize_count_line_quality(lines: DataFrame) -> DataFrame:
    """Count the valid (`readings`), outage (`sensor_down`) and malformed (`unreadable`) sensor lines per site."""
    cars = F.when(F.isnotnull("read_at"), F.col("cars"))
    valid_count = F.count_if(cars >= 0)
    outage_count = F.count_if(cars == SENSOR_DOWN)
    malformed_count = F.count("*") - valid_count - outage_count
    by_site = _parse_count_lines(lines).groupBy("site_id")
    return by_site.agg(
        valid_count.alias("readings"),
        outage_count.alias("sensor_down"),
        malformed_count.alias("unreadable"),
    )


def parse_games(lines: DataFrame) -> DataFrame:
    """Deduplicate each site's game lines and parse their intervals, padded intervals, attendance and score features."""
    date, start, end, attendance, visitor, score = (
        F.get("fields", index) for index in range(6)
    )
    start, end = (
        parse_time(F.concat_ws(",", date, time), "MM/dd/yy,HH:mm:ss")
        for time in (start, end)
    )
    games = (
        lines.filter("file_kind = 'games'")
        .select("site_id", "raw_line")
        .distinct()
        .select("site_id", prevent_inlining(F.split("raw_line", ",")).alias("fields"))
        .filter("size(fields) = 6")
        .withColumn("starts_at", prevent_inlining(start))
        .withColumn("ends_at", prevent_inlining(end))
        .filter("starts_at IS NOT NULL AND ends_at IS NOT NULL")
        .withColumn(
            "ends_at",
            F.expr("if(ends_at < starts_at, ends_at + INTERVAL 1 DAY, ends_at)"),
        )
    )
    parsed_attendance = parse_integer(attendance, "int")
    features = {
        "padded_start": shift_minutes("starts_at", -PADDING_MINUTES),
        "padded_end": shift_minutes("ends_at", PADDING_MINUTES),
        "length_hours": duration("starts_at", "ends_at", "hour"),
        "attendance": parsed_attendance,
        "attendance_band": bin_values(
            parsed_attendance, ATTENDANCE_BREAKS, ATTENDANCE_BANDS, closed="left"
        ),
        "visitor": visitor,
        **score_features(score),
    }
    return games.withColumns(features).drop("fields")


def _group_by_game_day(games: DataFrame) -> GroupedData:
    return games.groupBy("site_id", F.col("starts_at").cast("date").alias("date"))


def enrich_readings_with_games(readings: DataFrame, games: DataFrame) -> DataFrame:
    """Enrich readings with calendar features, game interval flags and aggregates of the games starting that day."""
    game_days = _group_by_game_day(games).agg(
        F.lit(True).alias("game_day"),
        F.bool_or(F.col("outcome") == "L").alias("loss"),
        F.bool_or("blowout").alias("blowout"),
        F.max("attendance").alias("attendance"),
    )
    added_columns = (
        "weekday_name",
        "month_name",
        "game_day",
        "in_play",
        "near_play",
        "loss",
        "blowout",
        "attendance",
    )
    return (
        interval_join(
            readings, games, ["site_id"], "read_at", _GAME_INTERVALS, game_days
        )
        .fillna(False, ["game_day", "loss", "blowout"])
        .withColumns(calendar_features("read_at"))
        .select(*readings.columns, *added_columns)
    )


def aggregate_game_cohorts(
    readings: DataFrame,
    games: DataFrame,
    long_minutes: int = 204,
    average_margin_minutes: int = 9,
    busy_threshold: int = 30,
) -> DataFrame:
    """Aggregate traffic by site and `cohort`.

    Cohorts cover days with no game, any game, an average-length game or a long game, and times during or near a game.
    """
    games = games.withColumn("seconds", duration("starts_at", "ends_at").cast("bigint"))
    site_totals = games.groupBy("site_id").agg(
        F.sum("seconds").alias("site_seconds"), F.count("*").alias("site_games")
    )
    # Both sides are multiplied by the number of games, which keeps the comparison with the mean exact.
    deviation = F.expr("seconds * site_games - site_seconds")
    margin = 60 * average_margin_minutes * F.col("site_games")
    game_days = _group_by_game_day(
        lookup_join(games, site_totals, ["site_id"], "inner")
    ).agg(
        F.lit(True).alias("game_day"),
        F.bool_or(F.col("seconds") >= 60 * long_minutes).alias("long_game"),
        F.bool_or((deviation >= -margin) & (deviation < margin)).alias("average_game"),
    )
    flags = ("game_day", "long_game", "average_game", *_GAME_INTERVALS)
    cohort_exprs = ", ".join(
        [
            "if(game_day, NULL, 'no_game')",
            *[f"if({flag}, '{flag}', NULL)" for flag in flags],
        ]
    )
    return (
        interval_join(
            readings, games, ["site_id"], "read_at", _GAME_INTERVALS, game_days
        )
        .groupBy("site_id", *flags)
        .agg(
            F.count("*").alias("n"),
            F.sum("cars").alias("cars"),
            F.count_if(F.col("cars") > busy_threshold).alias("busy"),
        )
        .withColumn("cohort", F.expr(f"explode(array_compact(array({cohort_exprs})))"))
        .groupBy("site_id", "cohort")
        .agg(
            *map(
                F.expr,
                (
                    "sum(n) AS readings",
                    "sum(cars) / sum(n) AS mean_cars",
                    "sum(busy) AS busy_readings",
                ),
            )
        )
    )


def traffic_event_impact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean traffic counts and enrich them with calendar and game data. If `output` is set, report data quality."""
    lines = load_traffic_lines(spark, source)
    if output:
        write_reports(output, line_quality=summarize_count_line_quality(lines))
    return enrich_readings_with_games(
        parse_readings(lines), checkpoint(parse_games(lines))
    )


def game_features(spark: SparkSession, source: str) -> DataFrame:
    """Return games with their intervals, padded intervals, score features and attendance bands."""
    return parse_games(load_traffic_lines(spark, source))


def game_weekday_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate game count, mean duration, mean attendance, losses and blowouts by site and weekday."""
    weekday = calendar_features("starts_at")["weekday_name"].alias("weekday_name")
    return (
        game_features(spark, source)
        .groupBy("site_id", weekday)
        .agg(
            F.count("*").alias("games"),
            F.avg("length_hours").alias("mean_hours"),
            F.avg("attendance").alias("mean_attendance"),
            F.count_if(F.col("outcome") == "L").alias("losses"),
            F.count_if("blowout").alias("blowouts"),
        )
    )


def traffic_game_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compare each site's traffic on days without games, on days with average or long games, and during games."""
    lines = load_traffic_lines(spark, source)
    return aggregate_game_cohorts(parse_readings(lines), checkpoint(parse_games(lines)))


def _with_model_inputs(readings: DataFrame) -> DataFrame:
    """Derive `label` from `near_play` and encode weekday, month and attendance band as unordered categoricals."""
    band = bin_values("attendance", ATTENDANCE_BREAKS, ATTENDANCE_BANDS, closed="left")
    inputs = {
        "label": F.expr("int(near_play)"),
        "attendance_band": band,
        "attendance": F.expr("nvl(attendance, -1)"),
    }
    levels = {
        "weekday_name": WEEKDAYS,
        "month_name": MONTHS,
        "attendance_band": ATTENDANCE_BANDS,
    }
    return encode_categoricals(readings.withColumns(inputs), levels)


def traffic_game_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 200,
    depth: int = 8,
) -> DataFrame:
    """Train a random forest and predict the probability that each reading is within an hour of a game.

    If `output` is set, reports the top five features by importance.
    """
    split_weights = {"test": 30, "validation": 21, "train": 49}
    readings = traffic_event_impact(spark, source)
    readings = stratified_split(
        readings,
        ["site_id", "read_at", "cars"],
        "near_play",
        split_weights,
        unique=False,
    )
    readings = assemble_features(
        _with_model_inputs(spread(checkpoint(readings))), READING_FEATURES
    )
    model = forest_classifier(trees, depth).fit(readings.filter("split_name = 'train'"))
    if output:
        write_reports(
            output,
            top_features=importance_table(spark, model, READING_FEATURES).filter(
                "place <= 5"
            ),
        )
    predictions = model.transform(readings)
    return predictions.selectExpr(
        "site_id", "read_at", "cars", "near_play", "split_name", "score AS probability"
    )


def traffic_feature_elimination(
    spark: SparkSession, source: str, trees: int = 20, depth: int = 8, folds: int = 10
) -> DataFrame:
    """Run recursive feature elimination on sensor, calendar and game features with a `near_play` random forest.

    Returns the cross-validated accuracy for each subset size alongside the majority-class baseline.
    """
    feature_names = [*READING_FEATURES, "attendance_band"]
    readings = traffic_event_impact(spark, source)
    readings = stratified_folds(
        readings, ["site_id", "read_at", "cars"], "near_play", folds, unique=False
    )
    examples = checkpoint(
        _with_model_inputs(readings).select("label", "fold_no", *feature_names)
    )
    cv_results = recursive_elimination(
        examples,
        feature_names,
        forest_classifier(trees, depth),
        range(folds),
        "accuracy",
    )
    return with_global_summary(
        cv_results,
        examples.selectExpr("greatest(avg(label), avg(1 - label)) AS majority_share"),
    ).selectExpr(
        "feature_count",
        "array_sort(features) AS features",
        "mean_quality AS cv_accuracy",
        "majority_share",
        "chosen",
    )
