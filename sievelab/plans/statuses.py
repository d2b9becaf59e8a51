"""Flatten stored social-media search results and count their tokens.

`source` contains the `statuses` table: one row per fetch (`fetch_id`, `search_tag`, `fetched_at`) with the JSON
`payload` returned by the service. Alternatively, it points to text files, each named after its search, with one
payload per line in fetch order. The same status may have been fetched multiple times.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.expressions import prevent_inlining, literal_array
from sievelab.functions.text import UNICODE_SPACE, tokenize
from sievelab.operators.cleaning import latest_per_key
from sievelab.operators.ordering import top_k
from sievelab.runtime import checkpoint
from sievelab.sources.readers import read_numbered_lines, read_table
from sievelab.sources.sinks import write_delimited, write_json

__all__ = ["status_export", "status_top_tokens", "status_shared_hashtags"]

# Text fields are declared as variants because a string field would silently accept numbers and objects as JSON text.
STATUS_SCHEMA = """
    id bigint,
    created_at variant,
    text variant,
    lang variant,
    retweet_count bigint,
    favorite_count bigint,
    user struct<screen_name: variant, friends_count: bigint>,
    entities struct<hashtags: array<variant>, user_mentions: array<variant>>
"""
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_CREATED_AT_PATTERN = (
    r"\A\S+ [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)


def load_fetches(spark: SparkSession, source: str) -> DataFrame:
    def read_text_files() -> DataFrame:
        search_tag = F.url_decode(F.regexp_extract("file_path", r".*/([^.]*)", 1))
        lines = read_numbered_lines(spark, source)
        fetches = lines.select(
            "line_id", search_tag, F.lit(None).cast("timestamp_ntz"), "raw_line"
        )
        return fetches.toDF("fetch_id", "search_tag", "fetched_at", "payload")

    return read_table(
        spark, source, "statuses", otherwise=read_text_files, costly_rows=True
    )


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _texts(objects: Column, field: str) -> Column:
    values = F.transform(
        objects, lambda item: _text(F.try_variant_get(item, f"$.{field}", "variant"))
    )
    return F.coalesce(F.array_compact(values), F.array())


def _parse_created_at(text: Column) -> Column:
    """Parse a timestamp such as `Mon May 06 17:15:31 +0000 2024`. The weekday is not validated."""
    month, day, time, offset, year = (
        F.split_part(text, F.lit(" "), F.lit(index)) for index in range(2, 7)
    )
    date = F.concat_ws("-", year, F.array_position(literal_array(_MONTHS), month), day)
    return F.when(
        text.rlike(_CREATED_AT_PATTERN),
        F.concat(date, F.lit(" "), time, offset).try_cast("timestamp"),
    )


def _with_parsed_status(fetches: DataFrame) -> DataFrame:
    """Add the parsed `status` struct, whose `id` is null unless the payload is a JSON object with an integer id."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # from_json ignores anything after the first object, so wrap the payload in an array to detect trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    )
    return fetches.withColumn(
        "status",
        prevent_inlining(
            F.when(
                is_single_value, F.from_json("payload", STATUS_SCHEMA, strict_options)
            )
        ),
    )


def flatten_statuses(fetches: DataFrame) -> DataFrame:
    """Flatten status fields into columns, dropping invalid payloads. Missing and mistyped fields become null."""
    fields = {
        "status_id": F.col("status.id"),
        "created_at": _text(F.col("status.created_at")),
        "screen_name": _text(F.col("status.user.screen_name")),
        "friends_count": F.col("status.user.friends_count"),
        "retweet_count": F.col("status.retweet_count"),
        "favorite_count": F.col("status.favorite_count"),
        "lang": _text(F.col("status.lang")),
        "status_text": _text(F.col("status.text")),
        "hashtags": _texts(F.col("status.entities.hashtags"), "text"),
        "mentions": _texts(F.col("status.entities.user_mentions"), "screen_name"),
    }
    flattened = (
        _with_parsed_status(fetches)
        .filter("status.id IS NOT NULL")
        .withColumns(fields)
        .drop("status", "payload")
    )
    return flattened.withColumn("created_at", _parse_created_at(F.col("created_at")))


def get_latest_statuses(fetches: DataFrame) -> DataFrame:
    """Deduplicate statuses, keeping the latest fetch of each, and tokenize the text into `words`."""
    latest = latest_per_key(
        flatten_statuses(fetches), ["status_id"], ["fetched_at", "fetch_id"]
    )
    words = F.coalesce(tokenize("status_text", UNICODE_SPACE), F.array())
    return latest.drop("fetch_id", "search_tag", "fetched_at").withColumn(
        "words", words
    )


def explode_hashtags(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn("hashtag", F.explode(F.array_remove("hashtags", "")))


def status_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one flat row per status. If `output` is set, write TSV and JSON and quarantine invalid payloads."""
    fetches = load_fetches(spark, source)
    serialized_arrays = {
        name: F.array_join(name, ",") for name in ("hashtags", "mentions", "words")
    }
    records = get_latest_statuses(fetches).withColumns(serialized_arrays)
    if output:
        records = checkpoint(records)
        write_delimited(records, f"{output}/tsv")
        write_json(records, f"{output}/json")
        write_json(
            _with_parsed_status(fetches).filter("status.id IS NULL").drop("status"),
            f"{output}/quarantine",
        )
    return records


def status_top_tokens(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent tokens of each kind: words, authors and hashtags."""
    tokens_by_kind = (
        "map('word', words, 'screen_name', array(screen_name), 'hashtag', hashtags)"
    )
    counts = (
        get_latest_statuses(load_fetches(spark, source))
        .selectExpr(f"explode({tokens_by_kind}) AS (token_kind, tokens)")
        .selectExpr("token_kind", "explode(tokens) AS token")
        .filter("token != ''")
        .groupBy("token_kind", "token")
        .agg(F.count("*").alias("occurrences"))
    )
    ranked = top_k(counts, [F.desc("occurrences"), "token"], k, by=["token_kind"])
    return ranked.select("token_kind", "place", "token", "occurrences")


def status_shared_hashtags(spark: SparkSession, source: str) -> DataFrame:
    """Return the hashtags shared by each pair of searches, with the distinct status count for each search."""
    hashtags = explode_hashtags(flatten_statuses(load_fetches(spark, source)))
    # Aggregate before the self-join so each hashtag has one row per search, regardless of its frequency.
    counts = hashtags.groupBy("hashtag", "search_tag").agg(
        F.count_distinct("status_id")
    )
    left, right = (
        counts.toDF("hashtag", f"search_{side}", f"statuses_{side}") for side in "ab"
    )
    pairs = left.join(right, "hashtag").filter("search_a < search_b")
    return pairs.select("search_a", "search_b", "hashtag", "statuses_a", "statuses_b")
