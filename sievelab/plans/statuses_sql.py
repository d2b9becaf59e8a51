"""DuckDB SQL implementations of the status jobs."""

_CREATED_AT_PATTERN = r"^\S+ (\w{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})$"


def _json_field_sql(path: str, json_types: str, data_type: str) -> str:
    cast_expr = f"TRY_CAST(payload ->> '{path}' AS {data_type})"
    return (
        f"CASE WHEN json_type(payload, '{path}') IN {json_types} THEN {cast_expr} END"
    )


def _text(path: str) -> str:
    return _json_field_sql(path, "('VARCHAR')", "VARCHAR")


def _json_integer_sql(path: str) -> str:
    return _json_field_sql(path, "('BIGINT', 'UBIGINT')", "BIGINT")


def _texts(path: str) -> str:
    return f"[item ->> '$' FOR item IN json_extract(payload, '{path}') IF json_type(item) = 'VARCHAR']"


FETCHES_CTE = rf"""
readable AS (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM statuses),
fetches AS (
    SELECT fetch_id, search_tag, fetched_at, {_json_integer_sql("$.id")} AS status_id,
           try_strptime(regexp_extract({_text("$.created_at")}, '{_CREATED_AT_PATTERN}', 1), '%b %d %H:%M:%S %z %Y')
               AT TIME ZONE 'UTC' AS created_at,
           {_text("$.user.screen_name")} AS screen_name, {_json_integer_sql("$.user.friends_count")} AS friends_count,
           {_json_integer_sql("$.retweet_count")} AS retweet_count, {_json_integer_sql("$.favorite_count")} AS favorite_count,
           {_text("$.lang")} AS lang, {_text("$.text")} AS status_text,
           {_texts("$.entities.hashtags[*].text")} AS hashtags,
           {_texts("$.entities.user_mentions[*].screen_name")} AS mentions,
           regexp_extract_all(coalesce(status_text, ''), '[^\t-\r\x85\pZ]+') AS words
    FROM readable WHERE status_id IS NOT NULL)"""

_LATEST_CTE = f"""{FETCHES_CTE},
latest AS (
    SELECT * EXCLUDE (fetch_id, search_tag, fetched_at) FROM fetches
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

FLAT_STATUSES = f"""
WITH {_LATEST_CTE}
SELECT * REPLACE (coalesce(array_to_string(hashtags, ','), '') AS hashtags,
                  coalesce(array_to_string(mentions, ','), '') AS mentions,
                  coalesce(array_to_string(words, ','), '') AS words)
FROM latest"""

TOP_TOKENS = f"""
WITH {_LATEST_CTE},
tokens AS (
    SELECT 'word' AS token_kind, unnest(words) AS token FROM latest
    UNION ALL SELECT 'screen_name', screen_name FROM latest
    UNION ALL SELECT 'hashtag', unnest(hashtags) FROM latest)
SELECT token_kind, (row_number() OVER (PARTITION BY token_kind ORDER BY count(*) DESC, token))::INT AS place,
       token, count(*) AS occurrences
FROM tokens WHERE token <> '' GROUP BY token_kind, token QUALIFY place <= 10"""

SHARED_HASHTAGS = f"""
WITH {FETCHES_CTE},
tagged AS (SELECT search_tag, status_id, unnest(hashtags) AS hashtag FROM fetches),
counts AS (SELECT search_tag, hashtag, count(DISTINCT status_id) AS n FROM tagged WHERE hashtag <> '' GROUP BY ALL)
SELECT a.search_tag AS search_a, b.search_tag AS search_b, hashtag, a.n AS statuses_a, b.n AS statuses_b
FROM counts a JOIN counts b USING (hashtag) WHERE a.search_tag < b.search_tag"""
