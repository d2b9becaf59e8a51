import json
from datetime import UTC, datetime

from sievelab.plans import statuses, words
from tests.support import read_report, rows, write_files, write_table

FETCH_SCHEMA = (
    "fetch_id bigint, search_tag string, fetched_at timestamp_ntz, payload string"
)
TEXT = 'say "hi"\tthere\nnow \U0001f600'

# All statuses and malformed payloads are synthetic test data.
VALID_STATUS = {
    "id": 2**62,
    "created_at": "Xyz May 06 23:15:31 -0200 2024",
    "text": TEXT,
    "retweet_count": 2,
    "user": {"screen_name": "ann", "friends_count": 3},
    "entities": {
        "hashtags": [{"text": "a"}, {"text": "A"}, {"text": "a"}],
        "user_mentions": [{"screen_name": "bo"}],
    },
}
MISTYPED_STATUS = {
    "id": 5,
    "created_at": "Mon Feb 30 00:00:00 +0000 2024",
    "text": 7,
    "user": "ann",
    "retweet_count": "2",
    "favorite_count": 4,
    "entities": {"hashtags": [1, {"text": 2}, {"text": "a"}], "user_mentions": {}},
}
MALFORMED_PAYLOADS = [
    None,
    "",
    '{"id": 6, "text": "cut',
    '{"id": 7} x',
    "{'id': 8}",
    '{"id": "9"}',
    '{"id": 1.0}',
    '[{"id": 3}]',
]


def test_status_export_keeps_latest_fetch_and_preserves_special_characters(
    spark, tmp_path, output
):
    payloads = [
        json.dumps(VALID_STATUS | {"retweet_count": 1}),
        json.dumps(VALID_STATUS),
        json.dumps(MISTYPED_STATUS),
        *MALFORMED_PAYLOADS,
    ]
    fetches = [
        (fetch_id, f"#{fetch_id}", datetime(2024, 5, 8), payload)
        for fetch_id, payload in enumerate(payloads)
    ]
    source = write_table(tmp_path / "in", "statuses", FETCH_SCHEMA, fetches)
    exported = (
        statuses.status_export(spark, source, output)
        .toArrow()
        .sort_by("status_id")
        .to_pylist()
    )
    expected_created_at = datetime(2024, 5, 7, 1, 15, 31, tzinfo=UTC)
    expected_tokens = 'say,"hi",there,now,\U0001f600'
    assert [tuple(record.values()) for record in exported] == [
        (5, None, None, None, None, 4, None, None, "a", "", ""),
        (
            2**62,
            expected_created_at,
            "ann",
            3,
            2,
            None,
            None,
            TEXT,
            "a,A,a",
            "bo",
            expected_tokens,
        ),
    ]
    assert {row["status_text"] for row in read_report(f"{output}/tsv")} == {"", TEXT}
    assert rows(spark.read.json(f"{output}/json").select("status_text")) == [
        (None,),
        (TEXT,),
    ]
    assert spark.read.json(f"{output}/quarantine").count() == len(MALFORMED_PAYLOADS)
    assert rows(
        statuses.status_shared_hashtags(spark, source).filter("search_a = '#1'")
    ) == [("#1", "#2", "a", 1, 1)]


def test_counts_words_in_plain_text_files(spark, tmp_path, output):
    source = write_files(
        tmp_path / "in", {"a.txt": "Owl, elk!\n\nOWL", "b.txt": "y'ak  yak"}
    )
    assert rows(words.word_count(spark, source, output, top=2)) == [
        ("elk", 1, None),
        ("owl", 2, 1),
        ("yak", 2, 2),
    ]
    assert read_report(f"{output}/vocabulary") == [
        {"distinct_words": "3", "mean_occurrences": str(5 / 3)}
    ]


def test_reads_statuses_from_one_json_file_per_search(spark, tmp_path):
    source = write_files(
        tmp_path,
        {
            "elks.json": json.dumps(MISTYPED_STATUS),
            "owls.json": json.dumps(VALID_STATUS) + "\n{",
        },
    )
    assert rows(statuses.status_shared_hashtags(spark, source)) == [
        ("elks", "owls", "a", 1, 1)
    ]
