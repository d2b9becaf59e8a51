"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.runtime import create_small_table

COMMON_WORDS = "the of and to a in is that it was".split()
SYLLABLES = "ba co di fe gu ha ki lo mu ne po ra si tu ve wo zé ñu".split()
CONFLICTING_COLUMN_NAMES = "id row score margin kept ids digest place label block shard topic tokens n_words passages count".split()


def generate_text(
    seed: int, num_words: int, syllables=SYLLABLES, common=COMMON_WORDS
) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(common)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "en"),
    (3, " \t\n\r", "en"),
    (4, generate_text(4, 120), "en"),
    (4, generate_text(4, 120), "en"),
    (None, generate_text(5, 90), "en"),
    (6, generate_text(6, 120_000), None),
    (7, "x" * 30_000, "en"),
    (
        8,
        "İstanbul ǅ straße 😀\x00 中文，日本語。\r\nit's  two\n\n\n<|endoftext|>   end ",
        "xx",
    ),
    (-(2**63), "!!! ???", "en"),
]


def documents(spark, rows, clashing: bool = False) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples.

    If `clashing` is set, add columns whose names conflict with the operators' internal columns.
    """
    docs = create_small_table(
        spark,
        [(*row, "en")[:3] for row in rows],
        "doc_id long, text string, lang string",
    )
    return (
        docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else docs
    )
