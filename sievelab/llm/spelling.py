"""Group rare spelling variants under more frequent words at edit distance 1.

The vocabulary is stored as a trie, with one edge table per level. Each word traverses it as states of `entry` (the
word), `position`, `node` and `edits`, and each level joins this frontier to the edges. A state that has used its one
edit and ends where another word ends has found a neighbour. Four optimizations keep the frontier small:

- Each word length has its own root, where words of that length try substitutions and words one letter longer try
  deletions. An edit is only applied where a word leaves its own path, and of two equal-length words only the
  lexicographically smaller one applies it.
- Neighbours share either their first or their last half (Mihov and Schulz 2004). Each root has a counterpart for the
  reversed words, so every word consumes its first half in one step, skipping the densest part of the trie.
- Paths are compressed: an edge spans all letters up to the next branch, so the number of levels a word needs depends
  on its branch points rather than its length.
- Each edge has a bitmask of the hashed suffixes below it, and an edited state only follows it if its own bit is set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import sizes_to_bounds, from_binary, to_binary
from sievelab.llm.tasks import limit_arrow_batch_size, sanitize_text
from sievelab.operators.graphs import both_ways
from sievelab.operators.joins import lookup_join, union_all
from sievelab.runtime import (
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)

# UTF-8 lead byte of the characters U+00C0 to U+00FF, and of no others.
_ACCENT_LEAD_BYTE = 0xC3

# Hash bit for a state's unread suffix, excluding its next letter.
_SUFFIX_BIT_EXPR = "shiftleft(1L, hash(substr(unread, 2)) & 63)"
# Length of the common prefix of `low` and `high`, found by binary search. The two strings must differ.
_COMMON_PREFIX_LENGTH_EXPR = """aggregate(
    transform(sequence(int(log2(length(high))), 0, -1), bit -> shiftleft(1, bit)), 0,
    (shared, more) -> shared + if(left(low, shared + more) = left(high, shared + more), more, 0))"""


def extract_latin_runs(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the runs of Latin letters in UTF-8 `data`, with A-Z lowercased, and the byte offset of each run."""
    is_ascii = (data | 32) - 97 < 26
    is_lead = data == _ACCENT_LEAD_BYTE
    is_letter = is_ascii | is_lead
    is_letter[1:] |= is_lead[:-1]
    continues_run = np.zeros(len(data) + 1, dtype=bool)
    continues_run[1:-1] = is_letter[:-1] & is_letter[1:]
    continues_run[bounds] = False
    starts = np.flatnonzero(is_letter & ~continues_run[:-1])
    lasts = np.flatnonzero(is_letter & ~continues_run[1:])
    return (
        to_binary(
            (data | is_ascii * np.uint8(32))[is_letter],
            sizes_to_bounds(lasts - starts + 1),
        ).view(pa.string()),
        starts,
    )


def count_latin_words(docs: DataFrame) -> DataFrame:
    """Return partial word counts (`word`, `n`) over the full `text` of each row. Sum `n` by `word` for the totals.

    A word is a run of any length of ASCII letters and characters from U+00C0 to U+00FF. Only A-Z are lowercased.
    Null and empty texts have no words, and empty input returns an empty DataFrame. Duplicate rows are counted;
    other columns are ignored.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = extract_latin_runs(*from_binary(batch["text"], np.uint8))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_words, "word string, n long"
    )


def _build_initial_states(vocabulary: DataFrame) -> DataFrame:
    """Build four initial states per word: forward and reversed, at its own length and (as `longer`) at one less.

    Each state starts after the first half of the word, at a node keyed by its root and that prefix.
    """
    states = vocabulary.selectExpr(
        "word_id", "word", "explode(sequence(0, if(word = '', 1, 3))) AS way"
    )
    states = states.selectExpr(
        "*",
        "length(word) - (way >> 1) AS size",
        "if(way % 2 = 0, word, reverse(word)) AS spelling",
    )
    return states.withColumn("position", F.expr("(size + way % 2) >> 1")).selectExpr(
        "4 * word_id + way AS entry",
        "position",
        "concat(2 * size + way % 2, ' ', left(spelling, position)) AS node",
        "0 AS edits",
        "substr(spelling, position + 1) AS unread",
        "way > 1 AS longer",
    )


def _build_trie_edges(unedited_states: DataFrame) -> DataFrame:
    """Build the outgoing edges of one trie level, keeping those that lead to a word of the root's length.

    `label` is the substring an edge spans. Its first `letter` is empty if a word ends at the node itself. `child` is
    the minimum entry below the edge, which for a `terminal` edge is the only entry.
    """
    branches = unedited_states.groupBy("node", F.expr("left(unread, 1) AS letter")).agg(
        F.min("entry").alias("child"),
        F.min("unread").alias("low"),
        F.max("unread").alias("high"),
        F.expr(f"bit_or(if(longer, 0, {_SUFFIX_BIT_EXPR})) AS endings"),
    )
    label = f"""CASE WHEN low = high THEN low WHEN left(low, 2) != left(high, 2) THEN letter
                ELSE left(low, {_COMMON_PREFIX_LENGTH_EXPR}) END AS label"""
    return branches.filter("endings != 0").selectExpr(
        "node", "letter", label, "child", "endings", "low = high AS terminal"
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the states by one trie level. For a `finished` state, `node` holds the entry of its neighbour."""
    # In a run of identical letters, only delete the last one.
    can_delete = "longer AND edits = 0 AND left(unread, 1) != substr(unread, 2, 1)"
    candidates = states.withColumn(
        "deleted", F.expr(f"explode(if({can_delete}, array(0, 1), array(0)))")
    )
    updates = {
        "position": "position + deleted",
        "edits": "edits + deleted",
        "unread": "substr(unread, 1 + deleted)",
    }
    candidates = candidates.withColumns(
        {name: F.expr(value) for name, value in updates.items()}
    )
    candidates = candidates.selectExpr(
        "*", "left(unread, 1) AS next", f"{_SUFFIX_BIT_EXPR} AS ending"
    )
    on_own_path = "edits = 0 AND letter = next AND NOT terminal"
    may_match_neighbour = "endings & ending != 0 AND if(edits = 1, letter = next, letter > next AND NOT longer)"
    return (
        candidates.join(edges, "node")
        .filter(
            f"({on_own_path}) OR ({may_match_neighbour} AND startswith(substr(unread, 2), substr(label, 2)))"
        )
        .selectExpr(
            "entry",
            "position + length(label) AS position",
            "child AS node",
            "edits + int(letter != next) AS edits",
            "substr(unread, length(label) + 1) AS unread",
            "longer",
            "terminal AS finished",
        )
    )


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return the id pairs (`src` < `dst`) of all words that differ by one inserted, deleted or substituted code point.

    `word_id` and `word` must each be unique and non-null in `vocabulary`. The result is checkpointed.
    """
    states = _build_initial_states(vocabulary)
    levels = []
    with eager_shuffle_cleanup(vocabulary.sparkSession):
        while not levels or not states.isEmpty():
            levels.append(
                checkpoint_to_parquet(
                    _advance_states(
                        states, _build_trie_edges(states.filter("edits = 0"))
                    )
                )
            )
            states = levels[-1].filter("NOT finished")
        pair_exprs = (
            "least(entry, node) >> 2 AS src",
            "greatest(entry, node) >> 2 AS dst",
        )
        pairs = checkpoint_to_parquet(
            union_all(levels).filter("finished").selectExpr(*pair_exprs).distinct()
        )
    delete_checkpoints(*levels)
    return pairs


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each `word` that has a `form` to the `root` of its chain by pointer jumping."""
    roots = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.filter("moved").isEmpty():
        next_roots = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS further"), ["root"]
        )
        next_roots = next_roots.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        previous_roots = roots
        roots = checkpoint_to_parquet(next_roots)
        delete_checkpoints(previous_roots)
    return roots.drop("moved")


def group_variants(
    occurrences: DataFrame,
    count_col: str | None = None,
    *,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per `word` with at least `min_length` code points and a total count `n` >= `min_count`. Each row
    of `occurrences` counts once, or is weighted by `count_col` if given.

    `n_near` is the number of words at edit distance 1. The most frequent of them, with ties broken by code-point
    order, is the word's `form` if its count `form_n` is at least `ratio` times `n`; otherwise both are null. `root`
    is the end of the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored. Duplicate rows are counted, and there is no maximum word length. Empty
    input returns an empty DataFrame.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form."
        )
    total = F.sum(count_col).cast("long") if count_col else F.count("*")
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(total.alias("n"))
    )
    counts = counts.filter(F.col("n") >= min_count)
    with eager_shuffle_cleanup(occurrences.sparkSession):
        vocabulary = checkpoint_to_parquet(
            counts.withColumn("word_id", F.monotonically_increasing_id())
        )
    pairs = find_single_edit_pairs(vocabulary)

    neighbours = both_ways(pairs).join(
        vocabulary.withColumnRenamed("word_id", "dst"), "dst"
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "word", "n")).alias(
        "commonest"
    )
    neighbour_stats = neighbours.groupBy(F.col("src").alias("word_id")).agg(
        F.count("*").alias("n_near"), most_frequent
    )
    form = F.when(F.col("commonest.n") >= ratio * F.col("n"), F.col("commonest"))
    forms = vocabulary.join(neighbour_stats, "word_id", "left").fillna({"n_near": 0})
    forms = checkpoint_to_parquet(
        forms.select(
            "word", form["word"].alias("form"), "n", "n_near", form["n"].alias("form_n")
        )
    )
    delete_checkpoints(vocabulary, pairs)
    grouped = forms.join(_resolve_roots(forms), "word", "left")
    return grouped.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
