"""Near-duplicate detection with weighted MinHash.

Two texts match if the weighted Jaccard similarity of their TF-IDF word shingles reaches a threshold, and a duplicate
class is a connected component of the match graph. Weighting prevents boilerplate shared by many texts from causing
matches.

TF-IDF weights alone would miss large groups of near duplicates: the larger the group, the less its shared text weighs
relative to each member's edits. Texts are therefore also compared using capped weights, where a text's rarest shingles
weigh no more than its median shingle. That similarity does not decrease as the group grows, and passages more frequent
than the text itself are still down-weighted.

1. Exact duplicates are collapsed to one text each.
2. Each text's consistent weighted samples are split into LSH bands, and texts that agree on a band share a bucket.
3. Candidate pairs within a bucket are verified exactly, in bounded-size tiles that emit only a spanning forest.
4. A bucket too large for one tile is split into slices, each tiled with the bucket's pivot (its most representative
   text). Members that match the pivot need no further comparison with each other. Unmatched members are then tiled
   with the members they could still match, based on both texts' private weight (the weight of shingles that occur in
   no other text).
5. When it is cheaper, an unmatched member is compared only with members that share a shingle among the rarest of
   both. This prefix filter is also exact, and suits pages that fill one template with recurring values.

Bucket sizes are not capped. Runtime is linear in the size of a group of near duplicates, and likewise for templated
pages with too much unique content to match. Only texts that share a large bucket, do not match its pivot and cannot
be pruned by these filters cost more, and that work is also distributed across tiles.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievelab.llm.arrays import from_binary
from sievelab.llm.shingles import build_weighted_profiles
from sievelab.llm.tasks import (
    limit_arrow_batch_size,
    repartition_by_load,
    iter_sorted_groups,
    sanitize_text,
)
from sievelab.llm.weighted_minhash import LEFT, RIGHT, find_component_roots
from sievelab.operators.graphs import component_roots
from sievelab.operators.joins import lookup_join, union_all
from sievelab.runtime import (
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)

# Each text counts as at least this many shingles, which bounds a slice's row count as well as its size in bytes.
_MIN_LOAD = 2**11
_NUM_GRADES = 32
_SLICE_EXPR = "pmod(xxhash64(id), slices) AS slice"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each `id` with its size in `bytes` and its `original`, the smallest id with identical text."""
    fingerprint = F.struct(
        _digest(F.col("text")).alias("digest"), F.octet_length("text").alias("bytes")
    )
    digests = (
        texts.select("id", fingerprint.alias("found"))
        .groupBy("id")
        .agg(F.min("found").alias("found"))
    )
    digests = checkpoint_to_parquet(digests.select("id", "found.*"))
    originals = digests.groupBy("digest").agg(F.min("id").alias("original"))
    members = checkpoint_to_parquet(
        lookup_join(digests, originals, ["digest"], "inner").drop("digest")
    )
    delete_checkpoints(digests)
    return members


def _private_weight_grade(threshold: float) -> Column:
    """Quantize a profile's ratio of private to shared weight into a `grade`.

    Two profiles can match only if their grades sum to less than `_NUM_GRADES`: with private-to-shared weight ratios
    `a` and `b`, their similarity is at most 1 / (1 + a + b).
    """
    max_ratio_sum = 1 / threshold - 1 + 1e-6 / threshold**2
    return F.floor(
        _NUM_GRADES * F.expr("private / (total - private)") / max_ratio_sum
    ).alias("grade")


def _slice_buckets(bucket_members: DataFrame, slice_load: int) -> DataFrame:
    """Split each bucket into `slices` of up to about `slice_load` shingles, keeping only `members` that could match.

    `count` is the number of texts in the bucket, and `pivot` is the text with the most frequent shingles.
    """
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.ceil(F.sum("load") / slice_load).alias("slices"),
        F.min(F.struct("rarity", "id"))["id"].alias("pivot"),
        F.min("grade").alias("least_grade"),
    )
    candidates = lookup_join(
        bucket_members, bucket_stats.filter("count > 1"), ["bucket"], "inner"
    )
    candidates = candidates.filter(f"grade + least_grade < {_NUM_GRADES}")
    slices = candidates.groupBy(
        "bucket", "count", "slices", "pivot", F.expr(_SLICE_EXPR)
    )
    return slices.agg(F.collect_list(F.struct("id", "grade", "load")).alias("members"))


def _build_unmatched_tiles(
    bucket_members: DataFrame, unmatched: DataFrame, slice_load: int
) -> DataFrame:
    """Build tiles that pair each unmatched profile (`left`) with all members of its bucket with a compatible grade."""

    def collect_slices(df: DataFrame, side: str) -> DataFrame:
        groups = df.groupBy("bucket", "grade").agg(
            F.ceil(F.sum("load") / slice_load).alias("slices")
        )
        slices = lookup_join(df, groups, ["bucket", "grade"], "inner").groupBy(
            "bucket", "grade", F.expr(_SLICE_EXPR)
        )
        return slices.agg(F.collect_list("id").alias(side)).drop("slice")

    probes = unmatched.withColumn(
        "grade", F.explode(F.expr(f"sequence(0, {_NUM_GRADES - 1} - grade)"))
    )
    return lookup_join(
        collect_slices(bucket_members, "right"),
        collect_slices(probes, "left"),
        ["bucket", "grade"],
        "inner",
    )


def _build_prefix_tiles(
    candidates: DataFrame, profiles: DataFrame, slice_load: int
) -> DataFrame:
    """Build tiles that pair each unmatched candidate (flagged `stray`) with the candidates sharing a prefix shingle.

    A shingle's posting list becomes a single tile if it fits, and is otherwise sliced like a bucket.
    """
    prefix_hashes = "transform(sequence(0, leading - 1), place -> xxhash64(substring(shingles, 8 * place + 1, 8)))"
    postings = candidates.join(
        profiles.selectExpr("id", f"{prefix_hashes} AS bucket"), "id"
    )
    postings = postings.withColumn("bucket", F.explode("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.expr("count(*) > 1 AND any(stray) AS needed"),
        (F.sum("load") <= slice_load).alias("fits"),
    )
    postings = checkpoint_to_parquet(
        lookup_join(postings, bucket_stats.filter("needed"), ["bucket"], "inner")
    )
    side_aggs = F.expr("collect_list(id) FILTER (WHERE stray)").alias(
        "left"
    ), F.collect_list("id").alias("right")
    single_tiles = postings.filter("fits").groupBy("bucket").agg(*side_aggs)
    oversized = postings.filter("NOT fits")
    tiles = checkpoint_to_parquet(
        single_tiles.unionByName(
            _build_unmatched_tiles(
                oversized, oversized.filter("stray"), slice_load
            ).drop("grade")
        )
    )
    delete_checkpoints(postings)
    return tiles


def _verified(tiles: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Verify the left-right pairs in each tile and return an edge from each text to its component's root.

    The root is the component's most representative text.
    """

    def find_tile_edges(members: list[dict]) -> Iterator[tuple[int, int]]:
        shingles, bounds = from_binary(
            (member["shingles"] for member in members), np.uint64
        )
        weights, _ = from_binary((member["weights"] for member in members), np.float32)
        ids, totals, sides = (
            np.array([member[name] for member in members])
            for name in ("id", "total", "side")
        )
        roots = ids[
            find_component_roots(shingles, weights, bounds, totals, sides, threshold)
        ]
        return zip(
            ids[ids != roots].tolist(), roots[ids != roots].tolist(), strict=True
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for _, members in iter_sorted_groups(batches, "tile")
            for edge in find_tile_edges(list(members))
        )
        while chunk := set(islice(edges, 2**16)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), ["src", "dst"]
            )

    assignments = tiles.select(
        F.array_sort("left").alias("left"), F.array_sort("right").alias("right")
    ).distinct()
    assignments = assignments.withColumn("tile", F.xxhash64("left", "right"))
    assignments = assignments.withColumn(
        "id", F.explode(F.array_union("left", "right"))
    )
    side = F.expr(
        f"int(array_contains(left, id)) * {LEFT} + int(array_contains(right, id)) * {RIGHT}"
    )
    assignments = checkpoint_to_parquet(
        assignments.select("tile", "id", side.alias("side"))
    )
    members = lookup_join(
        assignments,
        profiles.select("id", "total", "rarity", "shingles", "weights"),
        ["id"],
        "inner",
    )
    members = repartition_by_load(
        members, assignments.withColumn("load", F.lit(1)), "tile"
    )
    members = members.sortWithinPartitions("tile", "rarity", "id")
    edges = checkpoint_to_parquet(
        members.mapInArrow(verify_partition, "src long, dst long").distinct()
    )
    delete_checkpoints(assignments)
    return edges


def _find_unmatched_edges(
    oversized_buckets: DataFrame,
    pivot_edges: DataFrame,
    profiles: DataFrame,
    threshold: float,
    slice_load: int,
) -> DataFrame:
    """Find edges for the members of `oversized_buckets` that have no edge to their pivot in `pivot_edges`.

    A member uses the prefix filter if fewer texts contain its prefix shingles than are in the buckets where it is
    unmatched.
    """
    bucket_members = oversized_buckets.select(
        "bucket", "count", "pivot", F.inline("members")
    ).filter("id != pivot")
    unmatched = bucket_members.join(
        pivot_edges.toDF("id", "pivot"), ["id", "pivot"], "left_anti"
    )
    by_prefix = F.col("reach") < F.sum("count").over(Window.partitionBy("id"))
    unmatched = checkpoint_to_parquet(
        unmatched.join(profiles.select("id", "reach"), "id").withColumn(
            "by_prefix", by_prefix
        )
    )
    tiles = _build_unmatched_tiles(
        bucket_members, unmatched.filter("NOT by_prefix"), slice_load
    ).drop("grade")
    checkpoints = [unmatched]
    if not (prefix_probes := unmatched.filter("by_prefix")).isEmpty():
        candidates = lookup_join(
            bucket_members,
            prefix_probes.select("bucket").distinct(),
            ["bucket"],
            "inner",
        )
        candidates = candidates.unionByName(prefix_probes, allowMissingColumns=True)
        candidates = candidates.groupBy("id", "grade", "load").agg(
            F.expr("count(by_prefix) > 0 AS stray")
        )
        checkpoints.append(_build_prefix_tiles(candidates, profiles, slice_load))
        tiles = tiles.unionByName(checkpoints[-1])
    edges = _verified(tiles, profiles, threshold)
    delete_checkpoints(*checkpoints)
    return edges


def _find_edges(
    profiles: DataFrame, threshold: float, slice_load: int
) -> list[DataFrame]:
    """Return checkpointed edge tables with the same connected components as all verified matches within buckets."""
    load = F.greatest("size", F.lit(_MIN_LOAD)).alias("load")
    bucket_members = profiles.select(
        "id",
        "rarity",
        _private_weight_grade(threshold),
        load,
        F.explode("buckets").alias("bucket"),
    )
    slices = checkpoint_to_parquet(_slice_buckets(bucket_members, slice_load))
    ids_with_pivot = F.array_union("members.id", F.array("pivot"))
    tiles = slices.select(
        ids_with_pivot.alias("left"), ids_with_pivot.alias("right")
    ).filter(F.size("left") > 1)
    edges = [_verified(tiles, profiles, threshold)]

    oversized_buckets = slices.filter("slices > 1")
    if not oversized_buckets.isEmpty():
        edges.append(
            _find_unmatched_edges(
                oversized_buckets, edges[0], profiles, threshold, slice_load
            )
        )
    delete_checkpoints(slices)
    return edges


def _to_text_edges(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map edges between profile ids to distinct edges between text ids."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            profiles.selectExpr(f"id AS {endpoint}", f"text_id AS {endpoint}_text"),
            [endpoint],
            "inner",
        )
    return edges.selectExpr("src_text AS src", "dst_text AS dst").distinct()


def find_near_duplicate_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    block_bytes: int = 2**23,
    slice_load: int = 2**20,
    template_share: float = 0.01,
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) into near-duplicate classes, returning `doc_id`, `class_id` and `copy_of`.

    `class_id` is the smallest id in the class. `copy_of` is the smallest id with identical text, or null if that is
    the document itself. Words are lowercased runs of letters and digits, and a text with fewer than `shingle_words`
    words is a single shingle. The default bands detect a pair at similarity 0.8 with probability 0.99995.
    `block_bytes` and `slice_load` only limit the amount of data per task.

    Text that occurs in more than a `template_share` fraction of the distinct texts is treated as boilerplate and
    progressively down-weighted relative to the rest. A value of 1 disables this, so near duplicates match regardless
    of how much of the corpus they make up.

    Null text is treated as empty, and a text without words is grouped only with its exact duplicates. Rows with the
    same id count as one document, using the text with the smallest SHA-256. Rows with a null id and all other columns
    are ignored. Each text is shingled by a single task, regardless of its length. Empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < template_share <= 1):
        raise ValueError(
            "The threshold and the template share must be above 0 and at most 1."
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    texts = texts.filter("id IS NOT NULL")
    with eager_shuffle_cleanup(docs.sparkSession):
        members = _find_exact_duplicates(texts)
        lsh_options = {"threshold": threshold, "bands": bands, "band_size": band_size}
        weight_options = {
            "shingle_words": shingle_words,
            "template_share": template_share,
        }
        profiles = checkpoint_to_parquet(
            build_weighted_profiles(
                texts, members, block_bytes=block_bytes, **weight_options, **lsh_options
            )
        )
        profile_edges = _find_edges(profiles, threshold, slice_load)
        edges = checkpoint_to_parquet(
            _to_text_edges(union_all(profile_edges), profiles)
        )
    roots = checkpoint_to_parquet(component_roots(edges))
    delete_checkpoints(profiles, edges, *profile_edges)

    classes = lookup_join(
        roots,
        roots.groupBy("root").agg(F.min("id").alias("class_id")),
        ["root"],
        "inner",
    )
    return lookup_join(
        members, classes.select(F.col("id").alias("original"), "class_id"), ["original"]
    ).select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "original").alias("class_id"),
        F.nullif("original", "id").alias("copy_of"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each class and preserving all columns.

    Only one row is kept per id. Rows with a null id belong to no class and are all kept.
    """
    canonical_ids = (
        find_near_duplicate_classes(docs, **options)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    window = Window.partitionBy("doc_id").orderBy(
        _digest(sanitize_text("row.text")), F.xxhash64(F.to_json("row"))
    )
    deduplicated = (
        rows.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))
