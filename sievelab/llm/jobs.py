"""Training-data jobs over a directory of Parquet tables.

The input tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html),
`conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding, label). Tokenizer files are loaded
from the directory in the TOKENIZER_DIR environment variable unless a path is given. The two jobs that need a
tokenizer package import it lazily, so the other jobs run without it installed.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.llm.centroids import cluster_vectors
from sievelab.llm.chat import format_conversations
from sievelab.llm.embedding_duplicates import SearchConfig, find_embedding_components
from sievelab.llm.extraction import extract_main_text
from sievelab.llm.licences import scan_licences
from sievelab.llm.near_duplicates import find_near_duplicate_classes
from sievelab.llm.permutation_index import PermutationIndex
from sievelab.llm.quality_classifier import QualityClassifier
from sievelab.llm.quality_rules import QualityRules
from sievelab.llm.spelling import group_variants, count_latin_words
from sievelab.llm.supervision import MAX_EXAMPLES
from sievelab.llm.toxicity import ToxicityModel
from sievelab.operators.joins import with_global_summary
from sievelab.sources.readers import read_table

__all__ = [
    "chat_examples",
    "toxicity_scores",
    "sentence_piece_ids",
    "duplicate_classes",
    "quality_verdicts",
    "packing_plan",
    "page_texts",
    "quality_scores",
    "licence_report",
    "embedding_neighbours",
    "spelling_variants",
    "embedding_duplicates",
    "embedding_clusters",
]

END_OF_DOCUMENT = 1
QUALITY_THRESHOLD = 0.7
# (number of folds, index of the fold held out from training)
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)


def _resolve_tokenizer_path(path: str | None, name: str) -> str:
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents", costly_rows=True)


def _is_held_out(folds: int, fold_index: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold_index).alias(
        "held_out"
    )


def _read_training_labels(
    spark: SparkSession, source: str, label: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label).alias("label"))
    )


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as tagged training text, with turn spans and a loss mask."""
    return format_conversations(read_table(spark, source, "conversations"))


def toxicity_scores(
    spark: SparkSession,
    source: str,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score each document for toxicity and locate its toxic passages.

    A fifth of the documents are marked `held_out`. Their labels are not used in training, so they can be used to
    evaluate the model.
    """
    docs = read_documents(spark, source)
    held_out = _is_held_out(*TOXICITY_FOLD)
    model = ToxicityModel.fit(
        docs,
        _read_training_labels(spark, source, "toxic", held_out),
        max_examples=max_examples,
    )
    return model.score(docs).select(
        "doc_id", held_out, "score", _predict_label(threshold), "evidence", "passages"
    )


def sentence_piece_ids(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and flag whether its token ids decode to the original text."""
    from sievelab.llm.sentence_pieces import encode_pieces

    model_file = _resolve_tokenizer_path(model_file, "piece_bpe_32k.model")
    encoded = encode_pieces(read_documents(spark, source), model_file)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def duplicate_classes(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Group exact and near-duplicate documents into classes, marking the lowest id in each class as `kept`."""
    classes = find_near_duplicate_classes(
        read_table(spark, source, "documents"), threshold=threshold, template_share=1
    )
    return classes.select(
        "doc_id", "class_id", F.expr("doc_id = class_id").alias("kept")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against length, repetition and per-language outlier rules."""
    docs = read_documents(spark, source).select("doc_id", "text", "lang")
    return QualityRules.fit(docs).judge(docs).drop("text", "lang")


def packed_pieces(
    docs: DataFrame, window: int = 2048, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token `ids` and their CRC32 checksum."""
    from sievelab.llm.packing import pack_documents

    tokenizer_file = _resolve_tokenizer_path(tokenizer_file, "byte_bpe_50k.json")
    chunks = pack_documents(docs, tokenizer_file, end_id=END_OF_DOCUMENT, window=window)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(
    spark: SparkSession,
    source: str,
    window: int = 2048,
    tokenizer_file: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Pack related documents into sequences and return the sequence id and offset of each document chunk."""
    chunks = packed_pieces(read_documents(spark, source), window, tokenizer_file)
    return chunks if with_ids else chunks.drop("ids")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_table(spark, source, "pages", costly_rows=True))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def fit_quality_classifier(
    spark: SparkSession, source: str, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Train a quality classifier on the labelled documents in `source`, excluding the held-out quarter."""
    labels = _read_training_labels(
        spark, source, "quality", _is_held_out(*QUALITY_FOLD)
    )
    return QualityClassifier.fit(
        read_table(spark, source, "documents"), labels, max_examples=max_examples
    )


def quality_scores(
    spark: SparkSession,
    source: str,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score each document with a binary text quality classifier.

    A quarter of the documents are marked `held_out`. Their labels are not used in training, so they can be used to
    evaluate the model.
    """
    scored = fit_quality_classifier(spark, source, max_examples).score(
        read_documents(spark, source)
    )
    return scored.select(
        "doc_id",
        _is_held_out(*QUALITY_FOLD),
        "score",
        _predict_label(threshold),
        "margin",
    )


def licence_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the licence that each document matches in full, or the licences that its lines and paragraphs match."""
    return scan_licences(read_documents(spark, source))


def embedding_neighbours(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of those whose id is a multiple of `query_every`."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    neighbours = PermutationIndex.build(vectors, "vec_id", "embedding").search(
        queries, "vec_id", "embedding", k
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def spelling_variants(
    spark: SparkSession, source: str, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Map each word in the documents to a spelling at edit distance 1 that is at least twice as frequent, if any."""
    word_counts = count_latin_words(read_documents(spark, source))
    return group_variants(word_counts, "n", min_length=min_length, min_count=min_count)


def embedding_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.93
) -> DataFrame:
    """Find connected components of same-label embeddings, linking pairs with cosine similarity >= `threshold`.

    The lowest id in each component is marked as `kept`.
    """
    vectors = read_table(spark, source, "embeddings")
    components = find_embedding_components(
        vectors, "vec_id", "embedding", "label", SearchConfig(threshold)
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def embedding_clusters(
    spark: SparkSession,
    source: str,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: float = 64,
) -> DataFrame:
    """Assign each embedding to one of `k` clusters, adding per-cluster and total inertia and the centroid's digest."""
    vectors = read_table(spark, source, "embeddings")
    result = cluster_vectors(
        vectors, "vec_id", "embedding", dimensions, k=k, rounds=rounds, scale=scale
    )
    clusters = with_global_summary(
        result.clusters, result.clusters.selectExpr("sum(cluster_inertia) AS inertia")
    )
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    # Safe to broadcast: one row per centroid, regardless of the input size.
    cluster_stats = F.broadcast(
        clusters.select("cluster", "cluster_inertia", "inertia", digest)
    )
    assignments = result.assignments.withColumnRenamed("id", "vec_id").join(
        cluster_stats, "cluster"
    )
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
