"""Pipeline from raw documents to packed training sequences: quality rules, quality classifier, deduplication, packing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the source tables. The first three
filter `docs` and return all of its columns unchanged, regardless of their names. Every stage processes the full
text without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.llm import jobs
from sievelab.llm.near_duplicates import drop_near_duplicates
from sievelab.llm.quality_rules import QualityRules
from sievelab.runtime import delete_checkpoints, checkpoint_to_parquet


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with the columns that an operator adds."""
    return docs.select(F.struct("*").alias("row"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers for their language's profile fitted on `docs`.

    A text without a language is compared with the nearest one. Duplicate rows are all kept or all dropped.
    """
    return (
        QualityRules.fit(docs)
        .judge(_wrap_rows_in_struct(docs), "row.text", "row.lang")
        .filter("kept")
        .select("row.*")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that score below the classifier threshold; a null text is scored as an empty string.

    The classifier is trained on the labelled source documents, because few low-quality examples pass the rules.
    If the source has no low-quality examples, nothing is dropped. Duplicate rows are all kept or all dropped.
    """
    classifier = jobs.fit_quality_classifier(spark, sf_dir)
    threshold = jobs.QUALITY_THRESHOLD if classifier.bad_examples else 0.0
    return (
        classifier.score(_wrap_rows_in_struct(docs), "row.text")
        .filter(F.col("score") >= threshold)
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of near-duplicates.

    Null and empty texts count as duplicates of each other. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, template_share=1)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenised chunks packed into 2,048-token sequences. Null text is treated as empty."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
        delete_checkpoints(previous_docs)
    return docs
