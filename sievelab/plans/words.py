"""Word frequencies for a corpus. `source` contains a `documents` table with a `text` column, or plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.text import normalize_text, tokenize
from sievelab.operators.ordering import top_k
from sievelab.runtime import checkpoint
from sievelab.sources.readers import read_lines, read_table
from sievelab.sources.sinks import write_reports

__all__ = ["word_count"]


def load_texts(spark: SparkSession, source: str) -> DataFrame:
    def read_text_files() -> DataFrame:
        return read_lines(spark, source).withColumnRenamed("raw_line", "text")

    return read_table(
        spark, source, "documents", otherwise=read_text_files, costly_rows=True
    ).select("text")


def count_words(df: DataFrame, text_column: str) -> DataFrame:
    """Count the `occurrences` of each normalized `word`."""
    words = df.select(F.explode(tokenize(normalize_text(text_column))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def word_count(
    spark: SparkSession, source: str, output: str | None = None, top: int = 15
) -> DataFrame:
    """Count words and rank the `top` most frequent. Optionally report vocabulary size and mean occurrences."""
    counts = checkpoint(count_words(load_texts(spark, source), "text"))
    if output:
        vocabulary = counts.selectExpr(
            "count(*) AS distinct_words", "avg(occurrences) AS mean_occurrences"
        )
        write_reports(output, vocabulary=vocabulary)
    top_words = top_k(counts, [F.desc("occurrences"), "word"], top).select(
        "word", F.col("place").alias("top_place")
    )
    return counts.join(F.broadcast(top_words), "word", "left")
