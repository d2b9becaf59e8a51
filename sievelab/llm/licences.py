"""Licence detection by hashing canonicalized text, implemented entirely in Spark SQL.

Copies of a licence can differ in case, line breaks, punctuation, comment markers, copyright notices, the holder's
name and a few spellings. Canonicalization removes these differences, so copies can be matched with a hash join on
their digests, while a text that changes any other word does not match.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.expressions import (
    ColumnOrName,
    bind_once,
    prevent_inlining,
    literal_array,
)
from sievelab.llm import licence_catalogue
from sievelab.llm.tasks import sanitize_text

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "organisations": "organizations",
    "practise": "practice",
    "programme": "program",
    "programmes": "programs",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Words that cannot be part of a holder's name. A copyright notice match stops before them, so removing the notice
# never removes the licence terms that follow it.
LICENCE_TERM_WORDS = (
    "are be commercial distributed everyone except forbidden is licenced licensed must no noncommercial not only "
    "permission permitted prohibited redistribution released shall spdx this unless use used you"
).split()

_COPYRIGHT_SIGN_PATTERN = r"(?:\(c\)|©)"
_NOT_TERM_LOOKAHEAD = rf"(?!all\h+rights|[^\p{{L}}\s]*+(?:non-)?(?:{'|'.join(LICENCE_TERM_WORDS)})(?![\p{{L}}\p{{N}}@]))"
# A word in a name consumes a trailing full stop only if it is an initial or an abbreviation in the middle of the name.
_NAME_WORD_PATTERN = (
    rf"{_NOT_TERM_LOOKAHEAD}(?:(?:(?:\p{{L}}\.-?)++|(?:dr|prof|st)\.)(?=\h)|(?:co|corp|inc|jr|ltd)\.(?=\h++(?:[<(&]|and\h|ltd))"
    r"|(?:[^\s.;!]|\.(?=\S))++)"
)
# Matches a copyright notice in lowercased text: the years and holder up to the end of the sentence or line, plus an
# optional trailing "all rights reserved".
COPYRIGHT_NOTICE_PATTERN = (
    rf"(?=[c(©])(?:copyright(?=[\h:]*+(?:{_COPYRIGHT_SIGN_PATTERN}|\d|[<\[{{]))|(?<![\p{{L}},]\h)copyright\h*+:"
    r"|©|\(c\)(?=\h*+(?:\d{4}|copyright)))"
    rf"(?:[\h:,\d–-]|{_COPYRIGHT_SIGN_PATTERN})*+(?:\h*+{_NAME_WORD_PATTERN}){{0,16}}+(?:[^\p{{L}}\p{{N}}]*+all\s++rights\s++reserved)?"
)

# Matches the three places where BSD-style licences name their holder, in text with spaces removed. Each group
# captures the preceding words so that the replacement can keep them.
HOLDER_NAME_PATTERN = (
    "(neitherthename).{1,100}?(?=contributorsmaybeusedtoendorse)"
    "|(softwareisprovidedby).{1,80}?(?=asisandany)"
    "|(innoeventshall).{1,80}?(?=beliableforany)"
)


def canonicalize_text(text: ColumnOrName) -> Column:
    """Reduce text to lowercase letters and digits, removing copyright notices and holders and normalizing spelling.

    Whitespace is also removed, so "non-commercial", "non commercial" and a word broken across lines compare equal.
    """
    cleaned = F.regexp_replace(F.lower(text), COPYRIGHT_NOTICE_PATTERN, " ")
    cleaned = F.regexp_replace(
        cleaned, r"copyright[^\p{L}\p{N}]++owner", "copyright holder"
    )
    words = F.split(F.replace(cleaned, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]++")
    variants = literal_array(EQUIVALENT_SPELLINGS)
    spelling_map = F.map_from_arrays(
        variants, literal_array(EQUIVALENT_SPELLINGS.values())
    )

    def normalize_and_join(tokens: Column) -> Column:
        normalized = F.transform(
            tokens, lambda word: F.coalesce(F.try_element_at(spelling_map, word), word)
        )
        return F.array_join(
            F.when(F.arrays_overlap(tokens, variants), normalized).otherwise(tokens), ""
        )

    return F.regexp_replace(
        bind_once(words, normalize_and_join), HOLDER_NAME_PATTERN, "$1$2$3"
    )


def canonical_digest(text: ColumnOrName) -> Column:
    """Return the hex SHA-256 digest of the canonicalized text."""
    return F.sha2(canonicalize_text(text), 256)


def build_licence_catalogue(texts: DataFrame) -> DataFrame:
    """Build a (`digest`, `licence`) catalogue from a DataFrame of (`licence`, `text`), skipping blank texts."""
    canonical = texts.select(
        "licence", prevent_inlining(canonicalize_text("text")).alias("form")
    ).filter("form != ''")
    return canonical.select(F.sha2("form", 256).alias("digest"), "licence")


def _create_licence_df(
    spark: SparkSession, entries: Iterable[tuple[str, str]], value_col: str
) -> DataFrame:
    pairs = F.from_json(F.lit(json.dumps(list(entries))), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    return pairs_df.select(
        F.col("pair")[0].alias("licence"), F.col("pair")[1].alias(value_col)
    )


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue of common licences, their standard headers and one-line notices."""
    texts = _create_licence_df(spark, licence_catalogue.iter_licence_texts(), "text")
    digests = _create_licence_df(spark, licence_catalogue.LONG_TEXT_DIGESTS, "digest")
    return build_licence_catalogue(texts).unionByName(digests)


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences in `docs` (`doc_id`, `text`), returning `digest`, `licence` and `notices` for each `doc_id`.

    `licence` is the licence that matches the entire text. If there is none, `notices` lists the licences that match
    individual lines or paragraphs, sorted by name. The built-in catalogue is broadcast; for a custom one from
    `build_licence_catalogue`, Spark chooses the join strategy based on its size.

    Null or empty text matches nothing. If the catalogue has several names for a text, `licence` is the first in
    alphabetical order. Rows with the same id, or a null id, are aggregated into one row with their minimum digest.
    Text is never truncated. Empty input produces empty output, and other columns are ignored.
    """
    catalogue = (
        F.broadcast(load_builtin_catalogue(docs.sparkSession))
        if catalogue is None
        else catalogue
    )
    texts = docs.select("doc_id", prevent_inlining(sanitize_text("text")).alias("text"))
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*+\n")
    lines = F.split("text", "\n")
    segments = F.array_distinct(F.concat(F.array("text"), paragraphs, lines))
    segments = texts.select("doc_id", F.posexplode(segments).alias("place", "unit"))
    digest = prevent_inlining(canonical_digest("unit")).alias("digest")
    digests = segments.select("doc_id", F.expr("place = 0").alias("entire"), digest)
    joined = digests.join(
        catalogue.select("digest", "licence"), "digest", "left"
    ).filter("entire OR licence IS NOT NULL")
    reports = joined.groupBy("doc_id").agg(
        F.expr("min(digest) FILTER (WHERE entire)").alias("digest"),
        F.expr("min(licence) FILTER (WHERE entire)").alias("licence"),
        F.expr("array_sort(collect_set(licence) FILTER (WHERE NOT entire))").alias(
            "notices"
        ),
    )
    return reports.withColumn(
        "notices", F.expr("if(licence IS NULL, notices, array())")
    )
