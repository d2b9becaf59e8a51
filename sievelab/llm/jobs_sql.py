"""DuckDB reference queries that independently verify the exactly reproducible parts of the training-data jobs."""

BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS run
    FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

LATIN_WORDS_SQL = r"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
"""

# Reads from `occurrences`. Finds words at edit distance 1 by joining on single-character deletions, without a trie.
VARIANTS_FROM_OCCURRENCES_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), gapped AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS remains
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM gapped a JOIN gapped b USING (place, remains) WHERE a.word != b.word
    UNION SELECT word, remains FROM gapped WHERE remains IN (SELECT word FROM words)
    UNION SELECT remains, word FROM gapped WHERE remains IN (SELECT word FROM words)
), near AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS commonest, max(n) AS most
    FROM pairs JOIN words ON words.word = other GROUP BY pairs.word
), forms AS MATERIALIZED (
    SELECT word, if(most >= 2 * n, commonest, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)
), chains AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = chains.next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
"""

SPELLING_VARIANTS_SQL = f"WITH occurrences AS ({LATIN_WORDS_SQL}) SELECT * FROM ({VARIANTS_FROM_OCCURRENCES_SQL})"
