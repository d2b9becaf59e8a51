"""DuckDB SQL equivalent of the word count job."""

WORD_COUNTS = r"""
WITH cleaned AS (SELECT lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\v\f\r]', '', 'g')) AS text FROM documents),
words AS (SELECT unnest(regexp_extract_all(text, '[a-z0-9]+')) AS word FROM cleaned),
counts AS (
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS place
    FROM words GROUP BY word)
SELECT word, occurrences, CASE WHEN place <= 15 THEN place::INT END AS top_place FROM counts"""
