"""DuckDB SQL for the text queries. Names ending in ``_CTES`` are fragments of a WITH clause."""

from tillwise.queries.catalog_sql import UPDATED_CATALOG

_SINGLE_CHAR_WORD_CLASS = r"\p{P}[:punct:]\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"

# Splits the "text" column into words.
WORDS = rf"""
regexp_extract_all(
    regexp_replace(regexp_replace(text, '[\t\n\r]', ' ', 'g'),
                   '[\x{{FFFD}}\p{{Cc}}\p{{Cf}}\p{{Co}}]', '', 'g'),
    '[{_SINGLE_CHAR_WORD_CLASS}]|[^{_SINGLE_CHAR_WORD_CLASS}\p{{Z}}]+')
"""

# Requires a CTE named "listings".
TERM_CTES = rf"""
title_words AS (
    SELECT product_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT product_id, title AS text, {WORDS} AS words FROM listings)),
word_starts AS (
    SELECT word, unnest(range(length(word))) AS start
    FROM (SELECT DISTINCT word FROM title_words WHERE length(word) <= 100)),
longest AS MATERIALIZED (
    SELECT word, start, max(stop) AS stop, arg_max(token, stop) AS token
    FROM (SELECT *, unnest(range(start + 1, length(word) + 1)) AS stop FROM word_starts)
    JOIN wordpiece_vocab ON token = if(start > 0, '##', '') || word[start + 1:stop]
    GROUP BY word, start),
covered(word, stop, pieces) AS (
    SELECT word, stop, [token] FROM longest WHERE start = 0
    UNION ALL
    SELECT l.word, l.stop, list_append(pieces, token)
    FROM covered c JOIN longest l ON l.word = c.word AND l.start = c.stop),
title_pieces AS (
    SELECT product_id, word_no, unnest(coalesce(pieces, ['[UNK]'])) AS token,
           generate_subscripts(coalesce(pieces, ['[UNK]']), 1) AS piece_no
    FROM title_words LEFT JOIN (FROM covered WHERE stop = length(word)) USING (word)),
encoded AS (
    SELECT product_id, coalesce(tokens, []) AS tokens, coalesce(token_ids, []) AS token_ids,
           coalesce(array_to_string(tokens, ' '), '') AS title_tokens, category1, category2
    FROM listings LEFT JOIN (
        SELECT product_id, list(token ORDER BY word_no, piece_no) AS tokens,
               list(token_id ORDER BY word_no, piece_no) AS token_ids
        FROM title_pieces LEFT JOIN wordpiece_vocab USING (token) GROUP BY product_id
    ) USING (product_id)),
texts AS (
    SELECT product_id, concat(title_tokens, ' ', category1, ' ', category2) AS document
    FROM encoded),
term_words AS (
    SELECT product_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(lower(document), '[\p{{L}}\p{{N}}_]{{2,}}') AS words
          FROM texts)),
ngrams AS (
    SELECT product_id, unnest(list_filter(runs, lambda run: run IS NOT NULL)) AS term
    FROM (SELECT product_id,
                 [word, word || ' ' || lead(word) OVER w,
                  word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w] AS runs
          FROM term_words WINDOW w AS (PARTITION BY product_id ORDER BY word_no))),
counts AS MATERIALIZED (SELECT product_id, term, count(*) AS term_count FROM ngrams GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM listings)) / (1 + df)) + 1 AS idf
    FROM counts GROUP BY term)
"""

PRODUCT_TERM_CTES = f"listings AS (FROM products), {TERM_CTES}"

# L2-normalizes the "raw" column per product.
L2_NORMALIZED_WEIGHT = (
    "raw / sqrt(sum(raw * raw) OVER (PARTITION BY product_id)) AS weight"
)

TFIDF_CTES = f"""
weights AS MATERIALIZED (
    SELECT product_id, term, {L2_NORMALIZED_WEIGHT}
    FROM (SELECT *, term_count * idf AS raw FROM counts JOIN vocabulary USING (term)))
"""

_CORPUS_TEXTS = (
    "SELECT product_id, unnest([title, category1, category2]) AS text FROM products"
)

CORPUS_LINES = rf"""
SELECT regexp_replace(text, '[\r\n]', ' ', 'g') AS line FROM ({_CORPUS_TEXTS}) WHERE text IS NOT NULL
"""

WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT product_id) AS products
FROM (SELECT product_id, unnest({WORDS}) AS word FROM ({_CORPUS_TEXTS})) GROUP BY word
"""

WORDPIECE_ENCODINGS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES} SELECT product_id, tokens, token_ids, title_tokens FROM encoded
"""

JOINED_TOKENS = (
    f"WITH RECURSIVE {PRODUCT_TERM_CTES} SELECT product_id, title_tokens FROM encoded"
)

DOCUMENTS = f"WITH RECURSIVE {PRODUCT_TERM_CTES} SELECT * FROM texts"

TERM_OCCURRENCES = f"WITH RECURSIVE {PRODUCT_TERM_CTES} SELECT * FROM ngrams"

TERM_COUNTS = f"WITH RECURSIVE {PRODUCT_TERM_CTES} SELECT * FROM counts"

TERM_VOCABULARY = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, df, idf FROM vocabulary
"""

TFIDF_WEIGHTS = (
    f"WITH RECURSIVE {PRODUCT_TERM_CTES}, {TFIDF_CTES} SELECT * FROM weights"
)

UPDATED_DOCUMENT_FREQUENCIES = f"""
WITH RECURSIVE listings AS (FROM ({UPDATED_CATALOG})), {TERM_CTES} SELECT * FROM vocabulary
"""
