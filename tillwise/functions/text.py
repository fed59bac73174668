"""Column expressions for splitting catalogue text into words and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    zip_with,
)

# Removed before WordPiece: U+FFFD and control, format and private-use chars except tab, LF and CR.
INVISIBLE_CHAR_PATTERN = r"[\x{FFFD}\p{Cf}\p{Co}[\p{Cc}&&[^\t\n\r]]]"
# Characters treated as separate words: punctuation, ASCII symbols and CJK ideographs.
STANDALONE_CHARS = r"\p{P}\p{Punct}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
TOKENIZER_WORD_PATTERN = (
    rf"[^{STANDALONE_CHARS}\p{{IsWhite_Space}}]++|[{STANDALONE_CHARS}]"
)
# The vectorizer's token pattern: two or more letters, numbers or underscores.
TERM_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def tokenizer_words(text: Column) -> Column:
    """Pre-tokenize ``text`` for WordPiece, keeping case and accents. Null gives an empty array."""
    cleaned = regexp_replace(coalesce(text, lit("")), INVISIBLE_CHAR_PATTERN, "")
    return regexp_extract_all(cleaned, lit(TOKENIZER_WORD_PATTERN), 0)


def term_words(document: Column) -> Column:
    """Extract a document's lowercased words, dropping subword markers and single characters."""
    return regexp_extract_all(lower(document), lit(TERM_WORD_PATTERN), 0)


def longest_word(term: Column) -> Column:
    """Return an n-gram's longest word in bytes. Ties go to the word that sorts last."""
    sort_keys = transform(
        split(term, " "), lambda w: struct(octet_length(w), w.alias("word"))
    )
    return array_max(sort_keys)["word"]


def word_ngrams(words: Column, max_n: int = 3) -> Column:
    """Return all space-joined n-grams of 1 to ``max_n`` words, including duplicates."""
    ngrams = [words]
    for offset in range(1, max_n):
        next_words = F.slice(words, offset + 1, size(words))
        ngrams.append(
            zip_with(
                ngrams[-1],
                next_words,
                lambda ngram, word: concat(ngram, lit(" "), word),
            )
        )
    return array_compact(concat(*ngrams))
