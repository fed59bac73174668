"""Pure-Python reference implementations of the tokenizers, TF-IDF and top-k similarity search."""

import math
import unicodedata
from collections import Counter
from itertools import pairwise

import regex

_STANDALONE_CHARS = (
    r"\p{P}!-/:-@\[-`{-~\p{Unified_Ideograph}\p{InCJKCompatibilityIdeographs}"
)


def wordpiece_words(text):
    text = regex.sub(
        r"(?![\t\n\r])[\N{REPLACEMENT CHARACTER}\p{Cc}\p{Cf}\p{Co}]", "", text or ""
    )
    return regex.findall(
        rf"[{_STANDALONE_CHARS}]|[^{_STANDALONE_CHARS}\p{{White_Space}}]+", text
    )


def bpe_words(text):
    normalized = unicodedata.normalize("NFKC", text or "").replace(" ", "▁")
    return regex.findall(
        "▁[^▁]*",
        (
            normalized
            if normalized.startswith("▁") or not normalized
            else "▁" + normalized
        ),
    )


def wordpiece_tokens(text, vocab):
    def segment(word, prefix):
        for size in range(len(word), 0, -1):
            if prefix + word[:size] in vocab:
                return [prefix + word[:size], *segment(word[size:], "##")]
        return [None] if word else []

    segmentations = (
        segment(word, "") if len(word) <= 100 else [None]
        for word in wordpiece_words(text)
    )
    return [
        token
        for pieces in segmentations
        for token in (["[UNK]"] if None in pieces else pieces)
    ]


def bpe_tokens(text, vocab, ranks):
    tokens = []
    for word in bpe_words(text):
        symbols = [char if char in vocab else None for char in word]
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(symbols)) if p in ranks
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        tokens += [symbol or "<unk>" for symbol in symbols]
    return tokens


def train(
    words, special_tokens, subword_prefix, vocab_size=25_000, alphabet_size=1_000
):
    """Map each token, in order, to its merge pair, recounting affected words after every merge."""
    word_counts = Counter(words)
    char_counts = Counter(char for word in words for char in word)
    alphabet = set(
        sorted(char_counts, key=lambda char: (-char_counts[char], char))[:alphabet_size]
    )
    word_symbols = {
        word: [
            (subword_prefix if pos else "") + char
            for pos, char in enumerate(word)
            if char in alphabet
        ]
        for word in word_counts
    }
    continuation_symbols = {
        symbol for symbols in word_symbols.values() for symbol in symbols
    } - alphabet
    tokens = dict.fromkeys(
        [*special_tokens, *sorted(alphabet), *sorted(continuation_symbols)],
        (None, None),
    )
    pair_counts = Counter(
        pair for word in words for pair in pairwise(word_symbols[word])
    )
    while (
        len(tokens) < vocab_size
        and (max_count := max(pair_counts.values(), default=0)) >= 2
    ):
        left, right = min(
            pair for pair, count in pair_counts.items() if count == max_count
        )
        token = left + right[len(subword_prefix) :]
        tokens.setdefault(token, (left, right))
        for word, symbols in word_symbols.items():
            if left in symbols and right in symbols:
                for pair in pairwise(symbols):
                    pair_counts[pair] -= word_counts[word]
                for pos in range(len(symbols)):
                    if symbols[pos : pos + 2] == [left, right]:
                        symbols[pos : pos + 2] = [token]
                for pair in pairwise(symbols):
                    pair_counts[pair] += word_counts[word]
    return tokens


def build_corpus(products):
    values = (
        row[name] for row in products for name in ("title", "category1", "category2")
    )
    return [regex.sub("[\r\n]", " ", value) for value in values if value is not None]


def tfidf(products, tokenize, use_idf=True):
    """Return each product's L2-normalized vector as a mapping from terms to weights."""
    term_counts = {}
    for row in products:
        parts = [
            *tokenize(row["title"]),
            row["category1"] or "",
            row["category2"] or "",
        ]
        words = regex.findall(r"[\p{L}\p{N}_]{2,}", " ".join(parts).lower())
        ngrams = (
            words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)
        )
        term_counts[row["product_id"]] = Counter(map(" ".join, ngrams))
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    vectors = {}
    for product_id, terms in term_counts.items():
        weights = {
            t: n * (math.log((1 + len(term_counts)) / (1 + doc_freq[t])) + 1)
            for t, n in terms.items()
        }
        weights = weights if use_idf else terms
        norm = math.hypot(*weights.values())
        vectors[product_id] = {term: weight / norm for term, weight in weights.items()}
    return vectors


def dot(left, right):
    return math.fsum(left[term] * right[term] for term in left.keys() & right.keys())


def brute_force_top_k(vectors, k=10):
    """Score all pairs and return the top k per id as (id, rank, other id, score), keeping zeros."""
    rows = []
    for product_id, vector in vectors.items():
        scores = [
            (other_id, dot(vector, other_vector))
            for other_id, other_vector in vectors.items()
            if other_id != product_id
        ]
        scores.sort(key=lambda match: (-round(match[1], 9), match[0]))
        rows += [(product_id, rank, *match) for rank, match in enumerate(scores[:k], 1)]
    return rows
