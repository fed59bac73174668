"""Count BPE tokens without materializing the token ids."""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct

from tillwise.execution import spread
from tillwise.llm.columns import text_or_empty, with_struct_fields
from tillwise.llm.vocabularies import SavedTokenizer
from tillwise.llm.words import WordCache, iter_text_blocks
from tillwise.tasks import make_arrow_udf

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add each full text's UTF-8 size as ``n_bytes`` and byte-level BPE count as ``n_tokens``.

    Counts match the ``tokenizers`` library without BOS or EOS tokens; a special token in the text
    counts as one. Null and empty texts count as 0. A word of n bytes takes O(n log n) time at any
    length. All rows are preserved, including duplicates. Existing ``n_bytes`` and ``n_tokens``
    columns are overwritten, and other columns pass through.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            yield pa.array(counter.value.count(texts))

    text_expr = text_or_empty(text)
    counts = struct(
        octet_length(text_expr).cast("bigint").alias("n_bytes"),
        make_arrow_udf(count_tokens, "bigint")(text_expr).alias("n_tokens"),
    )
    return with_struct_fields(spread(docs), counts)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    The symbols form a doubly linked list. The heap may hold stale entries invalidated by an earlier
    merge; these are skipped because their rank no longer matches the pair at their position.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The empty string is a sentinel after the last symbol and, at index -1, before the first.
    symbols = [*symbols, ""]
    next_pos = [*range(1, len(symbols)), 0]
    prev_pos = list(range(-1, len(symbols) - 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_pos[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left], symbols[right] = symbols[left] + symbols[right], ""
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], left):
            rank = get_rank((symbols[pos], symbols[next_pos[pos]]))
            if rank is not None:
                heappush(heap, (rank, pos))
    return n_merges


class TokenCounter:
    """Counts tokens from merge ranks, using the saved tokenizer only to normalize and split text."""

    def __init__(self, path: str) -> None:
        self._tokenizer = SavedTokenizer(path)
        config = json.loads(self._tokenizer.definition)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or not self._tokenizer.has_plain_added_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        longest_first = sorted(self._tokenizer.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._cache = WordCache(pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._tokenizer.words(texts)
        return words.totals(
            self._cache.get(
                words.distinct, lambda uncached: map(self._count_word, uncached)
            )
        )

    def _count_word(self, word: bytes) -> int:
        tokenizer = self._tokenizer.library
        normalizer = tokenizer.normalizer
        segments = self._special.split(word.decode(errors="replace"))
        n_tokens = len(segments) - 1
        for segment in segments:
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized):
                symbols = list(piece)
                symbols[-1] += self._word_end
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens
