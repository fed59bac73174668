"""Exact subword merge training (Sennrich et al., 2016) in a few passes over the word counts.

The standard algorithm merges the most frequent pair one at a time, which would take a Spark job
per token. However, a merge never creates a pair more frequent than the pairs it came from. So while
the top count exceeds a threshold, no merge occurs where the current pair count is at or below it.

Each pass therefore counts pairs, splits words at the pairs below a threshold, and aggregates
identical fragments. The threshold is chosen so that the distinct fragments fit a fixed size budget,
and they alone determine every merge down to the threshold. These merges are then applied to the
words before the next pass.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, posexplode, split
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.frames import with_column_evaluated_once
from tillwise.tasks import make_arrow_udf
from tillwise.workspace import IterationCheckpoint, materialize

Pair = tuple[str, str]

MAX_FRAGMENT_SYMBOLS = 400_000
_SYMBOLS_TYPE = pa.list_(pa.string())


@dataclass(frozen=True)
class TrainingSettings:
    vocab_size: int = 25_000
    min_frequency: int = 2
    alphabet_size: int = 1_000


def merge_pair(pair: Pair, continuation: str) -> str:
    return pair[0] + pair[1].removeprefix(continuation)


class _LinkedSymbols:
    """Doubly linked list of symbols whose positions are stable across merges. None marks a gap."""

    def __init__(self, symbols: Sequence[str | None]):
        # Two trailing sentinels are the neighbours of the last symbol and, at index -1, the first.
        self.symbols = [*symbols, None, None]
        self.after = [*range(1, len(self.symbols)), -1]
        self.before = list(range(-1, len(self.symbols) - 1))

    def pair(self, pos: int) -> tuple[str | None, str | None]:
        return self.symbols[pos], self.symbols[self.after[pos]]

    def fuse(self, pos: int, token: str) -> None:
        next_pos = self.after[pos]
        self.symbols[pos], self.symbols[next_pos] = token, None
        self.after[pos] = self.after[next_pos]
        self.before[self.after[pos]] = pos

    def __iter__(self) -> Iterator[str | None]:
        pos = 0
        while pos < len(self.symbols) - 2:
            yield self.symbols[pos]
            pos = self.after[pos]


def apply_merges(
    symbols: Sequence, ranks: Mapping[Pair, int], continuation: str = ""
) -> list:
    """Merge adjacent symbols, lowest rank then leftmost first, until no pair is in ``ranks``."""
    linked = _LinkedSymbols(symbols)
    heap = sorted(
        (ranks[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in ranks
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks.get(pair := linked.pair(pos)) == rank:
            linked.fuse(pos, merge_pair(pair, continuation))
            for neighbour in (linked.before[pos], pos):
                if (pair := linked.pair(neighbour)) in ranks:
                    heapq.heappush(heap, (ranks[pair], neighbour))
    return list(linked)


def learn_vocabulary(
    words: DataFrame,
    special_tokens: Sequence[str],
    continuation: str,
    settings: TrainingSettings,
    max_symbols: int = MAX_FRAGMENT_SYMBOLS,
) -> tuple[list[str], list[Pair]]:
    """Learn tokens and ranked merges from a DataFrame with one row per ``word`` occurrence.

    Non-initial symbols get the ``continuation`` prefix. Frequency ties are broken in code point
    order, so the result does not depend on partitioning or on ``max_symbols``.
    """
    word_counts = materialize(
        words.groupBy("word").agg(F.count("*").alias("weight")), "words"
    )
    alphabet = _build_alphabet(word_counts, settings.alphabet_size)
    continuation_tokens = [
        continuation + char for char in sorted(alphabet) if alphabet[char]
    ]
    tokens = dict.fromkeys([*special_tokens, *sorted(alphabet), *continuation_tokens])
    merges: list[Pair] = []

    def to_symbols(word: str) -> list[str]:
        chars = ((pos, char) for pos, char in enumerate(word) if char in alphabet)
        return [continuation + char if pos else char for pos, char in chars]

    df = with_column_evaluated_once(
        word_counts, "symbols", _map_column(to_symbols, "word", _SYMBOLS_TYPE)
    ).drop("word")
    top_k = max(1, max_symbols // 4)
    checkpoint = IterationCheckpoint("symbols")
    while len(tokens) < settings.vocab_size:
        df = checkpoint.replace(df.where("size(symbols) > 1"))
        top_pairs = _get_top_pairs(df, top_k + 1, settings.min_frequency)
        if not top_pairs:
            break
        fragments, top_k = _collect_fragments_within_budget(
            df, list(top_pairs)[:top_k], max_symbols
        )
        threshold = max(
            list(top_pairs.values())[top_k:], default=settings.min_frequency - 1
        )
        ranks: dict[Pair, int] = {}
        for pair, count in _greedy_merges(fragments, continuation):
            if (ranks and count <= threshold) or len(tokens) >= settings.vocab_size:
                break
            ranks[pair] = len(ranks)
            tokens[merge_pair(pair, continuation)] = None
        merges += ranks
        if threshold < settings.min_frequency:
            break
        df = _with_merges_applied(df, ranks, continuation)
        top_k = max(1, min(2 * top_k, max_symbols))
    return list(tokens), merges


def _map_column(func: Callable, column: str, return_type: pa.DataType) -> Column:
    """Apply ``func`` to every value of ``column``, one Arrow batch at a time."""

    def map_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], return_type)

    return make_arrow_udf(map_batch, from_arrow_type(return_type))(column)


def _build_alphabet(word_counts: DataFrame, size: int) -> dict[str, bool]:
    """Map each of the most frequent characters to whether it occurs in a non-initial position."""
    chars = word_counts.select(
        "weight", posexplode(split("word", "")).alias("place", "letter")
    )
    totals = chars.groupBy("letter").agg(
        F.sum("weight").alias("total"), (F.max("place") > 0).alias("inner")
    )
    top = totals.orderBy(desc("total"), "letter").take(size)
    return {row["letter"]: row["inner"] for row in top}


def _get_top_pairs(df: DataFrame, limit: int, min_frequency: int) -> dict[Pair, int]:
    """Return the most frequent adjacent pairs and their counts, in descending count order."""
    pairs = df.selectExpr(
        "weight",
        "inline(arrays_zip(symbols, slice(symbols, 2, size(symbols)))) AS (lhs, rhs)",
    )
    pairs = pairs.where("rhs IS NOT NULL")
    totals = pairs.groupBy("lhs", "rhs").agg(F.sum("weight").alias("total"))
    top = totals.where(col("total") >= min_frequency).orderBy(
        desc("total"), "lhs", "rhs"
    )
    rows = top.limit(limit).toArrow().to_pydict()
    return dict(zip(zip(rows["lhs"], rows["rhs"]), rows["total"]))


def _collect_fragments_within_budget(
    df: DataFrame, candidates: list[Pair], max_symbols: int
) -> tuple[pa.Table, int]:
    """Truncate ``candidates`` to fit ``max_symbols``, and return their fragments and pair count."""
    while True:
        fragments = materialize(
            _extract_fragments(df, frozenset(candidates)), "fragments"
        )
        num_symbols = fragments.agg(F.sum(F.size("symbols"))).first()[0]
        if num_symbols <= max_symbols:
            return fragments.toArrow(), len(candidates)
        if len(candidates) == 1:
            # Runs of a single symbol exceed the budget. Merge the top pair without collecting them.
            return pa.table({"symbols": [list(candidates[0])], "weight": [1]}), 0
        candidates = candidates[
            : max(1, int(len(candidates) * min(0.5, max_symbols / num_symbols)))
        ]


def _extract_fragments(df: DataFrame, candidates: frozenset[Pair]) -> DataFrame:
    """Split words at pairs not in ``candidates`` and sum the weights of each distinct fragment."""

    def split_symbols(symbols: list[str]) -> list[list[str]]:
        breaks = [
            pos
            for pos, pair in enumerate(pairwise(symbols), 1)
            if pair not in candidates
        ]
        spans = pairwise([0, *breaks, len(symbols)])
        return [symbols[start:stop] for start, stop in spans if stop - start > 1]

    fragments_col = _map_column(split_symbols, "symbols", pa.list_(_SYMBOLS_TYPE))
    fragments = df.select(explode(fragments_col).alias("symbols"), "weight")
    return fragments.groupBy("symbols").agg(F.sum("weight").alias("weight"))


def _with_merges_applied(
    df: DataFrame, ranks: dict[Pair, int], continuation: str
) -> DataFrame:
    def merge_symbols(symbols: list[str]) -> list[str]:
        return apply_merges(symbols, ranks, continuation)

    return with_column_evaluated_once(
        df, "symbols", _map_column(merge_symbols, "symbols", _SYMBOLS_TYPE)
    )


def _greedy_merges(
    fragments: pa.Table, continuation: str
) -> Iterator[tuple[Pair, int]]:
    """Repeatedly yield the most frequent pair in ``fragments`` with its count, then merge it."""
    symbols, weights = [], []
    for fragment, weight in zip(
        fragments["symbols"].to_pylist(), fragments["weight"].to_pylist()
    ):
        symbols += [*fragment, None]
        weights += [weight] * (len(fragment) + 1)
    linked = _LinkedSymbols(symbols)
    counts: Counter[Pair] = Counter()
    pair_positions: defaultdict[Pair, list[int]] = defaultdict(list)

    def update_counts(positions: Iterable[int], sign: int) -> set[Pair]:
        updated_pairs = set()
        for pos in positions:
            if None not in (pair := linked.pair(pos)):
                counts[pair] += sign * weights[pos]
                pair_positions[pair].append(pos)
                updated_pairs.add(pair)
        return updated_pairs

    heap = sorted(
        (-counts[pair], pair) for pair in update_counts(range(len(weights)), 1)
    )
    while heap:
        neg_count, top_pair = heapq.heappop(heap)
        changed_pairs = {top_pair}
        if counts[top_pair] == -neg_count:
            yield top_pair, counts[top_pair]
            token = merge_pair(top_pair, continuation)
            for pos in sorted(pair_positions.pop(top_pair)):
                if linked.pair(pos) == top_pair:
                    update_counts((linked.before[pos], pos, linked.after[pos]), -1)
                    linked.fuse(pos, token)
                    changed_pairs |= update_counts((linked.before[pos], pos), 1)
        for pair in filter(counts.get, changed_pairs):
            heapq.heappush(heap, (-counts[pair], pair))
