"""Hierarchical sequence packing of documents into training windows of several context lengths.

Short documents go into short windows, where attention is cheap, and long ones stay intact in long
windows (based on Yao et al., 2025, "Hierarchical Balance Packing").
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.columns import text_or_empty
from tillwise.llm.words import iter_text_blocks
from tillwise.tasks import map_partitions

CONTEXT_LENGTHS = (512, 1024, 2048, 4096)
TOKENS_PER_STEP = 32_768
MIN_SHARD_DOCUMENTS = 2_048
MAX_SHARD_DOCUMENTS = 262_144
POOL_TOKENS = 4_000_000
_PIECES_PER_BATCH = 256
_PIECE_SCHEMA = (
    "start bigint, length bigint, doc_tokens bigint, token_ids binary,"
    " sequence_id bigint, offset bigint, context int, step_id bigint"
)


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of UTF-8 texts as 32-bit token IDs."""


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    contexts: Sequence[int] = CONTEXT_LENGTHS,
    step_tokens: int = TOKENS_PER_STEP,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Pack documents into training windows and return one row per document piece.

    Each document is tokenized and terminated with ``end_id``. A piece has the document's ``key``
    and ``doc_tokens``, its ``start`` and ``length`` in the document, its ``token_ids`` as
    little-endian 32-bit integers, and its ``offset`` in window ``sequence_id`` of size ``context``.
    Windows with the same ``step_id`` have the same size and a similar attention cost, and total
    ``step_tokens`` tokens; a shard's last step of each size may have fewer.

    A single shuffle partitions the documents into shards by a seeded hash. It doubles as the
    training shuffle and makes the result independent of row order and file layout. Every window is
    full, except for at most one of the smallest size per shard.

    A null or empty text becomes a single-token document. Rows with null or duplicate keys are
    packed as separate documents. Other columns are ignored. Empty input produces empty output.
    """
    contexts = sorted(set(contexts))
    if not contexts or contexts[0] < 1 or step_tokens < contexts[-1]:
        raise ValueError("contexts must be positive, and a step must hold the longest")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    rows = docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    ddl = f"key {rows.schema['key'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    pool_tokens = POOL_TOKENS

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in filter(len, batches):
            packer = packer or _Packer(
                contexts, step_tokens, batch["shard"][0].as_py() << 32
            )
            for doc_key, ids in zip(
                batch["key"].to_pylist(),
                _iter_token_ids(batch["text"], broadcast_encoder.value),
            ):
                packer.add(doc_key, np.append(ids, end_id).astype("<u4"))
                if packer.waiting_tokens >= pool_tokens:
                    yield from _to_batches(packer.drain(final=False), schema)
        if packer:
            yield from _to_batches(packer.drain(final=True), schema)

    num_shards = _shard_count(rows.count())
    rows = rows.withColumn("draw", xxhash64(lit(seed), "key", "text"))
    rows = rows.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
    partitioned = rows.repartitionById(num_shards, "shard").sortWithinPartitions("draw")
    return map_partitions(partitioned, pack_shard, ddl).withColumnRenamed("key", key)


def assemble_windows(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per window, with padded ``token_ids`` and attention mask ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    windows = pieces.groupBy("sequence_id", "context", "step_id").agg(
        sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * col("context"), lit(pad_id.to_bytes(4, "little")))
    output_cols = {"lengths": col("pieces.length"), "token_ids": padded}
    return windows.withColumns(output_cols).drop("pieces")


def _shard_count(num_docs: int) -> int:
    """Return the shard count, using square-root scaling to limit both shard size and count."""
    shard_size = min(max(16 * num_docs**0.5, MIN_SHARD_DOCUMENTS), MAX_SHARD_DOCUMENTS)
    return max(1, ceil(num_docs / shard_size))


def _iter_token_ids(texts: pa.Array, encoder: Encoder) -> Iterator[np.ndarray]:
    for encoded in map(encoder.encode, iter_text_blocks([texts])):
        yield from np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows), schema.types)), schema=schema
        )


@dataclass(frozen=True, slots=True)
class _Span:
    """The ``[start, stop)`` slice of a document's token IDs."""

    key: object
    ids: np.ndarray
    start: int
    stop: int

    def __len__(self) -> int:
        return self.stop - self.start

    def split(self, length: int) -> tuple["_Span", "_Span"]:
        split_at = self.start + length
        return _Span(self.key, self.ids, self.start, split_at), _Span(
            self.key, self.ids, split_at, self.stop
        )


class _Packer:
    """Packs one shard using a bounded buffer of documents.

    Buffered spans are sorted by length, so each tier is a contiguous range of the list: the spans
    that fit its context length but not the next smaller one.
    """

    def __init__(
        self, contexts: Sequence[int], step_tokens: int, first_id: int
    ) -> None:
        self._contexts = contexts
        self._step_tokens = step_tokens
        self._sequence_ids = count(first_id)
        self._step_ids = count(first_id)
        self._windows: dict[int, list[list[_Span]]] = {
            context: [] for context in contexts
        }
        self._waiting: list[_Span] = []
        self.waiting_tokens = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        max_context = self._contexts[-1]
        for start in range(0, len(ids), max_context):
            self._waiting.append(
                _Span(key, ids, start, min(start + max_context, len(ids)))
            )
        self.waiting_tokens += len(ids)

    def drain(self, final: bool) -> Iterator[tuple]:
        """Pack tiers longest first. Partial windows and steps stay buffered unless ``final``."""
        self._waiting.sort(key=len)
        for smaller_context, context in reversed(
            list(zip([0, *self._contexts], self._contexts))
        ):
            while (
                self.waiting_tokens >= context
                and len(self._waiting[-1]) > smaller_context
            ):
                self._windows[context].append(self._fill(context))
        if final and self._waiting:
            self._windows[self._contexts[0]].append(self._fill(self.waiting_tokens))
        for context in self._contexts:
            yield from self._steps(context, final)

    def _fill(self, capacity: int) -> list[_Span]:
        """Greedily fill a window with the longest spans that fit, using shorter tiers for gaps.

        If none fits, split the shortest span. Its remainder is still the shortest, so one document
        fills many gaps and the others stay intact.
        """
        window = []
        self.waiting_tokens -= capacity
        while capacity:
            num_fitting = bisect_right(self._waiting, capacity, key=len)
            if num_fitting:
                span = self._waiting.pop(num_fitting - 1)
            else:
                span, self._waiting[0] = self._waiting[0].split(capacity)
            window.append(span)
            capacity -= len(span)
        return window

    def _steps(self, context: int, final: bool) -> Iterator[tuple]:
        """Group windows of similar attention cost into steps to avoid straggler devices."""
        windows = self._windows[context]
        windows_per_step = self._step_tokens // context
        num_ready = (
            len(windows)
            if final
            else len(windows) // windows_per_step * windows_per_step
        )
        by_cost = sorted(
            windows[:num_ready], key=lambda spans: sum(len(span) ** 2 for span in spans)
        )
        del windows[:num_ready]
        for start in range(0, num_ready, windows_per_step):
            step_id = next(self._step_ids)
            for window in by_cost[start : start + windows_per_step]:
                sequence_id, offset = next(self._sequence_ids), 0
                for span in window:
                    ids = span.ids[span.start : span.stop].tobytes()
                    piece = span.key, span.start, len(span), len(span.ids), ids
                    yield *piece, sequence_id, offset, context, step_id
                    offset += len(span)
