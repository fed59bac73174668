"""The vectorizer's vocabulary join for large catalogues, without exploding terms into rows.

Each chunk of products sends one lookup request per vocabulary bucket with its distinct terms in
that bucket, and builds its vectors from the responses. Even a term that occurs in every product
therefore does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.execution import get_input_bytes, estimate_task_count
from tillwise.functions import blocks
from tillwise.functions.packing import (
    chunks,
    flat,
    deserialize_payloads,
    serialize_arrays,
)
from tillwise.tasks import map_groups, map_partitions

BYTES_PER_BUCKET = 8 << 20
# A prime, so that the chunks of neighbouring partitions start in different tasks.
_BUCKET_STRIDE = 7_919
_BATCHES_PER_PACK = 16
_ENTRY_COLUMNS = ("term", "label", "df", "weight")
_RESPONSE_SCHEMA = "task int, chunk bigint, parcel binary, products binary"


def build_unit_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build L2-normalized ``(id, terms, dfs, weights)`` vectors from term counts.

    ``vocabulary`` has the columns ``(term, label, df, weight)``. ``counts`` has one row per product
    and must be materialized, so that a retried task produces the same chunks.
    """
    input_bytes = get_input_bytes(counts) + get_input_bytes(vocabulary)
    num_tasks = max(estimate_task_count(counts), ceil(input_bytes / BYTES_PER_BUCKET))
    products = counts.selectExpr(
        "product_id AS id",
        "counts.term AS terms",
        "counts.term_count AS counts",
        f"transform(counts.term, term -> pmod(hash(term), {num_tasks})) AS buckets",
    )
    requests = map_partitions(
        products,
        partial(_build_lookup_requests, num_tasks),
        f"{_RESPONSE_SCHEMA}, home int",
    )
    bucketed_vocab = vocabulary.selectExpr(
        "*", f"pmod(hash(term), {num_tasks}) AS task"
    )
    entries = map_partitions(
        bucketed_vocab, _pack_vocabulary, "task int, entries binary"
    )
    combined = requests.unionByName(entries, allowMissingColumns=True)
    empty_payload = serialize_arrays(
        {f.name: pa.array([], f.type) for f in to_arrow_schema(vocabulary.schema)}
    )
    responses = map_groups(
        combined, num_tasks, [], partial(_answer, empty_payload), _RESPONSE_SCHEMA
    )
    key_fields = f"id {dict(products.dtypes)['id']}, terms array<{dict(bucketed_vocab.dtypes)['label']}>"
    schema = f"{key_fields}, dfs array<bigint>, weights array<double>"
    return map_groups(responses, num_tasks, ["chunk"], _assemble_vectors, schema)


def _build_lookup_requests(
    tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct terms as one lookup request per bucket.

    The chunk's products reference the terms by position and are attached to the first request.
    """
    partition_id = TaskContext.get().partitionId()
    for chunk_index, rows in enumerate(chunks(batches)):
        reply_task = (partition_id * _BUCKET_STRIDE + chunk_index) % tasks
        lengths, terms = blocks.to_ragged(rows["terms"])
        encoded = terms.dictionary_encode()
        codes, distinct_terms = encoded.indices.to_numpy(), encoded.dictionary
        buckets = np.zeros(len(distinct_terms), dtype=np.int32)
        buckets[codes] = flat(rows, "buckets")
        order = _sort_indices(buckets, distinct_terms)
        positions = np.argsort(order).astype(np.int32)[codes]
        products = {
            "id": rows["id"].combine_chunks(),
            "lengths": lengths,
            "places": positions,
        }
        products = serialize_arrays(products | {"counts": flat(rows, "counts")})
        requests = {reply_task: order[:0]} | blocks.grouped(buckets[order], order)
        yield pa.record_batch(
            {
                "task": pa.array(list(requests), pa.int32()),
                "chunk": np.full(len(requests), (partition_id << 32) + chunk_index),
                "parcel": [
                    serialize_arrays({"terms": distinct_terms.take(indices)})
                    for indices in requests.values()
                ],
                "products": [
                    products if bucket == reply_task else None for bucket in requests
                ],
                "home": np.full(len(requests), reply_task, dtype=np.int32),
            }
        )


def _pack_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize vocabulary rows into per-bucket payloads, sorted by term to compress well."""
    while buffered := list(islice(batches, _BATCHES_PER_PACK)):
        rows = pa.Table.from_batches(buffered).sort_by("term")
        for task, indices in blocks.grouped(
            rows["task"].to_numpy(), np.arange(len(rows))
        ).items():
            payload = serialize_arrays(
                {
                    name: rows[name].take(indices).combine_chunks()
                    for name in _ENTRY_COLUMNS
                }
            )
            yield pa.record_batch(
                {"task": pa.array([task], pa.int32()), "entries": [payload]}
            )


def _answer(nothing: bytes, rows: pa.Table) -> Iterator[pa.Table]:
    """Look up the requested terms in one vocabulary bucket and yield the matching entries.

    ``nothing`` is the empty payload used when the bucket has no vocabulary entries.
    """
    requests = rows.filter(rows["chunk"].is_valid())
    if not requests.num_rows:
        return
    vocabulary = deserialize_payloads(
        rows["entries"].drop_null() or pa.array([nothing])
    )
    entries = {name: blocks.to_ragged(vocabulary[name])[1] for name in _ENTRY_COLUMNS}
    lengths, terms = blocks.to_ragged(deserialize_payloads(requests["parcel"])["terms"])
    positions = pc.index_in(terms, entries.pop("term"))
    bucket = requests["task"].to_numpy()[:1]
    responses = []
    for start, length in zip(blocks.lengths_to_offsets(lengths), lengths):
        request_positions = positions.slice(start, length)
        matched = {
            name: values.take(request_positions.drop_null())
            for name, values in entries.items()
        }
        responses.append(
            serialize_arrays(
                {"bucket": bucket, "is_known": request_positions.is_valid()} | matched
            )
        )
    yield pa.table(
        {"task": requests["home"], "chunk": requests["chunk"]}
        | {"parcel": responses, "products": requests["products"]}
    )


def _assemble_vectors(rows: pa.Table) -> Iterator[pa.Table]:
    products = deserialize_payloads(rows["products"].drop_null())
    responses = deserialize_payloads(rows["parcel"])
    responses = responses.take(flat(responses, "bucket").argsort())
    ids = blocks.to_ragged(products["id"])[1]
    labels = blocks.to_ragged(responses["label"])[1]
    is_known = blocks.to_ragged(responses["is_known"])[1].to_numpy(zero_copy_only=False)
    positions = flat(products, "places")
    doc_freqs = flat(responses, "df")
    known_entries = np.flatnonzero(is_known[positions])
    row_indices = np.repeat(np.arange(len(ids)), flat(products, "lengths"))[
        known_entries
    ]
    terms = np.cumsum(is_known)[positions[known_entries]] - 1
    order = np.argsort(
        (row_indices << 32) + np.argsort(_sort_indices(doc_freqs, labels))[terms]
    )
    terms = terms[order]
    raw_weights = (
        flat(products, "counts")[known_entries[order]]
        * flat(responses, "weight")[terms]
    )
    # Summing in this fixed order gives identical documents bitwise-identical weights.
    weights = (
        raw_weights
        / np.sqrt(np.bincount(row_indices, raw_weights * raw_weights))[row_indices]
    )
    lengths = np.bincount(row_indices, minlength=len(ids))
    entries = {"terms": labels.take(terms), "dfs": doc_freqs[terms], "weights": weights}
    yield pa.table(
        {"id": ids} | {c: blocks.from_ragged(lengths, v) for c, v in entries.items()}
    )


def _sort_indices(first: np.ndarray, second: pa.Array) -> np.ndarray:
    keys = pa.record_batch({"first": first, "second": second})
    return pc.sort_indices(
        keys, [(name, "ascending") for name in keys.schema.names]
    ).to_numpy()
