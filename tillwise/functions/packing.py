"""Pack arrays into one compressed payload, which shuffles far fewer bytes than separate rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwise.functions import blocks

TERMS_PER_CHUNK = 1 << 19
_SIZE_HEADER_BYTES = 4


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables with a bounded number of ``terms``, each sorted by ``id``."""
    buffered, size = [], 0
    for batch in batches:
        buffered.append(batch)
        size += max(len(batch["terms"].flatten()), batch.num_rows)
        if size >= TERMS_PER_CHUNK:
            yield pa.Table.from_batches(buffered).sort_by("id")
            buffered, size = [], 0
    if size:
        yield pa.Table.from_batches(buffered).sort_by("id")


def serialize_arrays(arrays: dict[str, np.ndarray | pa.Array]) -> bytes:
    batch = pa.record_batch(
        {n: blocks.from_ragged([len(a)], a) for n, a in arrays.items()}
    )
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    # Compress again: Arrow leaves its headers uncompressed, and with many buckets they make up
    # much of each payload.
    body = sink.getvalue()
    return body.size.to_bytes(_SIZE_HEADER_BYTES, "little") + pa.compress(
        body, "zstd", asbytes=True
    )


def deserialize_payloads(payloads: pa.ChunkedArray) -> pa.Table:
    """Decode each :func:`serialize_arrays` payload into one row with a list column per array."""
    return pa.concat_tables(
        _deserialize_payload(payload.as_buffer()) for payload in payloads
    )


def _deserialize_payload(payload: pa.Buffer) -> pa.Table:
    size = int.from_bytes(payload[:_SIZE_HEADER_BYTES], "little")
    return pa.ipc.open_stream(
        pa.decompress(payload[_SIZE_HEADER_BYTES:], size, "zstd")
    ).read_all()


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle integers: all their first bytes, then all their second bytes, and so on.

    Unused high-order bytes form runs that compress well.
    """
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.ravel()


def from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes.reshape(8, -1).T.ravel().view("<i8")


def flat(table: pa.Table, column_name: str) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return blocks.to_ragged(table[column_name])[1].to_numpy()
