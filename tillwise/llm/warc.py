"""Read and write WARC files (ISO 28500) as DataFrames of records."""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
)

from tillwise.llm.words import BLOCK_BYTES, to_list
from tillwise.tasks import map_partitions

RECORD_SCHEMA = "file string, position bigint, warc_head string, http_head string, payload binary, error string"
_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.binary(),
    pa.string(),
)
_COLUMN_NAMES = [column.split()[0] for column in RECORD_SCHEMA.split(",")]
_MAGIC = b"WARC/1."
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t\r]*$")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_MAX_HEAD_BYTES = 1 << 20


def get_header_value(headers: Column | str, name: str) -> Column:
    """Return the first value of a WARC or HTTP header, or null if it is missing or empty."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*+([^\r\n]*+)"
    return nullif(rtrim(regexp_extract(headers, pattern, 1)), lit(""))


def read_warc(spark: SparkSession, path: str, gzipped: bool = True) -> DataFrame:
    """Read the WARC files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``position`` is the byte offset in the uncompressed file. Headers are stored as text without the
    terminating blank line; read them with :func:`get_header_value`. ``http_head`` is null for
    non-HTTP records. ``error`` is set if a record has no Content-Length or is truncated. Bytes
    between records are skipped, and empty files produce no rows.

    ``*.gz`` files, whether compressed per file or per record, are streamed, so only one record
    needs to fit in memory. Plain files (``gzipped=False``) are read whole and must be under 2 GB.
    """
    if gzipped:
        chunks = spark.read.text(path, lineSep=_MAGIC.decode(), pathGlobFilter="*.gz")
        chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    else:
        chunks = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(chunks, _parse_files, RECORD_SCHEMA)


def build_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, omitting null header fields and treating a null block as empty."""
    block = coalesce(block.cast("binary"), lit(b""))
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value.cast("string"), r"[\r\n]", " "))
        for name, value in {**fields, "Content-Length": octet_length(block)}.items()
    ]
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return concat(headers.cast("binary"), block)


def write_warc(
    records: DataFrame, path: str, record_col: str = "record", gzipped: bool = True
) -> None:
    """Write a :func:`build_warc_record` column to a new directory, one WARC file per partition."""
    writer = records.select(col(record_col).cast("string")).write
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip" if gzipped else "none", lineSep="\r\n\r\n")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse records from consecutive files, restoring the magic string that Spark split on."""
    input_rows = (row for batch in batches for row in zip(*map(to_list, batch.columns)))
    rows, batch_bytes = [], 0
    for file, file_rows in groupby(input_rows, itemgetter(0)):
        chunks = (
            _MAGIC + chunk if i else chunk for i, (_, chunk) in enumerate(file_rows)
        )
        for position, headers, block, error in _parse_records(chunks):
            http_headers = None
            if _HTTP_CONTENT_TYPE.search(headers) and block:
                http_headers, *body = _BLANK_LINE.split(block, 1)
                http_headers = http_headers.rstrip(b"\r\n").decode("latin1")
                block = b"".join(body)
            rows.append(
                (
                    file,
                    position,
                    headers.decode(errors="replace"),
                    http_headers,
                    block,
                    error,
                )
            )
            batch_bytes += len(headers) + len(block)
            if batch_bytes >= BLOCK_BYTES:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), _ARROW_TYPES)), _COLUMN_NAMES
                )
                rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), _ARROW_TYPES)), _COLUMN_NAMES
        )


def _parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[int, bytes, bytes, str | None]]:
    """Yield each record's position, headers, block and error. Only Content-Length ends a block."""
    chunks, buffer, position = iter(chunks), bytearray(), 0

    def read_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (start := buffer.find(_MAGIC)) < 0:
            position += len(buffer)
            buffer.clear()
            if not read_chunk():
                return
        while not (
            blank_line := _BLANK_LINE.search(buffer, start, start + _MAX_HEAD_BYTES)
        ):
            if len(buffer) - start > _MAX_HEAD_BYTES or not read_chunk():
                break
        headers_end, block_start = (
            blank_line.span() if blank_line else (start + len(_MAGIC),) * 2
        )
        headers = bytes(buffer[start:headers_end])
        length_match = _CONTENT_LENGTH.search(headers)
        end = block_start + int(length_match[1]) if length_match else block_start
        while len(buffer) < end and read_chunk():
            pass
        error = (
            "no_length"
            if not length_match
            else "truncated" if len(buffer) < end else None
        )
        yield position + start, headers, bytes(buffer[block_start:end]), error
        del buffer[:end]
        position += end
