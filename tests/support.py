"""Shared test helpers."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tillwise.execution import create_local_df

AS_OF = datetime(2025, 1, 1)
INVOICE_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"
)
REQUEST_SCHEMA = "request_id bigint, route string, user_name string, cluster_name string, n_clusters int"
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, content binary"
)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def make_deliveries_df(
    spark, *contents: str, encoding: str = "latin1", first_id: int = 1
) -> DataFrame:
    rows = [
        (file_id, f"file-{file_id}.csv", datetime(2024, 1, 1), content.encode(encoding))
        for file_id, content in enumerate(contents, first_id)
    ]
    return create_local_df(spark, rows, DELIVERY_SCHEMA)


def make_points_df(spark, matrix, ids=None) -> DataFrame:
    rows = zip(
        range(len(matrix)) if ids is None else ids,
        (list(map(float, x)) for x in matrix),
    )
    return create_local_df(spark, rows, "id bigint, features array<double>")


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal in any order, comparing floats within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(expected)


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
