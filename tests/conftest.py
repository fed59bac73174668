import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import EDGE_CASE_ROWS
from tillwise.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the queries on this folder of tables, as it is"
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to expose any step that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables with edge-case rows appended."""
    if custom_dir := request.config.getoption("--tables", None):
        return custom_dir
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.schema.names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def duck(data_dir):
    """Yield a fresh DuckDB database per test, since a fatal error permanently invalidates it."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in EDGE_CASE_ROWS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        yield connection
