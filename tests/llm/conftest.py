import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import read_table_rows
from tillwise import joins


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory of the sample documents (plus edge cases), labels and embeddings."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "embeddings"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name == "documents":
            edge_cases = [
                {"doc_id": 2**40 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def texts(corpus_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(corpus_dir, "documents")
    }


@pytest.fixture(scope="session")
def quality(corpus_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }


@pytest.fixture
def corpus_duck(corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        yield connection


@pytest.fixture
def large_plans(spark, monkeypatch):
    """Force large-table query plans by disabling size-based broadcasts and partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_PART_ROWS", 1)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
