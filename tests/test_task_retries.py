"""Test that results are unchanged when tasks fail mid-write, as they do on executor loss."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, collect_rows
from tillwise.queries import catalog, clustering, similarity


@pytest.mark.parametrize(
    "query",
    [catalog.shuffle_rows, similarity.topk_candidates, clustering.agglomerative_ward],
)
def test_results_unchanged_by_task_retry_in_every_write(
    spark, data_dir, tmp_path, monkeypatch, query
):
    def fail_first_attempt(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch
            if context.partitionId() == context.attemptNumber() == 0:
                (tmp_path / uuid.uuid4().hex).touch()
                raise OSError("made-up loss of an executor")

    baseline_df = query(spark, data_dir)
    expected = collect_rows(baseline_df)
    flaky_write = property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )
    monkeypatch.setattr(type(baseline_df), "write", flaky_write)
    assert_same_rows(query(spark, data_dir), expected)
    assert any(tmp_path.iterdir())
