"""Streaming jobs for catalogue lookup requests and listing changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.joins import adaptive_semi_join
from tillwise.operators.candidates import (
    answer_requests,
    distinct_requests,
    prepared_answers,
)
from tillwise.plans.catalog import VersionedCatalog, TermStatistics
from tillwise.sources.versions import VersionedFolder
from tillwise.streaming.runner import start_stream
from tillwise.workspace import materialize


class LookupService:
    """Responds to each lookup request exactly once, even if it is duplicated or arrives late."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = VersionedFolder(spark, folder)

    def start(
        self,
        requests: DataFrame,
        candidates: DataFrame,
        products: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        precomputed_answers = materialize(
            prepared_answers(candidates, products), "answers", bulky=True
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            matched_answers = adaptive_semi_join(
                precomputed_answers, "product_id", batch_df
            )
            self.store.commit(
                {"answers": answer_requests(batch_df, matched_answers)},
                version=batch_id,
            )

        return start_stream(
            distinct_requests(requests), self.store.path, process_batch, every=every
        )

    def answers(self) -> DataFrame:
        return self.store.appended("answers")


def start_change_merge(
    target: VersionedCatalog | TermStatistics,
    changes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of catalogue changes into a target already initialized with a snapshot."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(batch_df, version=batch_id + 1)

    return start_stream(changes, target.store.path, merge_batch, every=every)
