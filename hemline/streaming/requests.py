"""Stream processing for recommendation requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemline.sources.storage import scratch_scope
from hemline.streaming.runtime import start


def start_request_stream(
    requests: DataFrame,
    handler: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``handler`` (e.g. ``HybridRecommender.for_requests``) per batch and write its output.

    Each batch is written to its own partition. A batch replayed after a restart contains the same
    requests and overwrites that partition, so responses are never duplicated.
    """

    def write_batch(batch_requests: DataFrame, batch_id: int) -> None:
        with scratch_scope(requests.sparkSession):
            responses = handler(batch_requests)
            responses.write.parquet(
                f"{folder}/answers/batch={batch_id}", mode="overwrite"
            )

    return start(
        requests.sparkSession,
        requests.writeStream.foreachBatch(write_batch),
        folder,
        every,
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses written so far."""
    return spark.read.parquet(f"{folder}/answers").drop("batch")
