"""Idempotent micro-batch processing, so a batch that Spark retries after a failure is not written twice."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidewell.sources.tables import KeyedTable


def for_each_labelled_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``handler(batch_df, label)`` for each micro-batch. A retried batch has the same label, so tables skip it.

    The label includes the streaming query id, which is stored in the checkpoint. Batch ids restart at 0 with a new
    checkpoint, so the query id keeps new batches from being mistaken for committed ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The stream's id is not visible; leave PYSPARK_PIN_THREAD at its default"
            )
        handler(batch_df, f"{query_id}@{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_aggregate_stream(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation into ``table`` on each micro-batch."""

    def upsert_batch(changes_df: DataFrame, label: str) -> None:
        if table.has(label):
            # Spark saves aggregation state only when the batch is evaluated, so a retried batch must still run.
            changes_df.write.format("noop").mode("append").save()
        else:
            table.update(changes_df, label)

    return for_each_labelled_batch(aggregated_df, upsert_batch).outputMode("update")
