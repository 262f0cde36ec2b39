"""Start streaming queries that write to lakehouse tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.sources.lakehouse import Lakehouse
from farelake.sources.tables import StreamBatch


def start(
    lake: Lakehouse,
    checkpoint_name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, StreamBatch], object],
    *,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch of ``stream``, checkpointing under ``checkpoint_name``.

    By default the query processes all available data and stops. If ``every`` is set, such as
    ``"5 minutes"``, it keeps running at that trigger interval. On restart, the in-flight batch is
    replayed with the same ID, so ``batch_handler`` must be idempotent or pass the batch to its tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, StreamBatch(query_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", str(lake.root / "_streams" / checkpoint_name))
        .trigger(**trigger)
        .start()
    )
