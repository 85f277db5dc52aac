"""Run a streaming query until it has processed all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from feedmart.schemas import struct
from feedmart.session import temporary_settings
from feedmart.workspace import materialize, scratch_scope

# Partitioning by batch ID makes writes idempotent: a retried batch overwrites its own partition.
BATCH = struct(batch_id=LongType())

# State is never evicted, so it needs off-heap storage and changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame,
    root: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch, resuming from the checkpoint under ``root``.

    An unfinished batch is replayed on restart, so ``handler`` must be idempotent. Each batch is
    materialized first, so ``handler`` can read it repeatedly and benefit from column pruning and
    adaptive query execution, which is disabled in the stream's own session.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch, reader=spark), batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
    )
    with temporary_settings(spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()
