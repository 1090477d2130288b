"""Starting streams whose aggregates are kept for good, so that no record is too late."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# State that grows with all keys ever seen lies on the executors' disks and, as changes, in the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_updates(aggregate: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream that hands the rows changed by each micro-batch to ``on_batch``.

    ``state_partitions`` sets the number of state-store partitions when the query
    is first started (Spark keeps it in the checkpoint afterwards); by default it
    is the session's ``spark.sql.shuffle.partitions``.
    """
    spark = aggregate.sparkSession
    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = STATE_SETTINGS | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})
    prior = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in prior.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
