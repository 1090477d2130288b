"""Flatten app log lines into client events as log files land.

The file source remembers which files it has read in its checkpoint and
the file sink commits each micro-batch atomically through its metadata log,
so a stop and restart neither loses nor repeats a line's events. Lines that
cannot be parsed produce no rows and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratum.plans.client_logs import flatten_events
from stratum.sources.tables import SCHEMAS


def start_client_event_stream(spark: SparkSession, landing_glob: str, sink_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start a stream from landed client_log files to a dt-partitioned event table."""
    reader = spark.readStream.schema(SCHEMAS["client_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = flatten_events(reader.parquet(landing_glob))
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).partitionBy("dt"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)
