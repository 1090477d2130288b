"""Hourly top-up change totals by commit time, kept by a stream and corrected for as long as records come in.

A change is identified by ``(id, __table, __file, __pos)``. The stream remembers
every change it has counted, so a repeated delivery counts once however late it
is, and a late record still reaches its hour. The ids lie in Spark's RocksDB
state store, on the executors' disks and in the checkpoint, not in memory.

An hour is given out once the newest commit time read is ``settle_hours`` past
its end, and again whenever a later record changes it; the last one stands.
Hours that wait are carried from one micro-batch to the next in a small table
beside the given ones. Each micro-batch writes under its own number, so one that
is repeated after a failure replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators.changelog import top_per_key
from stratum.sources.sinks import overwrite_partitions
from stratum.sources.tables import SCHEMAS
from stratum.streaming.lasting_state import start_updates

CHANGE_ID = ["id", "__table", "__file", "__pos"]
TOTALS = ["window_start", "changes", "success_changes", "success_amount"]
SETTLE_HOURS = 30
_STORED = ("window_start timestamp, changes long, success_changes long, success_amount long, newest timestamp, "
           "given boolean, batch long")


def _success() -> Column:
    return (F.col("order_status") == F.lit("SUCCESS")) & (F.col("__deleted") == F.lit("false"))


def hourly_totals(changes: DataFrame) -> DataFrame:
    """Totals per UTC hour of commit time over changes that each come once, with the newest commit time of each hour."""
    time = F.timestamp_millis("__ts_ms")
    return changes.groupBy(F.date_trunc("hour", time).alias("window_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(_success(), 1)).alias("success_changes"),
        F.coalesce(F.sum(F.when(_success(), F.col("actual_pay_amount"))), F.lit(0)).cast("long").alias("success_amount"),
        F.max(time).alias("newest"))


def hourly_totals_batch(changes: DataFrame) -> DataFrame:
    """The same totals over a whole table, as a batch job."""
    return hourly_totals(changes.dropDuplicates(CHANGE_ID)).select(*TOTALS)


def _add_batch(changed: DataFrame, batch: int, folder: str, settle_hours: int) -> None:
    """Write the hours that a micro-batch changed and those that still waited, each marked as given out or not."""
    spark = changed.sparkSession
    rows = changed.withColumn("turn", F.lit(1)).persist()
    try:
        if batch:
            waiting = _stored(spark, folder).where((F.col("batch") == batch - 1) & ~F.col("given"))
            rows = rows.unionByName(waiting.select(*TOTALS, "newest", F.lit(0).alias("turn")))
        # The newest time lies in an hour that can't be settled yet, so it is always among these rows.
        newest = rows.agg(F.max("newest")).first()[0]
        settled = F.col("window_start") + F.make_interval(hours=F.lit(1 + settle_hours)) <= F.lit(newest)
        rows = top_per_key(rows, ["window_start"], [F.col("turn").desc()]).select(
            *TOTALS, "newest", settled.alias("given"), F.lit(batch).cast("long").alias("batch"))
        overwrite_partitions(rows.coalesce(1), folder, ["batch"], rebalance=False)
    finally:
        changed.unpersist()


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(folder)


def start_hourly_totals_stream(spark: SparkSession, landing_glob: str, totals_dir: str, checkpoint_dir: str,
                               settle_hours: int = SETTLE_HOURS, max_files_per_trigger: int | None = None,
                               available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start or resume the stream from landed change files to the table in ``totals_dir``."""
    reader = spark.readStream.schema(SCHEMAS["payment_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # No watermark: it would end the memory of ids and drop late records.
    totals = hourly_totals(reader.parquet(landing_glob).dropDuplicates(CHANGE_ID))
    return start_updates(totals, lambda changed, batch: _add_batch(changed, batch, totals_dir, settle_hours), checkpoint_dir,
                         available_now, state_partitions)


def read_hourly_totals(spark: SparkSession, totals_dir: str, input_ended: bool = False) -> DataFrame:
    """Each hour as last given out; once the input has ended also the hours that still wait."""
    stored = _stored(spark, totals_dir)
    rows = stored.where("given")
    if input_ended:
        last = stored.agg(F.max("batch")).first()[0]
        rows = stored.where(F.col("given") | (F.col("batch") == last))
    return top_per_key(rows, ["window_start"], [F.col("batch").desc()]).select(*TOTALS)


# Reference SQL (DuckDB) for the same totals over the whole table.
HOURLY_TOTALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(__ts_ms)) AS window_start, count(*) AS changes,
       count(CASE WHEN order_status = 'SUCCESS' AND __deleted = 'false' THEN 1 END) AS success_changes,
       coalesce(sum(CASE WHEN order_status = 'SUCCESS' AND __deleted = 'false' THEN actual_pay_amount END), 0)
           AS success_amount
FROM (SELECT DISTINCT ON (id, __table, __file, __pos) * FROM payment_changes) c
GROUP BY 1
"""
