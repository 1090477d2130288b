"""Alerts for top-ups that are still unsettled some time after their creation.

The stream keeps the creation and the first settlement of every top-up. Whether
one is overdue depends on the newest commit time of all, so those that may still
settle in time wait in a table beside the alerts and are looked at again with
each micro-batch, even if nothing more comes of them. A late record that shows a
settlement in time withdraws its alert. Each micro-batch writes under its own
number, so one that is repeated after a failure replaces what it had written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators.changelog import top_per_key
from stratum.sources.sinks import overwrite_partitions
from stratum.sources.tables import SCHEMAS
from stratum.streaming.lasting_state import start_updates

KEYS = ["id", "__table"]
ENDED = ("SUCCESS", "FAIL", "CLOSE")
GRACE_MS = 3_600_000
_STORED = "id long, __table string, created long, settled long, newest long, verdict string, batch long"


def topup_times(changes: DataFrame) -> DataFrame:
    """Per top-up, in epoch milliseconds: first creation time, first commit that settled or deleted it, and last commit."""
    ended = F.col("order_status").isin(*ENDED) | (F.col("__deleted") == F.lit("true"))
    return changes.groupBy(*KEYS).agg(
        F.min(F.col("create_time").try_cast("long")).alias("created"), F.min(F.when(ended, F.col("__ts_ms"))).alias("settled"),
        F.max("__ts_ms").alias("newest"))


def _judged(topups: DataFrame, newest: int | None, grace_ms: int) -> DataFrame:
    """Add ``verdict``: ``fine``, ``raised``, or ``waiting`` while a settlement may still be in time."""
    due = F.col("created") + grace_ms
    return topups.withColumn("verdict", F.when(due.isNull() | (F.col("settled") <= due), "fine")
                             .when(due < F.lit(newest), "raised").otherwise("waiting"))


def _alerts(judged: DataFrame) -> DataFrame:
    return judged.where("verdict = 'raised'").select(
        *KEYS, F.timestamp_millis("created").alias("created_at"), F.timestamp_millis("settled").alias("settled_at"))


def unsettled_topups(changes: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """The same rule over a whole table, as a batch job."""
    newest = changes.agg(F.max("__ts_ms")).first()[0]
    return _alerts(_judged(topup_times(changes), newest, grace_ms))


def _add_batch(changed: DataFrame, batch: int, folder: str, grace_ms: int) -> None:
    """Judge the top-ups that a micro-batch changed and those that were waiting."""
    spark = changed.sparkSession
    columns = [*KEYS, "created", "settled", "newest"]
    changed = changed.select(*columns, F.lit(1).alias("turn")).persist()
    try:
        rows, seen = changed, changed
        try:
            before = spark.read.schema(_STORED).parquet(folder).where(F.col("batch") < batch)
            seen = changed.select("newest").unionByName(before.select("newest"))
            rows = changed.unionByName(before.where((F.col("batch") == batch - 1) & (F.col("verdict") == "waiting"))
                                       .select(*columns, F.lit(0).alias("turn")))
        except AnalysisException:
            pass  # the first micro-batch
        newest = seen.agg(F.max("newest")).first()[0]
        rows = top_per_key(rows, KEYS, [F.col("turn").desc()]).drop("turn")
        judged = _judged(rows, newest, grace_ms).withColumn("batch", F.lit(batch).cast("long"))
        overwrite_partitions(judged, folder, ["batch"], rebalance=False)
    finally:
        changed.unpersist()


def start_alert_stream(spark: SparkSession, landing_glob: str, alerts_dir: str, checkpoint_dir: str, grace_ms: int = GRACE_MS,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Start or resume the stream from landed top-up changes to the table in ``alerts_dir``."""
    reader = spark.readStream.schema(SCHEMAS["payment_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_updates(topup_times(reader.parquet(landing_glob)),
                         lambda changed, batch: _add_batch(changed, batch, alerts_dir, grace_ms), checkpoint_dir,
                         available_now, state_partitions)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts that stand: top-ups whose last verdict is ``raised``, with their settlement if it came later."""
    stored = spark.read.schema(_STORED).parquet(alerts_dir)
    return _alerts(top_per_key(stored, KEYS, [F.col("batch").desc()]))


# Reference SQL (DuckDB) for the same alerts over the whole table.
UNSETTLED_TOPUPS_SQL = """
WITH t AS (
  SELECT id, __table, min(CAST(create_time AS BIGINT)) AS created,
         min(CASE WHEN order_status IN ('SUCCESS', 'FAIL', 'CLOSE') OR __deleted = 'true' THEN __ts_ms END) AS settled
  FROM payment_changes GROUP BY ALL)
SELECT id, __table, epoch_ms(created) AS created_at, epoch_ms(settled) AS settled_at FROM t
WHERE created + 3600000 < (SELECT max(__ts_ms) FROM payment_changes) AND (settled IS NULL OR settled > created + 3600000)
"""
