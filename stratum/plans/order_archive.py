"""The full ride order table in two partitions: recent orders, rewritten each day, and an archive.

The archive ``dt='his'`` is kept in slices by the day on which a version was
delivered. A day's load adds the slice that has grown old and rewrites the few
from which an order has come back; all other history stays as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.changelog import top_per_key
from stratum.plans.passengers import LAST_DAY
from stratum.plans.rides import RIDE_COLS
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import read_partitioned, replace_partitions
from stratum.sources.tables import SCHEMAS, read_table

ARCHIVE = "his"
KEEP_DAYS = 7
COLUMNS = [c for c in RIDE_COLS if c != "dt"] + ["delivered_dt", "dt"]
PARTITIONS = ["dt", "slice"]
_SCHEMA = T.StructType([*[f for f in SCHEMAS["ride_orders"].fields if f.name != "dt"],
                        *[T.StructField(c, T.StringType()) for c in ("delivered_dt", *PARTITIONS)]])


def _latest(versions: DataFrame) -> DataFrame:
    """Each order in its latest version; equal versions are copies, of which the first delivered stays."""
    return top_per_key(versions, ["order_id"], [F.col("update_time").desc(), F.col("delivered_dt")])


def _table(spark: SparkSession, path: str) -> DataFrame:
    try:
        return read_partitioned(spark, path, _SCHEMA)
    except AnalysisException:
        return spark.createDataFrame([], _SCHEMA)  # nothing has been loaded yet


def load_orders_of_day(spark: SparkSession, increment: DataFrame, path: str, day: str, keep_days: int = KEEP_DAYS) -> None:
    """Bring the table under ``path`` up to ``day`` with that day's increment of ride orders.

    Days are loaded in order; the last one may be loaded again, also after a
    load that broke off. Versions delivered more than ``keep_days`` days before
    ``day`` lie in the archive, all others in the partition of ``day``. Of the
    archive only ids and update times are read, but for slices that change.
    """
    table, folder = _table(spark, path), job_dir(spark, "ride-orders-archive")
    oldest = (dt.date.fromisoformat(day) - dt.timedelta(days=keep_days)).isoformat()
    fresh = increment.where(F.col("dt") == day).withColumn("delivered_dt", F.col("dt"))
    archive = table.where(F.col("dt") == ARCHIVE)
    recent = table.where(F.col("dt") != ARCHIVE)
    data = COLUMNS[:-1]

    archived = (archive.join(fresh.select("order_id").distinct(), "order_id", "left_semi")
                .select("order_id", F.col("update_time").alias("_archived"), F.col("slice").alias("_slice")))
    newest = _latest(recent.select(*data).unionByName(fresh.select(*data))).join(archived, "order_id", "left")
    old = F.col("delivered_dt") < oldest
    newest.where("_archived is null or update_time > _archived").withColumns(
        {"dt": F.when(old, ARCHIVE).otherwise(day), "slice": F.when(old, F.col("delivered_dt")).otherwise("recent")}
    ).write.parquet(f"{folder}/changed")
    changed = spark.read.parquet(f"{folder}/changed")

    aged, back = changed.where(F.col("dt") == ARCHIVE).drop("_archived", "_slice"), changed.where("_slice is not null")
    slices = [r.slice for r in aged.select("slice").union(back.select("_slice")).distinct().collect()]  # one per day
    if slices:
        touched = F.col("slice").isin(*slices)
        left = archive.where(touched).join(back.select("order_id"), "order_id", "left_anti")
        _latest(left.unionByName(aged)).write.parquet(f"{folder}/archive")
        replace_partitions(spark.read.schema(_SCHEMA).parquet(f"{folder}/archive"), path, PARTITIONS,
                           (F.col("dt") == ARCHIVE) & touched)
    replace_partitions(changed.where(F.col("dt") == day).drop("_archived", "_slice"), path, PARTITIONS, F.col("dt") != ARCHIVE)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Recent orders and the archive as one table."""
    return read_partitioned(spark, path, _SCHEMA).select(*COLUMNS)


def ride_orders_archive_job(spark: SparkSession, root: str, last_day: str = LAST_DAY, keep_days: int = KEEP_DAYS,
                            target: str | None = None) -> DataFrame:
    """Load all increments up to ``last_day`` one after another into ``target`` or a new table."""
    use_utc(spark)
    orders, path = read_table(spark, root, "ride_orders").where(F.col("dt") <= last_day), target or job_dir(spark, "ride_orders")
    for row in orders.select("dt").distinct().orderBy("dt").collect():  # one row per day
        load_orders_of_day(spark, orders, path, row.dt, keep_days)
    return read_orders(spark, path)


# Reference SQL (DuckDB, raw tables as views under their names).
RIDE_ORDERS_ARCHIVE_SQL = f"""
SELECT * EXCLUDE (dt), dt AS delivered_dt, CASE WHEN dt < '2025-01-04' THEN 'his' ELSE '{LAST_DAY}' END AS dt
FROM (SELECT DISTINCT ON (order_id) * FROM ride_orders WHERE dt <= '{LAST_DAY}' ORDER BY order_id, update_time DESC, dt) o
"""
