"""The passenger history in a lasting table, carried on by each landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.history_store import load_history, read_history
from stratum.plans.passengers import PAYLOAD
from stratum.session import job_dir, use_utc
from stratum.sources.tables import read_table


def load_passenger_day(spark: SparkSession, root: str, target: str, day: str) -> None:
    """Add the passenger changes that landed on UTC day ``day`` to the history in ``target``."""
    use_utc(spark)
    changes = read_table(spark, root, "passenger_changes").where(F.col("dt") == day)
    load_history(spark, changes, target, ["id"], PAYLOAD, day)


def passenger_history_store_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every landing day, one after another, into ``target`` or a new table and read the history back."""
    path = target or job_dir(spark, "passenger_history")
    days = read_table(spark, root, "passenger_changes").select("dt").distinct().orderBy("dt")
    for row in days.collect():  # one row per day
        load_passenger_day(spark, root, path, row.dt)
    return read_history(spark, path)


# Reference SQL (DuckDB, raw tables as views under their names): the history after each day, compared day by day.
PASSENGER_HISTORY_STORE_SQL = f"""
WITH days AS (SELECT dt AS day, row_number() OVER (ORDER BY dt) AS n FROM (SELECT DISTINCT dt FROM passenger_changes) d),
standing AS (
  SELECT * FROM (
    SELECT d.day, d.n, c.*, row_number() OVER (PARTITION BY d.day, c.id, __ts_ms ORDER BY __file DESC,
                                               CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM days d JOIN passenger_changes c ON c.dt <= d.day) s
  WHERE rn = 1),
chained AS (SELECT *, lead(__ts_ms) OVER (PARTITION BY day, id ORDER BY __ts_ms) AS next_ts FROM standing),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY id, {", ".join(PAYLOAD)}, __ts_ms, next_ts ORDER BY n) AS run
  FROM chained WHERE __deleted <> 'true'),
firsts AS (SELECT *, min(day) OVER (PARTITION BY id, {", ".join(PAYLOAD)}, __ts_ms, next_ts, run) AS loaded_dt FROM runs)
SELECT id, {", ".join(PAYLOAD)}, epoch_ms(__ts_ms) AS valid_from, epoch_ms(next_ts) AS valid_to, loaded_dt
FROM firsts WHERE n = (SELECT max(n) FROM days)
"""
