"""Driver jobs built from the driver change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import epoch_text, iso_to_local_text, local_epoch
from stratum.operators.changelog import landed_between, latest_state
from stratum.operators.joins import join_small
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import overwrite_partitions, read_partitioned
from stratum.sources.tables import read_table

RUN_DAY = "2025-01-05"
TIMES = ["register_time", "login_time", "first_bind_time", "last_online_time", "last_offline_time"]
# Last second of the year 9999, local time.
_LAST = 253_402_300_799 - 3600


def _local_text(c: str) -> Column:
    return F.when(F.col(c).between(1, _LAST), epoch_text(local_epoch(c))).alias(c)


def driver_dimension(changes: DataFrame, cities: DataFrame, day: str) -> DataFrame:
    """Every driver as of the close of local day ``day``, with its city and readable UTC+1 times."""
    live = latest_state(landed_between(changes, None, f"{day} 22"), ["id"])
    city = cities.select("city_id", "city_name", F.col("country_code").alias("city_country"))
    return join_small(live, city, "city_id", "left").select(
        F.col("id").alias("driver_id"), "serv_mode", "serv_status", "is_bind", "city_id", "city_name", "city_country",
        "language", *map(_local_text, TIMES), iso_to_local_text("updated_at").alias("updated_time"),
        F.lit("nal").alias("country_code"), F.lit(day).alias("dt"))


def driver_dimension_job(spark: SparkSession, root: str, day: str = RUN_DAY, target: str | None = None) -> DataFrame:
    """Load one day of the driver dimension into ``target`` or a new folder, replacing only that day."""
    use_utc(spark)
    out = driver_dimension(read_table(spark, root, "driver_changes"), read_table(spark, root, "cities"), day)
    path = target or job_dir(spark, "driver_dimension")
    overwrite_partitions(out, path, ["country_code", "dt"])
    return read_partitioned(spark, path, out.schema).where(F.col("dt") == day).select(*out.columns)


# Reference SQL for DuckDB over the raw tables.
DRIVER_DIMENSION_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC,
            CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
  FROM driver_changes WHERE dt || ' ' || hour <= '{RUN_DAY} 22')
SELECT id AS driver_id, serv_mode, serv_status, is_bind, r.city_id, city_name, c.country_code AS city_country, language,
       {", ".join(f"CASE WHEN {t} BETWEEN 1 AND {_LAST} THEN strftime(make_timestamp(({t} + 3600) * 1000000), "
                  f"'%Y-%m-%d %H:%M:%S') END AS {t}" for t in TIMES)},
       strftime(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS updated_time,
       'nal' AS country_code, '{RUN_DAY}' AS dt
FROM ranked r LEFT JOIN cities c ON r.city_id = c.city_id WHERE rn = 1 AND __deleted <> 'true'
"""
