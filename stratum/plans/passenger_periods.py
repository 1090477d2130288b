"""Active passengers per day, week and month from stored daily sets.

Distinct counts don't add up, sets do. Each day's active passengers are kept as
bitmaps over ranges of 32,768 ids, so a longer period is the union of its days'
bitmaps and nobody is counted anew from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import ALL_VALUES, epoch_text
from stratum.plans import passengers as P
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import read_partitioned, replace_partitions
from stratum.sources.tables import read_table

GRAINS = ("day", "week", "month")


def active_passengers(intervals: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``dt, passenger_id, city_id`` of passengers whose state at the close of ``dt`` has a login on that day."""
    held = intervals.select("passenger_id", "city_id", "from_day", "to_day",
                            F.substring(epoch_text("login_time"), 1, 10).alias("dt"))
    return held.where((F.col("from_day").isNull() | (F.col("dt") >= F.col("from_day"))) &
                      (F.col("to_day").isNull() | (F.col("dt") < F.col("to_day"))) &
                      F.col("dt").between(first_day, last_day)).select("dt", "passenger_id", "city_id")


def store_active_days(spark: SparkSession, root: str, target: str, first_day: str, last_day: str) -> None:
    """Store the active passengers of each day of a range, replacing only those days."""
    use_utc(spark)
    intervals = P.passenger_state_intervals(read_table(spark, root, "passenger_base"),
                                            read_table(spark, root, "passenger_changes"), last_day)
    days = (active_passengers(intervals, first_day, last_day)
            .groupBy("dt", "city_id", F.bitmap_bucket_number("passenger_id").alias("range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("passenger_id")).alias("passengers")).persist())
    try:
        replace_partitions(days, target, ["dt"], F.col("dt").between(first_day, last_day))
    finally:
        days.unpersist()


def active_periods(days: DataFrame) -> DataFrame:
    """Distinct active passengers and their active days per day, week and month, by city and over all cities.

    ``days`` holds ``dt, city_id, range, passengers`` as stored. Weeks begin on
    Monday. A passenger active in two cities counts in both, but once in total.
    """
    starts = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("dt", g).alias("start")) if g != "day" else
                                 F.struct(F.lit(g).alias("grain"), F.to_date("dt").alias("start")) for g in GRAINS]))
    dated = days.select(starts.alias("p"), "city_id", "range", "passengers").select("p.grain", F.col("p.start").alias("period_start"),
                                                                                   "city_id", "range", "passengers")
    keys = ["grain", "period_start", "range"]
    united = dated.groupingSets([[*keys, "city_id"], keys], *keys, "city_id").agg(
        F.grouping("city_id").alias("all_cities"), F.bitmap_count(F.bitmap_or_agg("passengers")).alias("different"),
        F.sum(F.bitmap_count("passengers")).alias("days"))
    city = F.when(F.col("all_cities") == 1, F.lit(ALL_VALUES).cast("long")).otherwise(F.col("city_id")).alias("city_id")
    return united.groupBy("grain", "period_start", city).agg(
        F.sum("different").alias("active_passengers"), F.sum("days").alias("active_days"))


def passenger_active_periods_job(spark: SparkSession, root: str, first_day: str = P.FIRST_DAY, last_day: str = P.LAST_DAY,
                                 target: str | None = None) -> DataFrame:
    """Store the days of a range in ``target`` or a new table and add up all days that it holds."""
    path = target or job_dir(spark, "active_passengers")
    store_active_days(spark, root, path, first_day, last_day)
    return active_periods(read_partitioned(spark, path, spark.createDataFrame(
        [], "city_id long, range long, passengers binary, dt string").schema))


# Reference SQL (DuckDB, raw tables as views under their names): recounted from the closing state of each day.
PASSENGER_ACTIVE_PERIODS_SQL = f"""
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS dt
              FROM generate_series(DATE '{P.FIRST_DAY}', DATE '{P.LAST_DAY}', INTERVAL 1 DAY) g(d)),
win AS (
  SELECT * FROM (
    SELECT days.dt AS run_day, c.*,
           row_number() OVER (PARTITION BY days.dt, c.id ORDER BY c.__ts_ms DESC, c.__file DESC,
                              CAST(c.__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM days JOIN passenger_changes c ON c.dt || ' ' || lpad(c.hour, 2, '0') <= days.dt || ' 22') r
  WHERE rn = 1),
state AS (
  SELECT days.dt AS run_day, b.passenger_id, b.city_id, b.login_time FROM days CROSS JOIN passenger_base b
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.run_day = days.dt AND w.id = b.passenger_id)
  UNION ALL
  SELECT run_day, id, city_id, CASE WHEN login_time = 0 THEN 0 ELSE login_time + 3600 END FROM win WHERE __deleted = 'false'),
active AS (SELECT CAST(run_day AS DATE) AS d, passenger_id, city_id FROM state
           WHERE login_time <> 0 AND strftime(make_timestamp(login_time * 1000000), '%Y-%m-%d') = run_day),
periods AS (SELECT g AS grain, CAST(date_trunc(g, d) AS DATE) AS period_start, d, passenger_id, city_id
            FROM active, (SELECT unnest(['day', 'week', 'month']) AS g) s)
SELECT grain, period_start, city_id, count(DISTINCT passenger_id) AS active_passengers, count(*) AS active_days
FROM periods GROUP BY ALL
UNION ALL
SELECT grain, period_start, {ALL_VALUES}, count(DISTINCT passenger_id), count(*) FROM periods GROUP BY ALL
"""
