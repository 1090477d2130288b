"""Drivers on duty against ride orders, per city and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.history import standing_records
from stratum.operators.intervals import HOUR_MS, cut_at_steps
from stratum.operators.joins import flag_exists
from stratum.plans.passengers import FIRST_DAY, LAST_DAY
from stratum.plans.rides import DONE, TEST_DRIVER, TEST_PRODUCT, latest_order_rows
from stratum.session import use_utc
from stratum.sources.tables import read_table

# Service modes of a driver at work: taking orders, or hailed in the street.
ON_DUTY = (1, 99)
_LOCAL = dt.timezone(dt.timedelta(hours=1))


def day_start_ms(day: str) -> int:
    """First millisecond of a UTC+1 day."""
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=_LOCAL).timestamp()) * 1000


def driver_duty(changes: DataFrame) -> DataFrame:
    """Spells of duty: ``driver_id, city_id, from_ms, to_ms``, the last one of a driver without an end.

    Of changes committed in the same millisecond only the last stands. A spell
    ends with the driver's next standing change, even if that is of the same kind.
    """
    standing = standing_records(changes.where(F.col("id") != TEST_DRIVER), ["id"], ["serv_mode", "city_id"])
    return standing.where(F.col("serv_mode").isin(*ON_DUTY) & (F.col("__deleted") != F.lit("true"))).select(
        F.col("id").alias("driver_id"), "city_id", F.col("__ts_ms").alias("from_ms"), F.col("_next_ts").alias("to_ms"))


def city_supply_demand(changes: DataFrame, orders: DataFrame, clicks: DataFrame, cities: DataFrame,
                       first_day: str, last_day: str) -> DataFrame:
    """For every city that is no test city and every UTC+1 hour of a range of days, supply beside demand.

    Supply is the number of drivers on duty at some time of the hour and their
    hours. Demand counts orders by the hour of their creation, in their latest
    version; answered ones have a driver's click. Hours without either hold zeros.
    """
    first, last = day_start_ms(first_day), day_start_ms(last_day) + 24 * HOUR_MS

    def hour_text(ms):
        return F.date_format(F.timestamp_millis(ms + F.lit(HOUR_MS)), "yyyy-MM-dd HH:mm:ss")

    spent = cut_at_steps(driver_duty(changes), "from_ms", "to_ms", first, last)
    supply = (spent.groupBy("city_id", "step_ms", "driver_id").agg(F.sum("spent_ms").alias("ms"))
              .groupBy("city_id", hour_text(F.col("step_ms")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("online_drivers"), (F.sum("ms") / HOUR_MS).alias("online_hours")))
    kept = latest_order_rows(orders, ["order_id"]).where(
        ~F.col("driver_id").eqNullSafe(F.lit(TEST_DRIVER)) & ~F.col("product_id").eqNullSafe(F.lit(TEST_PRODUCT)))
    demand = flag_exists(kept, clicks, ["order_id"], "_answered").groupBy(
        "city_id", F.concat(F.substring("create_time", 1, 13), F.lit(":00:00")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_answered").alias("answered_orders"),
        F.count_if(F.col("status").isin(*DONE)).alias("finished_orders"))
    hours = F.explode(F.sequence(F.lit(first), F.lit(last - HOUR_MS), F.lit(HOUR_MS)))
    spine = (cities.where(F.col("is_test") == 0).select("city_id", hours.alias("_ms"))
             .select("city_id", hour_text(F.col("_ms")).alias("hour_start")))
    found = spine.join(supply, ["city_id", "hour_start"], "left").join(demand, ["city_id", "hour_start"], "left")
    return found.select("city_id", "hour_start", *[
        F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in
        (("online_drivers", "long"), ("online_hours", "double"), ("orders", "long"), ("answered_orders", "long"),
         ("finished_orders", "long"))])


def city_supply_demand_job(spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    use_utc(spark)
    return city_supply_demand(*[read_table(spark, root, t) for t in ("driver_changes", "ride_orders", "order_clicks", "cities")],
                              first_day, last_day)


# Reference SQL (DuckDB, raw tables as views under their names).
DUTY_SQL = """
standing AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms) AS next_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __ts_ms ORDER BY __file DESC, CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM driver_changes) r
  WHERE rn = 1),
duty AS (SELECT id, city_id, __ts_ms AS a, coalesce(next_ts, 9000000000000) AS b FROM standing
         WHERE serv_mode IN (1, 99) AND __deleted <> 'true' AND id <> 1)"""

CITY_SUPPLY_DEMAND_SQL = f"""
WITH hours AS (SELECT epoch_ms(h) - 3600000 AS h0, strftime(h, '%Y-%m-%d %H:%M:%S') AS hour_start
               FROM generate_series(TIMESTAMP '{FIRST_DAY}', TIMESTAMP '{LAST_DAY} 23:00:00', INTERVAL 1 HOUR) g(h)),
{DUTY_SQL},
supply AS (
  SELECT d.city_id, h.hour_start, count(DISTINCT d.id) AS online_drivers,
         sum(least(d.b, h.h0 + 3600000) - greatest(d.a, h.h0)) / 3600000 AS online_hours
  FROM duty d JOIN hours h ON d.a < h.h0 + 3600000 AND d.b > h.h0 GROUP BY ALL),
demand AS (
  SELECT city_id, create_time[1:13] || ':00:00' AS hour_start, count(*) AS orders,
         count(CASE WHEN order_id IN (SELECT order_id FROM order_clicks) THEN 1 END) AS answered_orders,
         count(CASE WHEN status IN (4, 5) THEN 1 END) AS finished_orders
  FROM (SELECT DISTINCT ON (order_id) * FROM ride_orders ORDER BY order_id, update_time DESC) o
  WHERE driver_id IS DISTINCT FROM 1 AND product_id IS DISTINCT FROM 99 GROUP BY ALL)
SELECT c.city_id, h.hour_start, coalesce(online_drivers, 0) AS online_drivers, coalesce(online_hours, 0) AS online_hours,
       coalesce(orders, 0) AS orders, coalesce(answered_orders, 0) AS answered_orders,
       coalesce(finished_orders, 0) AS finished_orders
FROM (SELECT city_id FROM cities WHERE is_test = 0) c CROSS JOIN hours h
LEFT JOIN supply s ON s.city_id = c.city_id AND s.hour_start = h.hour_start
LEFT JOIN demand d ON d.city_id = c.city_id AND d.hour_start = h.hour_start
"""
