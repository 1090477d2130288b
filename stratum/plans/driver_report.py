"""One row per driver and day: duty, clicks, orders, income and rewards side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import money_sum
from stratum.operators.aggregates import stack_and_collapse
from stratum.operators.intervals import DAY_MS, HOUR_MS, cut_at_steps
from stratum.plans.passengers import FIRST_DAY, LAST_DAY
from stratum.plans.rides import DONE, TEST_DRIVER, TEST_PRODUCT, latest_order_rows
from stratum.plans.supply import DUTY_SQL, day_start_ms, driver_duty
from stratum.session import use_utc
from stratum.sources.tables import read_table

MEASURES = {"online_hours": "double", "clicked_orders": "long", "taken_orders": "long", "finished_orders": "long",
            "ride_income": "double", "reward_amount": "decimal(28,2)"}


def driver_daily_report(changes: DataFrame, clicks: DataFrame, orders: DataFrame, rewards: DataFrame, first_day: str,
                        last_day: str) -> DataFrame:
    """Time on duty, orders clicked, taken and finished, income and rewards per driver and UTC+1 day.

    A driver has a row for each day with any of these; what is missing is 0. Each
    part is summed up on its own first, so none multiplies the rows of another.
    """
    def local_day(seconds):
        return F.date_format(F.timestamp_seconds(seconds + 3600), "yyyy-MM-dd").alias("dt")

    days = F.col("dt").between(first_day, last_day)
    keys = ["driver_id", "dt"]
    spent = cut_at_steps(driver_duty(changes), "from_ms", "to_ms", day_start_ms(first_day), day_start_ms(last_day) + DAY_MS, DAY_MS)
    duty = spent.groupBy("driver_id", local_day(F.col("step_ms") / 1000)).agg((F.sum("spent_ms") / HOUR_MS).alias("online_hours"))
    clicked = clicks.where(days).groupBy(*keys).agg(F.count_distinct("order_id").alias("clicked_orders"))
    done = F.col("status").isin(*DONE)
    rides = latest_order_rows(orders, ["order_id"]).where(F.col("product_id") != TEST_PRODUCT).withColumn("dt", F.col("create_date"))
    taken = rides.where(days).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("taken_orders"), F.count_if(done).alias("finished_orders"),
        money_sum(F.when(done, F.col("driver_price"))).alias("ride_income"))
    rewarded = rewards.where(days & (local_day(F.col("create_time")) == F.col("dt"))).groupBy(*keys).agg(
        F.sum("amount").alias("reward_amount"))
    report = stack_and_collapse([duty, clicked, taken, rewarded], keys, MEASURES)
    return report.where(F.col("driver_id") != TEST_DRIVER).select(
        *keys, *[F.coalesce(m, F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()])


def driver_daily_report_job(spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    use_utc(spark)
    return driver_daily_report(*[read_table(spark, root, t) for t in ("driver_changes", "order_clicks", "ride_orders", "driver_rewards")],
                               first_day, last_day)


# Reference SQL (DuckDB, raw tables as views under their names).
DRIVER_DAILY_REPORT_SQL = f"""
WITH days AS (SELECT epoch_ms(d) - 3600000 AS d0, strftime(d, '%Y-%m-%d') AS dt
              FROM generate_series(TIMESTAMP '{FIRST_DAY}', TIMESTAMP '{LAST_DAY}', INTERVAL 1 DAY) g(d)),
{DUTY_SQL},
o AS (SELECT DISTINCT ON (order_id) * FROM ride_orders ORDER BY order_id, update_time DESC),
parts AS (
  SELECT id AS driver_id, days.dt, sum(least(b, d0 + 86400000) - greatest(a, d0)) / 3600000 AS h, 0 AS c, 0 AS t, 0 AS f, 0 AS i, 0 AS r
  FROM duty JOIN days ON a < d0 + 86400000 AND b > d0 GROUP BY ALL
  UNION ALL SELECT driver_id, dt, 0, count(DISTINCT order_id), 0, 0, 0, 0 FROM order_clicks GROUP BY ALL
  UNION ALL SELECT driver_id, create_date, 0, 0, count(*), count(CASE WHEN status IN (4, 5) THEN 1 END),
                   coalesce(sum(CASE WHEN status IN (4, 5) THEN CAST(driver_price AS DECIMAL(38,6)) END), 0), 0
            FROM o WHERE product_id <> 99 GROUP BY ALL
  UNION ALL SELECT driver_id, dt, 0, 0, 0, 0, 0, sum(amount) FROM driver_rewards
            WHERE strftime(make_timestamp((create_time + 3600) * 1000000), '%Y-%m-%d') = dt GROUP BY ALL)
SELECT driver_id, dt, sum(h) AS online_hours, sum(c)::BIGINT AS clicked_orders, sum(t)::BIGINT AS taken_orders,
       sum(f)::BIGINT AS finished_orders, sum(i)::DOUBLE AS ride_income, sum(r)::DECIMAL(28,2) AS reward_amount
FROM parts WHERE driver_id <> 1 AND dt BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}' GROUP BY ALL
"""
