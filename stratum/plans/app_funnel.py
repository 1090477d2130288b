"""Daily top-up funnel: from the app's events to what users really paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import millis_to_ts
from stratum.operators.funnel import ordered_steps
from stratum.operators.joins import flag_exists
from stratum.plans.client_logs import client_events_job
from stratum.plans.topups import payment_latest_state_job
from stratum.session import job_dir

STEPS = ("TOPUP_amount_click", "TOPUP_pay_submit", "TOPUP_pay_result")


def topup_app_funnel(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Users per UTC+1 day who chose an amount, then submitted it, then saw a result, and who really paid.

    A step counts from the first time of the step before it on. ``payments``
    holds the present state of top-ups; a user has paid if one that was created
    on the same day succeeded, whatever the app showed.
    """
    def local_day(time):
        return F.to_date(time + F.make_interval(hours=F.lit(1)))

    known = events.where(F.col("event_time").isNotNull() & (F.col("user_id") != "")).select(
        "user_id", local_day(F.col("event_time")).alias("day"), "event_name", "event_time")
    reached = ordered_steps(known, ["user_id", "day"], STEPS)
    paid = payments.where(F.col("order_status") == "SUCCESS").select(
        F.col("user_id").cast("string").alias("user_id"), local_day(millis_to_ts(F.col("create_time"))).alias("day"))
    return flag_exists(reached, paid, ["user_id", "day"], "_paid").groupBy("day").agg(
        F.count("step_1").alias("chosen_users"), F.count("step_2").alias("submitted_users"),
        F.count("step_3").alias("answered_users"), F.count_if("_paid").alias("paid_users"))


def topup_app_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    # Each step reads the events, so the few that matter are stored and the log is parsed once.
    path = job_dir(spark, "funnel-events")
    client_events_job(spark, root).select("user_id", "event_name", "event_time").where(
        F.col("event_name").isin(*STEPS)).write.parquet(path)
    return topup_app_funnel(spark.read.parquet(path), payment_latest_state_job(spark, root))


# Reference SQL (DuckDB, raw tables as views under their names).
TOPUP_APP_FUNNEL_SQL = """
WITH env AS (SELECT CASE WHEN json_valid(message) THEN message END AS m FROM client_log),
p AS (SELECT CASE WHEN json_valid(m ->> '$.msg') THEN m ->> '$.msg' END AS msg FROM env WHERE m ->> '$.type' = 'wallet'),
e AS (SELECT msg ->> '$.common.user_id' AS user_id, unnest(CAST(json_extract(msg, '$.events') AS JSON[])) AS ev
      FROM p WHERE json_type(msg, '$.events') = 'ARRAY'),
t AS (SELECT user_id, ev ->> '$.event_name' AS name, TRY_CAST(ev ->> '$.event_time' AS BIGINT) AS ms FROM e),
k AS (SELECT DISTINCT user_id, name, ms, CAST(epoch_ms(ms + 3600000) AS DATE) AS day FROM t
      WHERE ms IS NOT NULL AND user_id <> ''),
s1 AS (SELECT user_id, day, min(ms) AS t1 FROM k WHERE name = 'TOPUP_amount_click' GROUP BY ALL),
s2 AS (SELECT k.user_id, k.day, min(ms) AS t2 FROM k JOIN s1 USING (user_id, day)
       WHERE name = 'TOPUP_pay_submit' AND ms >= t1 GROUP BY ALL),
s3 AS (SELECT DISTINCT k.user_id, k.day, 1 AS t3 FROM k JOIN s2 USING (user_id, day)
       WHERE name = 'TOPUP_pay_result' AND ms >= t2),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, __table ORDER BY __ts_ms DESC, __file DESC,
                        CAST(__pos AS DECIMAL(38,0)) DESC) AS rn FROM payment_changes) r
  WHERE rn = 1 AND __deleted = 'false' AND order_status = 'SUCCESS'),
paid AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id,
                CAST(epoch_ms(CAST(create_time AS BIGINT) + 3600000) AS DATE) AS day, 1 AS yes FROM latest)
SELECT day, count(*) AS chosen_users, count(t2) AS submitted_users, count(t3) AS answered_users, count(yes) AS paid_users
FROM s1 LEFT JOIN s2 USING (user_id, day) LEFT JOIN s3 USING (user_id, day) LEFT JOIN paid USING (user_id, day)
GROUP BY day
"""
