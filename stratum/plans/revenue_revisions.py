"""How the figures of an order day still move as later deliveries arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.changelog import top_per_key
from stratum.plans.passengers import LAST_DAY
from stratum.plans.rides import DONE, REVENUE_TESTS, online_amount
from stratum.session import use_utc
from stratum.sources.tables import read_table


def ride_revenue_revisions(orders: DataFrame, last_day: str) -> DataFrame:
    """Orders, finished rides and online revenue per creation day, as known after each delivery day.

    Each order adds its figures on the day on which a version was delivered and
    takes them back on the day of the version that replaced it. Running totals
    of these differences give every day's state at once, without building the
    order table anew for each day.
    """
    orders = orders.where(F.col("dt") <= last_day)
    delivered = top_per_key(orders, ["order_id", "dt"], [F.col("update_time").desc()])
    earlier = Window.partitionBy("order_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("order_id").orderBy("dt")
    # Versions that were the latest when they came, each until the next such one.
    newest = delivered.withColumn("_before", F.max("update_time").over(earlier)).where(
        F.col("_before").isNull() | (F.col("update_time") > F.col("_before"))).withColumn("_until", F.lead("dt").over(later))
    counted = F.lit(True)
    for column, values in REVENUE_TESTS.items():
        counted &= ~F.col(column).isin(*values)

    def change(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("known_dt"), F.lit(sign).alias("sign"))

    moves = newest.where(counted).select(
        "create_date", F.col("status").isin(*DONE).cast("long").alias("done"), online_amount().cast("decimal(38,6)").alias("amount"),
        F.explode(F.array(change("dt", 1), change("_until", -1))).alias("m")).where("m.known_dt is not null")
    sums = moves.groupBy("create_date", "m.known_dt").agg(
        F.sum("m.sign").alias("orders"), F.sum(F.col("done") * F.col("m.sign")).alias("finished"),
        F.sum(F.col("amount") * F.col("m.sign")).alias("amount"))
    # Every delivery day for every creation day: a short list of days for each.
    known = F.array(*[F.lit(r.dt) for r in orders.select("dt").distinct().orderBy("dt").collect()] or [F.lit(None).cast("string")])
    every = sums.select("create_date").distinct().select(
        "create_date", F.explode(known).alias("known_dt"), F.lit(0).cast("long").alias("orders"),
        F.lit(0).cast("long").alias("finished"), F.lit(0).cast("decimal(38,6)").alias("amount"))
    total = Window.partitionBy("create_date").orderBy("known_dt")  # groups delivery days, not orders
    state = sums.unionByName(every).groupBy("create_date", "known_dt").agg(
        *[F.sum(c).alias(c) for c in ("orders", "finished", "amount")]).select(
        "create_date", "known_dt", *[F.sum(c).over(total).alias(c) for c in ("orders", "finished", "amount")])
    return state.where((F.col("orders") > 0) & (F.col("create_date") <= F.col("known_dt"))).select(
        "create_date", "known_dt", F.col("orders").cast("long").alias("orders"),
        F.col("finished").cast("long").alias("finished_orders"), F.col("amount").cast("double").alias("online_pay_amount"))


def ride_revenue_revisions_job(spark: SparkSession, root: str, last_day: str = LAST_DAY) -> DataFrame:
    use_utc(spark)
    return ride_revenue_revisions(read_table(spark, root, "ride_orders"), last_day)


# Reference SQL (DuckDB, raw tables as views under their names): the order table is built anew for each delivery day.
RIDE_REVENUE_REVISIONS_SQL = f"""
WITH k AS (SELECT DISTINCT dt AS known_dt FROM ride_orders WHERE dt <= '{LAST_DAY}'),
v AS (SELECT * FROM (
  SELECT k.known_dt, o.*, row_number() OVER (PARTITION BY k.known_dt, order_id ORDER BY update_time DESC) AS rn
  FROM k JOIN ride_orders o ON o.dt <= k.known_dt) x WHERE rn = 1)
SELECT create_date, known_dt, count(*) AS orders, count(CASE WHEN status IN (4, 5) THEN 1 END) AS finished_orders,
       CAST(sum(CAST(CASE WHEN is_finished_pay = 1 AND is_succ_pay = 1 AND pay_mode NOT IN (0, 1) AND status = 5
                               AND product_id IN (1, 2, 3, 4)
                          THEN coalesce(price, 0) + coalesce(tip, 0) + coalesce(surcharge, 0) + coalesce(pax_insurance_price, 0)
                          ELSE 0 END AS DECIMAL(38,6))) AS DOUBLE) AS online_pay_amount
FROM v WHERE city_id NOT IN (999001, 99901) AND product_id <> 99 AND create_date <= known_dt
GROUP BY create_date, known_dt
"""
