"""Monthly roll rates: how loans move between stages of delay from month end to month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import use_utc
from stratum.sources.tables import read_table

# Upper ends, in days overdue, of the stages between "current" and the last one.
STAGES = ((0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90"))
LAST_STAGE = "91+"
SETTLED = "settled"


def _stage(days_overdue: Column) -> Column:
    """Stage by the days since the earliest unpaid due date; NULL days mean that nothing is unpaid."""
    stage = F.when(days_overdue.isNull(), SETTLED)
    for upto, name in STAGES:
        stage = stage.when(days_overdue <= upto, name)
    return stage.otherwise(LAST_STAGE)


def loan_roll_rates(repayments: DataFrame, last_month_end: str) -> DataFrame:
    """Loans by their stage at a month end and at the next one, with their open amount and the share of each move.

    A loan counts from the end of the month before its first due date until it is
    settled. An instalment is unpaid at a date if it was paid later or not at all.
    """
    plan = repayments.dropDuplicates(["order_id", "current_period"])
    first_due = plan.groupBy("order_id").agg(F.min("repayment_time").alias("_first"))
    until = F.last_day(F.add_months(F.last_day(F.lit(last_month_end).cast("date")), 1))
    begin = F.trunc(F.add_months("_first", -1), "month")
    months = first_due.where(begin <= until).select(
        "order_id", F.explode(F.sequence(begin, until, F.expr("interval 1 month"))).alias("_month"))
    unpaid = F.col("real_repayment_time").isNull() | (F.col("real_repayment_time") > F.col("month_end"))
    at_end = (plan.join(months.select("order_id", F.last_day("_month").alias("month_end")), "order_id")
              .groupBy("order_id", "month_end").agg(
                  _stage(F.datediff("month_end", F.min(F.when(unpaid, F.col("repayment_time"))))).alias("from_stage"),
                  F.sum(F.when(unpaid, F.col("due_capital_amount"))).alias("open")))
    in_order = Window.partitionBy("order_id").orderBy("month_end")  # one row per month of a loan
    moves = (at_end.withColumn("to_stage", F.lead("from_stage").over(in_order))
             .where((F.col("from_stage") != SETTLED) & (F.col("month_end") <= last_month_end))
             .groupBy("month_end", "from_stage", "to_stage")
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("open").cast("decimal(28,2)").alias("open_amount")))
    share = F.col("loans") / F.sum("loans").over(Window.partitionBy("month_end", "from_stage"))
    return moves.withColumn("roll_rate", share)


def loan_roll_rates_job(spark: SparkSession, root: str, last_month_end: str = "2024-11-30") -> DataFrame:
    use_utc(spark)
    return loan_roll_rates(read_table(spark, root, "repayments"), last_month_end)


# Reference SQL (DuckDB, raw tables as views under their names).
LOAN_ROLL_RATES_SQL = """
WITH p AS (SELECT DISTINCT ON (order_id, current_period) * FROM repayments),
c AS (SELECT order_id, last_day(CAST(min(repayment_time) - INTERVAL 1 MONTH AS DATE)) AS since FROM p GROUP BY 1),
ends AS (SELECT last_day(CAST(m AS DATE)) AS e, last_day(CAST(m + INTERVAL 1 MONTH AS DATE)) AS n
         FROM generate_series(DATE '2020-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) g(m)),
s AS (
  SELECT e, order_id,
         min(CASE WHEN real_repayment_time IS NULL OR real_repayment_time > e THEN repayment_time END) AS due_e,
         min(CASE WHEN real_repayment_time IS NULL OR real_repayment_time > n THEN repayment_time END) AS due_n, any_value(n) AS n,
         sum(CASE WHEN real_repayment_time IS NULL OR real_repayment_time > e THEN due_capital_amount END) AS open
  FROM p JOIN c USING (order_id) JOIN ends ON e >= since GROUP BY e, order_id),
t AS (SELECT e AS month_end, open, due_e, e - due_e AS a, due_n, n - due_n AS b FROM s WHERE due_e IS NOT NULL),
g AS (SELECT month_end, CASE WHEN a <= 0 THEN 'current' WHEN a <= 30 THEN '1-30' WHEN a <= 60 THEN '31-60' WHEN a <= 90 THEN '61-90'
                             ELSE '91+' END AS from_stage,
             CASE WHEN due_n IS NULL THEN 'settled' WHEN b <= 0 THEN 'current' WHEN b <= 30 THEN '1-30' WHEN b <= 60 THEN '31-60'
                  WHEN b <= 90 THEN '61-90' ELSE '91+' END AS to_stage, open FROM t)
SELECT month_end, from_stage, to_stage, count(*) AS loans, CAST(sum(open) AS DECIMAL(28,2)) AS open_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_stage) AS roll_rate
FROM g GROUP BY month_end, from_stage, to_stage
"""
