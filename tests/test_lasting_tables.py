"""Jobs aimed at a lasting table: any run day, and reruns that leave other partitions alone."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stratum.plans import drivers, loans, passengers, rides, risk
from stratum.sources.tables import SCHEMAS
from tests.compare import rows_of_spark


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stratum-lasting-"), "t")


def test_merge_of_a_later_day_equals_the_chain(spark, small_root):
    day = "2025-01-05"
    alone = passengers.passenger_snapshot_merge_job(spark, small_root, day)
    chain = passengers.passenger_snapshot_one_pass_job(spark, small_root).where(F.col("dt") == day)
    assert sorted(map(str, rows_of_spark(alone))) == sorted(map(str, rows_of_spark(chain.select(*alone.columns))))


def test_merges_continue_and_rerun_on_one_table(spark, small_root):
    target = _fresh()
    first = rows_of_spark(passengers.passenger_snapshot_merge_job(spark, small_root, "2024-12-20", target))
    second = rows_of_spark(passengers.passenger_snapshot_merge_job(spark, small_root, "2024-12-21", target))
    again = rows_of_spark(passengers.passenger_snapshot_merge_job(spark, small_root, "2024-12-21", target))
    assert sorted(map(str, again)) == sorted(map(str, second))
    assert spark.read.parquet(target).where("dt = '2024-12-20'").count() == len(first)


def test_reruns_of_daily_jobs_replace_only_their_day(spark, small_root):
    for job in (drivers.driver_dimension_job, rides.passenger_cube_job):
        target = _fresh()
        one = job(spark, small_root, "2025-01-04", target).count()
        job(spark, small_root, "2025-01-05", target)
        other = job(spark, small_root, "2025-01-05", target).count()
        counts = {str(r.dt): r["count"] for r in spark.read.parquet(target).groupBy("dt").count().collect()}
        assert counts == {"2025-01-04": one, "2025-01-05": other}
    target = _fresh()
    assert loans.loan_daily_job(spark, small_root, target).count() == loans.loan_daily_job(spark, small_root, target).count()


def test_collection_counts_late_payments_by_hand(spark):
    # Made-up instalments: paid late, never paid, paid on time, and paid after the report's day.
    rows = [(1, "2025-01-01", "2025-01-03", 10), (2, "2025-01-01", None, 20), (3, "2025-01-01", "2025-01-01", 40),
            (4, "2025-01-02", "2025-01-09", 80)]
    plan = spark.createDataFrame(rows, "order_id long, due string, paid string, amount int").select(
        F.to_date("due").alias("repayment_time"), F.to_date("paid").alias("real_repayment_time"),
        F.col("amount").cast("decimal(18,2)").alias("due_capital_amount"))
    got = [(str(r.day), r.entered_count, r.recovered_count, r.open_count, int(r.open_amount), r.entered_recovered_count)
           for r in risk.loan_collection_daily(plan, "2025-01-04").orderBy("day").collect()]
    assert got == [("2025-01-02", 2, 0, 2, 30, 1), ("2025-01-03", 1, 1, 2, 100, 0), ("2025-01-04", 0, 0, 2, 100, 0)]


def test_loans_without_terms_have_no_schedule(spark):
    loan = spark.createDataFrame([(1, 2, 3, 0, 81, "2025-01-01"), (2, 2, 3, 3, 81, "2025-01-01")],
                                 "order_id long, customer_id long, user_id long, terms long, order_status int, date_of_entry string")
    assert {r.order_id for r in risk.repayment_schedule(loan).collect()} == {2}
    assert "driver_changes" in SCHEMAS
