"""Physical plan checks: pruning reaches the scan and no Python runs in the hot path."""

from __future__ import annotations

from stratum.plans import passengers, rides, topups


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, small_root):
    for df in (passengers.passenger_latest_state_job(spark, small_root),
               rides.online_revenue_job(spark, small_root),
               topups.topup_daily_success_changelog_job(spark, small_root)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_landing_window_filters_reach_the_scan(spark, small_root):
    df = topups.topup_daily_success_changelog_job(spark, small_root)
    assert "PushedFilters: [IsNotNull(dt)" in plan_text(df) or "GreaterThanOrEqual(dt" in plan_text(df)


def test_top_one_is_limited_before_the_shuffle(spark, small_root):
    text = plan_text(passengers.passenger_latest_state_job(spark, small_root))
    assert "WindowGroupLimit" in text


def test_backfill_day_equals_single_day_run(spark, small_root):
    one = rides.passenger_cube_job(spark, small_root, "2025-01-05")
    many = rides.passenger_cube_range(spark, small_root, "2025-01-04", "2025-01-06").where("dt = '2025-01-05'")
    def key(r):
        return tuple((v is None, v) for v in r)
    assert sorted(one.collect(), key=key) == sorted(many.select(*one.columns).collect(), key=key)


def test_closing_hour_snapshot_equals_daily_close(spark, small_root):
    from pyspark.sql import functions as F
    day = "2025-01-05"
    hourly = passengers.passenger_hourly_full_job(spark, small_root, day, "22").drop("hour")
    daily = passengers.passenger_daily_close_job(spark, small_root, day)
    assert hourly.exceptAll(daily).count() == 0 and daily.exceptAll(hourly).count() == 0
    assert hourly.where(F.col("dt") != day).count() == 0


def test_reading_one_hour_uses_text_hours(spark, small_root):
    from stratum.sources.tables import read_hour
    df = read_hour(spark, small_root, "passenger_changes", "2025-01-05", "4")
    assert df.count() > 0 and {r.hour for r in df.select("hour").distinct().collect()} == {"04"}
