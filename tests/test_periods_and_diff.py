"""Unions of daily bitmaps and differences of snapshots on rows made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stratum.operators.snapshot_diff import range_sums, snapshot_diff
from stratum.plans.passenger_periods import active_periods, passenger_active_periods_job
from tests.compare import rows_of_spark


def test_periods_count_each_passenger_once(spark):
    # Passenger 1 on three days in two cities, 40000 in another range, 2 without a city; the 6th of January 2025 is a Monday.
    active = [("2025-01-05", 1, 7), ("2025-01-06", 1, 7), ("2025-01-07", 1, 8), ("2025-01-07", 40_000, 7), ("2025-01-06", 2, None)]
    days = (spark.createDataFrame(active, "dt string, passenger_id long, city_id long")
            .groupBy("dt", "city_id", F.bitmap_bucket_number("passenger_id").alias("range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("passenger_id")).alias("passengers")))
    got = {(r.grain, str(r.period_start)[5:], r.city_id): (r.active_passengers, r.active_days) for r in active_periods(days).collect()}
    assert got["week", "01-06", 7] == (2, 2) and got["week", "01-06", 8] == (1, 1) and got["week", "01-06", None] == (1, 1)
    assert got["week", "01-06", -10_000] == (3, 4) and got["week", "12-30", -10_000] == (1, 1)
    assert got["month", "01-01", -10_000] == (3, 5) and got["month", "01-01", 7] == (2, 3)
    assert got["day", "01-07", -10_000] == (2, 2)


def test_a_day_again_replaces_only_itself(spark, small_root):
    target = os.path.join(tempfile.mkdtemp(prefix="stratum-periods-"), "t")
    first = rows_of_spark(passenger_active_periods_job(spark, small_root, "2025-01-03", "2025-01-05", target))
    other = os.path.join(target, "dt=2025-01-03")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    again = rows_of_spark(passenger_active_periods_job(spark, small_root, "2025-01-04", "2025-01-04", target))
    assert sorted(map(str, again)) == sorted(map(str, first))
    assert before == {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}


def test_snapshots_differ_in_what_is_named(spark):
    schema = "id long, a string, b double"
    left = [(i, "x", 1.0) for i in range(200)] + [(500, None, 2.0), (501, "y ", None), (502, "z", 1.0), (503, None, None)]
    right = [(i, "x", 1.0) for i in range(199, -1, -1)] + [(500, "2.0", None), (501, "y", None), (503, None, None), (504, "z", 1.0)]
    a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    for ranges in (1, 16, 65_536):
        got = {r.id: tuple(r)[1:] for r in snapshot_diff(a, b, ["id"], ["a", "b"], "old", "new", ranges).collect()}
        assert got == {500: (True, True, "a,b"), 501: (True, True, "a"), 502: (True, False, None), 504: (False, True, None)}
    assert snapshot_diff(a, a.repartition(5), ["id"], ["a", "b"], "old", "new").count() == 0
    swapped = range_sums(spark.createDataFrame([(1, None, 1.0)], "id long, a double, b double"), ["id"], ["a", "b"], 1).first()
    assert swapped != range_sums(spark.createDataFrame([(1, 1.0, None)], "id long, a double, b double"), ["id"], ["a", "b"], 1).first()
