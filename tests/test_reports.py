"""Report operators on hand-built rows: totals, labels, NULL keys, gates and writes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.functions.expressions import TOTAL_LABEL
from stratum.operators.quality import KeyCheckError, check_unique, require_unique
from stratum.plans import loans as L
from stratum.plans import rides as R
from stratum.sources.sinks import overwrite_partitions

DAILY = ("terms long, customer_id long, date_entry string, month_entry string, week_entry string, "
         "loan_count long, loan_amount_usd double, country_code string, dt string")


def test_total_recounts_distinct_borrowers(spark):
    rows = [(3, 1, "2025-01-02", "2025-01", "w", 1, 10.0, "nal", "x"),
            (3, 1, "2025-01-03", "2025-01", "w", 0, 0.0, "nal", "x")]
    rep = {r.date_entry: r for r in L.loan_report(spark.createDataFrame(rows, DAILY), "date_entry").collect()}
    assert rep["2025-01-02"].in_entries == 1 and rep["2025-01-03"].in_entries == 1
    assert rep[TOTAL_LABEL].in_entries == 1 and rep[TOTAL_LABEL].loan_count == 1


def test_missing_term_gives_zero_entries_and_null_ratios(spark):
    rows = [(3, 1, "2025-01-02", "2025-01", "w", 1, 10.0, "nal", "x")]
    r = L.loan_report(spark.createDataFrame(rows, DAILY), "date_entry").where(
        F.col("date_entry") == TOTAL_LABEL).first()
    assert r.in_s_entries == 0 and r.loan_s_count is None and r.business_s_rate is None
    assert r.business_rate == "100.0%"


def test_no_rows_gives_no_rows(spark):
    empty = spark.createDataFrame([], DAILY)
    assert L.loan_report(empty, "date_entry").count() == 0


def test_cube_keeps_real_null_keys_apart_from_totals(spark):
    orders = spark.createDataFrame(
        [("2025-01-05", "NG", None, 1, 1, 10, 5, 1, 2, 100)],
        "dt string, country_code string, city_id long, product_id int, driver_serv_type int, "
        "passenger_id long, status int, pay_status int, pay_mode int, price long")
    empty_days = spark.createDataFrame([], "dt string, passenger_id long")
    first = spark.createDataFrame([], "passenger_id long, _first_done string")
    cube = R.passenger_cube(orders, first, empty_days, empty_days, "2025-01-05", "2025-01-05")
    cities = {r.city_id for r in cube.collect()}
    assert None in cities and -10000 in cities
    # Eight grouping sets for NG plus the user-totals row of 'nal'.
    assert cube.count() == 9


def test_a_single_duplicate_fails_the_gate(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    assert check_unique(df, ["k"])["duplicate_rows"] == 1
    with pytest.raises(KeyCheckError):
        require_unique(df, ["k"])


def test_null_keys_are_reported_separately(spark):
    r = check_unique(spark.createDataFrame([(1,), (None,)], "k long"), ["k"])
    assert (r["null_key_rows"], r["duplicate_rows"], r["passed"]) == (1, 0, False)


def test_rewriting_one_day_leaves_the_others(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stratum-sink-"), "t")
    df = spark.createDataFrame([(d, i) for d in ("a", "b", "c") for i in range(3)], "dt string, v long")
    overwrite_partitions(df, path, ["dt"])
    before = {p: sorted(os.listdir(os.path.join(path, p))) for p in ("dt=a", "dt=c")}
    overwrite_partitions(spark.createDataFrame([("b", 9)], "dt string, v long"), path, ["dt"])
    back = spark.read.parquet(path)
    assert sorted((r.dt, r.v) for r in back.where("dt = 'b'").collect()) == [("b", 9)]
    assert back.where("dt <> 'b'").count() == 6
    assert before == {p: sorted(os.listdir(os.path.join(path, p))) for p in ("dt=a", "dt=c")}


def test_weekly_funnel_spans_new_year(spark):
    loans = spark.createDataFrame(
        [(1, 10, 3, 81, 1000, "2024-12-23"), (2, 11, 6, 10, 1000, "2024-12-09")],
        "order_id long, customer_id long, terms long, order_status int, loan_amount long, date_of_entry string")
    f = L.loan_weekly_funnel(loans, "2025-01-06")
    weeks = {r.week_start for r in f.collect()}
    assert weeks == {"2024-12-23"}
