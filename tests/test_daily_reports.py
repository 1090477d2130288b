"""Driver report, revenue revisions and roll rates on rows made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stratum.plans import driver_report, revenue_revisions, roll_rates
from stratum.sources.extract import ingest_full
from stratum.sources.tables import SCHEMAS


def _rows(spark, table: str, *rows: dict):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _ms(time: str) -> int:
    return int(dt.datetime.fromisoformat(time + "+01:00").timestamp() * 1000)


def test_driver_day_has_each_part_once(spark):
    change = {"serv_mode": 1, "__file": "f", "__pos": "1", "__deleted": "false"}
    changes = _rows(spark, "driver_changes", {"id": 5, "__ts_ms": _ms("2025-01-01 22:00")} | change,
                    {"id": 5, "__ts_ms": _ms("2025-01-02 03:00")} | change | {"serv_mode": 0})
    clicks = _rows(spark, "order_clicks", *[{"order_id": i, "driver_id": d, "dt": "2025-01-01"} for i, d in ((1, 5), (1, 5), (2, 5), (3, 1))])
    ride = {"driver_id": 5, "product_id": 1, "status": 5, "create_date": "2025-01-01", "driver_price": 7.5}
    orders = _rows(spark, "ride_orders", ride | {"order_id": 1, "update_time": "1", "status": 0},
                   ride | {"order_id": 1, "update_time": "2"}, ride | {"order_id": 2, "update_time": "1", "driver_price": None},
                   ride | {"order_id": 3, "update_time": "1", "status": 6}, ride | {"order_id": 4, "update_time": "1", "product_id": 99},
                   ride | {"order_id": 5, "update_time": "1", "driver_id": None})
    reward = {"driver_id": 6, "amount": Decimal(3), "create_time": _ms("2025-01-02 00:30") // 1000, "dt": "2025-01-02"}
    rewards = _rows(spark, "driver_rewards", reward, reward, reward | {"amount": Decimal(-1)}, reward | {"dt": "2025-01-01"})
    got = {(r.driver_id, r.dt[-2:]): tuple(map(float, r[2:])) for r in
           driver_report.driver_daily_report(changes, clicks, orders, rewards, "2025-01-01", "2025-01-02").collect()}
    assert got == {(5, "01"): (2, 2, 3, 2, 7.5, 0), (5, "02"): (3, 0, 0, 0, 0, 0), (6, "02"): (0, 0, 0, 0, 0, 5)}


def test_later_versions_move_their_own_day(spark):
    paid = {"city_id": 1, "product_id": 1, "status": 5, "is_finished_pay": 1, "is_succ_pay": 1, "pay_mode": 2, "price": 10,
            "create_date": "2025-01-01"}
    orders = _rows(
        spark, "ride_orders", paid | {"order_id": 1, "status": 1, "update_time": "a", "dt": "2025-01-01"},
        paid | {"order_id": 1, "update_time": "c", "dt": "2025-01-03"}, paid | {"order_id": 1, "update_time": "c", "dt": "2025-01-03"},
        paid | {"order_id": 1, "status": 6, "update_time": "b", "dt": "2025-01-04"},  # older than what is known
        paid | {"order_id": 2, "update_time": "a", "tip": 0.5, "dt": "2025-01-02"},
        # Turns out to be a test order; known only before, and created after its first delivery day.
        paid | {"order_id": 3, "update_time": "a", "dt": "2025-01-01"},
        paid | {"order_id": 3, "update_time": "b", "city_id": 999001, "dt": "2025-01-02"},
        paid | {"order_id": 4, "update_time": "a", "create_date": "2025-01-03", "dt": "2025-01-02"})
    got = {(r.create_date[-1], r.known_dt[-1]): tuple(r)[2:] for r in
           revenue_revisions.ride_revenue_revisions(orders, "2025-01-04").collect()}
    assert got == {("1", "1"): (2, 1, 10.0), ("1", "2"): (2, 1, 10.5), ("1", "3"): (2, 2, 20.5), ("1", "4"): (2, 2, 20.5),
                   ("3", "3"): (1, 1, 10.0), ("3", "4"): (1, 1, 10.0)}


def test_loans_roll_from_stage_to_stage(spark):
    def part(loan: int, period: int, due: str, paid: str | None) -> dict:
        day = dt.date.fromisoformat
        return {"order_id": loan, "current_period": period, "repayment_time": day(due), "real_repayment_time": paid and day(paid),
                "due_capital_amount": Decimal(100)}

    plan = _rows(spark, "repayments",
                 part(1, 1, "2024-02-10", "2024-02-10"), part(1, 2, "2024-03-10", "2024-04-02"),
                 part(1, 2, "2024-03-10", "2024-04-02"),  # a copy
                 part(2, 1, "2024-02-10", None), part(2, 2, "2024-03-10", None))
    got = {(str(r.month_end)[5:], r.from_stage, r.to_stage): (r.loans, int(r.open_amount), r.roll_rate)
           for r in roll_rates.loan_roll_rates(plan, "2024-04-30").collect()}
    assert got == {("01-31", "current", "current"): (1, 200, 0.5), ("01-31", "current", "1-30"): (1, 200, 0.5),
                   ("02-29", "current", "1-30"): (1, 100, 1.0), ("02-29", "1-30", "31-60"): (1, 200, 1.0),
                   ("03-31", "1-30", "settled"): (1, 100, 1.0), ("03-31", "31-60", "61-90"): (1, 200, 1.0),
                   ("04-30", "61-90", "91+"): (1, 200, 1.0)}


def test_extract_checks_the_rows_that_it_writes(spark, tmp_path):
    """A live source is read once, so what was checked is what is written."""
    from pyspark.sql import functions as F

    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(i):
        read.add(1)
        return i

    ingest_full(spark.range(7).select(seen("id").alias("order_id")), ["order_id"], str(tmp_path / "t"), "2025-01-11")
    assert read.value == 7
