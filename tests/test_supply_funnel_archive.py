"""Supply and demand, the ordered funnel and the order archive on rows made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.plans import app_funnel, order_archive, supply
from stratum.sources.tables import SCHEMAS


def _rows(spark, table: str, *rows: dict):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_duty_is_cut_at_hours(spark):
    def change(driver: int, time: str, mode: int | None, city: int | None = 1, deleted: str = "false", pos: int = 1) -> dict:
        ms = int(dt.datetime.fromisoformat(time + "+01:00").timestamp() * 1000)
        return {"id": driver, "serv_mode": mode, "city_id": city, "__ts_ms": ms, "__file": "f", "__pos": str(pos),
                "__deleted": deleted}

    changes = _rows(
        spark, "driver_changes",
        # Across midnight, with a move to city 2 and a repeated delivery.
        change(5, "2025-01-01 22:30", 1), change(5, "2025-01-01 22:30", 1), change(5, "2025-01-02 00:15", 99, 2),
        change(5, "2025-01-02 01:00", 0, 2),
        # The higher position stands: off duty. Then on duty until deleted.
        change(6, "2025-01-01 23:00", 1, pos=9), change(6, "2025-01-01 23:00", 0, pos=10),
        change(6, "2025-01-01 23:30", 99), change(6, "2025-01-01 23:45", 1, deleted="true"),
        # On duty since before the range, without an end; a city without a number; the test driver.
        change(7, "2024-12-31 08:00", 1, 2), change(8, "2025-01-01 05:00", 1, None), change(1, "2025-01-01 05:00", 1))
    orders = _rows(
        spark, "ride_orders",
        {"order_id": 1, "city_id": 1, "driver_id": 5, "status": 0, "create_time": "2025-01-01 23:59:59", "update_time": "1"},
        {"order_id": 1, "city_id": 1, "driver_id": 5, "status": 5, "create_time": "2025-01-01 23:59:59", "update_time": "2"},
        {"order_id": 2, "city_id": 1, "create_time": "2025-01-01 23:00:00", "status": 6, "update_time": "1", "product_id": 1},
        {"order_id": 3, "city_id": 1, "driver_id": 1, "create_time": "2025-01-01 23:00:00", "status": 5, "update_time": "1"},
        {"order_id": 4, "city_id": 1, "product_id": 99, "create_time": "2025-01-01 23:00:00", "status": 5, "update_time": "1"})
    clicks = _rows(spark, "order_clicks", {"order_id": 1, "driver_id": 5}, {"order_id": 1, "driver_id": 6})
    cities = _rows(spark, "cities", {"city_id": 1, "is_test": 0}, {"city_id": 2, "is_test": 0}, {"city_id": 3, "is_test": 1})
    got = {(r.city_id, r.hour_start[5:13]): tuple(r)[2:] for r in supply.city_supply_demand(
        changes, orders, clicks, cities, "2025-01-01", "2025-01-02").collect()}
    assert len(got) == 2 * 48
    assert got[1, "01-01 22"] == (1, 0.5, 0, 0, 0)
    assert got[1, "01-01 23"] == (2, 1.25, 2, 1, 1)
    assert got[1, "01-02 00"] == (1, 0.25, 0, 0, 0)
    assert got[2, "01-01 00"] == got[2, "01-02 23"] == (1, 1.0, 0, 0, 0)
    assert got[2, "01-02 00"] == (2, 1.75, 0, 0, 0)
    assert sum(v[1] for k, v in got.items() if k[0] == 1) == 2.0


def test_funnel_needs_its_order(spark):
    choose, submit, result = app_funnel.STEPS

    def event(user: str | None, name: str, time: str | None) -> tuple:
        return user, name, time and dt.datetime.fromisoformat(time)

    events = spark.createDataFrame([
        event("1", choose, "2025-01-01 10:00"), event("1", submit, "2025-01-01 10:00"), event("1", result, "2025-01-01 10:01"),
        event("1", choose, "2025-01-01 10:00"),  # repeated
        event("2", submit, "2025-01-01 09:00"), event("2", choose, "2025-01-01 10:00"),  # submitted before choosing
        # A result before the submission that counts.
        event("3", choose, "2025-01-01 10:00"), event("3", result, "2025-01-01 10:01"), event("3", submit, "2025-01-01 10:02"),
        # The day ends at 23:00 UTC.
        event("4", choose, "2025-01-01 22:59"), event("4", submit, "2025-01-01 23:00"),
        event("5", submit, "2025-01-01 10:00"), event("", choose, "2025-01-01 10:00"), event(None, choose, "2025-01-01 10:00"),
        event("6", choose, None), event("7", choose.lower(), "2025-01-01 10:00"), event("8", choose, "2025-01-03 10:00"),
    ], "user_id string, event_name string, event_time timestamp")

    def paid(user: int, time: str, status: str = "SUCCESS") -> dict:
        ms = int(dt.datetime.fromisoformat(time + "+00:00").timestamp() * 1000)
        return {"user_id": user, "order_status": status, "create_time": str(ms)}

    payments = _rows(spark, "payment_changes", paid(2, "2025-01-01 22:30"), paid(2, "2025-01-01 08:00"), paid(5, "2025-01-01 10:00"),
                     paid(1, "2025-01-01 23:00"), paid(3, "2025-01-01 10:00", "FAIL"), paid(8, "2025-01-03 01:00"))
    got = {str(r.day): tuple(r)[1:] for r in app_funnel.topup_app_funnel(events, payments).collect()}
    assert got == {"2025-01-01": (4, 2, 1, 1), "2025-01-03": (1, 0, 0, 1)}


@pytest.fixture()
def archive(spark):
    """Load days of made-up orders ``(order_id, update_time)``; gives the table as {order_id: (update, delivered, part)}."""
    path = os.path.join(tempfile.mkdtemp(prefix="stratum-archive-"), "t")

    def load(day: str, *orders: tuple) -> dict:
        rows = _rows(spark, "ride_orders", *[{"order_id": i, "update_time": t, "dt": day} for i, t in orders])
        order_archive.load_orders_of_day(spark, rows, path, day, keep_days=2)
        found = order_archive.read_orders(spark, path).collect()
        assert len(found) == len({r.order_id for r in found})
        return {r.order_id: (r.update_time, r.delivered_dt[8:], r.dt[-2:]) for r in found}

    load.path = path
    return load


def test_orders_move_to_the_archive_and_back(spark, archive):
    assert archive("2025-01-01", (1, "a"), (1, "a"), (2, "a"), (3, "c")) == {
        1: ("a", "01", "01"), 2: ("a", "01", "01"), 3: ("c", "01", "01")}
    assert archive("2025-01-03", (4, "a"), (3, "b"))[3] == ("c", "01", "03")  # an older version changes nothing
    aged = archive("2025-01-04", (5, "a"))
    assert aged == {1: ("a", "01", "is"), 2: ("a", "01", "is"), 3: ("c", "01", "is"), 4: ("a", "03", "04"), 5: ("a", "04", "04")}
    assert archive("2025-01-04", (5, "a")) == aged  # loaded again
    back = archive("2025-01-05", (2, "b"), (1, "a"))
    assert back == aged | {2: ("b", "05", "05"), 4: ("a", "03", "05"), 5: ("a", "04", "05")}

    def slices() -> dict:
        return {os.path.join(f, n): os.path.getmtime(os.path.join(f, n)) for f, _, names in os.walk(archive.path)
                for n in names if "slice=2025-01-01" in f}

    before = slices()
    assert before
    later = archive("2025-01-07")
    assert before == slices()  # the slice of the first day is not written again
    assert later[4][2] == "is" and later[2] == ("b", "05", "07")
    # All orders leave a slice.
    assert archive("2025-01-08", (4, "b"))[4] == ("b", "08", "08")
    table = spark.read.parquet(archive.path)
    assert table.where(F.col("slice") == "2025-01-03").count() == 0
