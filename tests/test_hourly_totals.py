"""The hourly totals stream: settled hours, late corrections, repeats and restarts, on made-up changes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from stratum.sources.tables import SCHEMAS
from stratum.streaming.hourly_totals import hourly_totals_batch, read_hourly_totals, start_hourly_totals_stream
from tests.compare import rows_of_spark

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _change(hours: float, pos: int, status: str = "SUCCESS", amount: int | None = 10, deleted: str = "false") -> tuple:
    """A change committed some hours after the start."""
    known = {"id": 1, "__table": "t", "__file": "f", "__pos": str(pos), "order_status": status, "actual_pay_amount": amount,
             "__ts_ms": int((START.timestamp() + 3600 * hours) * 1000), "__deleted": deleted}
    return tuple(known.get(f.name) for f in SCHEMAS["payment_changes"].fields)


@pytest.fixture()
def stream(spark):
    """Land one file after another, each followed by a stop and a restart; gives the totals so far as {hour: row}."""
    base = tempfile.mkdtemp(prefix="stratum-totals-")
    os.makedirs(f"{base}/landing")
    landed = []

    def land(*changes: tuple, ended: bool = False) -> dict:
        rows = spark.createDataFrame(list(changes), SCHEMAS["payment_changes"])
        rows.coalesce(1).write.parquet(f"{base}/landing/{len(landed):03d}")
        landed.extend([changes])
        start_hourly_totals_stream(spark, f"{base}/landing/*", f"{base}/totals", f"{base}/checkpoint",
                                   state_partitions=2).awaitTermination()
        found = read_hourly_totals(spark, f"{base}/totals", ended)
        if ended:
            everything = spark.createDataFrame([c for part in landed for c in part], SCHEMAS["payment_changes"])
            assert sorted(rows_of_spark(found)) == sorted(rows_of_spark(hourly_totals_batch(everything)))
        return {int((r.window_start.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 3600):
                (r.changes, r.success_changes, r.success_amount) for r in found.collect()}

    return land


def test_hours_settle_and_are_corrected_however_late(stream):
    first = _change(0.2, 1)
    assert stream(first, first, _change(0.5, 2, "INIT", None), _change(5, 3)) == {}
    assert stream(_change(30.9, 4)) == {}  # 29.9 hours past the end of the first hour
    assert stream(_change(31, 5, amount=None)) == {0: (2, 1, 10)}
    # 40 hours late: the hour is given out again.
    assert stream(_change(40, 6), _change(0.9, 7, amount=5)) == {0: (3, 2, 15), 5: (1, 1, 10)}
    # Repeats 10 days later count nothing; an hour that was never seen is settled at once.
    assert stream(_change(240, 8), first, _change(5, 3), _change(3, 9, deleted="true")) == {
        0: (3, 2, 15), 3: (1, 0, 0), 5: (1, 1, 10), 30: (1, 1, 10), 31: (1, 1, 0), 40: (1, 1, 10)}
    assert stream(first, ended=True)[240] == (1, 1, 10)
    # The input went on after all.
    assert stream(_change(240.5, 10), ended=True)[240] == (2, 2, 20)
