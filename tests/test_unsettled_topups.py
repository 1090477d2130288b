"""Alerts for unsettled top-ups as changes land, with a restart after each file, on made-up changes."""

from __future__ import annotations

import os
import tempfile

from stratum.sources.tables import SCHEMAS
from stratum.streaming.unsettled_topups import read_alerts, start_alert_stream, unsettled_topups

MINUTE = 60_000


def test_alerts_are_raised_settled_and_withdrawn(spark):
    base, landed = tempfile.mkdtemp(prefix="stratum-alerts-"), []
    os.makedirs(f"{base}/landing")

    def land(*changes: tuple) -> dict:
        """Changes are (id, minute, status, minute of creation); gives the standing alerts as {id: minute settled}."""
        rows = [{"id": i, "__table": "t", "__ts_ms": at * MINUTE, "order_status": status, "create_time": str(made * MINUTE),
                 "__deleted": "true" if status == "GONE" else "false"} for i, at, status, made in changes]
        rows = [tuple(r.get(f.name) for f in SCHEMAS["payment_changes"].fields) for r in rows]
        landed.extend(rows)
        spark.createDataFrame(rows, SCHEMAS["payment_changes"]).coalesce(1).write.parquet(f"{base}/landing/{len(landed):03d}")
        start_alert_stream(spark, f"{base}/landing/*", f"{base}/alerts", f"{base}/checkpoint", state_partitions=2).awaitTermination()
        alerts = read_alerts(spark, f"{base}/alerts")
        whole = unsettled_topups(spark.createDataFrame(landed, SCHEMAS["payment_changes"]))
        assert sorted(map(str, alerts.collect())) == sorted(map(str, whole.collect()))
        return {r.id: r.settled_at and int(r.settled_at.timestamp() / 60) for r in alerts.collect()}

    assert land((1, 0, "INIT", 0), (2, 0, "INIT", 0), (3, 0, "INIT", 0), (3, 50, "SUCCESS", 0), (4, 55, "INIT", 55)) == {}
    assert land((5, 60, "INIT", 60)) == {}  # exactly due, not past it
    # Nothing more comes of 1 and 2, and yet they are found.
    assert land((5, 61, "FAIL", 60)) == {1: None, 2: None}
    # Settled too late; in time by a late record; deleted in time; a repeated delivery.
    assert land((1, 70, "SUCCESS", 0), (2, 59, "CLOSE", 0), (4, 80, "GONE", 55), (3, 50, "SUCCESS", 0)) == {1: 70}
    # An earlier creation makes a settlement late.
    assert land((4, 200, "INIT", 10)) == {1: 70, 4: 80}
