"""Property: daily merges that apply deletes equal one compaction of the whole log.

Holds when records land in commit order (each landing hour's commits are newer
than the previous hour's), which the generated logs respect.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators import changelog as cl

SCHEMA = "id long, v string, __ts_ms long, __file string, __pos string, __deleted string, dt string, hour string"
HOURS = [("2025-01-01", "05"), ("2025-01-01", "23"), ("2025-01-02", "10"), ("2025-01-03", "02"),
         ("2025-01-03", "22")]

records = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.integers(0, len(HOURS) - 1),
              st.booleans()),
    min_size=1, max_size=25)


def _log(recs):
    rows = []
    for i, (key, value, h, deleted) in enumerate(recs):
        dt, hour = HOURS[h]
        ts = h * 1_000_000 + i  # commit order follows landing order
        rows.append((key, value, ts, "bin.000001", str(i), "true" if deleted else "false", dt, hour))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_daily_merges_equal_one_compaction(spark, recs):
    changes = spark.createDataFrame(_log(recs), SCHEMA)
    base = spark.createDataFrame([(k, "base") for k in range(0, 5, 2)], "passenger_id long, v string")
    net = cl.daily_net_changes(changes, ["id"], "2025-01-01", "2025-01-04").collect()
    snap = base
    for day in ("2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"):
        todays = spark.createDataFrame([(r.id, r.v, r.is_deleted) for r in net if r.dt == day],
                                       "id long, v string, is_deleted boolean")
        snap = cl.merge_snapshot(snap, todays, "passenger_id", "id", ["v"], nulls="overwrite",
                                 deletes="apply")
        snap = spark.createDataFrame(snap.collect(), "passenger_id long, v string")
    whole = cl.snapshot_at_cut(base, changes, "passenger_id", "id", ["v"], "2025-01-03 22")
    a = sorted(snap.collect(), key=repr)
    b = sorted(whole.select("passenger_id", F.col("v")).collect(), key=repr)
    assert a == b
