"""Change-log compaction on small hand-built records, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.operators import changelog as cl
from stratum.operators.history import build_history, history_at, history_current
from stratum.operators.sequence import next_in_sequence

SCHEMA = "id long, v string, __ts_ms long, __file string, __pos string, __deleted string, dt string, hour string"


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_numeric_position_breaks_ties(spark):
    df = _changes(spark, [(1, "nine", 100, "f.1", "9", "false", "2025-01-01", "00"),
                          (1, "ten", 100, "f.1", "10", "false", "2025-01-01", "00")])
    assert [r.v for r in cl.latest_state(df, ["id"]).collect()] == ["ten"]


def test_insert_then_delete_and_delete_then_insert(spark):
    df = _changes(spark, [(1, "a", 1, "f.1", "1", "false", "2025-01-01", "00"),
                          (1, "a", 2, "f.1", "2", "true", "2025-01-01", "00"),
                          (2, "b", 1, "f.1", "3", "true", "2025-01-01", "00"),
                          (2, "b2", 2, "f.1", "4", "false", "2025-01-01", "00")])
    out = {r.id: r.v for r in cl.latest_state(df, ["id"]).collect()}
    assert out == {2: "b2"}


def test_repeated_delivery_counts_once(spark):
    row = (7, "x", 5, "f.2", "11", "false", "2025-01-01", "03")
    df = _changes(spark, [row, row, row])
    assert cl.latest_state(df, ["id"]).count() == 1


def test_same_id_in_two_shards_is_two_records(spark):
    df = spark.createDataFrame(
        [(1, "s0", 1, "f", "1", "false"), (1, "s1", 1, "f", "1", "false")],
        "id long, __table string, __ts_ms long, __file string, __pos string, __deleted string")
    assert cl.latest_state(df, ["id", "__table"]).count() == 2


def test_local_day_boundary(spark):
    # UTC 22:xx belongs to the same UTC+1 day; UTC 23:00 starts the next one.
    df = _changes(spark, [(1, "late", 1, "f", "1", "false", "2025-01-04", "22"),
                          (2, "next", 1, "f", "1", "false", "2025-01-04", "23")])
    days = {r.id: r.dt for r in cl.daily_net_changes(df, ["id"], "2025-01-01", "2025-01-10").collect()}
    assert days == {1: "2025-01-04", 2: "2025-01-05"}


def test_hour_partition_text_is_selected_by_range(spark):
    df = _changes(spark, [(1, "a", 1, "f", "1", "false", "2025-01-05", "04"),
                          (2, "b", 1, "f", "1", "false", "2025-01-05", "4")])
    got = cl.landed_between(df, "2025-01-05 03", "2025-01-05 05").count()
    assert got == 2


def _merge_inputs(spark):
    prev = spark.createDataFrame([(1, "old", 10), (2, "keep", 20)], "passenger_id long, v string, t long")
    changes = spark.createDataFrame([(1, None, 0, False), (2, "gone", 5, True)],
                                    "id long, v string, t long, is_deleted boolean")
    return prev, changes


def test_merge_defaults_keep_values_and_ignore_deletes(spark):
    prev, changes = _merge_inputs(spark)
    out = {r.passenger_id: (r.v, r.t) for r in
           cl.merge_snapshot(prev, changes, "passenger_id", "id", ["v", "t"], time_cols=["t"]).collect()}
    assert out == {1: ("old", 0), 2: ("keep", 20)}


def test_merge_can_apply_deletes_and_overwrite_nulls(spark):
    prev, changes = _merge_inputs(spark)
    out = {r.passenger_id: r.v for r in cl.merge_snapshot(
        prev, changes, "passenger_id", "id", ["v", "t"], nulls="overwrite", deletes="apply").collect()}
    assert out == {1: None}


def test_epoch_zero_stays_zero_after_shift(spark):
    prev, changes = _merge_inputs(spark)
    row = [r for r in cl.merge_snapshot(prev, changes, "passenger_id", "id", ["v", "t"],
                                        time_cols=["t"]).collect() if r.passenger_id == 1][0]
    assert row.t == 0


def test_next_in_sequence_matches_window_lead_with_a_hot_key(spark):
    from pyspark.sql import Window
    hot = [(0, i) for i in range(0, 3000, 3)]
    cold = [(k, t) for k in range(1, 200) for t in (k, k + 7, k + 19)]
    df = spark.createDataFrame(hot + cold, "k long, t long")
    got = next_in_sequence(df, "k", "t", "nxt", span=F.floor(F.col("t") / 10))
    want = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_history_laws(spark):
    df = _changes(spark, [(1, "a", 1000, "f", "1", "false", "d", "00"),
                          (1, "b", 2000, "f", "2", "false", "d", "00"),
                          (1, "b", 2000, "f", "3", "true", "d", "00"),
                          (1, "c", 3000, "f", "4", "false", "d", "00"),
                          (2, "z", 1500, "f", "5", "false", "d", "00"),
                          (2, "z", 2500, "f", "6", "true", "d", "00")])
    h = build_history(df, "id", ["v"])
    rows = sorted((r.id, r.v, r.valid_to is None) for r in h.collect())
    assert rows == [(1, "a", False), (1, "c", True), (2, "z", False)]
    assert {r.id for r in history_current(h).collect()} == {r.id for r in cl.latest_state(df, ["id"]).collect()}
    at = {r.id: r.v for r in history_at(h, "1970-01-01 00:00:02.2").collect()}
    upto = {r.id: r.v for r in cl.latest_state(df.where("__ts_ms <= 2200"), ["id"]).collect()}
    assert at == upto == {2: "z"}


def test_latest_state_ignores_order_and_is_idempotent(spark, small_root):
    from stratum.sources.tables import read_table
    changes = read_table(spark, small_root, "passenger_changes")
    a = cl.latest_state(changes, ["id"])
    b = cl.latest_state(changes.repartition(13).orderBy(F.rand(7)), ["id"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = cl.latest_state(a.withColumn("__deleted", F.lit("false")), ["id"])
    assert again.drop("__deleted").exceptAll(a.drop("__deleted")).count() == 0


def test_a_key_with_a_third_of_the_rows_spans_several_tasks(spark):
    hot = [(0, i) for i in range(3000)]
    cold = [(k, t) for k in range(1, 2001) for t in (1, 2, 3)]
    df = spark.createDataFrame(hot + cold, "k long, t long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chained = next_in_sequence(df, "k", "t", "nxt", span=F.floor(F.col("t") / 100))
        # The next value is used, as an unused one would be left out of the plan.
        sizes = [r.n for r in chained.where("k = 0").groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.max("nxt")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(sizes) < 2000
