"""The stored history: late records find their place and old partitions stay, on made-up changes."""

from __future__ import annotations

import glob
import os
import tempfile

from stratum.operators.history import build_history
from stratum.operators.history_store import load_history, read_history
from stratum.session import shared_dir

SCHEMA = "id long, v string, __ts_ms long, __file string, __pos string, __deleted string"
DAY = 86_400_000


def test_late_records_split_shorten_and_remove_versions(spark):
    path, landed = os.path.join(tempfile.mkdtemp(prefix="stratum-history-"), "t"), []

    def load(day: str, *changes: tuple) -> dict:
        """Changes are (id, value, day, position, deleted); gives {(id, day from): (value, day to, loaded on)}."""
        rows = [(i, v, int(at * DAY), "f", str(pos), str(deleted).lower()) for i, v, at, pos, deleted in changes]
        landed.extend(rows)
        load_history(spark, spark.createDataFrame(rows, SCHEMA), path, ["id"], ["v"], day)
        held = read_history(spark, path)
        whole = build_history(spark.createDataFrame(landed, SCHEMA), "id", ["v"])
        assert sorted(map(str, held.drop("loaded_dt").collect())) == sorted(map(str, whole.collect()))
        days = lambda t: t and t.timestamp() * 1000 / DAY
        return {(r.id, days(r.valid_from)): (r.v, days(r.valid_to), r.loaded_dt) for r in held.collect()}

    assert load("d1", (1, "a", 1, 1, False), (2, "x", 1, 2, False), (1, "a", 1, 1, False)) == {
        (1, 1): ("a", None, "d1"), (2, 1): ("x", None, "d1")}
    assert load("d2", (1, "b", 2, 3, False), (1, "c", 3, 4, False)) == {
        (1, 1): ("a", 2, "d2"), (1, 2): ("b", 3, "d2"), (1, 3): ("c", None, "d2"), (2, 1): ("x", None, "d1")}
    # Late: one splits the second version, one with the same time and values but a higher position changes nothing to see.
    split = load("d3", (1, "s", 2.5, 5, False), (1, "c", 3, 6, False), (2, "x", 4, 7, True))
    assert split == {(1, 1): ("a", 2, "d2"), (1, 2): ("b", 2.5, "d3"), (1, 2.5): ("s", 3, "d3"), (1, 3): ("c", None, "d2"),
                     (2, 1): ("x", 4, "d3")}
    assert load("d3", (1, "s", 2.5, 5, False), (1, "c", 3, 6, False), (2, "x", 4, 7, True)) == split  # loaded again
    # A delete at the time of a version takes its place; the key comes back later.
    assert load("d4", (1, "s", 2.5, 8, True), (2, "y", 5, 9, False), (1, "a", 1, 1, False)) == {
        (1, 1): ("a", 2, "d2"), (1, 2): ("b", 2.5, "d3"), (1, 3): ("c", None, "d2"), (2, 1): ("x", 4, "d3"), (2, 5): ("y", None, "d4")}
    # What was closed before and is as it was isn't written again.
    closed = os.path.join(path, "closed_on=1970-01-03")
    before = {f: os.path.getmtime(os.path.join(closed, f)) for f in os.listdir(closed)}
    assert load("d5", (2, "z", 6, 10, False))[2, 5] == ("y", 6, "d5")
    assert before == {f: os.path.getmtime(os.path.join(closed, f)) for f in os.listdir(closed)}
    assert read_history(spark, path, "1970-01-03 18:00:00").select("id").collect() == [(2,)]
    assert {(r.id, r.v) for r in read_history(spark, path, "1970-01-03 06:00:00").collect()} == {(1, "b"), (2, "x")}


def test_a_load_copies_no_rows_of_other_keys_beside_the_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stratum-history-"), "t")
    rows = lambda ids, day: spark.createDataFrame([(i, "v", int(day * DAY) + i, "f", str(i), "false") for i in ids], SCHEMA)
    load_history(spark, rows(range(200), 1), path, ["id"], ["v"], "d1")
    scratch = f"{shared_dir(spark)}/history-load/*".removeprefix("file:")
    before = set(glob.glob(scratch))
    load_history(spark, rows([7], 2), path, ["id"], ["v"], "d2")
    parts = [p for folder in set(glob.glob(scratch)) - before for p in glob.glob(f"{folder}/*")]
    assert parts and {r.id for p in parts for r in spark.read.parquet(p).select("id").distinct().collect()} == {7}
    assert read_history(spark, path).count() == 201
