"""The current-state stream: late updates never revive a key, and parts add up to the state, on made-up changes."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from stratum.streaming.snapshot_stream import StateStore, current_rows

SCHEMA = "id long, v string, __ts_ms long, __file string, __pos string, __deleted string"


def _store(spark, merge_after: int = 20, folder: str | None = None) -> StateStore:
    folder = folder or tempfile.mkdtemp(prefix="stratum-state-") + "/state"
    return StateStore(spark, folder, spark.createDataFrame([], SCHEMA).schema, ["id"], merge_after)


def _live(store: StateStore) -> dict:
    return {r.id: r.v for r in current_rows(store.spark, store.folder, store.schema, store.keys).collect()}


def test_older_update_after_delete_keeps_key_deleted(spark):
    store = _store(spark)
    assert _live(store) == {}
    b0 = [(1, "a", 10, "f", "1", "false"), (2, "b", 10, "f", "2", "false")]
    b1 = [(1, "a", 20, "f", "3", "true")]
    late = [(1, "stale", 15, "f", "9", "false"), (2, "b2", 30, "f", "4", "false")]
    for i, b in enumerate((b0, b1, late)):
        store.add(spark.createDataFrame(b, SCHEMA), i)
    assert _live(store) == {2: "b2"}


def test_merges_restarts_and_repeats_give_the_same_state(spark):
    rng, store, log = random.Random(3), _store(spark, 2), []
    for number in range(7):
        rows = [(rng.randint(1, 9), f"{number}-{k}", rng.randint(1, 40), "f", str(100 * number + k), rng.choice(["true", "false", "false"]))
                for k in range(5)]
        log += rows
        if number == 3:
            # The merge of this batch breaks off; the run ends, and the next one repeats the batch.
            class Stop(Exception):
                pass

            def read(parts=None):
                raise Stop

            store.read = read
            with pytest.raises(Stop):
                store.add(spark.createDataFrame(rows, SCHEMA), number)
            store = _store(spark, 2, store.folder)
        store.add(spark.createDataFrame(rows, SCHEMA), number)
        last = {}
        for r in sorted(log, key=lambda r: (r[2], r[3], int(r[4]))):
            last[r[0]] = r
        assert _live(store) == {i: r[1] for i, r in last.items() if r[5] == "false"}
        assert len(store.parts()) <= 3
    # What this run wrote for older bases is gone; the last delta holds no more than its batch.
    assert len(os.listdir(store.folder)) < 10
    assert spark.read.parquet(f"{store.folder}/delta-6").count() <= 5
