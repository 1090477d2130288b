"""The daily run on lasting tables: order of days, full replacement, gates."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.operators.quality import KeyCheckError
from stratum.plans import rides, warehouse
from stratum.sources.sinks import replace_partitions
from stratum.sources.tables import read_table
from tests.compare import rows_of_spark


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stratum-warehouse-"), "t")


def _files(path: str) -> dict[str, float]:
    """Data files and markers below a folder with their times of change."""
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, files in os.walk(path)
            for f in files if not f.startswith(".") and folder != path}


def _root_with(small_root: str, **tables) -> str:
    """The test tables, some of them replaced."""
    root = tempfile.mkdtemp(prefix="stratum-root-")
    for name in os.listdir(small_root):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(small_root, name), os.path.join(root, name))
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_partitions_that_a_rerun_lacks_go(spark):
    path, schema = _fresh(), "v int, country_code string, dt string"
    day_1 = spark.createDataFrame([(1, "NG", "d1"), (2, "GH", "d1"), (3, None, "d1")], schema)
    day_2 = spark.createDataFrame([(4, "NG", "d2")], schema)
    for rows, day in ((day_1, "d1"), (day_2, "d2")):
        replace_partitions(rows, path, ["country_code", "dt"], F.col("dt") == day)
    before = {f: t for f, t in _files(path).items() if "dt=d2" in f}
    assert before
    replace_partitions(spark.createDataFrame([(7, "GH", "d1")], schema), path, ["country_code", "dt"], F.col("dt") == "d1")
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect())) == [(4, "NG", "d2"), (7, "GH", "d1")]
    replace_partitions(day_1.limit(0), path, ["country_code", "dt"], F.col("dt") == "d1")
    assert [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()] == [(4, "NG", "d2")]
    assert before == {f: t for f, t in _files(path).items() if "dt=d2" in f}


def test_days_run_in_order_and_are_replaced_whole(spark, small_root):
    target = _fresh()
    with pytest.raises(warehouse.MissingDayError):
        warehouse.run_day(spark, small_root, target, "2024-12-21")
    assert not os.path.exists(target)
    warehouse.run_day(spark, small_root, target, "2024-12-20")
    warehouse.run_day(spark, small_root, target, "2024-12-21")
    contents = sorted(map(str, rows_of_spark(warehouse.warehouse_contents(spark, target))))
    other_day = {f: t for f, t in _files(target).items() if "dt=2024-12-20" in f}
    marked = {os.path.dirname(f) for f in other_day if f.endswith("_SUCCESS")}
    assert marked == {os.path.dirname(f) for f in other_day if f.endswith(".parquet")}

    # A passenger that comes twice stops the run before anything is replaced.
    base = read_table(spark, small_root, "passenger_base")
    twice = _root_with(small_root, passenger_base=base.unionByName(base.limit(1)))
    all_files = _files(target)
    with pytest.raises(KeyCheckError):
        warehouse.run_day(spark, twice, target, "2024-12-21")
    assert all_files == _files(target)

    # A country that drops out of the orders is gone after the rerun, and back after the next.
    orders = read_table(spark, small_root, "ride_orders")
    without = _root_with(small_root, ride_orders=orders.where("country_code is null or country_code <> 'GH'"))
    warehouse.run_day(spark, without, target, "2024-12-21")
    held = warehouse.warehouse_contents(spark, target).where("dt = '2024-12-21' and country_code = 'GH'")
    assert held.count() == 0
    warehouse.run_day(spark, small_root, target, "2024-12-21")
    assert sorted(map(str, rows_of_spark(warehouse.warehouse_contents(spark, target)))) == contents
    assert other_day == {f: t for f, t in _files(target).items() if "dt=2024-12-20" in f}


def test_backfill_of_a_part_leaves_other_days(spark, small_root):
    target = _fresh()
    whole = rows_of_spark(rides.passenger_cube_backfill_job(spark, small_root, "2025-01-03", "2025-01-05", target))
    before = {f: t for f, t in _files(target).items() if "dt=2025-01-03" in f}
    part = rows_of_spark(rides.passenger_cube_backfill_job(spark, small_root, "2025-01-04", "2025-01-05", target))
    assert sorted(map(str, part)) == sorted(str(r) for r in whole if r[0] != "2025-01-03")
    assert before and before == {f: t for f, t in _files(target).items() if "dt=2025-01-03" in f}
