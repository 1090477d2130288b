"""Write paths: key gates stop bad loads before anything is written; markers and reloads."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from stratum.operators.quality import KeyCheckError
from stratum.plans.maintenance import promote
from stratum.plans.rides import load_ride_day
from stratum.sources.extract import ingest_full
from stratum.sources.tables import SCHEMAS


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stratum-write-"), "t")


def test_extract_with_a_repeated_key_writes_nothing(spark):
    path = _fresh()
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "order_id long, v string")
    with pytest.raises(KeyCheckError) as err:
        ingest_full(src, ["order_id"], path, "2025-01-11")
    assert err.value.duplicate_rows == 1
    assert not os.path.exists(path)


def test_extract_rerun_replaces_the_partition(spark):
    path = _fresh()
    src = spark.createDataFrame([(1, "a"), (2, "b")], "order_id long, v string")
    ingest_full(src, ["order_id"], path, "2025-01-11")
    ingest_full(src, ["order_id"], path, "2025-01-11")
    assert spark.read.parquet(path).count() == 2


def test_promotion_with_a_null_key_fails_before_writing(spark):
    path = _fresh()
    src = spark.createDataFrame([(None, "a", "2025-01-11")], "order_id long, v string, dt string")
    with pytest.raises(KeyCheckError):
        promote(spark, src, f"t_{uuid.uuid4().hex[:8]}", path, "2025-01-11", ["order_id"])
    assert not any(f.endswith(".parquet") for _, _, fs in os.walk(path) for f in fs)


def test_markers_only_for_written_partitions_and_reload_is_idempotent(spark):
    path = _fresh()
    cols = [f.name for f in SCHEMAS["ride_orders"].fields]
    base = {c: None for c in cols}

    def row(order_id, country, day):
        r = dict(base, order_id=order_id, passenger_id=1, product_id=1, status=5, pay_status=1, pay_mode=2,
                 is_finished_pay=1, is_succ_pay=1, create_time=f"{day} 10:00:00", create_date=day,
                 update_time=f"{day} 10:00:00", country_code=country, dt=day)
        return tuple(r[c] for c in cols)

    rows = spark.createDataFrame([row(1, "NG", "2025-01-04"), row(2, None, "2025-01-05"),
                                  row(3, "GH", "2025-01-05")], SCHEMAS["ride_orders"])
    for day in ("2025-01-04", "2025-01-05", "2025-01-06"):
        load_ride_day(spark, rows.where(F.col("dt") == day), path)
    other = os.path.join(path, "country_code=NG", "dt=2025-01-04")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    load_ride_day(spark, rows.where(F.col("dt") == "2025-01-05"), path)
    assert before == {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    assert "_SUCCESS" in before
    assert os.path.exists(os.path.join(path, "country_code=__HIVE_DEFAULT_PARTITION__", "dt=2025-01-05", "_SUCCESS"))
    assert not os.path.exists(os.path.join(path, "country_code=NG", "dt=2025-01-06"))
    back = spark.read.schema(SCHEMAS["ride_orders"]).parquet(path)
    assert back.count() == 3 and back.where(F.col("country_code").isNull()).count() == 1
