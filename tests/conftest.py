"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from stratum.session import build_session


def data_root(sf: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("STRATUM_DRIVER_MEMORY", "4g")
    s = build_session("local[4]", shuffle_partitions=8, app_name="stratum-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-ckpt-"))
    yield s
    s.stop()


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def small_root() -> str:
    """The data set the comparisons run on: sf0.01, or another one named by STRATUM_TEST_SET."""
    return data_root(os.environ.get("STRATUM_TEST_SET", "sf0.01"))


@pytest.fixture(scope="session")
def duck(small_root):
    con = duck_views(small_root)
    yield con
    con.close()
