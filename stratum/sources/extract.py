"""Full and incremental extracts of operational tables into dated raw partitions.

An operational table is read in parallel key ranges (JDBC ``partitionColumn``
with bounds taken from one ``min``/``max`` query), checked for key
uniqueness, and written to one ``dt`` partition. A table already available
as a DataFrame (a file export, or a test stand-in) is range-partitioned on
the key the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import require_unique
from stratum.sources.sinks import overwrite_partitions, stored_once


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str, num_ranges: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read an operational table over JDBC in ``num_ranges`` parallel ranges of ``key``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_ranges,
                           properties=props)


def read_jdbc_increment(spark: SparkSession, url: str, table: str, time_cols: Sequence[str],
                        start: str, end: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows created or updated in ``[start, end)``, with the time range pushed to the database.

    Each time column gets its own pushed-down predicate, so the database can
    use an index per column.
    """
    preds = [f"{c} >= '{start}' AND {c} < '{end}'" for c in time_cols]
    rows = spark.read.jdbc(url, table, predicates=preds, properties=dict(properties or {}))
    return rows.dropDuplicates()


def in_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Split an already readable source into contiguous ranges of ``key``."""
    return df.repartitionByRange(num_ranges, F.col(key))


def ingest_full(source: DataFrame, key: Sequence[str], path: str, dt: str,
                extra_partitions: Mapping[str, str] | None = None) -> DataFrame:
    """Write a whole source table into partition ``dt`` after a key gate.

    Nothing is written when a key column is NULL or repeats; the raised
    error reports how many rows offend. A rerun replaces the partition.
    """
    source = stored_once(source, "extract")
    require_unique(source, key, "extract")
    parts = dict(extra_partitions or {})
    out = source.drop("dt", *parts).withColumns({**{k: F.lit(v) for k, v in parts.items()},
                                                 "dt": F.lit(dt)})
    overwrite_partitions(out, path, [*parts, "dt"])
    return out
