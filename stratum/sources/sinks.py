"""Partitioned table writes: dynamic partition overwrite, success markers, read-back.

Writes replace only the partitions present in the result, so a rerun of one
day is idempotent and leaves every other partition untouched. An empty
result writes nothing and removes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import job_dir


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         fmt: str = "parquet", compression: str = "snappy",
                         rebalance: bool = True) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains.

    Rows are clustered by the partition columns first, so each task writes
    whole partitions instead of every task opening a file in every partition.
    The ``rebalance`` hint lets adaptive execution split a partition that
    holds a large share of the rows over several tasks and files. A result
    that fills a single partition and is already evenly spread (the output of
    a join on a key) can skip that shuffle with ``rebalance=False``.
    """
    source = df.hint("rebalance", *partition_cols) if rebalance else df
    (source.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(*partition_cols)
     .format(fmt)
     .save(path))


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that a check and a later write see the same rows of a live source."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], scope: Column) -> None:
    """Write ``df`` as all that the table under ``path`` holds in ``scope``, a condition on partition columns.

    Partitions of the scope that ``df`` no longer has, such as a country without
    rows on a rerun day, are overwritten with nothing; others stay untouched.
    ``df`` is read twice if the scope held anything, so it should be stored or
    persisted. All its rows must lie in the scope.
    """
    spark, cols = df.sparkSession, list(partition_cols)
    try:
        held = set(map(tuple, read_partitioned(spark, path, df.schema).where(scope).select(*cols).distinct().collect()))
    except AnalysisException:
        held = set()  # nothing has been written yet
    gone = held - set(map(tuple, df.select(*cols).distinct().collect())) if held else held
    overwrite_partitions(df, path, cols)
    for values in gone:  # one entry per partition
        folder = "/".join(f"{c}={_escape(v)}" for c, v in zip(cols, values, strict=True))
        (df.limit(0).drop(*cols).coalesce(1).write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/{folder}"))


def insert_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Insert into a catalog table, replacing only the partitions present in ``df``.

    Columns bind by name: ``df`` is reordered to the table's column order. A
    bucketed table is written bucketed, so later joins on its key can read it
    without a shuffle.
    """
    prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)


def partition_counts(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows per partition of a result, computed as one aggregate."""
    return df.groupBy(*partition_cols).count()


def write_success_markers(spark: SparkSession, path: str, counts: DataFrame,
                          partition_cols: Sequence[str], require_rows: bool = True) -> int:
    """Write an empty ``_SUCCESS`` file in each written partition with rows.

    ``counts`` has one row per partition (from ``partition_counts``), so the
    list brought to the driver grows with the number of partitions, not rows.
    Returns the number of markers written.
    """
    rows = counts.where(F.col("count") > 0) if require_rows else counts
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    written = 0
    # One small job: the rows are per partition, so a single task reads them all.
    for r in rows.coalesce(1).toLocalIterator():
        sub = "/".join(f"{c}={_escape(r[c])}" for c in partition_cols)
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{sub}/_SUCCESS")
        fs = marker.getFileSystem(hconf)
        fs.create(marker, True).close()
        written += 1
    return written


def _escape(v) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with an explicit schema (partition values as text)."""
    return (spark.read.schema(schema).format(fmt)
            .option("basePath", path).load(path))
