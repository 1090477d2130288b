"""A type-2 history kept in a lasting table, to which each day's change records are added.

Versions lie in partitions by the day on which they were closed; those that still
hold are in the partition ``open``. A load reads the open versions, and the closed
ones from the earliest commit time of its records on. It writes only partitions in
which something changes, so what was closed long ago stays as it is. Deletes are
stored as well, since a late record may have to find its place beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.changelog import top_per_key
from stratum.operators.history import DAY_MS
from stratum.operators.sequence import next_in_sequence
from stratum.session import job_dir
from stratum.sources.sinks import overwrite_partitions, read_partitioned

OPEN = "open"
_RECORD = ["__ts_ms", "__file", "__pos", "__deleted"]


def _closed_on(next_ms: Column) -> Column:
    """Partition of a version: the UTC day of its end. As text, every day comes before ``open``."""
    return F.when(next_ms.isNull(), OPEN).otherwise(F.date_format(F.timestamp_millis(next_ms), "yyyy-MM-dd"))


def _table(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    schema = T.StructType([*records.schema.fields, T.StructField("_next_ts", T.LongType()),
                           T.StructField("loaded_dt", T.StringType()), T.StructField("closed_on", T.StringType())])
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)  # nothing has been loaded yet


def load_history(spark: SparkSession, records: DataFrame, path: str, keys: Sequence[str], payload: Sequence[str],
                 day: str) -> None:
    """Add the change records that landed on ``day`` to the history under ``path``.

    Afterwards the table holds the versions that follow from all records loaded
    so far. A late record may split, shorten, change or remove a version. Each
    version has the day from whose load on it has been as it is, ``loaded_dt``;
    repeated deliveries change nothing, nor does loading the last day again.
    """
    keys, payload, folder = list(keys), list(payload), job_dir(spark, "history-load")
    rank = [F.col("__file").desc(), F.col("__pos").try_cast("decimal(38,0)").desc()]
    top_per_key(records.select(*keys, *payload, *_RECORD), [*keys, "__ts_ms"], rank).write.parquet(f"{folder}/records")
    fresh = spark.read.parquet(f"{folder}/records")
    earliest = fresh.agg(F.min("__ts_ms")).first()[0]
    if earliest is None:
        return
    since = fresh.groupBy(*keys).agg(F.min("__ts_ms").alias("_since"))
    stored = _table(spark, path, fresh)

    # Of a key with new records: the version that holds when the first of them comes, and all later ones.
    reached = F.col("_next_ts").isNull() | (F.col("_next_ts") > F.col("_since"))
    read = stored.where(F.col("closed_on") >= _closed_on(F.lit(earliest)))
    before = F.struct(*payload, "__deleted", "_next_ts", "loaded_dt")
    known = read.join(since.hint("shuffle_hash"), keys).where(reached).select(*keys, *payload, *_RECORD, before.alias("_before"))
    both = known.unionByName(fresh.withColumn("_before", F.lit(None).cast(known.schema["_before"].dataType)))
    moment = Window.partitionBy(*keys, "__ts_ms")
    standing = top_per_key(
        both.withColumn("_stored", F.col("_before").isNotNull()).withColumn("_before", F.first("_before", True).over(moment)),
        [*keys, "__ts_ms"], [*rank, F.col("_stored").desc()])
    chained = next_in_sequence(standing, keys, "__ts_ms", "_next_ts", span=F.floor(F.col("__ts_ms") / DAY_MS))
    equal = F.col("_before").isNotNull()
    for c in (*payload, "__deleted", "_next_ts"):
        equal &= F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    chained.withColumns({"loaded_dt": F.when(equal, F.col("_before.loaded_dt")).otherwise(day),
                         "closed_on": _closed_on(F.col("_next_ts")), "_same": equal & F.col("_stored")}
                        ).write.parquet(f"{folder}/versions")
    versions = spark.read.parquet(f"{folder}/versions")

    changed = versions.where(~F.col("_same"))
    left = changed.where("_before is not null").select(_closed_on(F.col("_before._next_ts")))
    partitions = [r[0] for r in changed.select("closed_on").union(left).distinct().collect()]  # one per day
    if not partitions:
        return
    scope = F.col("closed_on").isin(*partitions)
    rest = (stored.where(scope).join(since.hint("shuffle_hash"), keys, "left")
            .where(F.col("_since").isNull() | ~reached).select(*stored.columns))
    # The old files are read while the new ones are written, and replaced once these are complete. No partition is left
    # without rows: a record's time stays in the table, and with it the version that ends there.
    overwrite_partitions(rest.unionByName(versions.where(scope).select(*stored.columns)), path, ["closed_on"], rebalance=False)


def read_history(spark: SparkSession, path: str, at: str | None = None) -> DataFrame:
    """The stored versions with ``valid_from``, ``valid_to`` (NULL while they hold) and ``loaded_dt``.

    With ``at``, a UTC time as text, only those that held then; what was closed
    on earlier days isn't read.
    """
    rows = spark.read.option("basePath", path).parquet(path).withColumn("closed_on", F.col("closed_on").cast("string"))
    if at is not None:
        at_ms = F.unix_millis(F.to_timestamp(F.lit(at)))
        rows = rows.where((F.col("closed_on") >= at[:10]) & (F.col("__ts_ms") <= at_ms) &
                          (F.col("_next_ts").isNull() | (F.col("_next_ts") > at_ms)))
    live = rows.where(F.col("__deleted") != F.lit("true"))
    values = [c for c in rows.columns if c not in (*_RECORD, "_next_ts", "loaded_dt", "closed_on")]
    return live.select(*values, F.timestamp_millis("__ts_ms").alias("valid_from"),
                       F.timestamp_millis("_next_ts").alias("valid_to"), "loaded_dt")
