"""Keep a current-state table up to date from landing change files.

Each micro-batch is reduced to its winning record per key by the change-log rank
``(__ts_ms, __file, numeric __pos)`` and stored as it is, a *delta*. So a batch
writes about as much as it has read, however large the table is. After some
deltas they are merged with the last *base* into a new one. The state is the
newest base and the deltas since, with the highest-ranked record of each key.
Deletes are kept as records, so an older update landing after a delete cannot
revive the key.

A delta or base counts once Spark has marked it as written whole. A batch that is
repeated after a restart writes its delta anew, and a merge that broke off is done
again with the next batch. A merge removes the parts that it made out of date if
they were written in the same run, but for one generation that readers may still
use; those of earlier runs stay and are no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratum.operators.changelog import rank_desc, top_per_key

# Deltas after which they are merged into a new base.
MERGE_AFTER = 20


class StateStore:
    """Bases and deltas under one folder, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str],
                 merge_after: int = MERGE_AFTER):
        self.spark, self.folder, self.schema, self.keys, self.merge_after = spark, folder, schema, list(keys), merge_after
        self.made: set[str] = set()

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _whole(self, kind: str) -> list[int]:
        """Batch numbers of the bases or deltas that were written whole, in order."""
        found, files = self._path(f"{kind}-*/_SUCCESS")
        return sorted(int(f.getPath().getParent().getName().split("-")[1]) for f in files.globStatus(found) or [])

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}")
        self.made.add(name)

    def parts(self) -> list[str]:
        """What makes up the state: the newest base and the deltas after it."""
        base = self._whole("base")[-1:]
        return [f"base-{b}" for b in base] + [f"delta-{d}" for d in self._whole("delta") if not base or d > base[0]]

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The winning record of each key, deletes included."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = reduce(DataFrame.unionByName, [self.spark.read.schema(self.schema).parquet(f"{self.folder}/{p}") for p in parts])
        return top_per_key(rows, self.keys, rank_desc())

    def add(self, batch: DataFrame, number: int) -> None:
        """Store a micro-batch, and merge when enough of them have come."""
        self._write(top_per_key(batch, self.keys, rank_desc()), f"delta-{number}")
        parts = self.parts()
        if sum(p.startswith("delta") for p in parts) >= self.merge_after:
            before = self._whole("base")[-1:]
            self._write(self.read(parts), f"base-{number}")
            self._retire(before[0] if before else -1)

    def _retire(self, base: int) -> None:
        """Remove what this run wrote before or for an earlier base."""
        for name in [m for m in self.made if int(m.split("-")[1]) < base or m == f"delta-{base}"]:
            path, files = self._path(name)
            files.delete(path, True)
            self.made.remove(name)


def current_rows(spark: SparkSession, state_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The maintained table: keys whose winning record is no delete."""
    return StateStore(spark, state_dir, schema, keys).read().where(F.col("__deleted") != F.lit("true"))


def start_snapshot_stream(spark: SparkSession, landing_glob: str, schema: T.StructType,
                          keys: Sequence[str], state_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start the stream; each micro-batch updates the state once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store = StateStore(spark, state_dir, schema, keys, merge_after)
    writer = reader.parquet(landing_glob).writeStream.foreachBatch(store.add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
