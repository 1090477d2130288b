"""Finding the rows in which two large snapshots of one table differ.

Keys are dealt out to ranges by hash, and each range of both snapshots gets a
checksum. This needs no shuffle of rows. Only rows of ranges whose checksums
differ are then brought together, so two snapshots that agree but for a few rows
cost little more than reading them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges over all keys. With many more rows than this a range still holds few of them.
RANGES = 65_536


def range_sums(snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """Rows and a 128-bit checksum of each range, whatever the order of the rows."""
    values = [*keys, *columns, *[F.col(c).isNull() for c in columns]]
    return snapshot.groupBy(_range_of(keys, ranges).alias("range")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*values)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), *values)).alias("b"))


def _range_of(keys: Sequence[str], ranges: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(ranges))


def snapshot_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], left_name: str,
                  right_name: str, ranges: int = RANGES) -> DataFrame:
    """Keys that are in one snapshot only or differ in some columns.

    Gives the keys, whether each is in either snapshot (``in_<name>``), and
    ``changed_columns``, the names of the columns that differ, joined by commas,
    NULL for keys of one side. Two NULLs are equal; text is compared exactly.
    Keys must be unique in each snapshot. Both are read twice, so they should be
    stored tables.
    """
    keys, columns = list(keys), list(columns)
    sums = range_sums(left, keys, columns, ranges).select("range", F.struct("rows", "a", "b").alias("l")).join(
        range_sums(right, keys, columns, ranges).select("range", F.struct("rows", "a", "b").alias("r")), "range", "full")
    differing = sums.where(~F.col("l").eqNullSafe(F.col("r"))).select(F.col("range").alias("_range"))

    def rows(snapshot: DataFrame, side: str) -> DataFrame:
        # At most one row per range, so this side of the join has a fixed bound.
        near = snapshot.withColumn("_range", _range_of(keys, ranges)).join(F.broadcast(differing), "_range", "left_semi")
        return near.select(*keys, F.struct(*columns).alias(side))

    both = rows(left, "_l").join(rows(right, "_r"), keys, "full")
    changed = F.concat_ws(",", *[F.when(~F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")), c) for c in columns])
    in_left, in_right = F.col("_l").isNotNull(), F.col("_r").isNotNull()
    return both.select(*keys, in_left.alias(f"in_{left_name}"), in_right.alias(f"in_{right_name}"),
                       F.when(in_left & in_right, changed).alias("changed_columns")).where(
        F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
