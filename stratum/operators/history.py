"""Type-2 ("zipper") history tables built from change records.

Each id's records are ordered by ``(__ts_ms, __file, numeric __pos)``; of the
records sharing one commit time only the last stands. Every standing live
record opens a version ``[valid_from, valid_to)``; the next standing record,
live or delete, closes it. Deletes open nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.changelog import top_per_key
from stratum.operators.sequence import next_in_sequence

DAY_MS = 86_400_000


def standing_records(changes: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key and commit time, the last record; each with the next commit time (``_next_ts``)."""
    standing = top_per_key(
        changes.select(*keys, *payload, "__ts_ms", "__file", "__pos", "__deleted"),
        [*keys, "__ts_ms"],
        [F.col("__file").desc(), F.col("__pos").try_cast("decimal(38,0)").desc()])
    return next_in_sequence(standing, list(keys), "__ts_ms", "_next_ts", span=F.floor(F.col("__ts_ms") / DAY_MS))


def build_history(changes: DataFrame, key: str | Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per version: key, payload, ``valid_from``, ``valid_to`` (NULL if current)."""
    keys = [key] if isinstance(key, str) else list(key)
    chained = standing_records(changes, keys, payload)
    return (chained.where(F.col("__deleted") != F.lit("true"))
            .select(*keys, *payload,
                    F.timestamp_millis("__ts_ms").alias("valid_from"),
                    F.timestamp_millis("_next_ts").alias("valid_to")))


def history_at(history: DataFrame, instant: str | Column) -> DataFrame:
    """Versions current at an instant: ``valid_from <= t < valid_to`` (open end allowed)."""
    t = F.to_timestamp(F.lit(instant)) if isinstance(instant, str) else instant
    return history.where((F.col("valid_from") <= t) &
                         (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def history_current(history: DataFrame) -> DataFrame:
    """Versions with no end: the live rows now."""
    return history.where(F.col("valid_to").isNull())


def history_day_changes(history: DataFrame, first_day: str, last_day: str,
                        offset_hours: int = 1) -> DataFrame:
    """Versions that began on each local day of a range, tagged ``change_date``."""
    local_day = F.date_format(F.col("valid_from") + F.make_interval(hours=F.lit(offset_hours)),
                              "yyyy-MM-dd")
    lo = F.to_timestamp(F.lit(first_day)) - F.make_interval(hours=F.lit(offset_hours))
    hi = F.to_timestamp(F.lit(last_day)) + F.make_interval(days=F.lit(1), hours=F.lit(-offset_hours))
    return (history.where((F.col("valid_from") >= lo) & (F.col("valid_from") < hi))
            .withColumn("change_date", local_day))
