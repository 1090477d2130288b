"""Change-log compaction: from change records to current state and snapshots.

A change record carries the full row image plus ``__ts_ms`` (commit time),
``__file`` and ``__pos`` (binary-log position, decimal text) and ``__deleted``.
A record outranks another by ``(__ts_ms, __file, numeric __pos)``, all
descending. Deletes are applied only *after* ranking, so a delete hides older
live records and a newer live record revives a deleted key.

Every top-1 step is a ``row_number() == 1`` window, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task keeps one row
per key, so a key holding a large share of all records does not flood the
task that owns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import landing_key, local_epoch

def rank_desc() -> list[Column]:
    """Change-record order, newest first: commit time, binlog file, numeric position."""
    return [F.col("__ts_ms").desc(), F.col("__file").desc(),
            F.col("__pos").try_cast("decimal(38,0)").desc()]


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                rank_col: str = "_rn") -> DataFrame:
    """The first ``n`` rows per key in the given order (ties broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).drop(rank_col)


def latest_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The winning change record per key, deletes included (with ``is_deleted``)."""
    return (top_per_key(changes, keys, rank_desc())
            .withColumn("is_deleted", F.col("__deleted") == F.lit("true")))


def latest_state(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current live row per key: the winner unless it is a delete."""
    return latest_records(changes, keys).where(~F.col("is_deleted")).drop("is_deleted")


def landed_between(changes: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """Rows whose landing partition ``'dt HH'`` lies in ``[first, last]`` (text, inclusive).

    The bounds are compared against ``dt`` first so the filter prunes whole
    days at the scan, then against the full landing key.
    """
    key = landing_key()
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("dt") >= first[:10]) & (key >= first)
    if last is not None:
        cond = cond & (F.col("dt") <= last[:10]) & (key <= last)
    return changes.where(cond)


def local_landing_day(offset_hours: int = 1) -> Column:
    """Local day (fixed offset) of a UTC landing hour, as ``yyyy-MM-dd`` text.

    With UTC+1 the day D collects partitions ``'D-1 23'`` to ``'D 22'``.
    """
    ts = F.try_to_timestamp(landing_key(), F.lit("yyyy-MM-dd HH"))
    return F.date_format(ts + F.make_interval(hours=F.lit(offset_hours)), "yyyy-MM-dd")


def daily_net_changes(changes: DataFrame, keys: Sequence[str], first_day: str, last_day: str,
                      offset_hours: int = 1, day_col: str = "dt") -> DataFrame:
    """Each local day's winning record per key, from the landing hours of that day.

    All days are computed in one pass: every landing hour belongs to exactly
    one local day, so the day is just another ranking key.
    """
    day = local_landing_day(offset_hours)
    scoped = (changes
              .where((F.col("dt") >= _day_before(first_day)) & (F.col("dt") <= last_day))
              .withColumn("_day", day)
              .where((F.col("_day") >= first_day) & (F.col("_day") <= last_day))
              .drop("dt", "hour")
              .withColumnRenamed("_day", day_col))
    return latest_records(scoped, [day_col, *keys])


def _day_before(day: str) -> str:
    import datetime as _dt
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


def snapshot_at_cut(base: DataFrame, changes: DataFrame, base_key: str, change_key: str,
                    payload: Sequence[str], cut: str, time_cols: Sequence[str] = (),
                    offset_seconds: int = 3600) -> DataFrame:
    """Full table after the landing partition ``cut`` (``'yyyy-MM-dd HH'``).

    Candidates per key are its base row and every change landed up to the cut;
    any change outranks the base row. Keys whose winner is a delete are
    dropped. Change times in ``time_cols`` are shifted to local time (0 stays 0);
    base rows are already local.
    """
    winners = latest_records(landed_between(changes, None, cut), [change_key])
    return merge_snapshot(base, winners, base_key, change_key, payload, time_cols, offset_seconds,
                          nulls="overwrite", deletes="apply")


def merge_snapshot(prev: DataFrame, day_changes: DataFrame, prev_key: str, change_key: str,
                   payload: Sequence[str], time_cols: Sequence[str] = (),
                   offset_seconds: int = 3600, nulls: str = "keep",
                   deletes: str = "ignore") -> DataFrame:
    """Yesterday's snapshot plus a day's net changes (full outer join on the key).

    ``nulls='keep'``: a NULL in a change never clears a value (``coalesce(new, old)``);
    ``'overwrite'`` takes the new row as is. ``deletes='ignore'`` drops deletes
    before joining, so deleted keys keep their old row; ``'apply'`` removes them.
    """
    if nulls not in ("keep", "overwrite") or deletes not in ("ignore", "apply"):
        raise ValueError("nulls must be keep/overwrite and deletes ignore/apply")
    new = day_changes.select(
        F.col(change_key).alias("_k"), F.col("is_deleted").alias("_del"),
        *[(local_epoch(c, offset_seconds) if c in time_cols else F.col(c)).alias(f"_n_{c}")
          for c in payload])
    if deletes == "ignore":
        new = new.where(~F.col("_del"))
    old = prev.select(F.col(prev_key).alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in payload])
    joined = old.join(new, "_k", "full")
    if deletes == "apply":
        joined = joined.where(F.col("_del").isNull() | ~F.col("_del"))
    if nulls == "keep":
        cols = [F.coalesce(F.col(f"_n_{c}"), F.col(f"_o_{c}")).alias(c) for c in payload]
    else:
        cols = [F.when(F.col("_del").isNotNull(), F.col(f"_n_{c}"))
                .otherwise(F.col(f"_o_{c}")).alias(c) for c in payload]
    return joined.select(F.col("_k").alias(prev_key), *cols)
