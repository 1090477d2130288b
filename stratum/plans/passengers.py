"""Passenger snapshots, history and dimension, built from the passenger change log.

The passenger table is kept three ways, as in a layered warehouse:

* from the change log alone (latest state, hourly clean partitions, history);
* as daily snapshots, yesterday's snapshot merged with a day's net changes;
* as closing-hour snapshots: the base snapshot plus every change landed up to a cut.

Landing partitions (``dt``, ``hour``) are UTC hours; a local (UTC+1) day D is
the landing hours ``'D-1 23'`` to ``'D 22'``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import epoch_text, iso_to_local_text, local_epoch
from stratum.operators import changelog as cl
from stratum.operators.history import build_history, history_at, history_day_changes
from stratum.operators.joins import join_small
from stratum.operators.quality import require_unique
from stratum.operators.snapshot_diff import snapshot_diff
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import insert_partitions, overwrite_partitions, read_partitioned
from stratum.sources.tables import read_table

PAYLOAD = ["take_order", "avg_score", "bonus", "balance", "city_id", "language",
           "register_time", "login_time", "protocol_time", "updated_at"]
TIME_COLS = ["register_time", "login_time", "protocol_time"]
FIRST_DAY, LAST_DAY = "2024-12-20", "2025-01-11"
BASE_DAY = "2024-12-19"
RUN_DAY = "2025-01-05"


def days(first: str, last: str) -> list[str]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def _changes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "passenger_changes")


# --- change log only ---------------------------------------------------------------

def passenger_latest_state(changes: DataFrame) -> DataFrame:
    """Current live row per passenger id over the whole change log."""
    return cl.latest_state(changes, ["id"]).select("id", *PAYLOAD, "__ts_ms")


def passenger_latest_state_job(spark: SparkSession, root: str) -> DataFrame:
    return passenger_latest_state(_changes(spark, root))


def passenger_hourly_clean(changes: DataFrame) -> DataFrame:
    """Per landing hour: the latest live record per id, times moved to UTC+1."""
    winners = cl.latest_state(changes.withColumn("hour", F.lpad("hour", 2, "0")),
                              ["dt", "hour", "id"])
    return winners.select(
        "id", "take_order", "avg_score", "bonus", "balance", "city_id", "language",
        *[local_epoch(c).alias(c) for c in TIME_COLS],
        iso_to_local_text("updated_at").alias("updated_time"),
        F.lit("nal").alias("country_code"), "dt", "hour")


def passenger_hourly_clean_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    out = passenger_hourly_clean(_changes(spark, root))
    path = target or job_dir(spark, "passenger_hourly_clean")
    overwrite_partitions(out, path, ["country_code", "dt", "hour"])
    return read_partitioned(spark, path, out.schema).select(*out.columns)


def passenger_daily_changes(changes: DataFrame, first_day: str = FIRST_DAY,
                            last_day: str = LAST_DAY) -> DataFrame:
    """Each local day's net change per id, deletes kept and flagged."""
    net = cl.daily_net_changes(changes, ["id"], first_day, last_day)
    return net.select("dt", "id", *PAYLOAD, "is_deleted", "__ts_ms")


def passenger_daily_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return passenger_daily_changes(_changes(spark, root))


# --- daily merge chain --------------------------------------------------------------

SNAPSHOT_COLS = ["passenger_id", *PAYLOAD, "country_code", "dt"]


def merge_day(prev: DataFrame, day_changes: DataFrame, day: str) -> DataFrame:
    """Snapshot of ``day``: previous snapshot plus that day's net changes.

    Deletes are dropped before the join (a deleted passenger keeps its row) and
    a NULL in a change never clears a value.
    """
    merged = cl.merge_snapshot(prev, day_changes, "passenger_id", "id", PAYLOAD,
                               time_cols=TIME_COLS, nulls="keep", deletes="ignore")
    return merged.withColumn("country_code", F.lit("nal")).withColumn("dt", F.lit(day))


def snapshot_before(spark: SparkSession, root: str, day: str, target: str | None = None) -> DataFrame:
    """The passenger snapshot of the day before ``day``.

    Read from ``target`` if that holds the day, else worked out from the base
    snapshot and all changes up to then.
    """
    before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    base = read_table(spark, root, "passenger_base").where(F.col("dt") == BASE_DAY)
    if before <= BASE_DAY:
        return base
    if target:
        try:
            stored = read_partitioned(spark, target, base.schema).where(F.col("dt") == before)
            if not stored.isEmpty():
                return stored
        except AnalysisException:
            pass  # nothing has been written to the target yet
    return passenger_snapshot_one_pass(base, _changes(spark, root), FIRST_DAY, before).where(F.col("dt") == before)


def passenger_snapshot_merge_job(spark: SparkSession, root: str, day: str = FIRST_DAY,
                                 target: str | None = None) -> DataFrame:
    """Merge the changes of ``day`` into the snapshot before it and store the result.

    ``target`` is the folder of a lasting snapshot table, of which only the
    partition of ``day`` is replaced; by default each run has a new folder.
    """
    net = passenger_daily_changes(_changes(spark, root), day, day)
    snap = merge_day(snapshot_before(spark, root, day, target), net, day).select(*SNAPSHOT_COLS)
    path = target or job_dir(spark, "passenger_snapshot")
    write_snapshot(spark, snap, path)
    return read_partitioned(spark, path, snap.schema).where(F.col("dt") == day).select(*SNAPSHOT_COLS)


def write_snapshot(spark: SparkSession, snap: DataFrame, path: str) -> None:
    """Gate on key uniqueness, then replace the snapshot's dt partition.

    The merged rows are persisted for the two passes (gate, write), so the
    merge join runs once. The result is one dt partition already spread by
    the join key, so it is written without another shuffle.
    """
    snap = snap.persist()
    try:
        require_unique(snap, ["passenger_id"], "passenger snapshot")
        overwrite_partitions(snap, path, ["dt"], rebalance=False)
    finally:
        snap.unpersist()


# Target size of one bucket of the stored snapshot, in rows (roughly 100 MB of passenger rows).
ROWS_PER_BUCKET = 1_000_000


def snapshot_buckets(base: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bucket count for the stored snapshots, from the size of the starting snapshot."""
    return max(1, -(-base.count() // rows_per_bucket))


def passenger_snapshot_chain(spark: SparkSession, base: DataFrame, changes: DataFrame,
                             path: str, first_day: str = FIRST_DAY,
                             last_day: str = LAST_DAY, buckets: int | None = None) -> DataFrame:
    """Roll the snapshot forward one day at a time, each day read from the last write.

    Snapshots are stored in a table partitioned by dt and bucketed by
    passenger_id (about a million rows per bucket), so each day's merge reads yesterday's partition already
    hash-distributed on the key and shuffles only that day's net changes.
    The net changes for the whole range are computed once and stored, so
    each daily step scans one small partition of them. Reading the previous
    partition back also cuts the lineage, so the plan stays one merge deep.
    """
    n = buckets or snapshot_buckets(base)
    net_path = f"{path}/_net_changes"
    overwrite_partitions(passenger_daily_changes(changes, first_day, last_day), net_path, ["dt"])
    net_all = spark.read.parquet(net_path)
    table = f"passenger_snapshot_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in base.select(*SNAPSHOT_COLS).schema.fields if f.name != "dt")
    spark.sql(f"CREATE TABLE {table} ({cols}, dt string) USING parquet PARTITIONED BY (dt) "
              f"CLUSTERED BY (passenger_id) INTO {n} BUCKETS LOCATION '{path}/snapshot'")
    prev = base.select(*SNAPSHOT_COLS)
    for day in days(first_day, last_day):
        net = net_all.where(F.col("dt") == day)
        snap = merge_day(prev, net, day).select(*SNAPSHOT_COLS).persist()
        try:
            require_unique(snap, ["passenger_id"], "passenger snapshot")
            insert_partitions(spark, snap, table)
        finally:
            snap.unpersist()
        prev = spark.table(table).where(F.col("dt") == day)
    return spark.table(table)


def passenger_snapshot_chain_job(spark: SparkSession, root: str) -> DataFrame:
    changes = _changes(spark, root)
    base = read_table(spark, root, "passenger_base").where(F.col("dt") == BASE_DAY)
    out = passenger_snapshot_chain(spark, base, changes, job_dir(spark, "passenger_chain"))
    return out.select("dt", "passenger_id", *PAYLOAD, "country_code")


def passenger_snapshot_one_pass(base: DataFrame, changes: DataFrame, first_day: str = FIRST_DAY,
                                last_day: str = LAST_DAY) -> DataFrame:
    """All daily merged snapshots of a range in one job, equal to the day-by-day chain.

    Merging with "a NULL never clears a value" and "deletes are ignored" means
    that on day D each column holds the latest non-NULL value among the base
    row and the live daily winners up to D. Per passenger there is at most one
    candidate row per day, so the window below stays small even for a
    passenger with many changes; each state is then repeated until the next
    day with changes.
    """
    net = (passenger_daily_changes(changes, first_day, last_day).where(~F.col("is_deleted"))
           .select(F.col("id").alias("passenger_id"), F.col("dt").alias("_day"),
                   *[(local_epoch(c) if c in TIME_COLS else F.col(c)).alias(c) for c in PAYLOAD]))
    cand = base.select("passenger_id", F.lit(BASE_DAY).alias("_day"), *PAYLOAD).unionByName(net)
    w = Window.partitionBy("passenger_id").orderBy("_day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = cand.select("passenger_id", "_day", F.lead("_day").over(w).alias("_next"),
                        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in PAYLOAD])
    start = F.greatest(F.to_date("_day"), F.to_date(F.lit(first_day)))
    end = F.coalesce(F.date_sub(F.to_date("_next"), 1), F.to_date(F.lit(last_day)))
    days_col = F.explode(F.when(end >= start, F.sequence(start, end))).alias("_d")
    return (state.select("passenger_id", *PAYLOAD, days_col)
            .select(F.date_format("_d", "yyyy-MM-dd").alias("dt"), "passenger_id", *PAYLOAD,
                    F.lit("nal").alias("country_code")))


def passenger_snapshot_one_pass_job(spark: SparkSession, root: str) -> DataFrame:
    base = read_table(spark, root, "passenger_base").where(F.col("dt") == BASE_DAY)
    return passenger_snapshot_one_pass(base, _changes(spark, root))


# --- closing-hour snapshots -----------------------------------------------------------

def passenger_at_cut(base: DataFrame, changes: DataFrame, cut: str) -> DataFrame:
    """Whole passenger table after landing partition ``cut``, deletes applied."""
    return cl.snapshot_at_cut(base, changes, "passenger_id", "id", PAYLOAD, cut,
                              time_cols=TIME_COLS)


def passenger_daily_close(base: DataFrame, changes: DataFrame, day: str) -> DataFrame:
    snap = passenger_at_cut(base, changes, f"{day} 22")
    return snap.select("passenger_id", *PAYLOAD, F.lit("nal").alias("country_code"),
                       F.lit(day).alias("dt"))


def passenger_daily_close_job(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    base = read_table(spark, root, "passenger_base")
    return passenger_daily_close(base, _changes(spark, root), day)


def passenger_hourly_full_job(spark: SparkSession, root: str, day: str = RUN_DAY,
                              hour: str = "10", target: str | None = None) -> DataFrame:
    base = read_table(spark, root, "passenger_base")
    snap = passenger_at_cut(base, _changes(spark, root), f"{day} {hour}")
    out = snap.select("passenger_id", *PAYLOAD, F.lit("nal").alias("country_code"),
                      F.lit(day).alias("dt"), F.lit(hour).alias("hour"))
    path = target or job_dir(spark, "passenger_hourly_full")
    overwrite_partitions(out, path, ["country_code", "dt", "hour"])
    return (read_partitioned(spark, path, out.schema).where((F.col("dt") == day) & (F.col("hour") == hour))
            .select(*out.columns))


def passenger_dimension(close: DataFrame, cities: DataFrame) -> DataFrame:
    """A day's closing snapshot with city attributes and readable local times."""
    city = cities.select("city_id", "city_name", F.col("country_code").alias("city_country"))
    joined = join_small(close, city, "city_id", "left")
    return joined.select(
        "passenger_id", "city_id", "city_name", "city_country",
        epoch_text("register_time").alias("register_time"),
        F.substring(epoch_text("register_time"), 1, 10).alias("register_date"),
        epoch_text("login_time").alias("login_time"),
        F.substring(epoch_text("login_time"), 1, 10).alias("login_date"),
        "take_order", "avg_score", "balance", "language", "country_code", "dt")


def passenger_dimension_job(spark: SparkSession, root: str, day: str = RUN_DAY) -> DataFrame:
    close = passenger_daily_close_job(spark, root, day)
    return passenger_dimension(close, read_table(spark, root, "cities"))


# --- history ------------------------------------------------------------------------

def passenger_history(changes: DataFrame) -> DataFrame:
    return build_history(changes, "id", PAYLOAD)


def passenger_history_job(spark: SparkSession, root: str) -> DataFrame:
    return passenger_history(_changes(spark, root))


def passenger_history_as_of_job(spark: SparkSession, root: str,
                                instant: str = "2025-01-05 12:00:00") -> DataFrame:
    return history_at(passenger_history(_changes(spark, root)), instant)


def passenger_history_current_job(spark: SparkSession, root: str) -> DataFrame:
    """The open versions: each live passenger's latest record, which needs no history."""
    return passenger_latest_state(_changes(spark, root)).select(
        "id", *PAYLOAD, F.timestamp_millis("__ts_ms").alias("valid_from"))


def passenger_history_day_changes_job(spark: SparkSession, root: str) -> DataFrame:
    h = history_day_changes(passenger_history(_changes(spark, root)), FIRST_DAY, LAST_DAY)
    return h.select("change_date", "id", *PAYLOAD, "valid_from", "valid_to")


# --- snapshot checks ----------------------------------------------------------------

def snapshot_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per daily merged snapshot and the change from the day before.

    The daily snapshots come from the one-pass form, which gives the same
    rows as the day-by-day chain without 23 sequential writes.
    """
    from stratum.operators.quality import snapshot_growth
    base = read_table(spark, root, "passenger_base").where(F.col("dt") == BASE_DAY)
    chain = passenger_snapshot_one_pass(base, _changes(spark, root))
    both = base.select("dt", "passenger_id").unionByName(chain.select("dt", "passenger_id"))
    return snapshot_growth(both, "dt")


def snapshot_size_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Merged daily snapshot (deletes ignored) against the closing-hour snapshot."""
    from stratum.operators.quality import key_overlap
    changes = _changes(spark, root)
    base = read_table(spark, root, "passenger_base").where(F.col("dt") == BASE_DAY)
    chain = passenger_snapshot_one_pass(base, changes)
    close = passenger_states(base, changes).select("dt", "passenger_id")
    return key_overlap(chain.select("dt", "passenger_id"), close, ["dt"], "passenger_id",
                       "merge", "close")


def passenger_snapshot_diff_job(spark: SparkSession, root: str, day: str = RUN_DAY, merged: str | None = None,
                                closed: str | None = None) -> DataFrame:
    """Passengers who differ between the merged and the closing snapshot of a day, and in what.

    ``merged`` and ``closed`` are folders of stored snapshots; those that are not
    given are built from the raw tables under ``root`` and stored first.
    """
    changes, base = _changes(spark, root), read_table(spark, root, "passenger_base")
    if merged is None:
        merged = job_dir(spark, "merged-snapshot")
        start = base.where(F.col("dt") == BASE_DAY)
        passenger_snapshot_one_pass(start, changes, FIRST_DAY, day).where(F.col("dt") == day).write.parquet(merged)
    if closed is None:
        closed = job_dir(spark, "closing-snapshot")
        passenger_daily_close(base, changes, day).write.parquet(closed)
    return snapshot_diff(spark.read.parquet(merged), spark.read.parquet(closed), ["passenger_id"], PAYLOAD, "merge", "close")


def passenger_state_intervals(base: DataFrame, changes: DataFrame,
                              last_day: str = LAST_DAY) -> DataFrame:
    """Each passenger's closing-snapshot state as day intervals ``[from_day, to_day)``.

    For each passenger the winning record of each local landing day is found
    first (partial top-1 before the shuffle, at most one row per passenger and
    day). The base row joins those candidates ranked below every change, and
    one running maximum per passenger over these few rows gives the state
    after each day; it holds until the next day with changes (``to_day`` NULL:
    still current; ``from_day`` NULL: the base state). Only live states are
    returned. The closing snapshot of day D is the intervals containing D.
    """
    def rec(ts, file, pos, deleted, cols):
        return F.struct(ts.alias("__ts_ms"), file.alias("__file"), pos.alias("__pos"),
                        deleted.alias("is_deleted"), *cols).alias("_rec")

    net = (cl.latest_records(
               changes.where(F.col("dt") <= last_day)
               .withColumn("_day", cl.local_landing_day())
               .where(F.col("_day") <= last_day), ["_day", "id"])
           .select(F.col("id").alias("passenger_id"), "_day",
                   rec(F.col("__ts_ms"), F.col("__file"), F.col("__pos").try_cast("decimal(38,0)"),
                       F.col("is_deleted"),
                       [(local_epoch(c) if c in TIME_COLS else F.col(c)).alias(c) for c in PAYLOAD])))
    base_rec = base.select(
        "passenger_id", F.lit("").alias("_day"),
        rec(F.lit(-1).cast("long"), F.lit(""), F.lit(-1).cast("decimal(38,0)"), F.lit(False),
            [F.col(c) for c in PAYLOAD]))
    w = Window.partitionBy("passenger_id").orderBy("_day")
    running = (net.unionByName(base_rec)
               .withColumn("_state", F.max("_rec").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_until", F.lead("_day").over(w)))
    return (running.where(~F.col("_state.is_deleted"))
            .select("passenger_id",
                    F.when(F.col("_day") != "", F.col("_day")).alias("from_day"),
                    F.col("_until").alias("to_day"),
                    *[F.col(f"_state.{c}").alias(c) for c in PAYLOAD]))


def passenger_states(base: DataFrame, changes: DataFrame, first_day: str = FIRST_DAY,
                     last_day: str = LAST_DAY) -> DataFrame:
    """Closing snapshot of every day of a range, one row per (dt, passenger_id)."""
    iv = passenger_state_intervals(base, changes, last_day)
    start = F.greatest(F.coalesce(F.to_date("from_day"), F.to_date(F.lit(first_day))),
                       F.to_date(F.lit(first_day)))
    end = F.least(F.coalesce(F.date_sub(F.to_date("to_day"), 1), F.to_date(F.lit(last_day))),
                  F.to_date(F.lit(last_day)))
    days_col = F.explode(F.when(end >= start, F.sequence(start, end))).alias("_d")
    return (iv.select("passenger_id", *PAYLOAD, days_col)
            .select(F.date_format("_d", "yyyy-MM-dd").alias("dt"), "passenger_id", *PAYLOAD))


def activity_days(intervals: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(dt, passenger_id, registered, active) for passengers registering or logging in on dt.

    "Registered on D" means the closing state of D has a registration date of
    D, so only a state's own registration and login dates can match: each
    state interval yields at most two rows and no day expansion is needed.
    """
    reg = F.substring(epoch_text("register_time"), 1, 10)
    login = F.substring(epoch_text("login_time"), 1, 10)
    cand = intervals.select("passenger_id", "from_day", "to_day", reg.alias("_reg"), login.alias("_login"),
                            F.explode(F.array_distinct(F.array_compact(F.array(reg, login)))).alias("dt"))
    inside = ((F.col("from_day").isNull() | (F.col("dt") >= F.col("from_day"))) &
              (F.col("to_day").isNull() | (F.col("dt") < F.col("to_day"))) &
              (F.col("dt") >= first_day) & (F.col("dt") <= last_day))
    return cand.where(inside).select("dt", "passenger_id",
                                     F.coalesce(F.col("_reg") == F.col("dt"), F.lit(False)).alias("registered"),
                                     F.coalesce(F.col("_login") == F.col("dt"), F.lit(False)).alias("active"))


# --- reference SQL (DuckDB, raw tables as views under their names) ------------------------

_RANKED_CHANGES = """
SELECT *, row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC,
       CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
FROM passenger_changes"""

PASSENGER_LATEST_STATE_SQL = f"""
SELECT id, take_order, avg_score, bonus, balance, city_id, language, register_time, login_time,
       protocol_time, updated_at, __ts_ms
FROM ({_RANKED_CHANGES}) r WHERE rn = 1 AND __deleted = 'false'
"""

PASSENGER_HOURLY_CLEAN_SQL = """
SELECT id, take_order, avg_score, bonus, balance, city_id, language,
       CASE WHEN register_time = 0 THEN 0 ELSE register_time + 3600 END AS register_time,
       CASE WHEN login_time = 0 THEN 0 ELSE login_time + 3600 END AS login_time,
       CASE WHEN protocol_time = 0 THEN 0 ELSE protocol_time + 3600 END AS protocol_time,
       strftime(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S')
           AS updated_time,
       'nal' AS country_code, dt, lpad(hour, 2, '0') AS hour
FROM (SELECT *, row_number() OVER (PARTITION BY dt, lpad(hour, 2, '0'), id ORDER BY __ts_ms DESC,
             __file DESC, CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
      FROM passenger_changes) r
WHERE rn = 1 AND __deleted = 'false'
"""

PASSENGER_DAILY_CHANGES_SQL = """
WITH tagged AS (
  SELECT *, strftime(strptime(dt || ' ' || lpad(hour, 2, '0'), '%Y-%m-%d %H') + INTERVAL 1 HOUR,
                     '%Y-%m-%d') AS d
  FROM passenger_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d, id ORDER BY __ts_ms DESC, __file DESC,
            CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
  FROM tagged WHERE d BETWEEN '2024-12-20' AND '2025-01-11')
SELECT d AS dt, id, take_order, avg_score, bonus, balance, city_id, language, register_time,
       login_time, protocol_time, updated_at, __deleted = 'true' AS is_deleted, __ts_ms
FROM ranked WHERE rn = 1
"""

PASSENGER_SNAPSHOT_MERGE_SQL = """
WITH net AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC,
              CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM passenger_changes
    WHERE dt || ' ' || lpad(hour, 2, '0') BETWEEN '2024-12-19 23' AND '2024-12-20 22') r
  WHERE rn = 1 AND __deleted = 'false'),
old AS (SELECT * FROM passenger_base WHERE dt = '2024-12-19')
SELECT coalesce(n.id, o.passenger_id) AS passenger_id,
       coalesce(n.take_order, o.take_order) AS take_order,
       coalesce(n.avg_score, o.avg_score) AS avg_score,
       coalesce(n.bonus, o.bonus) AS bonus, coalesce(n.balance, o.balance) AS balance,
       coalesce(n.city_id, o.city_id) AS city_id, coalesce(n.language, o.language) AS language,
       coalesce(CASE WHEN n.register_time = 0 THEN 0 ELSE n.register_time + 3600 END, o.register_time)
           AS register_time,
       coalesce(CASE WHEN n.login_time = 0 THEN 0 ELSE n.login_time + 3600 END, o.login_time) AS login_time,
       coalesce(CASE WHEN n.protocol_time = 0 THEN 0 ELSE n.protocol_time + 3600 END, o.protocol_time)
           AS protocol_time,
       coalesce(n.updated_at, o.updated_at) AS updated_at,
       'nal' AS country_code, '2024-12-20' AS dt
FROM old o FULL OUTER JOIN net n ON o.passenger_id = n.id
"""

_CLOSE_AT = """
WITH win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __ts_ms DESC, __file DESC,
              CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM passenger_changes WHERE dt || ' ' || lpad(hour, 2, '0') <= '{cut}') r WHERE rn = 1)
SELECT passenger_id, take_order, avg_score, bonus, balance, city_id, language, register_time,
       login_time, protocol_time, updated_at, 'nal' AS country_code, '{day}' AS dt{extra}
FROM passenger_base b WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.id = b.passenger_id)
UNION ALL
SELECT id, take_order, avg_score, bonus, balance, city_id, language,
       CASE WHEN register_time = 0 THEN 0 ELSE register_time + 3600 END,
       CASE WHEN login_time = 0 THEN 0 ELSE login_time + 3600 END,
       CASE WHEN protocol_time = 0 THEN 0 ELSE protocol_time + 3600 END,
       updated_at, 'nal', '{day}'{extra}
FROM win WHERE __deleted = 'false'
"""

PASSENGER_DAILY_CLOSE_SQL = _CLOSE_AT.format(cut="2025-01-05 22", day="2025-01-05", extra="")
PASSENGER_HOURLY_FULL_SQL = _CLOSE_AT.format(cut="2025-01-05 10", day="2025-01-05",
                                             extra=", '10' AS hour")

PASSENGER_DIMENSION_SQL = f"""
WITH close AS ({PASSENGER_DAILY_CLOSE_SQL})
SELECT c.passenger_id, c.city_id, ci.city_name, ci.country_code AS city_country,
       CASE WHEN c.register_time <> 0 THEN strftime(make_timestamp(c.register_time * 1000000),
            '%Y-%m-%d %H:%M:%S') END AS register_time,
       CASE WHEN c.register_time <> 0 THEN strftime(make_timestamp(c.register_time * 1000000),
            '%Y-%m-%d') END AS register_date,
       CASE WHEN c.login_time <> 0 THEN strftime(make_timestamp(c.login_time * 1000000),
            '%Y-%m-%d %H:%M:%S') END AS login_time,
       CASE WHEN c.login_time <> 0 THEN strftime(make_timestamp(c.login_time * 1000000),
            '%Y-%m-%d') END AS login_date,
       c.take_order, c.avg_score, c.balance, c.language, c.country_code, c.dt
FROM close c LEFT JOIN cities ci ON c.city_id = ci.city_id
"""

_HISTORY = """
WITH standing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __ts_ms ORDER BY __file DESC,
              CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM passenger_changes) s WHERE rn = 1),
chained AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY id ORDER BY __ts_ms) AS next_ts FROM standing)
SELECT id, take_order, avg_score, bonus, balance, city_id, language, register_time, login_time,
       protocol_time, updated_at, epoch_ms(__ts_ms) AS valid_from, epoch_ms(next_ts) AS valid_to
FROM chained WHERE __deleted <> 'true'
"""

PASSENGER_HISTORY_SQL = _HISTORY
PASSENGER_HISTORY_AS_OF_SQL = f"""
SELECT * FROM ({_HISTORY}) h
WHERE valid_from <= TIMESTAMP '2025-01-05 12:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-05 12:00:00')
"""
PASSENGER_HISTORY_CURRENT_SQL = f"""
SELECT * EXCLUDE (valid_to) FROM ({_HISTORY}) h WHERE valid_to IS NULL
"""
PASSENGER_HISTORY_DAY_CHANGES_SQL = f"""
SELECT strftime(valid_from + INTERVAL 1 HOUR, '%Y-%m-%d') AS change_date, *
FROM ({_HISTORY}) h
WHERE valid_from >= TIMESTAMP '2024-12-19 23:00:00' AND valid_from < TIMESTAMP '2025-01-11 23:00:00'
"""

# The chain's closed form: on day D each column holds the latest non-NULL value among the
# base row and the live daily winners of days up to D (times of changes shifted to UTC+1).
_CHAIN = """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS D
              FROM generate_series(DATE '2024-12-20', DATE '2025-01-11', INTERVAL 1 DAY) g(d)),
net AS (
  SELECT * FROM (
    SELECT *, strftime(strptime(dt || ' ' || lpad(hour, 2, '0'), '%Y-%m-%d %H') + INTERVAL 1 HOUR,
                       '%Y-%m-%d') AS day,
           row_number() OVER (PARTITION BY strftime(strptime(dt || ' ' || lpad(hour, 2, '0'), '%Y-%m-%d %H')
                              + INTERVAL 1 HOUR, '%Y-%m-%d'), id
                              ORDER BY __ts_ms DESC, __file DESC, CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM passenger_changes) r
  WHERE rn = 1 AND __deleted = 'false' AND day BETWEEN '2024-12-20' AND '2025-01-11'),
cand AS (
  SELECT passenger_id, '2024-12-19' AS day, take_order, avg_score, bonus, balance, city_id, language,
         register_time, login_time, protocol_time, updated_at
  FROM passenger_base WHERE dt = '2024-12-19'
  UNION ALL
  SELECT id, day, take_order, avg_score, bonus, balance, city_id, language,
         CASE WHEN register_time = 0 THEN 0 ELSE register_time + 3600 END,
         CASE WHEN login_time = 0 THEN 0 ELSE login_time + 3600 END,
         CASE WHEN protocol_time = 0 THEN 0 ELSE protocol_time + 3600 END, updated_at
  FROM net)
SELECT days.D AS dt, c.passenger_id,
       arg_max(take_order, c.day) FILTER (WHERE take_order IS NOT NULL) AS take_order,
       arg_max(avg_score, c.day) FILTER (WHERE avg_score IS NOT NULL) AS avg_score,
       arg_max(bonus, c.day) FILTER (WHERE bonus IS NOT NULL) AS bonus,
       arg_max(balance, c.day) FILTER (WHERE balance IS NOT NULL) AS balance,
       arg_max(city_id, c.day) FILTER (WHERE city_id IS NOT NULL) AS city_id,
       arg_max(language, c.day) FILTER (WHERE language IS NOT NULL) AS language,
       arg_max(register_time, c.day) FILTER (WHERE register_time IS NOT NULL) AS register_time,
       arg_max(login_time, c.day) FILTER (WHERE login_time IS NOT NULL) AS login_time,
       arg_max(protocol_time, c.day) FILTER (WHERE protocol_time IS NOT NULL) AS protocol_time,
       arg_max(updated_at, c.day) FILTER (WHERE updated_at IS NOT NULL) AS updated_at,
       'nal' AS country_code
FROM days JOIN cand c ON c.day <= days.D
GROUP BY days.D, c.passenger_id
"""

PASSENGER_SNAPSHOT_CHAIN_SQL = _CHAIN
PASSENGER_SNAPSHOT_DIFF_SQL = f"""
WITH m AS (SELECT * FROM ({_CHAIN}) c WHERE dt = '{RUN_DAY}'), k AS ({PASSENGER_DAILY_CLOSE_SQL}),
d AS (SELECT coalesce(m.passenger_id, k.passenger_id) AS passenger_id, m.passenger_id IS NOT NULL AS in_merge,
             k.passenger_id IS NOT NULL AS in_close,
             concat_ws(',', {", ".join(f"CASE WHEN m.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in PAYLOAD)}) AS names
      FROM m FULL OUTER JOIN k ON m.passenger_id = k.passenger_id)
SELECT passenger_id, in_merge, in_close, CASE WHEN in_merge AND in_close THEN names END AS changed_columns
FROM d WHERE names <> '' OR NOT in_merge OR NOT in_close
"""

SNAPSHOT_GROWTH_SQL = f"""
WITH counts AS (
  SELECT dt, count(*) AS row_count FROM passenger_base WHERE dt = '2024-12-19' GROUP BY dt
  UNION ALL
  SELECT dt, count(*) FROM ({_CHAIN}) c GROUP BY dt)
SELECT dt, row_count, lag(row_count) OVER (ORDER BY dt) AS prev_count,
       row_count - lag(row_count) OVER (ORDER BY dt) AS growth
FROM counts
"""

SNAPSHOT_SIZE_RECONCILE_SQL = f"""
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS D
              FROM generate_series(DATE '2024-12-20', DATE '2025-01-11', INTERVAL 1 DAY) g(d)),
win AS (
  SELECT * FROM (
    SELECT days.D, c.id, c.__deleted,
           row_number() OVER (PARTITION BY days.D, c.id ORDER BY c.__ts_ms DESC, c.__file DESC,
                              CAST(c.__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM days JOIN passenger_changes c ON c.dt || ' ' || lpad(c.hour, 2, '0') <= days.D || ' 22') r
  WHERE rn = 1),
close AS (
  SELECT days.D AS dt, b.passenger_id FROM days CROSS JOIN passenger_base b
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.D = days.D AND w.id = b.passenger_id)
  UNION ALL SELECT D, id FROM win WHERE __deleted = 'false'),
merge AS (SELECT dt, passenger_id FROM ({_CHAIN}) c),
j AS (SELECT coalesce(m.dt, c.dt) AS dt, m.passenger_id AS m, c.passenger_id AS c
      FROM merge m FULL OUTER JOIN close c ON m.dt = c.dt AND m.passenger_id = c.passenger_id)
SELECT dt, count(m) AS merge_rows, count(c) AS close_rows, count(CASE WHEN c IS NULL THEN 1 END) AS only_in_merge,
       count(CASE WHEN m IS NULL THEN 1 END) AS only_in_close,
       count(CASE WHEN m IS NOT NULL AND c IS NOT NULL THEN 1 END) AS in_both
FROM j GROUP BY dt
"""
