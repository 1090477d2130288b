"""Wallet top-ups: change-log state, daily and hourly success counts, feed reconciliation.

The top-up table is split over eight shards whose auto-increment ids repeat,
so a record is keyed by ``(id, __table)``. Two feeds describe it: the change
log (landing in UTC hour partitions) and a daily batch extract. The jobs
compute the same measures from both and explain their differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import landing_time, millis_to_ts, utc_text_to_ts
from stratum.operators import changelog as cl
from stratum.operators.aggregates import date_spine
from stratum.operators.history import standing_records
from stratum.operators.quality import filter_waterfall, reconcile
from stratum.session import use_utc
from stratum.sources.tables import read_table

KEY = ["id", "__table"]
PAYLOAD = ["order_no", "user_id", "order_status", "actual_pay_amount", "create_time", "update_time"]
FIRST_DAY, LAST_DAY = "2024-12-20", "2025-01-11"
SUCCESS = "SUCCESS"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "payment_changes")


def _extract(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "payment_extract")


def _day_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def _plus_hours(ts: Column, h: int) -> Column:
    return ts + F.make_interval(hours=F.lit(h))


def payment_latest_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Current live state of every top-up record, keyed by (id, shard)."""
    return cl.latest_state(_changes(spark, root), KEY).select(*KEY, *PAYLOAD, "__ts_ms")


# --- daily success from the change log -------------------------------------------------

def daily_window_winners(changes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Live winners per (day, id, shard) over each local day's 25 landing hours.

    Local day D reads landing hours ``'D-1 23'`` to ``'D 23'``, so hour 23 of
    each UTC day serves two local days. Each landing hour is first reduced to
    its winner per record (deletes included, as they still compete); only
    those winners are emitted for every day whose window holds the hour, and
    ranked again per day.
    """
    scoped = changes.where((F.col("dt") >= _prev(first_day)) & (F.col("dt") <= last_day))
    hourly = cl.latest_records(scoped, ["dt", "hour", *KEY]).drop("is_deleted")
    lt = landing_time()
    day = _day_text(_plus_hours(lt, 1))
    also = F.when(F.hour(lt) == 23, _day_text(lt))
    tagged = (hourly.withColumn("_D", F.explode(F.array_compact(F.array(day, also))))
              .where((F.col("_D") >= first_day) & (F.col("_D") <= last_day)))
    return cl.latest_state(tagged, ["_D", *KEY])


def _prev(day: str) -> str:
    import datetime as dt
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def _created_on_local_day() -> Column:
    return _day_text(_plus_hours(millis_to_ts("create_time"), 1)) == F.col("_D")


def topup_filter_waterfall(changes: DataFrame, spark: SparkSession, first_day: str = FIRST_DAY,
                           last_day: str = LAST_DAY) -> DataFrame:
    """Rows and amount left after each filter of the daily success count, per day."""
    w = daily_window_winners(changes, first_day, last_day).drop("dt", "hour").withColumnRenamed("_D", "dt")
    steps = [("latest_live", F.lit(True)), ("success", F.col("order_status") == SUCCESS),
             ("local_day", _day_text(_plus_hours(millis_to_ts("create_time"), 1)) == F.col("dt"))]
    counted = filter_waterfall(w, ["dt"], steps, "actual_pay_amount")  # at most one row per day and step
    names = F.array(*[F.lit(name) for name, _ in steps])
    every = (date_spine(spark, first_day, last_day, "dt", as_text=True)
             .select("dt", F.posexplode(names).alias("_at", "step_name")))
    return every.join(counted.drop("step_no"), ["dt", "step_name"], "left").select(
        "dt", (F.col("_at") + 1).cast("int").alias("step_no"), "step_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))


def topup_filter_waterfall_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_filter_waterfall(_changes(spark, root), spark)


def topup_daily_success_changelog(changes: DataFrame, spark: SparkSession,
                                  first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Successful top-ups created on each local day, counted from the change log."""
    w = daily_window_winners(changes, first_day, last_day)
    hits = w.where((F.col("order_status") == SUCCESS) & _created_on_local_day())
    agg = hits.groupBy(F.col("_D").alias("dt")).agg(
        F.count(F.lit(1)).alias("success_count"), F.sum("actual_pay_amount").alias("success_amount"))
    spine = date_spine(spark, first_day, last_day, "dt", as_text=True)
    return spine.join(agg, "dt", "left").select(
        "dt", F.coalesce("success_count", F.lit(0)).cast("long").alias("success_count"),
        F.coalesce("success_amount", F.lit(0)).cast("long").alias("success_amount"))


def topup_daily_success_changelog_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_daily_success_changelog(_changes(spark, root), spark)


def topup_daily_success_extract(extract: DataFrame, spark: SparkSession,
                                first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Successful top-ups created on each local day, counted from that day's batch extract."""
    local_day = _day_text(_plus_hours(utc_text_to_ts("create_time"), 1))
    rows = extract.where((F.col("dt") >= first_day) & (F.col("dt") <= last_day) &
                         (F.col("order_status") == SUCCESS) & (local_day == F.col("dt")))
    agg = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("extract_rows"),
                                 F.count_distinct("order_no").alias("extract_orders"),
                                 F.sum("actual_pay_amount").alias("success_amount"))
    spine = date_spine(spark, first_day, last_day, "dt", as_text=True)
    return spine.join(agg, "dt", "left").select(
        "dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                for c in ("extract_rows", "extract_orders", "success_amount")])


def topup_daily_success_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_daily_success_extract(_extract(spark, root), spark)


def topup_feed_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily success count and amount from both feeds, side by side, with the gaps."""
    a = topup_daily_success_changelog(_changes(spark, root), spark).select(
        "dt", F.col("success_count").alias("changelog_count"),
        F.col("success_amount").alias("changelog_amount"))
    b = topup_daily_success_extract(_extract(spark, root), spark).select(
        "dt", "extract_rows", "extract_orders", F.col("success_amount").alias("extract_amount"))
    return reconcile(a, b, ["dt"], [("count_gap", "changelog_count", "extract_orders"),
                                    ("amount_gap", "changelog_amount", "extract_amount")])


# --- hourly order counts ---------------------------------------------------------------

def hour_spine(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Every hour of a range of days as (dt, hour) text."""
    start = F.to_timestamp(F.lit(first_day))
    end = F.to_timestamp(F.lit(last_day)) + F.make_interval(hours=F.lit(23))
    hours = spark.range(1).select(F.explode(F.sequence(start, end, F.expr("interval 1 hour"))).alias("_h"))
    return hours.select(F.date_format("_h", "yyyy-MM-dd").alias("dt"),
                        F.date_format("_h", "HH").alias("hour"))


def topup_hourly_orders_changelog(changes: DataFrame, spark: SparkSession,
                                  first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Distinct orders created in each local hour, from the landing hours U and U+1.

    Local hour L reads UTC landing hours ``L-1h`` and ``L``; every landing
    hour therefore serves two local hours. Each landing hour is first reduced
    to its winner per record, and only those winners are emitted for both.
    """
    scoped = changes.where((F.col("dt") >= _prev(first_day)) & (F.col("dt") <= last_day))
    hourly = cl.latest_records(scoped, ["dt", "hour", *KEY]).drop("is_deleted")
    lt = landing_time()
    local_hours = F.array(_plus_hours(lt, 1), lt)
    lo = F.to_timestamp(F.lit(first_day))
    hi = F.to_timestamp(F.lit(last_day)) + F.make_interval(days=F.lit(1))
    tagged = (hourly.withColumn("_L", F.explode(local_hours))
              .where((F.col("_L") >= lo) & (F.col("_L") < hi)))
    live = cl.latest_state(tagged, ["_L", *KEY])
    created_local = _plus_hours(millis_to_ts("create_time"), 1)
    hits = live.where((created_local >= F.col("_L")) &
                      (created_local < _plus_hours(F.col("_L"), 1)))
    agg = hits.groupBy(F.date_format("_L", "yyyy-MM-dd").alias("dt"),
                       F.date_format("_L", "HH").alias("hour")).agg(
        F.count_distinct("order_no").alias("order_count"))
    return hour_spine(spark, first_day, last_day).join(agg, ["dt", "hour"], "left").select(
        "dt", "hour", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))


def topup_hourly_orders_changelog_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_hourly_orders_changelog(_changes(spark, root), spark)


def topup_hourly_orders_extract(extract: DataFrame, spark: SparkSession,
                                first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Distinct orders created and updated within the same UTC hour, by local hour."""
    c = F.date_trunc("hour", utc_text_to_ts("create_time"))
    u = F.date_trunc("hour", utc_text_to_ts("update_time"))
    local = _plus_hours(c, 1)
    hits = extract.where(c == u).select(local.alias("_L"), "order_no")
    agg = hits.groupBy(F.date_format("_L", "yyyy-MM-dd").alias("dt"),
                       F.date_format("_L", "HH").alias("hour")).agg(
        F.count_distinct("order_no").alias("order_count"))
    return hour_spine(spark, first_day, last_day).join(agg, ["dt", "hour"], "left").select(
        "dt", "hour", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))


def topup_hourly_orders_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_hourly_orders_extract(_extract(spark, root), spark)


# --- extract rebuild and record-level diff ----------------------------------------------

def topup_extract_rebuild(changes: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY,
                          cutoff_minutes: int = 30) -> DataFrame:
    """Each UTC day's extract rebuilt from the change log, as of shortly after the day.

    A record's state at cutoff ``c(D) = D+1 00:30`` is its last standing record
    committed before ``c(D)``. Each standing record therefore holds for the
    days whose cutoff falls after its commit and no later than the next
    commit; of those, only the days of its own create and update times can
    report it, so no per-day copy of the table is made.
    """
    st = standing_records(changes, KEY, PAYLOAD).where(F.col("__deleted") != "true")
    lag = F.make_interval(days=F.lit(1), mins=F.lit(cutoff_minutes))
    first_d = F.date_add(F.to_date(F.timestamp_millis("__ts_ms") - lag), 1)
    last_d = F.to_date(F.timestamp_millis("_next_ts") - lag)
    created, updated = millis_to_ts("create_time"), millis_to_ts("update_time")
    days = F.array_distinct(F.array_compact(F.array(F.to_date(created), F.to_date(updated))))
    rows = st.select("*", F.explode(days).alias("_D")).where(
        (F.col("_D") >= first_d) & (F.col("_next_ts").isNull() | (F.col("_D") <= last_d)) &
        (F.col("_D") >= F.to_date(F.lit(first_day))) & (F.col("_D") <= F.to_date(F.lit(last_day))))
    fmt = "yyyy-MM-dd HH:mm:ss"
    return rows.select(F.date_format("_D", "yyyy-MM-dd").alias("dt"), *KEY, "order_no", "user_id",
                       "order_status", "actual_pay_amount",
                       F.date_format(created, fmt).alias("create_time"),
                       F.date_format(updated, fmt).alias("update_time"))


def topup_extract_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_extract_rebuild(_changes(spark, root))


def topup_extract_diff(extract: DataFrame, rebuilt: DataFrame, first_day: str = FIRST_DAY,
                       last_day: str = LAST_DAY) -> DataFrame:
    """Top-ups missing from one feed, or differing in status or amount, per day."""
    e = (extract.where((F.col("dt") >= first_day) & (F.col("dt") <= last_day)).distinct()
         .select("dt", "order_no", F.col("order_status").alias("extract_status"),
                 F.col("actual_pay_amount").alias("extract_amount"), F.lit(True).alias("_e")))
    c = rebuilt.select("dt", "order_no", F.col("order_status").alias("changelog_status"),
                       F.col("actual_pay_amount").alias("changelog_amount"), F.lit(True).alias("_c"))
    j = e.join(c, ["dt", "order_no"], "full")
    same = (F.col("_e").isNotNull() & F.col("_c").isNotNull() &
            F.col("extract_status").eqNullSafe(F.col("changelog_status")) &
            F.col("extract_amount").eqNullSafe(F.col("changelog_amount")))
    return j.where(~same).select(
        "dt", "order_no", F.col("_e").isNotNull().alias("in_extract"),
        F.col("_c").isNotNull().alias("in_changelog"), "extract_status", "changelog_status",
        "extract_amount", "changelog_amount")


def topup_extract_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_extract_diff(_extract(spark, root), topup_extract_rebuild(_changes(spark, root)))


# --- reference SQL (DuckDB, raw tables as views under their names) ------------------------

_DAYS = """days AS (SELECT strftime(d, '%Y-%m-%d') AS D
              FROM generate_series(DATE '2024-12-20', DATE '2025-01-11', INTERVAL 1 DAY) g(d))"""
_HOURS = """hours AS (SELECT h AS L FROM generate_series(TIMESTAMP '2024-12-20 00:00:00',
               TIMESTAMP '2025-01-11 23:00:00', INTERVAL 1 HOUR) g(h))"""
_RANK = "ORDER BY __ts_ms DESC, __file DESC, CAST(__pos AS DECIMAL(38,0)) DESC"

PAYMENT_LATEST_STATE_SQL = f"""
SELECT id, __table, order_no, user_id, order_status, actual_pay_amount, create_time, update_time, __ts_ms
FROM (SELECT *, row_number() OVER (PARTITION BY id, __table {_RANK}) AS rn FROM payment_changes) r
WHERE rn = 1 AND __deleted = 'false'
"""

_DAILY_LIVE = f"""
{_DAYS},
w AS (SELECT days.D, c.* FROM days JOIN payment_changes c
      ON c.dt || ' ' || lpad(c.hour, 2, '0')
         BETWEEN strftime(CAST(days.D AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') || ' 23' AND days.D || ' 23'),
r AS (SELECT *, row_number() OVER (PARTITION BY D, id, __table {_RANK}) AS rn FROM w),
live AS (SELECT *, order_status = 'SUCCESS' AS ok,
                strftime(epoch_ms(TRY_CAST(create_time AS BIGINT)) + INTERVAL 1 HOUR, '%Y-%m-%d') = D AS today
         FROM r WHERE rn = 1 AND __deleted = 'false')"""

TOPUP_DAILY_SUCCESS_CHANGELOG_SQL = f"""
WITH {_DAILY_LIVE}
SELECT days.D AS dt, count(CASE WHEN ok AND today THEN 1 END) AS success_count,
       coalesce(sum(CASE WHEN ok AND today THEN actual_pay_amount END), 0) AS success_amount
FROM days LEFT JOIN live ON live.D = days.D GROUP BY days.D
"""

TOPUP_FILTER_WATERFALL_SQL = f"""
WITH {_DAILY_LIVE},
agg AS (
  SELECT days.D AS dt, count(live.id) AS n1, coalesce(sum(actual_pay_amount), 0) AS a1,
         count(CASE WHEN ok THEN 1 END) AS n2, coalesce(sum(CASE WHEN ok THEN actual_pay_amount END), 0) AS a2,
         count(CASE WHEN ok AND today THEN 1 END) AS n3,
         coalesce(sum(CASE WHEN ok AND today THEN actual_pay_amount END), 0) AS a3
  FROM days LEFT JOIN live ON live.D = days.D GROUP BY days.D)
SELECT dt, 1 AS step_no, 'latest_live' AS step_name, n1 AS row_count, a1 AS amount FROM agg
UNION ALL SELECT dt, 2, 'success', n2, a2 FROM agg
UNION ALL SELECT dt, 3, 'local_day', n3, a3 FROM agg
"""

TOPUP_DAILY_SUCCESS_EXTRACT_SQL = f"""
WITH {_DAYS}
SELECT days.D AS dt, count(e.order_no) AS extract_rows, count(DISTINCT e.order_no) AS extract_orders,
       coalesce(sum(e.actual_pay_amount), 0) AS success_amount
FROM days LEFT JOIN payment_extract e
  ON e.dt = days.D AND e.order_status = 'SUCCESS'
 AND strftime(strptime(e.create_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 HOUR, '%Y-%m-%d') = days.D
GROUP BY days.D
"""

TOPUP_FEED_RECONCILE_SQL = f"""
WITH a AS ({TOPUP_DAILY_SUCCESS_CHANGELOG_SQL}), b AS ({TOPUP_DAILY_SUCCESS_EXTRACT_SQL})
SELECT a.dt, a.success_count AS changelog_count, a.success_amount AS changelog_amount, b.extract_rows,
       b.extract_orders, b.success_amount AS extract_amount, b.extract_orders - a.success_count AS count_gap,
       b.success_amount - a.success_amount AS amount_gap
FROM a JOIN b USING (dt)
"""

TOPUP_HOURLY_ORDERS_CHANGELOG_SQL = f"""
WITH {_HOURS},
c AS (SELECT *, strptime(dt || ' ' || lpad(hour, 2, '0'), '%Y-%m-%d %H') AS lt FROM payment_changes),
w AS (SELECT hours.L, c.* FROM hours JOIN c ON c.lt = hours.L - INTERVAL 1 HOUR OR c.lt = hours.L),
r AS (SELECT *, row_number() OVER (PARTITION BY L, id, __table {_RANK}) AS rn FROM w),
hits AS (SELECT L, order_no FROM r
         WHERE rn = 1 AND __deleted = 'false'
           AND epoch_ms(TRY_CAST(create_time AS BIGINT)) + INTERVAL 1 HOUR >= L
           AND epoch_ms(TRY_CAST(create_time AS BIGINT)) + INTERVAL 1 HOUR < L + INTERVAL 1 HOUR)
SELECT strftime(hours.L, '%Y-%m-%d') AS dt, strftime(hours.L, '%H') AS hour,
       count(DISTINCT hits.order_no) AS order_count
FROM hours LEFT JOIN hits ON hits.L = hours.L GROUP BY hours.L
"""

TOPUP_HOURLY_ORDERS_EXTRACT_SQL = f"""
WITH {_HOURS},
e AS (SELECT order_no, date_trunc('hour', strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS c,
             date_trunc('hour', strptime(update_time, '%Y-%m-%d %H:%M:%S')) AS u FROM payment_extract)
SELECT strftime(hours.L, '%Y-%m-%d') AS dt, strftime(hours.L, '%H') AS hour,
       count(DISTINCT e.order_no) AS order_count
FROM hours LEFT JOIN e ON e.c = e.u AND e.c + INTERVAL 1 HOUR = hours.L GROUP BY hours.L
"""

TOPUP_EXTRACT_REBUILD_SQL = f"""
WITH {_DAYS},
w AS (SELECT days.D, c.* FROM days JOIN payment_changes c
      ON c.__ts_ms < epoch_ms(CAST(days.D AS DATE) + INTERVAL 1 DAY + INTERVAL 30 MINUTE)),
r AS (SELECT *, row_number() OVER (PARTITION BY D, id, __table {_RANK}) AS rn FROM w)
SELECT D AS dt, id, __table, order_no, user_id, order_status, actual_pay_amount,
       strftime(epoch_ms(TRY_CAST(create_time AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(epoch_ms(TRY_CAST(update_time AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS update_time
FROM r
WHERE rn = 1 AND __deleted = 'false'
  AND (strftime(epoch_ms(TRY_CAST(create_time AS BIGINT)), '%Y-%m-%d') = D
       OR strftime(epoch_ms(TRY_CAST(update_time AS BIGINT)), '%Y-%m-%d') = D)
"""

TOPUP_EXTRACT_DIFF_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM payment_extract WHERE dt BETWEEN '2024-12-20' AND '2025-01-11'),
c AS ({TOPUP_EXTRACT_REBUILD_SQL})
SELECT coalesce(e.dt, c.dt) AS dt, coalesce(e.order_no, c.order_no) AS order_no,
       e.order_no IS NOT NULL AS in_extract, c.order_no IS NOT NULL AS in_changelog,
       e.order_status AS extract_status, c.order_status AS changelog_status,
       e.actual_pay_amount AS extract_amount, c.actual_pay_amount AS changelog_amount
FROM e FULL OUTER JOIN c ON e.dt = c.dt AND e.order_no = c.order_no
WHERE NOT (e.order_no IS NOT NULL AND c.order_no IS NOT NULL
           AND e.order_status IS NOT DISTINCT FROM c.order_status
           AND e.actual_pay_amount IS NOT DISTINCT FROM c.actual_pay_amount)
"""


def payment_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of top-up records: one row per version with ``[valid_from, valid_to)``."""
    from stratum.operators.history import build_history
    return build_history(_changes(spark, root), KEY, PAYLOAD)


PAYMENT_HISTORY_SQL = """
WITH standing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, __table, __ts_ms ORDER BY __file DESC,
              CAST(__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM payment_changes) s WHERE rn = 1),
chained AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY id, __table ORDER BY __ts_ms) AS next_ts FROM standing)
SELECT id, __table, order_no, user_id, order_status, actual_pay_amount, create_time, update_time,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(next_ts) AS valid_to
FROM chained WHERE __deleted <> 'true'
"""


# --- hourly and daily snapshots of the top-up table ----------------------------------------

def _local_ms_text(c: str) -> Column:
    return F.date_format(_plus_hours(millis_to_ts(c), 1), "yyyy-MM-dd HH:mm:ss")


def payment_hourly_clean(changes: DataFrame) -> DataFrame:
    """Per landing hour: the latest live record per (id, shard), times as UTC+1 text."""
    winners = cl.latest_state(changes.withColumn("hour", F.lpad("hour", 2, "0")), ["dt", "hour", *KEY])
    return winners.select(*KEY, "order_no", "user_id", "order_status", "actual_pay_amount",
                          _local_ms_text("create_time").alias("create_time"),
                          _local_ms_text("update_time").alias("update_time"),
                          F.lit("nal").alias("country_code"), "dt", "hour")


def payment_hourly_clean_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from stratum.session import job_dir
    from stratum.sources.sinks import overwrite_partitions, read_partitioned
    out = payment_hourly_clean(_changes(spark, root))
    path = target or job_dir(spark, "payment_hourly_clean")
    overwrite_partitions(out, path, ["country_code", "dt", "hour"])
    return read_partitioned(spark, path, out.schema).select(*out.columns)


def payment_daily_close(changes: DataFrame, day: str) -> DataFrame:
    """The whole top-up table after the landing hour that closes local day ``day`` (UTC 22)."""
    live = cl.latest_state(cl.landed_between(changes, None, f"{day} 22"), KEY)
    return live.select(*KEY, "order_no", "user_id", "order_status", "actual_pay_amount",
                       _local_ms_text("create_time").alias("create_time"),
                       _local_ms_text("update_time").alias("update_time"), F.lit(day).alias("dt"))


def payment_daily_close_job(spark: SparkSession, root: str, day: str = "2025-01-05") -> DataFrame:
    return payment_daily_close(_changes(spark, root), day)


PAYMENT_HOURLY_CLEAN_SQL = f"""
SELECT id, __table, order_no, user_id, order_status, actual_pay_amount,
       strftime(epoch_ms(TRY_CAST(create_time AS BIGINT)) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(epoch_ms(TRY_CAST(update_time AS BIGINT)) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS update_time,
       'nal' AS country_code, dt, lpad(hour, 2, '0') AS hour
FROM (SELECT *, row_number() OVER (PARTITION BY dt, lpad(hour, 2, '0'), id, __table {_RANK}) AS rn
      FROM payment_changes) r
WHERE rn = 1 AND __deleted = 'false'
"""

PAYMENT_DAILY_CLOSE_SQL = f"""
SELECT id, __table, order_no, user_id, order_status, actual_pay_amount,
       strftime(epoch_ms(TRY_CAST(create_time AS BIGINT)) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(epoch_ms(TRY_CAST(update_time AS BIGINT)) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS update_time,
       '2025-01-05' AS dt
FROM (SELECT *, row_number() OVER (PARTITION BY id, __table {_RANK}) AS rn
      FROM payment_changes WHERE dt || ' ' || lpad(hour, 2, '0') <= '2025-01-05 22') r
WHERE rn = 1 AND __deleted = 'false'
"""
