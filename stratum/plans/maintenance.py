"""Warehouse maintenance: key gates, table promotion, extracts, restatement, audits.

These jobs move data between layers (raw, detail) and check it on the way:
a key gate before every write, dynamic partition overwrite so reruns are
idempotent, success markers per written partition, and audits of landed
partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.expressions import utc_text_to_ts
from stratum.operators.quality import key_stats, require_unique
from stratum.plans import loans as L
from stratum.session import job_dir, use_utc
from stratum.sources.extract import in_key_ranges, ingest_full
from stratum.sources.sinks import (insert_partitions, overwrite_partitions, partition_counts,
                                   read_partitioned, stored_once, write_success_markers)
from stratum.sources.tables import SCHEMAS, read_table

LOAN_COLS = [f.name for f in SCHEMAS["loan_orders"].fields]

# Tables and key columns checked before writes.
KEY_GATES = [
    ("cities", ["city_id"]),
    ("passenger_base", ["passenger_id"]),
    ("loan_orders", ["order_id"]),
    ("repayments", ["order_id", "current_period"]),
    ("payment_extract", ["order_no", "dt"]),
    ("ride_orders", ["order_id", "update_time"]),
    ("payment_changes", ["id", "__table", "__file", "__pos"]),
]


def key_uniqueness_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and NULL keys per table, reported separately, with pass or fail."""
    use_utc(spark)
    rows = None
    for table, keys in KEY_GATES:
        s = key_stats(read_table(spark, root, table), keys).select(
            F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            "row_count", "null_key_rows", "distinct_keys", "duplicate_rows",
            ((F.col("duplicate_rows") == 0) & (F.col("null_key_rows") == 0)).alias("passed"))
        rows = s if rows is None else rows.unionByName(s)
    return rows


# --- promotion to the detail layer ---------------------------------------------------------

def _ddl_columns(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        comment = f.metadata.get("comment") if f.metadata else None
        quoted = (comment or "").replace("\\", "\\\\").replace("'", "\\'")
        c = f" COMMENT '{quoted}'" if comment else ""
        parts.append(f"`{f.name}` {f.dataType.simpleString()}{c}")
    return ", ".join(parts)


def create_detail_table(spark: SparkSession, name: str, source_schema: T.StructType,
                        location: str, partitions=("country_code", "dt"), fmt: str = "parquet",
                        compression: str = "snappy") -> None:
    """Create (if missing) a table with the source's columns and comments, then text partition columns."""
    body = [f for f in source_schema.fields if f.name not in partitions]
    cols = _ddl_columns(T.StructType(body)) + ", " + ", ".join(f"`{p}` string" for p in partitions)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} "
              f"OPTIONS (compression '{compression}') "
              f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'")


def promote(spark: SparkSession, source: DataFrame, table: str, location: str, dt: str,
            key: list[str], country: str = "nal") -> int:
    """Load one day of a raw table into its detail table behind a key gate.

    The target is created from the source schema when missing; only the
    (country_code, dt) partition is replaced; a success marker is written
    when it has rows. Returns the number of rows loaded.
    """
    body = source.drop("dt", "country_code")
    create_detail_table(spark, table, body.schema, location)
    body = stored_once(body, "promotion")
    require_unique(body, key, table)
    out = body.withColumns({"country_code": F.lit(country), "dt": F.lit(dt)})
    insert_partitions(spark, out, table)
    counts = partition_counts(spark.table(table).where(F.col("dt") == dt), ["country_code", "dt"]).cache()
    try:
        write_success_markers(spark, location, counts, ["country_code", "dt"])
        return int(counts.agg(F.sum("count")).first()[0] or 0)
    finally:
        counts.unpersist()


def table_promote_job(spark: SparkSession, root: str, dt: str = L.EXTRACT_DAY) -> DataFrame:
    use_utc(spark)
    source = read_table(spark, root, "loan_orders")
    table = f"detail_loan_orders_{uuid.uuid4().hex[:12]}"
    promote(spark, source, table, job_dir(spark, "table_promote"), dt, ["order_id"])
    return spark.table(table).where(F.col("dt") == dt)


# --- loan extracts -----------------------------------------------------------------------

def loan_extract_ingest_job(spark: SparkSession, root: str, dt: str = L.EXTRACT_DAY,
                            num_ranges: int = 8, target: str | None = None) -> DataFrame:
    """Full extract of the loan order table into raw partition dt, gated on order_id."""
    use_utc(spark)
    source = in_key_ranges(read_table(spark, root, "loan_orders"), "order_id", num_ranges)
    path = target or job_dir(spark, "loan_extract")
    ingest_full(source, ["order_id"], path, dt)
    return read_partitioned(spark, path, SCHEMAS["loan_orders"]).where(F.col("dt") == dt).select(*LOAN_COLS)


def _local_day_of_text(c: str, offset_hours: int = 1) -> Column:
    return F.date_format(utc_text_to_ts(c) + F.make_interval(hours=F.lit(offset_hours)), "yyyy-MM-dd")


def loan_orders_increment(loans: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Orders created or last updated on each local day, cut from the full extract.

    An order created on one day and updated on another appears under both.
    """
    d = F.array_distinct(F.array_compact(F.array(_local_day_of_text("create_time"),
                                                 _local_day_of_text("update_time"))))
    tagged = loans.drop("dt").withColumn("dt", F.explode(d))
    return tagged.where((F.col("dt") >= first_day) & (F.col("dt") <= last_day)).select(
        "dt", *[c for c in LOAN_COLS if c != "dt"])


def loan_orders_increment_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return loan_orders_increment(read_table(spark, root, "loan_orders"), "2024-12-20", L.EXTRACT_DAY)


def loan_restate_partitions_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """File every order under its own entry day and replace those partitions."""
    use_utc(spark)
    loans = read_table(spark, root, "loan_orders").where(F.col("dt") == L.EXTRACT_DAY)
    restated = loans.withColumn("dt", F.coalesce(F.col("date_of_entry"),
                                                 _local_day_of_text("create_time")))
    path = target or job_dir(spark, "loan_restate")
    overwrite_partitions(restated, path, ["dt"])
    return read_partitioned(spark, path, SCHEMAS["loan_orders"]).select(*LOAN_COLS)


# --- schema evolution ----------------------------------------------------------------------

EVOLVED_COLS = ["dt", "terms", "customer_id", "date_entry", "month_entry", "week_entry",
                "loan_count", "loan_amount_usd", "remark", "country_code"]


def loan_daily_schema_evolution_job(spark: SparkSession, root: str) -> DataFrame:
    """Widen the stored amount from bigint to double and add a column, keeping old partitions.

    The table is ORC, whose reader widens bigint to double, so old files are
    read through the new schema without rewriting them.
    """
    use_utc(spark)
    daily = L.loan_daily(L._loans(spark, root))
    location = job_dir(spark, "loan_daily_evolution")
    table = f"loan_daily_{uuid.uuid4().hex[:12]}"
    old_cols = ("terms bigint, customer_id bigint, date_entry string, month_entry string, "
                "week_entry string, loan_count bigint, loan_amount_usd bigint")
    spark.sql(f"CREATE TABLE {table} ({old_cols}, country_code string, dt string) USING orc "
              f"OPTIONS (compression 'snappy') PARTITIONED BY (country_code, dt) LOCATION '{location}'")
    old_rows = daily.withColumn("loan_amount_usd", F.col("loan_amount_usd").cast("long")) \
        .withColumn("dt", F.lit("2025-01-10"))
    insert_partitions(spark, old_rows, table)
    # Type changes are not supported in place on file tables: redefine the table
    # over the same files with the wider type and the new column.
    spark.sql(f"DROP TABLE {table}")
    wider = old_cols.replace("loan_amount_usd bigint", "loan_amount_usd double")
    spark.sql(f"CREATE TABLE {table} ({wider}, country_code string, dt string) USING orc "
              f"OPTIONS (compression 'snappy') PARTITIONED BY (country_code, dt) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    # Adding a column is supported in place; files written before it read it as NULL.
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (remark string)")
    new_rows = daily.withColumn("remark", F.lit(None).cast("string")).withColumn("dt", F.lit("2025-01-11"))
    insert_partitions(spark, new_rows, table)
    return spark.table(table).select(*EVOLVED_COLS)


# --- landing validation and audit -----------------------------------------------------------

def bad_row_reason() -> Column:
    """Why a landed change record is rejected, or NULL when it is valid."""
    return (F.when(F.col("__ts_ms").isNull(), F.lit("null __ts_ms"))
            .when(~F.coalesce(F.col("__pos").rlike(r"^[0-9]+$"), F.lit(False)), F.lit("bad __pos"))
            .when(~F.coalesce(F.col("__deleted").isin("true", "false"), F.lit(False)), F.lit("bad __deleted"))
            .when(~F.coalesce(F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}$") &
                              F.try_to_date(F.col("dt"), "yyyy-MM-dd").isNotNull(), F.lit(False)),
                  F.lit("bad dt"))
            .when(~F.coalesce(F.col("hour").rlike(r"^([01][0-9]|2[0-3])$"), F.lit(False)), F.lit("bad hour")))


def land_changes(df: DataFrame, path: str) -> None:
    """Write valid records under (dt, hour) and bad ones, with a reason, to a quarantine table."""
    checked = df.withColumn("_reason", bad_row_reason())
    overwrite_partitions(checked.where(F.col("_reason").isNull()).drop("_reason"),
                         f"{path}/accepted", ["dt", "hour"])
    (checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("overwrite").parquet(f"{path}/quarantine"))


def changelog_landing_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed change records, file them by landing hour, and count per hour."""
    use_utc(spark)
    base = job_dir(spark, "changelog_landing")
    out = None
    for source in ("passenger_changes", "payment_changes"):
        path = f"{base}/{source}"
        land_changes(read_table(spark, root, source), path)
        schema = SCHEMAS[source]
        ok = read_partitioned(spark, f"{path}/accepted", schema).select(
            "dt", "hour", F.lit(1).alias("_ok"))
        bad = spark.read.schema(T.StructType([*schema.fields, T.StructField("reason", T.StringType())])) \
            .parquet(f"{path}/quarantine").select("dt", "hour", F.lit(0).alias("_ok"))
        counts = ok.unionByName(bad).groupBy("dt", "hour").agg(
            F.count(F.lit(1)).alias("rows_read"), F.sum("_ok").cast("long").alias("rows_accepted"))
        counts = counts.select(F.lit(source).alias("source"), "dt", "hour", "rows_read", "rows_accepted",
                               (F.col("rows_read") - F.col("rows_accepted")).alias("rows_quarantined"))
        out = counts if out is None else out.unionByName(counts)
    return out


def partition_audit(spark: SparkSession, tables: dict[str, DataFrame], first_day: str,
                    last_day: str) -> DataFrame:
    """Missing, empty or unexpected hourly landing partitions of each table."""
    from stratum.plans.topups import hour_spine
    spine = hour_spine(spark, first_day, last_day).withColumn("_expected", F.lit(True))
    out = None
    for name, df in tables.items():
        counts = df.groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("row_count"))
        j = spine.join(counts, ["dt", "hour"], "full").select(
            F.lit(name).alias("table_name"), "dt", "hour",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.when(F.col("_expected").isNull(), F.lit("unexpected"))
            .when(F.col("row_count").isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"))
        out = j if out is None else out.unionByName(j)
    return out


def partition_audit_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    tables = {n: read_table(spark, root, n).select("dt", "hour")
              for n in ("passenger_changes", "payment_changes", "client_log")}
    return partition_audit(spark, tables, "2024-12-20", L.EXTRACT_DAY)


# --- reference SQL (DuckDB, raw tables as views under their names) ------------------------

def _gate_sql(table: str, keys: list[str]) -> str:
    cols = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    none_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, '{",".join(keys)}' AS key_columns, count(*) AS row_count,
       count(CASE WHEN {any_null} THEN 1 END) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE {none_null}) d) AS distinct_keys,
       count(*) - count(CASE WHEN {any_null} THEN 1 END)
         - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE {none_null}) d) AS duplicate_rows,
       count(*) - count(CASE WHEN {any_null} THEN 1 END)
         - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE {none_null}) d) = 0
         AND count(CASE WHEN {any_null} THEN 1 END) = 0 AS passed
FROM {table}"""


KEY_UNIQUENESS_GATE_SQL = "\nUNION ALL\n".join(_gate_sql(t, k) for t, k in KEY_GATES)

PARTITION_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, coalesce(s.dt, c.dt) AS dt, coalesce(s.hour, c.hour) AS hour,
       coalesce(c.n, 0) AS row_count,
       CASE WHEN s.dt IS NULL THEN 'unexpected' WHEN c.n IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM (SELECT strftime(h, '%Y-%m-%d') AS dt, strftime(h, '%H') AS hour
      FROM generate_series(TIMESTAMP '2024-12-20 00:00:00', TIMESTAMP '2025-01-11 23:00:00',
                           INTERVAL 1 HOUR) g(h)) s
FULL OUTER JOIN (SELECT dt, hour, count(*) AS n FROM {t} GROUP BY 1, 2) c
  ON s.dt = c.dt AND s.hour = c.hour""" for t in ("passenger_changes", "payment_changes", "client_log"))

CHANGELOG_LANDING_INGEST_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS source, dt, hour, count(*) AS rows_read,
       count(CASE WHEN NOT bad THEN 1 END) AS rows_accepted, count(CASE WHEN bad THEN 1 END) AS rows_quarantined
FROM (SELECT dt, hour,
             (__ts_ms IS NULL OR NOT coalesce(regexp_full_match(__pos, '[0-9]+'), FALSE)
              OR NOT coalesce(__deleted IN ('true', 'false'), FALSE)
              OR NOT coalesce(regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL, FALSE)
              OR NOT coalesce(regexp_full_match(hour, '([01][0-9]|2[0-3])'), FALSE)) AS bad
      FROM {t}) x
GROUP BY dt, hour""" for t in ("passenger_changes", "payment_changes"))

LOAN_EXTRACT_INGEST_SQL = "SELECT * EXCLUDE (dt), '2025-01-11' AS dt FROM loan_orders"

TABLE_PROMOTE_SQL = "SELECT * EXCLUDE (dt), 'nal' AS country_code, '2025-01-11' AS dt FROM loan_orders"

LOAN_ORDERS_INCREMENT_SQL = """
SELECT * FROM (
  SELECT DISTINCT d AS dt, order_id, customer_id, user_id, terms, order_status, loan_amount, down_payment,
         product_name, date_of_entry, create_time, update_time
  FROM (SELECT *, strftime(strptime(create_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 HOUR, '%Y-%m-%d') AS d
        FROM loan_orders
        UNION ALL
        SELECT *, strftime(strptime(update_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 HOUR, '%Y-%m-%d')
        FROM loan_orders) x) y
WHERE dt BETWEEN '2024-12-20' AND '2025-01-11'
"""

LOAN_RESTATE_PARTITIONS_SQL = """
SELECT * EXCLUDE (dt),
       coalesce(date_of_entry, strftime(strptime(create_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 HOUR,
                '%Y-%m-%d')) AS dt
FROM loan_orders WHERE dt = '2025-01-11'
"""


def _evolution_sql() -> str:
    daily = L.LOAN_DAILY_SQL
    return f"""
SELECT '2025-01-10' AS dt, terms, customer_id, date_entry, month_entry, week_entry, loan_count,
       CAST(CAST(trunc(loan_amount_usd) AS BIGINT) AS DOUBLE) AS loan_amount_usd, NULL::VARCHAR AS remark,
       country_code
FROM ({daily}) a
UNION ALL
SELECT '2025-01-11', terms, customer_id, date_entry, month_entry, week_entry, loan_count, loan_amount_usd,
       NULL::VARCHAR, country_code
FROM ({daily}) b
"""


LOAN_DAILY_SCHEMA_EVOLUTION_SQL = _evolution_sql()
