"""The daily run of the ride warehouse: all tables of one day, each built on those before it.

A run of a day first works out and stores everything, then checks keys, and only
then replaces that day in the lasting tables. A failure before that leaves the
tables as they were; a run may be repeated at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import require_unique
from stratum.plans import drivers, passengers, rides
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import partition_counts, read_partitioned, replace_partitions, write_success_markers
from stratum.sources.tables import read_table

PARTITIONS = ["country_code", "dt"]
# The tables in the order in which they are built, each with the column that sums up a partition.
CONTROLS = {"passenger_snapshot": "take_order", "passenger_dimension": "take_order", "driver_dimension": "is_bind",
            "ride_order_wide": "price", "passenger_cube": "ord_users", "ride_finance_daily": "finished_orders"}
UNIQUE_KEYS = {"passenger_snapshot": "passenger_id", "passenger_dimension": "passenger_id", "driver_dimension": "driver_id"}


class MissingDayError(RuntimeError):
    """Raised when a run needs the snapshot of the day before and the table doesn't hold it."""


def snapshot_of_yesterday(spark: SparkSession, root: str, warehouse: str, day: str) -> DataFrame:
    """The stored snapshot that a run of ``day`` builds on; the starting snapshot on the day after it."""
    base = read_table(spark, root, "passenger_base").where(F.col("dt") == passengers.BASE_DAY)
    before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    if before == passengers.BASE_DAY:
        return base
    try:
        stored = read_partitioned(spark, f"{warehouse}/passenger_snapshot", base.schema).where(F.col("dt") == before)
        if not stored.isEmpty():
            return stored
    except AnalysisException:
        pass  # the table has no day at all
    raise MissingDayError(f"passenger_snapshot holds no rows of {before}; run that day first")


def run_day(spark: SparkSession, root: str, warehouse: str, day: str) -> None:
    """Build every table's rows of ``day`` from the raw tables under ``root`` and put them in place.

    ``warehouse`` is the folder of the lasting tables. All that they hold of
    ``day`` is replaced, also the partitions of countries that have no rows now,
    and no other day. Each written partition gets a success marker.

    Raises ``MissingDayError`` without yesterday's snapshot and ``KeyCheckError``
    if a passenger or driver comes twice or without an id; then nothing changes.
    """
    use_utc(spark)
    folder = job_dir(spark, f"warehouse-{day}")
    raw = {t: read_table(spark, root, t) for t in ("passenger_base", "passenger_changes", "driver_changes", "cities",
                                                   "ride_orders", "order_clicks", "ride_payments")}
    orders = raw["ride_orders"].where(F.col("dt") == day)
    ids = orders.select("order_id").distinct()
    payments = raw["ride_payments"].join(ids.withColumnRenamed("order_id", "id"), "id", "left_semi")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        """Store a table's new rows; what comes later reads them instead of working them out again."""
        rows.write.parquet(f"{folder}/{name}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        if name in UNIQUE_KEYS:
            require_unique(rows, [UNIQUE_KEYS[name]], name)
        return rows

    net = passengers.passenger_daily_changes(raw["passenger_changes"], day, day)
    snapshot = passengers.merge_day(snapshot_of_yesterday(spark, root, warehouse, day), net, day)
    close = passengers.passenger_daily_close(raw["passenger_base"], raw["passenger_changes"], day)
    built = {"passenger_snapshot": stored("passenger_snapshot", snapshot.select(*passengers.SNAPSHOT_COLS)),
             "passenger_dimension": stored("passenger_dimension", passengers.passenger_dimension(close, raw["cities"])),
             "driver_dimension": stored("driver_dimension", drivers.driver_dimension(raw["driver_changes"], raw["cities"], day)),
             "ride_order_wide": stored("ride_order_wide", rides.ride_order_wide(
                 orders, raw["order_clicks"].where(F.col("dt") == day), payments, raw["passenger_base"]))}
    built["passenger_cube"] = stored("passenger_cube", rides.passenger_cube_of_day(
        raw["ride_orders"], built["passenger_dimension"], day))
    built["ride_finance_daily"] = stored("ride_finance_daily", rides.ride_finance_daily(orders, payments)
                                         .withColumn("country_code", F.lit("nal")))
    for name, rows in built.items():
        path = f"{warehouse}/{name}"
        replace_partitions(rows, path, PARTITIONS, F.col("dt") == day)
        write_success_markers(spark, path, partition_counts(rows, PARTITIONS), PARTITIONS)


def warehouse_contents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and control total of every partition of the lasting tables."""
    found = None
    for name, control in CONTROLS.items():
        rows = spark.read.option("basePath", f"{warehouse}/{name}").option(
            "mergeSchema", "false").parquet(f"{warehouse}/{name}")
        part = rows.groupBy(F.col("dt").cast("string").alias("dt"), "country_code").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(control).cast("long").alias("control_total"))
        part = part.select(F.lit(name).alias("table_name"), "dt", "country_code", "row_count", "control_total")
        found = part if found is None else found.unionByName(part)
    return found


def warehouse_day_run_job(spark: SparkSession, root: str,
                          run_days: tuple[str, ...] = ("2024-12-20", "2024-12-21", "2024-12-22", "2024-12-21"),
                          target: str | None = None) -> DataFrame:
    """Run some days one after another on ``target`` or new tables, and sum up what these hold then."""
    warehouse = target or job_dir(spark, "warehouse")
    for day in run_days:
        run_day(spark, root, warehouse, day)
    return warehouse_contents(spark, warehouse)


# Reference SQL (DuckDB, raw tables as views under their names): the first three days of the span.
def _day_sql(day: str) -> dict[str, str]:
    chain = f"SELECT * FROM ({passengers.PASSENGER_SNAPSHOT_CHAIN_SQL}) s WHERE dt = '{day}'"
    return {"passenger_snapshot": chain,
            "passenger_dimension": passengers.PASSENGER_DIMENSION_SQL.replace(passengers.RUN_DAY, day),
            "driver_dimension": drivers.DRIVER_DIMENSION_SQL.replace(drivers.RUN_DAY, day),
            "ride_order_wide": f"SELECT * FROM ({rides.RIDE_ORDER_WIDE_SQL}) w WHERE dt = '{day}'",
            "passenger_cube": rides.passenger_cube_sql(day),
            "ride_finance_daily": f"SELECT *, 'nal' AS country_code FROM ({rides.RIDE_FINANCE_DAILY_SQL}) f WHERE dt = '{day}'"}


WAREHOUSE_DAY_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, dt, country_code, count(*) AS row_count, "
    f"CAST(sum({CONTROLS[name]}) AS BIGINT) AS control_total FROM ({sql}) t GROUP BY dt, country_code"
    for day in ("2024-12-20", "2024-12-21", "2024-12-22") for name, sql in _day_sql(day).items())
