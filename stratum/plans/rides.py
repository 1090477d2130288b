"""Ride-hailing reports: passenger cube, revenue, platform take, rewards, wide detail.

``ride_orders`` is a daily increment: an order can come again in a later
``dt`` with a later ``update_time``; rows equal in (order_id, update_time) are
copies. Times are UTC+1 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import ALL_VALUES, local_text_in_zone, money_sum
from stratum.operators.aggregates import date_spine, label_totals, stack_and_collapse
from stratum.operators.changelog import top_per_key
from stratum.operators.joins import attach_aggregate, flag_exists, join_small
from stratum.operators.quality import exclude_test_rows
from stratum.plans import passengers as P
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import (overwrite_partitions, partition_counts, read_partitioned, replace_partitions,
                                   write_success_markers)
from stratum.sources.tables import SCHEMAS, read_table

RIDE_COLS = [f.name for f in SCHEMAS["ride_orders"].fields]
DONE = (4, 5)
TEST_CITY = 999001
TEST_DRIVER = 1
TEST_PRODUCT = 99
# Values of test rows that revenue leaves out.
REVENUE_TESTS = {"city_id": [TEST_CITY, 99901], "product_id": [TEST_PRODUCT]}
CUBE_KEYS = ["country_code", "city_id", "product_id", "driver_serv_type"]
CUBE_COLUMNS = ["dt", *CUBE_KEYS, "new_users", "act_users", "ord_users", "finished_users",
                "first_finished_users", "old_finished_users", "new_user_ord_cnt",
                "new_user_finished_cnt", "new_user_gmv", "paid_users", "online_paid_users",
                "fraud_user_cnt"]


def _orders(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "ride_orders")


def latest_order_rows(orders: DataFrame, keys=("dt", "order_id")) -> DataFrame:
    """One row per key: the row with the latest update_time (ties are copies).

    When update_time is itself a key, the earliest dt wins, so the row keeps
    the day the version was first delivered.
    """
    order = [F.col("update_time").desc()] if "update_time" not in keys else [F.col("dt").asc()]
    return top_per_key(orders, list(keys), order)


# --- passenger cube -----------------------------------------------------------------

def first_done_dates(orders: DataFrame) -> DataFrame:
    """Per passenger, the earliest create_date of a done (status 4 or 5) order row."""
    return (orders.where(F.col("status").isin(*DONE))
            .groupBy("passenger_id").agg(F.min(F.to_date("create_date")).alias("_first_done")))


def passenger_cube(day_orders: DataFrame, first_done: DataFrame, registered: DataFrame,
                   active: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Twelve measures by country with every subset of city, product and service type.

    ``day_orders``: the run days' orders (column ``dt``), test rows removed,
    one row per (dt, order_id). ``first_done``: per passenger the first
    create_date of a done order. ``registered`` / ``active``: (dt, passenger_id)
    of passengers registering / logging in on dt, from that day's dimension.
    Every run day from ``first_day`` to ``last_day`` gets its user-totals row.

    Distinct passenger counts are computed without one distinct aggregate per
    measure: the eight grouping sets are requested with the passenger as an
    extra key, reducing each (set, passenger) to 0/1 flags, and the flags are
    then summed per set. This is one 8-way expansion instead of eight per
    distinct measure, and the per-passenger step is partially aggregated
    before the shuffle, so a passenger with many orders stays cheap.
    """
    o = flag_exists(day_orders.where(F.col("country_code").isNotNull())
                    .join(first_done, "passenger_id", "left"),
                    registered, ["dt", "passenger_id"], "_new")
    o = o.select("dt", *CUBE_KEYS, "passenger_id", "price",
                 F.col("status").isin(*DONE).alias("_done"),
                 (F.col("_first_done").isNull() | (F.col("_first_done") >= F.to_date("dt")))
                 .alias("_first"),
                 "_new",
                 (F.col("pay_status") == 1).alias("_paid"),
                 ((F.col("pay_status") == 1) & F.col("pay_mode").isin(2, 3)).alias("_online"))
    sub = [[], ["city_id"], ["product_id"], ["driver_serv_type"], ["city_id", "product_id"],
           ["city_id", "driver_serv_type"], ["product_id", "driver_serv_type"],
           ["city_id", "product_id", "driver_serv_type"]]
    sets = [["dt", "country_code", *s, "passenger_id"] for s in sub]

    def flag(c: Column) -> Column:
        return F.max(F.when(c, 1).otherwise(0))

    per_passenger = o.groupingSets(sets, "dt", *CUBE_KEYS, "passenger_id").agg(
        flag(F.col("_done")).alias("fin"),
        flag(F.col("_done") & F.col("_first")).alias("first_fin"),
        flag(F.col("_done") & ~F.col("_first")).alias("old_fin"),
        flag(F.col("_paid")).alias("paid"),
        flag(F.col("_online")).alias("online"),
        F.count(F.when(F.col("_new"), 1)).alias("new_ord"),
        F.count(F.when(F.col("_new") & F.col("_done"), 1)).alias("new_fin"),
        F.sum(F.when(F.col("_new") & F.col("_done"), F.col("price"))).alias("gmv"),
        *[F.grouping(k).alias(f"_g_{k}") for k in CUBE_KEYS[1:]],
    )
    g = [f"_g_{k}" for k in CUBE_KEYS[1:]]
    cube = per_passenger.groupBy("dt", *CUBE_KEYS, *g).agg(
        F.count(F.lit(1)).alias("ord_users"),
        F.sum("fin").cast("long").alias("finished_users"),
        F.sum("first_fin").cast("long").alias("first_finished_users"),
        F.sum("old_fin").cast("long").alias("old_finished_users"),
        F.sum("new_ord").cast("long").alias("new_user_ord_cnt"),
        F.sum("new_fin").cast("long").alias("new_user_finished_cnt"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("long").alias("new_user_gmv"),
        F.sum("paid").cast("long").alias("paid_users"),
        F.sum("online").cast("long").alias("online_paid_users"),
    )
    labelled = cube.select(
        "dt", "country_code",
        *[label_totals(k, f"_g_{k}", ALL_VALUES, t)
          for k, t in (("city_id", "long"), ("product_id", "int"), ("driver_serv_type", "int"))],
        *[c for c in cube.columns if c not in ("dt", *CUBE_KEYS, *g)])
    marks = (registered.select("dt", F.lit(1).alias("_r"), F.lit(None).cast("int").alias("_a"))
             .unionByName(active.select("dt", F.lit(None).cast("int").alias("_r"), F.lit(1).alias("_a"))))
    counts = marks.groupBy("dt").agg(F.count("_r").alias("new_users"), F.count("_a").alias("act_users"))
    spine = date_spine(day_orders.sparkSession, first_day, last_day, "dt", as_text=True)
    totals = spine.join(counts, "dt", "left").select(
        "dt", F.lit("nal").alias("country_code"), F.lit(ALL_VALUES).cast("long").alias("city_id"),
        F.lit(ALL_VALUES).cast("int").alias("product_id"),
        F.lit(ALL_VALUES).cast("int").alias("driver_serv_type"), "new_users", "act_users")
    # Cube rows and user-totals rows share at most one key, so one aggregate merges them.
    measures = {c: "long" for c in CUBE_COLUMNS[5:-1]}
    merged = stack_and_collapse([labelled, totals], ["dt", *CUBE_KEYS], measures)
    zero = F.lit(0).cast("long")
    return merged.select(
        "dt", *CUBE_KEYS,
        *[F.coalesce(F.col(c), zero).alias(c) for c in CUBE_COLUMNS[5:-1]],
        zero.alias("fraud_user_cnt"))


def cube_orders(orders: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Run-day orders without test cities and drivers, one row per (dt, order_id)."""
    scoped = exclude_test_rows(orders.where((F.col("dt") >= first_day) & (F.col("dt") <= last_day)),
                               {"city_id": [TEST_CITY], "driver_id": [TEST_DRIVER]})
    return latest_order_rows(scoped)


def _cube_from_marks(orders: DataFrame, marks: DataFrame, first_day: str, last_day: str) -> DataFrame:
    registered = marks.where("registered").select("dt", "passenger_id")
    active = marks.where("active").select("dt", "passenger_id")
    scoped = cube_orders(orders, first_day, last_day)
    if first_day == last_day:  # few of all passengers ride on one day; only their earlier orders matter
        riders = scoped.select("passenger_id").distinct()
        orders = orders.where(F.col("create_date") < first_day).join(riders, "passenger_id", "left_semi")
    return passenger_cube(scoped, first_done_dates(orders), registered, active, first_day, last_day)


def _write_cube(spark: SparkSession, cube: DataFrame, marks: DataFrame, first_day: str,
                last_day: str, target: str | None = None) -> DataFrame:
    """Replace the run days in the cube's table and read them back.

    The registration and login marks feed three branches of the plan; they
    are persisted for the write so their inputs are ranked once. The marks
    hold one row per passenger registering or logging in on a run day, far
    fewer than the passenger table.
    """
    marks.persist()
    cube.persist()
    run_days = (F.col("dt") >= first_day) & (F.col("dt") <= last_day)
    try:
        path = target or job_dir(spark, "passenger_cube")
        replace_partitions(cube, path, ["country_code", "dt"], run_days)
    finally:
        cube.unpersist()
        marks.unpersist()
    return read_partitioned(spark, path, cube.schema).where(run_days).select(*CUBE_COLUMNS)


def passenger_cube_job(spark: SparkSession, root: str, day: str = P.RUN_DAY,
                       target: str | None = None) -> DataFrame:
    """The cube of one run day, loaded into ``target`` or a new folder."""
    orders = _orders(spark, root)
    marks = dimension_marks(P.passenger_dimension_job(spark, root, day), day)
    return _write_cube(spark, _cube_from_marks(orders, marks, day, day), marks, day, day, target)


def dimension_marks(dimension: DataFrame, day: str) -> DataFrame:
    """Passengers who registered or logged in on ``day``, from that day's dimension."""
    return (dimension.select(F.lit(day).alias("dt"), "passenger_id",
                             F.coalesce(F.col("register_date") == day, F.lit(False)).alias("registered"),
                             F.coalesce(F.col("login_date") == day, F.lit(False)).alias("active"))
            .where(F.col("registered") | F.col("active")))


def passenger_cube_of_day(orders: DataFrame, dimension: DataFrame, day: str) -> DataFrame:
    """The cube of one run day from the ride orders and that day's passenger dimension."""
    return _cube_from_marks(orders, dimension_marks(dimension, day), day, day).select(*CUBE_COLUMNS)


def activity_marks(spark: SparkSession, root: str, first_day: str, last_day: str) -> DataFrame:
    """(dt, passenger_id, registered, active) for every run day, from the state intervals."""
    changes = P._changes(spark, root)
    base = read_table(spark, root, "passenger_base")
    return P.activity_days(P.passenger_state_intervals(base, changes, last_day), first_day, last_day)


def passenger_cube_range(spark: SparkSession, root: str, first_day: str, last_day: str,
                         marks: DataFrame | None = None) -> DataFrame:
    """The cube for every run day of a range in one job.

    Each passenger's first done date is computed once and compared with each
    order's day; registrations and logins per day come from the passenger
    state intervals, so no per-day dimension is materialised.
    """
    marks = marks if marks is not None else activity_marks(spark, root, first_day, last_day)
    return _cube_from_marks(_orders(spark, root), marks, first_day, last_day)


def passenger_cube_backfill_job(spark: SparkSession, root: str, first_day: str = "2024-12-21",
                                last_day: str = "2025-01-11", target: str | None = None) -> DataFrame:
    """The cubes of a range of run days, loaded into ``target`` or a new folder with one write."""
    marks = activity_marks(spark, root, first_day, last_day)
    cube = passenger_cube_range(spark, root, first_day, last_day, marks)
    return _write_cube(spark, cube, marks, first_day, last_day, target)


def passenger_first_finish_job(spark: SparkSession, root: str) -> DataFrame:
    """Each passenger's first completed ride, over all order rows."""
    done = _orders(spark, root).where(F.col("status").isin(*DONE))
    agg = done.groupBy("passenger_id").agg(
        F.min(F.struct("create_time", "order_id")).alias("_first"),
        F.count_distinct("order_id").alias("finished_orders"))
    return agg.select("passenger_id",
                      F.col("_first.create_time").alias("first_finish_time"),
                      F.substring("_first.create_time", 1, 10).alias("first_finish_date"),
                      F.col("_first.order_id").alias("first_finish_order_id"),
                      "finished_orders")


def passenger_retention(orders: DataFrame, last_day: str) -> DataFrame:
    """Riders by the day of their first done order, and how many of them complete a ride on each later day."""
    rides = orders.groupBy("order_id", "passenger_id").agg(
        F.max(F.col("status").isin(*DONE)).alias("_done"), F.to_date(F.min("create_time")).alias("day"))
    days = rides.where(F.col("_done") & (F.col("day") <= last_day)).select("passenger_id", "day").distinct()
    first = days.groupBy("passenger_id").agg(F.min("day").alias("cohort_date"))
    active = (days.join(first, "passenger_id")
              .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
              .agg(F.count("*").alias("retained")))
    since = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day).cast("date"), "cohort_date")))
    cohorts = active.where("days_since = 0").select("cohort_date", F.col("retained").alias("cohort_size"), since.alias("days_since"))
    retained = F.coalesce("retained", F.lit(0))
    return cohorts.join(active, ["cohort_date", "days_since"], "left").select(
        "cohort_date", "days_since", "cohort_size", retained.alias("retained"),
        (retained / F.col("cohort_size")).alias("retention_rate"))


def passenger_retention_job(spark: SparkSession, root: str, last_day: str = "2025-01-11") -> DataFrame:
    return passenger_retention(_orders(spark, root), last_day)


def user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Registered and active passengers per run day, from each day's dimension."""
    changes = P._changes(spark, root)
    base = read_table(spark, root, "passenger_base")
    iv = P.passenger_state_intervals(base, changes, P.LAST_DAY)
    counts = P.activity_days(iv, P.FIRST_DAY, P.LAST_DAY).groupBy("dt").agg(
        F.count(F.when(F.col("registered"), 1)).alias("new_users"),
        F.count(F.when(F.col("active"), 1)).alias("act_users"))
    spine = date_spine(spark, P.FIRST_DAY, P.LAST_DAY, "dt", as_text=True)
    return (spine.join(counts, "dt", "left")
            .select("dt", F.lit("nal").alias("country_code"),
                    F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                    F.coalesce("act_users", F.lit(0)).cast("long").alias("act_users")))


# --- revenue, take, rewards ------------------------------------------------------------

def online_amount() -> Column:
    """What an order brings in online: its price with tip, surcharge and insurance, 0 unless finished and paid online."""
    paid = ((F.col("is_finished_pay") == 1) & (F.col("is_succ_pay") == 1) &
            ~F.col("pay_mode").isin(0, 1) & (F.col("status") == 5) &
            F.col("product_id").isin(1, 2, 3, 4))
    amount = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                 for c in ("price", "tip", "surcharge", "pax_insurance_price"))
    return F.when(paid, amount).otherwise(F.lit(0.0))


def online_revenue(orders: DataFrame) -> DataFrame:
    """Online-paid revenue of finished rides by day, country, city and product."""
    rows = latest_order_rows(exclude_test_rows(orders, REVENUE_TESTS))
    return rows.groupBy("dt", "country_code", "city_id", "product_id").agg(
        money_sum(online_amount()).alias("online_pay_amount"))


def online_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return online_revenue(_orders(spark, root))


def platform_take(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid amount plus coupon minus driver price, per day and product."""
    o = orders.select("dt", "product_id", "order_id", "price", "driver_price")
    p = payments.select(F.col("id").alias("order_id"), "amount", "coupon_amount")
    tuples = o.join(p, "order_id", "inner").distinct()
    return tuples.groupBy("dt", "product_id").agg(
        money_sum(F.col("amount") + F.col("coupon_amount") - F.col("driver_price")).alias("take_amount"))


def platform_take_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_take(_orders(spark, root), read_table(spark, root, "ride_payments"))


def driver_reward_daily(orders: DataFrame, rewards: DataFrame, first_day: str,
                        last_day: str) -> DataFrame:
    """Reward total per driver and day, for the drivers who served rides that day."""
    in_range = (F.col("dt") >= first_day) & (F.col("dt") <= last_day)
    drivers = (orders.where(in_range & F.col("driver_id").isNotNull())
               .select("dt", "driver_id").distinct())
    local_day = F.date_format(F.timestamp_seconds(F.col("create_time") + 3600), "yyyy-MM-dd")
    todays = rewards.where(in_range & (local_day == F.col("dt")))
    return attach_aggregate(drivers, todays, ["dt", "driver_id"],
                            [F.sum("amount").cast("decimal(28,2)").alias("reward_amount")])


def driver_reward_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_reward_daily(_orders(spark, root), read_table(spark, root, "driver_rewards"),
                               P.FIRST_DAY, P.LAST_DAY)


def ride_order_wide(orders: DataFrame, clicks: DataFrame, payments: DataFrame,
                    base: DataFrame) -> DataFrame:
    """Every order row with click count, payment summary and passenger registration.

    Each lookup is aggregated to one row per join key before joining, so the
    row count of ``orders`` cannot change.
    """
    w = attach_aggregate(orders, clicks, ["order_id", "dt"],
                         [F.count(F.lit(1)).alias("driver_click_times")])
    pay = payments.select(F.col("id").alias("order_id"), "amount")
    w = attach_aggregate(w, pay, ["order_id"], [F.count(F.lit(1)).alias("pay_count"),
                                                money_sum("amount").alias("paid_amount")])
    reg = base.select("passenger_id", F.col("register_time").alias("passenger_register_time"))
    w = w.join(reg, "passenger_id", "left")
    return w.select(*RIDE_COLS, "driver_click_times", "pay_count", "paid_amount",
                    "passenger_register_time")


def ride_order_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_order_wide(_orders(spark, root), read_table(spark, root, "order_clicks"),
                           read_table(spark, root, "ride_payments"),
                           read_table(spark, root, "passenger_base"))


def ride_orders_current_job(spark: SparkSession, root: str, as_of: str = P.RUN_DAY) -> DataFrame:
    """Full order table as of a day: latest row per order among increments up to it."""
    orders = _orders(spark, root).where(F.col("dt") <= as_of)
    return latest_order_rows(orders, ["order_id"]).select(*RIDE_COLS)


def ride_finance_daily(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Online revenue, platform take and finished orders as one row per day and product."""
    revenue = online_revenue(orders).groupBy("dt", "product_id").agg(
        money_sum("online_pay_amount").alias("online_pay_amount"))
    take = platform_take(orders, payments)
    finished = (orders.where(F.col("status") == 5).groupBy("dt", "product_id")
                .agg(F.count_distinct("order_id").alias("finished_orders")))
    return stack_and_collapse([revenue, take, finished], ["dt", "product_id"],
                              {"online_pay_amount": "double", "take_amount": "double",
                               "finished_orders": "long"})


def ride_finance_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_finance_daily(_orders(spark, root), read_table(spark, root, "ride_payments"))


def order_local_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Order creation time shown in the city's own time zone."""
    orders = _orders(spark, root).select("order_id", "update_time", "city_id", "create_time")
    orders = orders.dropDuplicates(["order_id", "update_time"])
    cities = (read_table(spark, root, "cities").where(F.col("time_zone").isNotNull())
              .select("city_id", F.col("country_code").alias("city_country"), "time_zone"))
    j = join_small(orders, cities, "city_id", "left")
    local = local_text_in_zone("create_time", "time_zone")
    return j.select("order_id", "update_time", "city_id", "city_country", "time_zone",
                    local.alias("local_create_time"),
                    F.substring(local, 1, 10).alias("local_create_date"))


def load_ride_day(spark: SparkSession, day_rows: DataFrame, path: str) -> int:
    """Load one day's increment into (country_code, dt) partitions, with success markers.

    Only the partitions the day produces are replaced; an empty day writes
    and removes nothing. Returns the number of markers written.
    """
    counts = partition_counts(day_rows, ["country_code", "dt"]).cache()
    try:
        if counts.limit(1).count() == 0:
            return 0
        overwrite_partitions(day_rows, path, ["country_code", "dt"])
        return write_success_markers(spark, path, counts, ["country_code", "dt"])
    finally:
        counts.unpersist()


def ride_orders_partition_load_job(spark: SparkSession, root: str,
                                   reload_day: str = P.RUN_DAY, target: str | None = None) -> DataFrame:
    orders = _orders(spark, root)
    path = target or job_dir(spark, "ride_orders_load")
    # One load per day present in the increments (a list as long as the number of days).
    loaded_days = [r.dt for r in orders.select("dt").distinct().coalesce(1).orderBy("dt").toLocalIterator()]
    for day in loaded_days:
        load_ride_day(spark, orders.where(F.col("dt") == day), path)
    load_ride_day(spark, orders.where(F.col("dt") == reload_day), path)
    return read_partitioned(spark, path, SCHEMAS["ride_orders"]).select(*RIDE_COLS)


# --- reference SQL (DuckDB, raw tables as views under their names) ------------------------

def passenger_cube_sql(day: str) -> str:
    dim = P.PASSENGER_DIMENSION_SQL.replace("2025-01-05", day)
    return f"""
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) AS rn
                 FROM ride_orders
                 WHERE dt = '{day}' AND city_id <> 999001 AND driver_id <> 1) x WHERE rn = 1),
fd AS (SELECT passenger_id, min(create_date) AS fdd FROM ride_orders WHERE status IN (4, 5) GROUP BY 1),
dim AS ({dim}),
f AS (
  SELECT o.*, o.status IN (4, 5) AS done, (fd.fdd IS NULL OR fd.fdd >= '{day}') AS first,
         o.passenger_id IN (SELECT passenger_id FROM dim WHERE register_date = '{day}') AS new
  FROM o LEFT JOIN fd USING (passenger_id) WHERE o.country_code IS NOT NULL),
c AS (
  SELECT country_code,
         CASE WHEN grouping(city_id) = 1 THEN -10000 ELSE city_id END AS city_id,
         CASE WHEN grouping(product_id) = 1 THEN -10000 ELSE product_id END AS product_id,
         CASE WHEN grouping(driver_serv_type) = 1 THEN -10000 ELSE driver_serv_type END AS driver_serv_type,
         count(DISTINCT passenger_id) AS ord_users,
         count(DISTINCT CASE WHEN done THEN passenger_id END) AS finished_users,
         count(DISTINCT CASE WHEN done AND first THEN passenger_id END) AS first_finished_users,
         count(DISTINCT CASE WHEN done AND NOT first THEN passenger_id END) AS old_finished_users,
         count(CASE WHEN new THEN 1 END) AS new_user_ord_cnt,
         count(CASE WHEN new AND done THEN 1 END) AS new_user_finished_cnt,
         coalesce(sum(CASE WHEN new AND done THEN price END), 0) AS new_user_gmv,
         count(DISTINCT CASE WHEN pay_status = 1 THEN passenger_id END) AS paid_users,
         count(DISTINCT CASE WHEN pay_status = 1 AND pay_mode IN (2, 3) THEN passenger_id END)
             AS online_paid_users
  FROM f
  GROUP BY GROUPING SETS ((country_code), (country_code, city_id), (country_code, product_id),
                          (country_code, driver_serv_type), (country_code, city_id, product_id),
                          (country_code, city_id, driver_serv_type),
                          (country_code, product_id, driver_serv_type),
                          (country_code, city_id, product_id, driver_serv_type))),
u AS (
  SELECT 'nal' AS country_code, -10000 AS city_id, -10000 AS product_id, -10000 AS driver_serv_type,
         count(CASE WHEN register_date = '{day}' THEN 1 END) AS new_users,
         count(CASE WHEN login_date = '{day}' THEN 1 END) AS act_users
  FROM dim)
SELECT '{day}' AS dt, coalesce(c.country_code, u.country_code) AS country_code,
       coalesce(c.city_id, u.city_id) AS city_id, coalesce(c.product_id, u.product_id) AS product_id,
       coalesce(c.driver_serv_type, u.driver_serv_type) AS driver_serv_type,
       coalesce(u.new_users, 0) AS new_users, coalesce(u.act_users, 0) AS act_users,
       coalesce(ord_users, 0) AS ord_users, coalesce(finished_users, 0) AS finished_users,
       coalesce(first_finished_users, 0) AS first_finished_users,
       coalesce(old_finished_users, 0) AS old_finished_users,
       coalesce(new_user_ord_cnt, 0) AS new_user_ord_cnt,
       coalesce(new_user_finished_cnt, 0) AS new_user_finished_cnt,
       coalesce(new_user_gmv, 0) AS new_user_gmv, coalesce(paid_users, 0) AS paid_users,
       coalesce(online_paid_users, 0) AS online_paid_users, 0 AS fraud_user_cnt
FROM c FULL OUTER JOIN u ON c.country_code = u.country_code AND c.city_id = u.city_id
     AND c.product_id = u.product_id AND c.driver_serv_type = u.driver_serv_type
"""


PASSENGER_CUBE_SQL = passenger_cube_sql(P.RUN_DAY)

PASSENGER_FIRST_FINISH_SQL = """
WITH done AS (SELECT * FROM ride_orders WHERE status IN (4, 5)),
firsts AS (
  SELECT passenger_id, create_time, order_id,
         row_number() OVER (PARTITION BY passenger_id ORDER BY create_time, order_id) AS rn
  FROM done)
SELECT f.passenger_id, f.create_time AS first_finish_time, substr(f.create_time, 1, 10) AS first_finish_date,
       f.order_id AS first_finish_order_id, n.finished_orders
FROM firsts f JOIN (SELECT passenger_id, count(DISTINCT order_id) AS finished_orders FROM done GROUP BY 1) n
  USING (passenger_id)
WHERE f.rn = 1
"""

USER_ACTIVITY_SQL = """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS dt
              FROM generate_series(DATE '2024-12-20', DATE '2025-01-11', INTERVAL 1 DAY) g(d)),
win AS (
  SELECT * FROM (
    SELECT days.dt AS run_day, c.*,
           row_number() OVER (PARTITION BY days.dt, c.id ORDER BY c.__ts_ms DESC, c.__file DESC,
                              CAST(c.__pos AS DECIMAL(38,0)) DESC) AS rn
    FROM days JOIN passenger_changes c ON c.dt || ' ' || lpad(c.hour, 2, '0') <= days.dt || ' 22') r
  WHERE rn = 1),
state AS (
  SELECT days.dt AS run_day, b.register_time, b.login_time
  FROM days CROSS JOIN passenger_base b
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.run_day = days.dt AND w.id = b.passenger_id)
  UNION ALL
  SELECT run_day, CASE WHEN register_time = 0 THEN 0 ELSE register_time + 3600 END,
         CASE WHEN login_time = 0 THEN 0 ELSE login_time + 3600 END
  FROM win WHERE __deleted = 'false')
SELECT days.dt, 'nal' AS country_code,
       count(CASE WHEN s.register_time <> 0 AND strftime(make_timestamp(s.register_time * 1000000),
                  '%Y-%m-%d') = days.dt THEN 1 END) AS new_users,
       count(CASE WHEN s.login_time <> 0 AND strftime(make_timestamp(s.login_time * 1000000),
                  '%Y-%m-%d') = days.dt THEN 1 END) AS act_users
FROM days LEFT JOIN state s ON s.run_day = days.dt
GROUP BY days.dt
"""

ONLINE_REVENUE_SQL = """
SELECT dt, country_code, city_id, product_id,
       CAST(sum(CAST(CASE WHEN is_finished_pay = 1 AND is_succ_pay = 1 AND pay_mode NOT IN (0, 1)
                               AND status = 5 AND product_id IN (1, 2, 3, 4)
                          THEN coalesce(price, 0) + coalesce(tip, 0) + coalesce(surcharge, 0)
                               + coalesce(pax_insurance_price, 0)
                          ELSE 0 END AS DECIMAL(38,6))) AS DOUBLE) AS online_pay_amount
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, dt ORDER BY update_time DESC) AS rn
      FROM ride_orders
      WHERE city_id IS NOT NULL AND city_id NOT IN (999001, 99901) AND product_id <> 99) x
WHERE rn = 1
GROUP BY dt, country_code, city_id, product_id
"""

PLATFORM_TAKE_SQL = """
SELECT dt, product_id,
       CAST(sum(CAST(amount + coupon_amount - driver_price AS DECIMAL(38,6))) AS DOUBLE) AS take_amount
FROM (SELECT DISTINCT o.dt, o.product_id, o.order_id, o.price, o.driver_price, p.amount, p.coupon_amount
      FROM ride_orders o JOIN ride_payments p ON o.order_id = p.id) t
GROUP BY dt, product_id
"""

DRIVER_REWARD_DAILY_SQL = """
WITH drivers AS (
  SELECT DISTINCT dt, driver_id FROM ride_orders
  WHERE dt BETWEEN '2024-12-20' AND '2025-01-11' AND driver_id IS NOT NULL),
r AS (
  SELECT dt, driver_id, sum(amount) AS reward_amount FROM driver_rewards
  WHERE strftime(make_timestamp((create_time + 3600) * 1000000), '%Y-%m-%d') = dt
  GROUP BY dt, driver_id)
SELECT d.dt, d.driver_id, CAST(r.reward_amount AS DECIMAL(28,2)) AS reward_amount
FROM drivers d LEFT JOIN r USING (dt, driver_id)
"""

RIDE_ORDER_WIDE_SQL = """
SELECT o.*, c.n AS driver_click_times, p.n AS pay_count, p.amt AS paid_amount,
       b.register_time AS passenger_register_time
FROM ride_orders o
LEFT JOIN (SELECT order_id, dt, count(*) AS n FROM order_clicks GROUP BY 1, 2) c USING (order_id, dt)
LEFT JOIN (SELECT id, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS amt
           FROM ride_payments GROUP BY 1) p ON p.id = o.order_id
LEFT JOIN passenger_base b ON b.passenger_id = o.passenger_id
"""

RIDE_ORDERS_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) AS rn
  FROM ride_orders WHERE dt <= '2025-01-05') x
WHERE rn = 1
"""

RIDE_FINANCE_DAILY_SQL = f"""
WITH rev AS (SELECT dt, product_id,
                    CAST(sum(CAST(online_pay_amount AS DECIMAL(38,6))) AS DOUBLE) AS online_pay_amount
             FROM ({ONLINE_REVENUE_SQL}) r GROUP BY 1, 2),
take AS ({PLATFORM_TAKE_SQL}),
fin AS (SELECT dt, product_id, count(DISTINCT order_id) AS finished_orders FROM ride_orders
        WHERE status = 5 GROUP BY 1, 2),
keys AS (SELECT dt, product_id FROM rev UNION SELECT dt, product_id FROM take
         UNION SELECT dt, product_id FROM fin)
SELECT k.dt, k.product_id, rev.online_pay_amount, take.take_amount, fin.finished_orders
FROM keys k
LEFT JOIN rev ON rev.dt = k.dt AND rev.product_id IS NOT DISTINCT FROM k.product_id
LEFT JOIN take ON take.dt = k.dt AND take.product_id IS NOT DISTINCT FROM k.product_id
LEFT JOIN fin ON fin.dt = k.dt AND fin.product_id IS NOT DISTINCT FROM k.product_id
"""

ORDER_LOCAL_TIMES_SQL = """
WITH o AS (SELECT DISTINCT order_id, update_time, city_id, create_time FROM ride_orders),
c AS (SELECT city_id, country_code, time_zone FROM cities WHERE time_zone IS NOT NULL)
SELECT o.order_id, o.update_time, o.city_id, c.country_code AS city_country, c.time_zone,
       strftime(timezone(c.time_zone, timezone('UTC', strptime(o.create_time, '%Y-%m-%d %H:%M:%S')
                - INTERVAL 1 HOUR)), '%Y-%m-%d %H:%M:%S') AS local_create_time,
       substr(strftime(timezone(c.time_zone, timezone('UTC', strptime(o.create_time, '%Y-%m-%d %H:%M:%S')
                - INTERVAL 1 HOUR)), '%Y-%m-%d %H:%M:%S'), 1, 10) AS local_create_date
FROM o LEFT JOIN c ON o.city_id = c.city_id
"""

RIDE_ORDERS_PARTITION_LOAD_SQL = "SELECT * FROM ride_orders"

PASSENGER_CUBE_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({passenger_cube_sql(d)}) c{i}" for i, d in enumerate(P.days("2024-12-21", "2025-01-11")))


def ride_order_history(orders: DataFrame) -> DataFrame:
    """Type-2 history of ride orders from the daily increments.

    Each distinct (order_id, update_time) is one version, valid from its
    update time until the order's next update (NULL while current). Times
    stay UTC+1 text as stored; the next update is looked for day by day, so an
    order with many updates does not make a hot task.
    """
    from stratum.operators.sequence import next_in_sequence
    versions = latest_order_rows(orders, ["order_id", "update_time"]).select(*RIDE_COLS)
    chained = next_in_sequence(versions, "order_id", "update_time", "valid_to", span=F.substring("update_time", 1, 10))
    return chained.select(*[c for c in RIDE_COLS if c != "dt"], F.col("dt").alias("first_seen_dt"),
                          F.col("update_time").alias("valid_from"), "valid_to")


def ride_order_history_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_order_history(_orders(spark, root))


RIDE_ORDER_HISTORY_SQL = """
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, update_time ORDER BY dt) AS rn FROM ride_orders) x
  WHERE rn = 1)
SELECT * EXCLUDE (dt), dt AS first_seen_dt, update_time AS valid_from,
       lead(update_time) OVER (PARTITION BY order_id ORDER BY update_time) AS valid_to
FROM v
"""

PASSENGER_RETENTION_SQL = """
WITH rides AS (
  SELECT order_id, passenger_id, CAST(min(create_time)[1:10] AS DATE) AS day FROM ride_orders
  GROUP BY order_id, passenger_id HAVING bool_or(status IN (4, 5))),
days AS (SELECT DISTINCT passenger_id, day FROM rides WHERE day <= DATE '2025-01-11'),
first AS (SELECT passenger_id, min(day) AS cohort_date FROM days GROUP BY ALL),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM first GROUP BY ALL),
grid AS (SELECT cohort_date, cohort_size,
                unnest(range(0, DATE '2025-01-11' - cohort_date + 1))::INT AS days_since FROM sizes)
SELECT g.cohort_date, g.days_since, g.cohort_size, count(d.passenger_id) AS retained,
       count(d.passenger_id) / g.cohort_size AS retention_rate
FROM grid g LEFT JOIN (SELECT * FROM days JOIN first USING (passenger_id)) d
  ON d.cohort_date = g.cohort_date AND d.day = g.cohort_date + g.days_since
GROUP BY g.cohort_date, g.days_since, g.cohort_size
"""
