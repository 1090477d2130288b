"""Explicit schemas of the warehouse's raw tables and a reader that applies them.

Partition values (``dt``, ``hour``) are always text. Reading with a declared
schema keeps Spark from inferring ``hour='04'`` as the integer 4, which would
break the text range comparisons the landing-hour jobs depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PASSENGER_PAYLOAD = [
    ("take_order", _I), ("avg_score", _D), ("bonus", _M), ("balance", _M),
    ("city_id", _L), ("language", _S), ("register_time", _L), ("login_time", _L),
    ("protocol_time", _L), ("updated_at", _S),
]
CHANGE_META = [("__ts_ms", _L), ("__file", _S), ("__pos", _S), ("__deleted", _S)]

SCHEMAS: dict[str, T.StructType] = {
    "cities": _schema(("city_id", _L), ("city_name", _S), ("country_code", _S),
                      ("time_zone", _S), ("is_test", _I)),
    "passenger_base": _schema(("passenger_id", _L), *PASSENGER_PAYLOAD,
                              ("country_code", _S), ("dt", _S)),
    "passenger_changes": _schema(("id", _L), *PASSENGER_PAYLOAD, *CHANGE_META,
                                 ("dt", _S), ("hour", _S)),
    "ride_orders": _schema(
        ("order_id", _L), ("passenger_id", _L), ("driver_id", _L), ("city_id", _L),
        ("product_id", _I), ("driver_serv_type", _I), ("status", _I), ("pay_status", _I),
        ("pay_mode", _I), ("is_finished_pay", _I), ("is_succ_pay", _I), ("price", _L),
        ("pay_amount", _L), ("driver_price", _D), ("tip", _D), ("surcharge", _D),
        ("pax_insurance_price", _D), ("coupon_amount", _D), ("create_time", _S),
        ("create_date", _S), ("update_time", _S), ("country_code", _S), ("dt", _S)),
    "ride_payments": _schema(("id", _L), ("driver_id", _L), ("amount", _D),
                             ("coupon_amount", _D), ("pay_mode", _I), ("status", _I),
                             ("create_time", _L), ("dt", _S)),
    "order_clicks": _schema(("order_id", _L), ("driver_id", _L), ("click_time", _L), ("dt", _S)),
    "driver_rewards": _schema(("driver_id", _L), ("reward_type", _I), ("amount", _M),
                              ("create_time", _L), ("dt", _S)),
    "driver_changes": _schema(
        ("id", _L), ("serv_mode", _I), ("serv_status", _I), ("is_bind", _I), ("city_id", _L),
        ("language", _S), ("register_time", _L), ("login_time", _L), ("first_bind_time", _L),
        ("last_online_time", _L), ("last_offline_time", _L), ("updated_at", _S), *CHANGE_META,
        ("dt", _S), ("hour", _S)),
    "payment_changes": _schema(
        ("id", _L), ("order_no", _S), ("user_id", _L), ("order_status", _S),
        ("actual_pay_amount", _L), ("create_time", _S), ("update_time", _S),
        *CHANGE_META, ("__table", _S), ("dt", _S), ("hour", _S)),
    "payment_extract": _schema(("order_no", _S), ("user_id", _L), ("order_status", _S),
                               ("actual_pay_amount", _L), ("create_time", _S),
                               ("update_time", _S), ("dt", _S)),
    "loan_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("user_id", _L), ("terms", _L),
        ("order_status", _I), ("loan_amount", _L), ("down_payment", _L),
        ("product_name", _S), ("date_of_entry", _S), ("create_time", _S),
        ("update_time", _S), ("dt", _S)),
    "repayments": _schema(
        ("order_id", _L), ("user_id", _L), ("pay_id", _L), ("current_period", _I),
        ("repayment_time", T.DateType()), ("real_repayment_time", T.DateType()),
        ("due_capital_amount", _M), ("due_interest_amount", _M), ("status", _I), ("dt", _S)),
    "client_log": _schema(("message", _S), ("log_time", T.TimestampType()),
                          ("dt", _S), ("hour", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a warehouse root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_day(spark: SparkSession, root: str, name: str, dt: str) -> DataFrame:
    """One daily partition of a table (``dt`` compared as text, so it prunes)."""
    from pyspark.sql import functions as F
    return read_table(spark, root, name).where(F.col("dt") == dt)


def read_days(spark: SparkSession, root: str, name: str, days: list[str]) -> DataFrame:
    """Several daily partitions, such as a snapshot day and its archive partition ``'his'``."""
    from pyspark.sql import functions as F
    return read_table(spark, root, name).where(F.col("dt").isin(*days))


def read_hour(spark: SparkSession, root: str, name: str, dt: str, hour: str) -> DataFrame:
    """One hourly partition; the hour is compared as two-digit text."""
    from pyspark.sql import functions as F
    return read_table(spark, root, name).where(
        (F.col("dt") == dt) & (F.lpad(F.col("hour"), 2, "0") == hour.zfill(2)))
