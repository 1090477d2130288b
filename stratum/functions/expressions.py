"""Column expressions for the warehouse's time, money and text conventions.

All take and return ``Column`` objects and stay inside Spark's generated code;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of the default country code 'nal' and of Nigeria (UTC+1), in seconds.
LOCAL_OFFSET_SECONDS = 3600
# Naira to US dollar factor used by the loan reports: amount / 100 * 0.2712 / 100.
USD_RATE = "0.2712"
# Label of rollup total rows in the loan reports ("total").
TOTAL_LABEL = "合计"
# Sentinel written in cube key columns for "all values".
ALL_VALUES = -10000
# Phone-loan status that means disbursed.
DISBURSED = 81
# Phone-loan statuses that fail the first review, and those failing the second.
FAILED_FIRST_REVIEW = (10, 12, 13, 99)
FAILED_SECOND_REVIEW = (10, 11, 12, 13, 30, 32, 99)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_key(dt: str | Column = "dt", hour: str | Column = "hour") -> Column:
    """Landing partition as sortable text ``'yyyy-MM-dd HH'``."""
    return F.concat_ws(" ", col_(dt), F.lpad(col_(hour), 2, "0"))


def landing_time(dt: str | Column = "dt", hour: str | Column = "hour") -> Column:
    """Start of a UTC landing hour as a timestamp."""
    return F.try_to_timestamp(landing_key(dt, hour), F.lit("yyyy-MM-dd HH"))


def shift_hour_key(key: Column, hours: int) -> Column:
    """Move a ``'yyyy-MM-dd HH'`` key by whole hours."""
    ts = F.try_to_timestamp(key, F.lit("yyyy-MM-dd HH")) + F.make_interval(hours=F.lit(hours))
    return F.date_format(ts, "yyyy-MM-dd HH")


def local_epoch(c: str | Column, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Shift epoch seconds by a fixed offset, keeping 0 (unset) as 0."""
    c = col_(c)
    return F.when(c == 0, F.lit(0).cast("long")).otherwise(c + F.lit(offset))


def epoch_text(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds as UTC text; 0 and NULL give NULL."""
    c = col_(c)
    return F.when(c != 0, F.date_format(F.timestamp_seconds(c), fmt))


def millis_to_ts(c: str | Column) -> Column:
    """Epoch-millisecond number or text to a UTC timestamp; junk and times outside the years 1 to 9999 give NULL."""
    millis = col_(c).try_cast("long")
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def local_day_from_millis(c: str | Column, offset_hours: int = 1) -> Column:
    """Local date (fixed offset) of an epoch-millisecond value."""
    return F.to_date(millis_to_ts(c) + F.make_interval(hours=F.lit(offset_hours)))


def iso_to_local_text(c: str | Column, offset_hours: int = 1) -> Column:
    """ISO-8601 UTC text (``…T…Z``) or plain UTC text shifted to local text."""
    ts = F.coalesce(
        F.try_to_timestamp(col_(c), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.try_to_timestamp(col_(c), F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    return F.date_format(ts + F.make_interval(hours=F.lit(offset_hours)), "yyyy-MM-dd HH:mm:ss")


def utc_text_to_ts(c: str | Column) -> Column:
    return F.try_to_timestamp(col_(c), F.lit("yyyy-MM-dd HH:mm:ss"))


def text_to_epoch(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (a trailing fraction such as ``.0`` allowed) to epoch seconds.

    Junk and the text ``'null'`` give NULL instead of an error.
    """
    text = F.regexp_replace(col_(c), r"\.[0-9]*$", "")
    return F.unix_seconds(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def local_text_in_zone(local_text: str | Column, zone: str | Column,
                       stored_offset_hours: int = 1) -> Column:
    """Text stored at a fixed UTC offset, shown in another named zone."""
    utc = utc_text_to_ts(local_text) - F.make_interval(hours=F.lit(stored_offset_hours))
    return F.date_format(F.from_utc_timestamp(utc, col_(zone)), "yyyy-MM-dd HH:mm:ss")


def to_usd(amount: str | Column) -> Column:
    """Loan minor units to USD as a double: amount / 100 * 0.2712 / 100."""
    dec = col_(amount).cast("decimal(20,0)")  # a wider type would leave too few digits after the point
    return (dec / 100 * F.lit(USD_RATE).cast("decimal(10,4)") / 100).cast("double")


def money_sum(c: str | Column) -> Column:
    """Sum of a money column held as double, added in decimal so the total does not depend on row order."""
    return F.sum(col_(c).cast("decimal(38,6)")).cast("double")


def lenient_number(c: str | Column) -> Column:
    """Text to double; unparsable non-NULL text gives 0, NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(c.try_cast("double"), F.lit(0.0)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Fractional division, NULL on a zero or NULL denominator."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def percent_text(rate: str | Column, empty_when_null: bool = False) -> Column:
    """A ratio as ``round(rate * 100, 2) || '%'`` in the shortest decimal form.

    ``0.5`` gives ``'50.0%'``, ``1/3`` gives ``'33.33%'``. NULL gives NULL, or
    ``''`` when ``empty_when_null``.
    """
    text = F.concat(F.round(col_(rate) * 100, 2).cast("string"), F.lit("%"))
    return F.coalesce(text, F.lit("")) if empty_when_null else text


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week of a date or date text."""
    return F.date_trunc("week", F.to_date(col_(d))).cast("date")


def week_label(d: str | Column, end_offset: int = 5) -> Column:
    """``'Monday_Saturday'`` label of a date's week (end_offset=6 gives Sunday)."""
    ws = week_start(d)
    return F.concat(F.date_format(ws, "yyyy-MM-dd"), F.lit("_"),
                    F.date_format(F.date_add(ws, end_offset), "yyyy-MM-dd"))


def week_range_label(start: str | Column) -> Column:
    """Seven-day ``'MMdd-MMdd'`` label starting at a date."""
    s = F.to_date(col_(start))
    return F.concat(F.date_format(s, "MMdd"), F.lit("-"), F.date_format(F.date_add(s, 6), "MMdd"))


def format_half_up(x: str | Column, places: int = 0) -> Column:
    """Thousands separators after rounding half up (``format_number`` alone rounds half even)."""
    return F.format_number(F.round(col_(x).cast("decimal(38,6)"), places), places)


def add_months_clipped(d: str | Column, months: str | Column) -> Column:
    """Date plus months, clipped to the end of a shorter month."""
    return F.add_months(F.to_date(col_(d)), col_(months))


def is_true_text(c: str | Column) -> Column:
    return col_(c) == F.lit("true")
