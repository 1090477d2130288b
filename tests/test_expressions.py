"""Column expressions against recorded results and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum.functions import expressions as X


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_week_label_of_a_sunday(spark):
    assert one(spark, X.week_label(F.lit("2024-05-12"))) == "2024-05-06_2024-05-11"


def test_week_label_of_null_is_null(spark):
    assert one(spark, X.week_label(F.lit(None).cast("string"))) is None


def test_week_range_label(spark):
    assert one(spark, X.week_range_label(F.lit("2024-12-30"))) == "1230-0105"


def test_half_up_formatting(spark):
    assert one(spark, X.format_half_up(F.lit(2.5), 0)) == "3"
    assert one(spark, X.format_half_up(F.lit(1234567.5), 0)) == "1,234,568"


def test_percent_text_forms(spark):
    assert one(spark, X.percent_text(F.lit(0.5))) == "50.0%"
    assert one(spark, X.percent_text(F.lit(1 / 3))) == "33.33%"
    assert one(spark, X.percent_text(F.lit(None).cast("double"))) is None
    assert one(spark, X.percent_text(F.lit(None).cast("double"), empty_when_null=True)) == ""


def test_division_by_zero_is_null(spark):
    assert one(spark, X.ratio(F.lit(3), F.lit(0))) is None
    assert one(spark, X.ratio(F.lit(0), F.lit(3))) == 0.0


def test_lenient_number(spark):
    assert one(spark, X.lenient_number(F.lit("37%"))) == 0.0
    assert one(spark, X.lenient_number(F.lit("37"))) == 37.0
    assert one(spark, X.lenient_number(F.lit(None).cast("string"))) is None


def test_epoch_text_is_utc_and_zero_is_null(spark):
    assert one(spark, X.epoch_text(F.lit(1578712124))) == "2020-01-11 03:08:44"
    assert one(spark, X.epoch_text(F.lit(0))) is None


def test_iso_text_to_local(spark):
    assert one(spark, X.iso_to_local_text(F.lit("2019-12-28T14:55:28Z"))) == "2019-12-28 15:55:28"
    assert one(spark, X.iso_to_local_text(F.lit("junk"))) is None


def test_month_clipping(spark):
    assert one(spark, X.add_months_clipped(F.lit("2024-01-31"), F.lit(1))) == dt.date(2024, 2, 29)
    assert one(spark, X.add_months_clipped(F.lit("2024-01-31"), F.lit(2))) == dt.date(2024, 3, 31)


def test_usd_conversion(spark):
    assert abs(one(spark, X.to_usd(F.lit(1_000_000))) - 27.12) < 1e-9
    assert one(spark, X.to_usd(F.lit(12_345))) == 0.3347964


def test_times_out_of_range_are_null(spark):
    assert one(spark, X.millis_to_ts(F.lit("9" * 19))) is None
    assert one(spark, X.millis_to_ts(F.lit("0"))) is not None


def test_zone_display(spark):
    # Stored at UTC+1: Accra (UTC+0) shows one hour earlier, Lagos the same text.
    assert one(spark, X.local_text_in_zone(F.lit("2025-01-05 10:00:00"), F.lit("Africa/Accra"))) \
        == "2025-01-05 09:00:00"
    assert one(spark, X.local_text_in_zone(F.lit("2025-01-05 10:00:00"), F.lit("Africa/Lagos"))) \
        == "2025-01-05 10:00:00"


def test_text_to_epoch_accepts_fraction_and_rejects_junk(spark):
    a = one(spark, X.text_to_epoch(F.lit("2019-12-28 14:55:28.0")))
    b = one(spark, X.text_to_epoch(F.lit("2019-12-28 14:55:28")))
    assert a == b == 1577544928
    assert one(spark, X.text_to_epoch(F.lit("null"))) is None
    assert one(spark, X.epoch_text(F.lit(a + 3600))) == "2019-12-28 15:55:28"


def test_regex_group_extract(spark):
    s = F.lit("hitdecisiondlist")
    assert [one(spark, F.regexp_extract(s, "(i)(.*?)(e)", i)) for i in (0, 1, 2)] == ["itde", "i", "td"]
    assert one(spark, F.regexp_extract(F.lit("x=a3&x=18abc&x=2&y=3&x=4"), "x=([0-9]+)([a-z]+)", 2)) == "abc"
