"""Phone-loan reports: daily summary, month-to-date and monthly reports, weekly funnel.

``loan_orders`` is a full daily extract of the operational order table. The
borrower is ``customer_id``; ``user_id`` is the salesperson. Amounts are in
minor units and reported in USD as ``amount / 100 * 0.2712 / 100``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import (ALL_VALUES, DISBURSED, FAILED_FIRST_REVIEW,
                                           FAILED_SECOND_REVIEW, TOTAL_LABEL, format_half_up,
                                           percent_text, ratio, to_usd, week_label,
                                           week_range_label, week_start)
from stratum.operators.aggregates import date_spine, label_totals, stack_and_collapse
from stratum.operators.quality import duplicate_keys
from stratum.session import job_dir, use_utc
from stratum.sources.sinks import overwrite_partitions, read_partitioned
from stratum.sources.tables import read_table

EXTRACT_DAY = "2025-01-11"
REPORT_DAY = "2025-01-10"
LOAN_DAILY_COLS = ["terms", "customer_id", "date_entry", "month_entry", "week_entry",
                   "loan_count", "loan_amount_usd", "country_code", "dt"]


def _loans(spark: SparkSession, root: str, extract_day: str = EXTRACT_DAY) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "loan_orders").where(F.col("dt") == extract_day)


def _disbursed() -> Column:
    return F.col("order_status") == DISBURSED


def _status_not_in(codes) -> Column:
    return ~F.col("order_status").isin(*codes)


def _usd_if_disbursed() -> Column:
    """USD of a disbursed order, 0 otherwise; a NULL amount adds nothing."""
    return F.when(_disbursed() & F.col("loan_amount").isNotNull(),
                  to_usd("loan_amount").cast("decimal(38,10)")).otherwise(F.lit(0).cast("decimal(38,10)"))


# --- daily summary ------------------------------------------------------------------

def loan_daily(loans: DataFrame, extract_day: str = EXTRACT_DAY) -> DataFrame:
    """One row per (terms, borrower, entry day): disbursed flag (0/1) and USD amount."""
    agg = loans.groupBy("terms", "customer_id", F.col("date_of_entry").alias("date_entry")).agg(
        F.count_distinct(F.when(_disbursed(), F.col("customer_id"))).alias("loan_count"),
        F.sum(_usd_if_disbursed()).cast("double").alias("loan_amount_usd"))
    return agg.select(
        "terms", "customer_id", "date_entry",
        F.substring("date_entry", 1, 7).alias("month_entry"),
        week_label("date_entry").alias("week_entry"),
        "loan_count", "loan_amount_usd",
        F.lit("nal").alias("country_code"), F.lit(extract_day).alias("dt"))


def loan_daily_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the summary into ``target``, by default a new folder, replacing only its own partitions."""
    out = loan_daily(_loans(spark, root))
    path = target or job_dir(spark, "loan_daily")
    overwrite_partitions(out, path, ["country_code", "dt"])
    return read_partitioned(spark, path, out.schema).select(*LOAN_DAILY_COLS)


# --- month-to-date and monthly reports ------------------------------------------------

def _report_measures(term: int | None, suffix: str) -> list[Column]:
    """in_entries, loan_count, business_rate, loan_amount_usd, average_usd for one term."""
    sel = F.lit(True) if term is None else (F.col("terms") == term)
    entries = F.count_distinct(F.when(sel, F.col("customer_id")))
    loans = F.sum(F.when(sel, F.col("loan_count")))
    usd = F.sum(F.when(sel, F.col("loan_amount_usd").cast("decimal(38,10)")))
    names = ("in_entries", "loan_count", "business_rate", "loan_amount_usd", "average_usd") \
        if not suffix else (f"in_{suffix}_entries", f"loan_{suffix}_count",
                            f"business_{suffix}_rate", f"loan_amount_{suffix}_usd",
                            f"average_{suffix}_usd")
    return [
        entries.alias(names[0]),
        loans.cast("long").alias(names[1]),
        percent_text(ratio(loans, entries)).alias(names[2]),
        F.round(usd, 2).cast("double").alias(names[3]),
        F.round(F.try_divide(usd, loans), 2).cast("double").alias(names[4]),
    ]


def report_measures() -> list[Column]:
    """The report's fifteen measures: overall, 3 terms (``_t_``) and 6 terms (``_s_``)."""
    return [*_report_measures(None, ""), *_report_measures(3, "t"), *_report_measures(6, "s")]


def loan_report(daily: DataFrame, key: str) -> DataFrame:
    """Report rows per ``key`` plus a total row, distinct counts recomputed for the total."""
    agg = daily.rollup(key).agg(*report_measures(), F.grouping(key).alias("_total"))
    return agg.select(label_totals(key, "_total", TOTAL_LABEL),
                      *[c for c in agg.columns if c not in (key, "_total")])


def loan_month_to_date_report_job(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    daily = loan_daily(_loans(spark, root))
    month_start = as_of[:8] + "01"
    mtd = daily.where((F.col("date_entry") >= month_start) & (F.col("date_entry") <= as_of))
    return loan_report(mtd, "date_entry")


def loan_monthly_report_job(spark: SparkSession, root: str) -> DataFrame:
    daily = loan_daily(_loans(spark, root)).where(F.col("date_entry").isNotNull())
    return loan_report(daily, "month_entry")


# --- weekly funnel ------------------------------------------------------------------

def loan_weekly_funnel(loans: DataFrame, run_day: str = EXTRACT_DAY, weeks: int = 4) -> DataFrame:
    """Approval funnel by entry week over the run day's week and the ones before it.

    Weeks are compared by their Monday dates, so the window works across New Year.
    """
    run_week = dt.date.fromisoformat(run_day) - dt.timedelta(days=dt.date.fromisoformat(run_day).weekday())
    first_week = run_week - dt.timedelta(days=7 * (weeks - 1))
    ws = week_start("date_of_entry")
    scoped = loans.withColumn("week_start", F.date_format(ws, "yyyy-MM-dd")).where(
        (ws >= F.lit(first_week.isoformat()).cast("date")) & (ws <= F.lit(run_week.isoformat()).cast("date")))
    agg = scoped.groupingSets([["week_start"], ["terms", "week_start"]], "terms", "week_start").agg(
        F.min("date_of_entry").alias("_first_entry"),
        F.count_distinct("customer_id").alias("entry_cnt"),
        F.count_distinct(F.when(_disbursed(), F.col("customer_id"))).alias("loan_cnt"),
        F.sum(F.when(_disbursed(), F.coalesce(to_usd("loan_amount").cast("decimal(38,10)"),
                                              F.lit(0).cast("decimal(38,10)"))))
        .cast("double").alias("loan_amount_usd"),
        F.count_distinct(F.when(_status_not_in(FAILED_FIRST_REVIEW), F.col("customer_id"))).alias("pre_amount"),
        F.count_distinct(F.when(_status_not_in(FAILED_SECOND_REVIEW), F.col("customer_id"))).alias("review_amount"),
        F.grouping("terms").alias("_all_terms"))
    return agg.select(
        label_totals("terms", "_all_terms", ALL_VALUES, "long"),
        "week_start", week_range_label("_first_entry").alias("dateweek_of_entry"),
        "entry_cnt", "loan_cnt", F.coalesce("loan_amount_usd", F.lit(0.0)).alias("loan_amount_usd"),
        "pre_amount", "review_amount",
        F.lit("nal").alias("country_code"), F.lit(run_day).alias("dt"))


def loan_weekly_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return loan_weekly_funnel(_loans(spark, root))


def loan_weekly_wide_report(funnel: DataFrame) -> DataFrame:
    """The funnel as one row per week: overall, 3-term and 6-term columns side by side."""
    parts = []
    for term, suffix in ((ALL_VALUES, "all"), (3, "3"), (6, "6")):
        parts.append(funnel.where(F.col("terms") == term).select(
            "week_start", F.col("entry_cnt").alias(f"entry_cnt_{suffix}"),
            F.col("loan_cnt").alias(f"loan_cnt_{suffix}"),
            F.col("loan_amount_usd").alias(f"loan_amount_usd_{suffix}")))
    measures = {}
    for suffix in ("all", "3", "6"):
        measures.update({f"entry_cnt_{suffix}": "long", f"loan_cnt_{suffix}": "long",
                         f"loan_amount_usd_{suffix}": "double"})
    wide = stack_and_collapse(parts, ["week_start"], measures)
    return wide.select("week_start", *[
        format_half_up(m, 0).alias(m) if m.startswith("loan_amount") else F.col(m)
        for m in measures])


def loan_weekly_wide_report_job(spark: SparkSession, root: str) -> DataFrame:
    return loan_weekly_wide_report(loan_weekly_funnel(_loans(spark, root)))


# --- multigrain -----------------------------------------------------------------------

def loan_multigrain(loans: DataFrame, extract_day: str = EXTRACT_DAY) -> DataFrame:
    """Applicants, borrowers and USD by day, week and month, each with and without term."""
    keyed = loans.select(
        "terms", "customer_id", "order_status", "loan_amount", "date_of_entry",
        week_label("date_of_entry").alias("week_of_entry"),
        F.substring("date_of_entry", 1, 7).alias("month_of_entry"))
    grains = ["date_of_entry", "week_of_entry", "month_of_entry"]
    sets = [s for g in grains for s in ([g], [g, "terms"])]
    agg = keyed.groupingSets(sets, *grains, "terms").agg(
        F.count_distinct("customer_id").alias("applicants"),
        F.count_distinct(F.when(_disbursed(), F.col("customer_id"))).alias("loans"),
        F.round(F.sum(_usd_if_disbursed()), 2).cast("double").alias("loan_amount_usd"),
        *[F.grouping(g).alias(f"_g_{g}") for g in grains])
    grain = (F.when(F.col("_g_date_of_entry") == 0, F.lit("day"))
             .when(F.col("_g_week_of_entry") == 0, F.lit("week")).otherwise(F.lit("month")))
    return agg.select(grain.alias("grain"), "terms", *grains, "applicants", "loans",
                      "loan_amount_usd", F.lit("nal").alias("country_code"),
                      F.lit(extract_day).alias("dt"))


def loan_multigrain_job(spark: SparkSession, root: str) -> DataFrame:
    return loan_multigrain(_loans(spark, root))


# --- checks and calendars -------------------------------------------------------------

def loan_duplicate_disbursals_job(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers with two or more disbursed orders; empty when the rule holds."""
    disbursed = _loans(spark, root).where(_disbursed())
    dups = duplicate_keys(disbursed, ["customer_id"]).select("customer_id")
    return (disbursed.join(dups, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("disbursed_orders"),
        F.min("date_of_entry").alias("first_entry"), F.max("date_of_entry").alias("last_entry")))


def loan_calendar_fill_job(spark: SparkSession, root: str, first_day: str = "2023-10-01",
                           last_day: str = EXTRACT_DAY) -> DataFrame:
    """Daily applicants and disbursed borrowers on a complete calendar."""
    loans = _loans(spark, root).where(F.col("date_of_entry").isNotNull())
    daily = loans.groupBy(F.to_date("date_of_entry").alias("day")).agg(
        F.count_distinct("customer_id").alias("applicants"),
        F.count_distinct(F.when(_disbursed(), F.col("customer_id"))).alias("disbursed"))
    spine = date_spine(spark, first_day, last_day, "day")
    return spine.join(daily, "day", "left").select(
        "day", F.coalesce("applicants", F.lit(0)).cast("long").alias("applicants"),
        F.coalesce("disbursed", F.lit(0)).cast("long").alias("disbursed"))


# --- reference SQL (DuckDB, raw tables as views under their names) ------------------------

_USD = "CAST(loan_amount AS DECIMAL(20,0)) / 100 * 0.2712 / 100"
_WEEK_LABEL = ("strftime(date_trunc('week', CAST({d} AS DATE)), '%Y-%m-%d') || '_' || "
               "strftime(date_trunc('week', CAST({d} AS DATE)) + INTERVAL 5 DAY, '%Y-%m-%d')")

LOAN_DAILY_SQL = f"""
SELECT terms, customer_id, date_of_entry AS date_entry, substr(date_of_entry, 1, 7) AS month_entry,
       {_WEEK_LABEL.format(d="date_of_entry")} AS week_entry,
       count(DISTINCT CASE WHEN order_status = 81 THEN customer_id END) AS loan_count,
       sum(CASE WHEN order_status = 81 AND loan_amount IS NOT NULL THEN {_USD} ELSE 0 END)::DOUBLE
           AS loan_amount_usd,
       'nal' AS country_code, '2025-01-11' AS dt
FROM loan_orders WHERE dt = '2025-01-11'
GROUP BY terms, customer_id, date_of_entry
"""


def _report_sql(key: str, where: str) -> str:
    def block(cond: str, n: str, c: str, r: str, u: str, a: str) -> str:
        return f"""
       count(DISTINCT CASE WHEN {cond} THEN customer_id END) AS {n},
       sum(CASE WHEN {cond} THEN loan_count END) AS {c},
       CAST(round(sum(CASE WHEN {cond} THEN loan_count END)
            / nullif(count(DISTINCT CASE WHEN {cond} THEN customer_id END), 0) * 100, 2) AS VARCHAR) || '%'
           AS {r},
       round(sum(CASE WHEN {cond} THEN loan_amount_usd END), 2) AS {u},
       round(sum(CASE WHEN {cond} THEN loan_amount_usd END)
             / nullif(sum(CASE WHEN {cond} THEN loan_count END), 0), 2) AS {a}"""
    return f"""
WITH daily AS ({LOAN_DAILY_SQL})
SELECT CASE WHEN grouping({key}) = 1 THEN '合计' ELSE {key} END AS {key},
       {block("TRUE", "in_entries", "loan_count", "business_rate", "loan_amount_usd", "average_usd")},
       {block("terms = 3", "in_t_entries", "loan_t_count", "business_t_rate", "loan_amount_t_usd",
              "average_t_usd")},
       {block("terms = 6", "in_s_entries", "loan_s_count", "business_s_rate", "loan_amount_s_usd",
              "average_s_usd")}
FROM daily WHERE {where}
GROUP BY ROLLUP ({key})
HAVING count(*) > 0
"""


LOAN_MONTH_TO_DATE_REPORT_SQL = _report_sql("date_entry", "date_entry BETWEEN '2025-01-01' AND '2025-01-10'")
LOAN_MONTHLY_REPORT_SQL = _report_sql("month_entry", "date_entry IS NOT NULL")

LOAN_WEEKLY_FUNNEL_SQL = f"""
WITH s AS (
  SELECT *, strftime(date_trunc('week', CAST(date_of_entry AS DATE)), '%Y-%m-%d') AS week_start
  FROM loan_orders
  WHERE dt = '2025-01-11'
    AND date_trunc('week', CAST(date_of_entry AS DATE)) BETWEEN DATE '2024-12-16' AND DATE '2025-01-06')
SELECT CASE WHEN grouping(terms) = 1 THEN -10000 ELSE terms END AS terms, week_start,
       strftime(CAST(min(date_of_entry) AS DATE), '%m%d') || '-' ||
       strftime(CAST(min(date_of_entry) AS DATE) + INTERVAL 6 DAY, '%m%d') AS dateweek_of_entry,
       count(DISTINCT customer_id) AS entry_cnt,
       count(DISTINCT CASE WHEN order_status = 81 THEN customer_id END) AS loan_cnt,
       coalesce(sum(CASE WHEN order_status = 81 THEN coalesce({_USD}, 0) ELSE 0 END), 0)::DOUBLE
           AS loan_amount_usd,
       count(DISTINCT CASE WHEN order_status NOT IN (10, 12, 13, 99) THEN customer_id END) AS pre_amount,
       count(DISTINCT CASE WHEN order_status NOT IN (10, 11, 12, 13, 30, 32, 99) THEN customer_id END)
           AS review_amount,
       'nal' AS country_code, '2025-01-11' AS dt
FROM s GROUP BY GROUPING SETS ((week_start), (terms, week_start))
"""

LOAN_WEEKLY_WIDE_REPORT_SQL = f"""
WITH f AS ({LOAN_WEEKLY_FUNNEL_SQL}),
a AS (SELECT * FROM f WHERE terms = -10000), t AS (SELECT * FROM f WHERE terms = 3),
s AS (SELECT * FROM f WHERE terms = 6),
w AS (SELECT DISTINCT week_start FROM f)
SELECT w.week_start,
       a.entry_cnt AS entry_cnt_all, a.loan_cnt AS loan_cnt_all,
       format('{{:,}}', CAST(round(CAST(a.loan_amount_usd AS DECIMAL(38,6)), 0) AS BIGINT))
           AS loan_amount_usd_all,
       t.entry_cnt AS entry_cnt_3, t.loan_cnt AS loan_cnt_3,
       format('{{:,}}', CAST(round(CAST(t.loan_amount_usd AS DECIMAL(38,6)), 0) AS BIGINT)) AS loan_amount_usd_3,
       s.entry_cnt AS entry_cnt_6, s.loan_cnt AS loan_cnt_6,
       format('{{:,}}', CAST(round(CAST(s.loan_amount_usd AS DECIMAL(38,6)), 0) AS BIGINT)) AS loan_amount_usd_6
FROM w LEFT JOIN a USING (week_start) LEFT JOIN t USING (week_start) LEFT JOIN s USING (week_start)
"""

LOAN_MULTIGRAIN_SQL = f"""
WITH k AS (
  SELECT *, {_WEEK_LABEL.format(d="date_of_entry")} AS week_of_entry,
         substr(date_of_entry, 1, 7) AS month_of_entry
  FROM loan_orders WHERE dt = '2025-01-11')
SELECT CASE WHEN grouping(date_of_entry) = 0 THEN 'day' WHEN grouping(week_of_entry) = 0 THEN 'week'
            ELSE 'month' END AS grain,
       terms, date_of_entry, week_of_entry, month_of_entry,
       count(DISTINCT customer_id) AS applicants,
       count(DISTINCT CASE WHEN order_status = 81 THEN customer_id END) AS loans,
       round(sum(CASE WHEN order_status = 81 AND loan_amount IS NOT NULL THEN {_USD} ELSE 0 END), 2)::DOUBLE
           AS loan_amount_usd,
       'nal' AS country_code, '2025-01-11' AS dt
FROM k
GROUP BY GROUPING SETS ((date_of_entry), (date_of_entry, terms), (week_of_entry), (week_of_entry, terms),
                        (month_of_entry), (month_of_entry, terms))
"""

LOAN_DUPLICATE_DISBURSALS_SQL = """
SELECT customer_id, count(*) AS disbursed_orders, min(date_of_entry) AS first_entry,
       max(date_of_entry) AS last_entry
FROM loan_orders WHERE dt = '2025-01-11' AND order_status = 81
GROUP BY customer_id HAVING count(*) >= 2
"""

LOAN_CALENDAR_FILL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2023-10-01', DATE '2025-01-11', INTERVAL 1 DAY) g(d)),
c AS (SELECT CAST(date_of_entry AS DATE) AS day, count(DISTINCT customer_id) AS applicants,
             count(DISTINCT CASE WHEN order_status = 81 THEN customer_id END) AS disbursed
      FROM loan_orders WHERE dt = '2025-01-11' AND date_of_entry IS NOT NULL GROUP BY 1)
SELECT days.day, coalesce(applicants, 0) AS applicants, coalesce(disbursed, 0) AS disbursed
FROM days LEFT JOIN c USING (day)
"""
