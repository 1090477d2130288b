"""Loan risk: repayment schedules, portfolio overdue, CPD, T+1 and first-payment rates.

An instalment is paid at day A when ``real_repayment_time`` is set and not
after A. Its days overdue at A are ``A - repayment_time`` while unpaid, else
0, so an instalment paid late no longer counts as overdue. A threshold ``x``
means at least ``max(x, 1)`` days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.functions.expressions import DISBURSED, percent_text, ratio
from stratum.session import use_utc
from stratum.sources.tables import read_table

AS_OF = "2025-01-11"
THRESHOLDS = (0, 1, 3, 7, 15, 30)
MONEY = "decimal(28,2)"


def _repayments(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "repayments")


def _a(as_of: str) -> Column:
    return F.to_date(F.lit(as_of))


def with_status_at(rep: DataFrame, as_of: str) -> DataFrame:
    """Add ``_unpaid``, ``_overdue_days`` (0 when paid) and ``_age`` (days since due)."""
    a = _a(as_of)
    paid = F.col("real_repayment_time").isNotNull() & (F.col("real_repayment_time") <= a)
    age = F.datediff(a, F.col("repayment_time"))
    return rep.select("*", (~paid).alias("_unpaid"), age.alias("_age"),
                      F.when(paid, F.lit(0)).otherwise(age).alias("_overdue_days"))


# --- collection -----------------------------------------------------------------------

def loan_collection_daily(repayments: DataFrame, as_of: str) -> DataFrame:
    """Instalments that became overdue, were recovered and stay open, for each day up to ``as_of``."""
    last = F.lit(as_of).cast("date")
    paid = F.when(F.col("real_repayment_time") <= last, F.col("real_repayment_time"))
    late = (repayments.where(F.coalesce(F.col("real_repayment_time") > F.col("repayment_time"), F.lit(True)))
            .select(F.date_add("repayment_time", 1).alias("entered"), paid.alias("recovered"), "due_capital_amount")
            .where(F.col("entered") <= last))
    moves = F.array(F.struct(F.col("entered").alias("day"), F.lit(True).alias("enters")),
                    F.struct(F.col("recovered").alias("day"), F.lit(False).alias("enters")))
    each = late.withColumn("_m", F.explode(moves)).select("_m.*", "recovered", "due_capital_amount").where("day is not null")
    enters = F.col("enters")
    by_day = each.groupBy("day").agg(
        F.count_if(enters).alias("entered_count"), F.sum(F.when(enters, F.col("due_capital_amount"))).alias("entered_amount"),
        F.count_if(~enters).alias("recovered_count"), F.sum(F.when(~enters, F.col("due_capital_amount"))).alias("recovered_amount"),
        F.count_if(enters & F.col("recovered").isNotNull()).alias("entered_recovered_count"))
    calendar = late.agg(F.min("entered").alias("_first")).where("_first is not null").select(
        F.explode(F.sequence("_first", last)).alias("day"))
    filled = calendar.join(by_day, "day", "left").na.fill(0)
    so_far = Window.orderBy("day")  # one row per calendar day
    money = "decimal(28,2)"
    return filled.select(
        "day", "entered_count", F.col("entered_amount").cast(money).alias("entered_amount"),
        "recovered_count", F.col("recovered_amount").cast(money).alias("recovered_amount"),
        F.sum(F.col("entered_count") - F.col("recovered_count")).over(so_far).alias("open_count"),
        F.sum(F.col("entered_amount") - F.col("recovered_amount")).over(so_far).cast(money).alias("open_amount"),
        "entered_recovered_count")


def loan_collection_daily_job(spark: SparkSession, root: str, as_of: str = "2025-01-11") -> DataFrame:
    use_utc(spark)
    return loan_collection_daily(read_table(spark, root, "repayments"), as_of)


# --- schedules ------------------------------------------------------------------------

def repayment_schedule(loans: DataFrame) -> DataFrame:
    """Expected instalments of disbursed loans, the first due a month after entry."""
    disbursed = loans.where((F.col("order_status") == DISBURSED) & F.col("date_of_entry").isNotNull()
                            & (F.col("terms") >= 1))
    periods = disbursed.select(
        "order_id", "customer_id", "terms", F.to_date("date_of_entry").alias("_entry"),
        F.explode(F.sequence(F.lit(1), F.col("terms").cast("int"))).alias("period"))
    return periods.select("order_id", "period", "customer_id", "terms",
                          F.add_months("_entry", F.col("period")).alias("due_date"))


def repayment_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return repayment_schedule(read_table(spark, root, "loan_orders"))


def repayment_plan_reconcile(schedule: DataFrame, repayments: DataFrame) -> DataFrame:
    """Orders whose stored plan differs from the expected schedule, with counts per kind."""
    exp = schedule.select("order_id", "period", F.col("due_date").alias("_exp_due"), F.lit(1).alias("_e"))
    act = (repayments.select("order_id", F.col("current_period").alias("period"),
                             F.col("repayment_time").alias("_act_due"))
           .distinct().withColumn("_a", F.lit(1)))
    both = exp.join(act, ["order_id", "period"], "full")
    per_order = both.groupBy("order_id").agg(
        F.count("_e").alias("expected_periods"),
        F.count("_a").alias("actual_periods"),
        F.count(F.when(F.col("_a").isNull(), 1)).alias("missing_periods"),
        F.count(F.when(F.col("_e").isNull(), 1)).alias("extra_periods"),
        F.count(F.when(F.col("_e").isNotNull() & F.col("_a").isNotNull() &
                       ~F.col("_exp_due").eqNullSafe(F.col("_act_due")), 1)).alias("due_date_mismatches"))
    return per_order.where((F.col("missing_periods") + F.col("extra_periods") +
                            F.col("due_date_mismatches")) > 0)


def repayment_plan_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return repayment_plan_reconcile(repayment_schedule(read_table(spark, root, "loan_orders")),
                                    _repayments(spark, root))


# --- portfolio --------------------------------------------------------------------------

def portfolio_measures() -> list[Column]:
    unpaid = F.col("_unpaid")
    past_due = unpaid & (F.col("_age") > 0)
    zero = F.lit(0).cast(MONEY)
    outstanding = F.coalesce(F.sum(F.when(unpaid, F.col("due_capital_amount"))).cast(MONEY), zero)
    overdue = F.coalesce(F.sum(F.when(past_due, F.col("due_capital_amount"))).cast(MONEY), zero)
    unsettled = F.count_distinct(F.when(unpaid, F.col("order_id")))
    overdue_loans = F.count_distinct(F.when(past_due, F.col("order_id")))
    return [outstanding.alias("outstanding_amount"), overdue.alias("overdue_amount"),
            unsettled.alias("unsettled_loans"), overdue_loans.alias("overdue_loans"),
            ratio(overdue_loans, unsettled).alias("loan_overdue_rate"),
            ratio(overdue, outstanding).alias("amount_overdue_rate")]


def portfolio_risk(rep: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Outstanding and overdue principal, unsettled and overdue loans, both rates."""
    return (with_status_at(rep, as_of).agg(*portfolio_measures())
            .select(_a(as_of).alias("as_of"), "*"))


def portfolio_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_risk(_repayments(spark, root))


def loan_cohort_risk(rep: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Portfolio measures per disbursement-month cohort (month before the first due date)."""
    cohorts = rep.groupBy("order_id").agg(
        F.date_format(F.add_months(F.min("repayment_time"), -1), "yyyy-MM").alias("cohort"))
    tagged = with_status_at(rep, as_of).join(cohorts, "order_id")
    return tagged.groupBy("cohort").agg(F.count_distinct("order_id").alias("loans"),
                                        *portfolio_measures())


def loan_cohort_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return loan_cohort_risk(_repayments(spark, root))


# --- CPD, T+1, FPD ------------------------------------------------------------------------

def _per_threshold(per_order: DataFrame, num_col: str, den_col: str, names: tuple[str, str],
                   thresholds=THRESHOLDS) -> DataFrame:
    """Counts of orders reaching each threshold, one row per threshold.

    ``per_order`` has one row per loan with its largest overdue and due ages;
    all thresholds are counted in one aggregate and unpivoted, without
    joining the loans to a threshold list.
    """
    aggs = []
    for x in thresholds:
        t = max(x, 1)
        aggs += [F.count(F.when(F.col(num_col) >= t, 1)).alias(f"n{x}"),
                 F.count(F.when(F.col(den_col) >= t, 1)).alias(f"d{x}")]
    wide = per_order.agg(*aggs)
    stack = ", ".join(f"{x}, n{x}, d{x}" for x in thresholds)
    return wide.selectExpr(f"stack({len(thresholds)}, {stack}) as (x, {names[0]}, {names[1]})")


def cpd_rates(rep: DataFrame, as_of: str = AS_OF, thresholds=THRESHOLDS) -> DataFrame:
    """CPDx+: contracts now overdue x+ days over contracts with an instalment due x+ days ago."""
    per_order = with_status_at(rep, as_of).groupBy("order_id").agg(
        F.max(F.when(F.col("_unpaid"), F.col("_overdue_days"))).alias("_max_overdue"),
        F.max("_age").alias("_max_age"))
    counts = _per_threshold(per_order, "_max_overdue", "_max_age",
                            ("overdue_contracts", "due_contracts"), thresholds)
    rate = ratio("overdue_contracts", "due_contracts")
    return counts.select(F.col("x").cast("int").alias("x"),
                         F.col("overdue_contracts").cast("long").alias("overdue_contracts"),
                         F.col("due_contracts").cast("long").alias("due_contracts"),
                         rate.alias("cpd_rate"), percent_text(rate, empty_when_null=True).alias("cpd_text"))


def cpd_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return cpd_rates(_repayments(spark, root))


def overdue_amount_rate(rep: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """T+1: principal now overdue over principal already past its due date."""
    s = with_status_at(rep, as_of)
    agg = s.agg(
        F.sum(F.when(F.col("_unpaid") & (F.col("_overdue_days") > 0), F.col("due_capital_amount")))
        .cast(MONEY).alias("overdue_principal"),
        F.sum(F.when(F.col("_age") > 0, F.col("due_capital_amount"))).cast(MONEY).alias("due_principal"))
    zero = F.lit(0).cast(MONEY)
    agg = agg.select(F.coalesce("overdue_principal", zero).alias("overdue_principal"), "due_principal")
    rate = ratio("overdue_principal", "due_principal")
    return agg.select(_a(as_of).alias("as_of"), "overdue_principal", "due_principal",
                      rate.alias("rate"), percent_text(rate).alias("rate_text"))


def overdue_amount_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return overdue_amount_rate(_repayments(spark, root))


def first_payment_overdue(rep: DataFrame, as_of: str = AS_OF, thresholds=THRESHOLDS) -> DataFrame:
    """FPDx+: loans whose first instalment was or is x+ days late, over loans whose first is due x+ ago."""
    a = _a(as_of)
    first = rep.where(F.col("current_period") == 1)
    paid = F.col("real_repayment_time").isNotNull() & (F.col("real_repayment_time") <= a)
    late = F.when(paid, F.datediff("real_repayment_time", "repayment_time")).otherwise(
        F.datediff(a, "repayment_time"))
    per_order = first.groupBy("order_id").agg(F.max(late).alias("_late"),
                                               F.max(F.datediff(a, "repayment_time")).alias("_age"))
    counts = _per_threshold(per_order, "_late", "_age", ("fpd_loans", "due_loans"), thresholds)
    return counts.select(F.col("x").cast("int").alias("x"),
                         F.col("fpd_loans").cast("long").alias("fpd_loans"),
                         F.col("due_loans").cast("long").alias("due_loans"),
                         ratio("fpd_loans", "due_loans").alias("fpd_rate"))


def first_payment_overdue_job(spark: SparkSession, root: str) -> DataFrame:
    return first_payment_overdue(_repayments(spark, root))


def risk_summary(rep: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row for the daily collection report, rates as percentage text ('' if undefined).

    Everything comes from one pass: instalments are reduced to one row per
    loan, then a single global aggregate gives the portfolio amounts and the
    CPD0+, CPD3+, CPD30+, T+1 and FPD1+ numerators and denominators.
    """
    a = _a(as_of)
    s = with_status_at(rep, as_of)
    unpaid, past_due = F.col("_unpaid"), F.col("_unpaid") & (F.col("_age") > 0)
    first = F.col("current_period") == 1
    paid = F.col("real_repayment_time").isNotNull() & (F.col("real_repayment_time") <= a)
    late = F.when(paid, F.datediff("real_repayment_time", "repayment_time")).otherwise(F.col("_age"))
    per_loan = s.groupBy("order_id").agg(
        F.sum(F.when(unpaid, F.col("due_capital_amount"))).alias("_out"),
        F.sum(F.when(past_due, F.col("due_capital_amount"))).alias("_over"),
        F.sum(F.when(F.col("_age") > 0, F.col("due_capital_amount"))).alias("_due_principal"),
        F.max(unpaid).alias("_has_unpaid"), F.max(past_due).alias("_has_past_due"),
        F.max(F.when(unpaid, F.col("_overdue_days"))).alias("_max_overdue"),
        F.max("_age").alias("_max_age"),
        F.max(F.when(first, late)).alias("_fpd_late"), F.max(F.when(first, F.col("_age"))).alias("_fpd_age"))
    zero = F.lit(0).cast(MONEY)

    def n(c: Column) -> Column:
        return F.count(F.when(c, 1))

    g = per_loan.agg(
        F.coalesce(F.sum("_out").cast(MONEY), zero).alias("outstanding_amount"),
        F.coalesce(F.sum("_over").cast(MONEY), zero).alias("overdue_amount"),
        F.sum("_due_principal").cast(MONEY).alias("_due_principal"),
        n(F.col("_has_unpaid")).alias("_unsettled"), n(F.col("_has_past_due")).alias("_overdue_loans"),
        *[n(F.col("_max_overdue") >= max(x, 1)).alias(f"_cpd_n{x}") for x in (0, 3, 30)],
        *[n(F.col("_max_age") >= max(x, 1)).alias(f"_cpd_d{x}") for x in (0, 3, 30)],
        n(F.col("_fpd_late") >= 1).alias("_fpd_n"), n(F.col("_fpd_age") >= 1).alias("_fpd_d"))

    def text(num: str, den: str) -> Column:
        return percent_text(ratio(num, den), empty_when_null=True)

    return g.select(
        a.alias("as_of"), "outstanding_amount", "overdue_amount",
        text("_overdue_loans", "_unsettled").alias("loan_overdue_text"),
        text("overdue_amount", "outstanding_amount").alias("amount_overdue_text"),
        *[text(f"_cpd_n{x}", f"_cpd_d{x}").alias(f"cpd{x}_text") for x in (0, 3, 30)],
        text("overdue_amount", "_due_principal").alias("t1_text"),
        text("_fpd_n", "_fpd_d").alias("fpd1_text"))


def risk_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_summary(_repayments(spark, root))


# --- reference SQL (DuckDB, raw tables as views under their names) ------------------------

_STATUS = """
SELECT *, (real_repayment_time IS NULL OR real_repayment_time > DATE '2025-01-11') AS unpaid,
       DATE '2025-01-11' - repayment_time AS age
FROM repayments"""

REPAYMENT_SCHEDULE_SQL = """
SELECT order_id, CAST(p.period AS INTEGER) AS period, customer_id, terms,
       CAST(CAST(date_of_entry AS DATE) + to_months(CAST(p.period AS INTEGER)) AS DATE) AS due_date
FROM loan_orders, LATERAL (SELECT unnest(range(1, CAST(terms AS BIGINT) + 1)) AS period) p
WHERE order_status = 81 AND date_of_entry IS NOT NULL
"""

REPAYMENT_PLAN_RECONCILE_SQL = f"""
WITH e AS ({REPAYMENT_SCHEDULE_SQL}),
a AS (SELECT DISTINCT order_id, current_period AS period, repayment_time FROM repayments),
j AS (SELECT coalesce(e.order_id, a.order_id) AS order_id, e.period AS ep, a.period AS ap,
             e.due_date, a.repayment_time
      FROM e FULL OUTER JOIN a ON e.order_id = a.order_id AND e.period = a.period)
SELECT order_id, count(ep) AS expected_periods, count(ap) AS actual_periods,
       count(CASE WHEN ap IS NULL THEN 1 END) AS missing_periods,
       count(CASE WHEN ep IS NULL THEN 1 END) AS extra_periods,
       count(CASE WHEN ep IS NOT NULL AND ap IS NOT NULL AND due_date IS DISTINCT FROM repayment_time
             THEN 1 END) AS due_date_mismatches
FROM j GROUP BY order_id
HAVING count(CASE WHEN ap IS NULL THEN 1 END) + count(CASE WHEN ep IS NULL THEN 1 END)
       + count(CASE WHEN ep IS NOT NULL AND ap IS NOT NULL AND due_date IS DISTINCT FROM repayment_time
               THEN 1 END) > 0
"""

_PORTFOLIO = """
       CAST(coalesce(sum(CASE WHEN unpaid THEN due_capital_amount END), 0) AS DECIMAL(28,2))
           AS outstanding_amount,
       CAST(coalesce(sum(CASE WHEN unpaid AND age > 0 THEN due_capital_amount END), 0) AS DECIMAL(28,2))
           AS overdue_amount,
       count(DISTINCT CASE WHEN unpaid THEN order_id END) AS unsettled_loans,
       count(DISTINCT CASE WHEN unpaid AND age > 0 THEN order_id END) AS overdue_loans,
       count(DISTINCT CASE WHEN unpaid AND age > 0 THEN order_id END)
           / nullif(count(DISTINCT CASE WHEN unpaid THEN order_id END), 0) AS loan_overdue_rate,
       CAST(coalesce(sum(CASE WHEN unpaid AND age > 0 THEN due_capital_amount END), 0) AS DOUBLE)
           / nullif(CAST(coalesce(sum(CASE WHEN unpaid THEN due_capital_amount END), 0) AS DOUBLE), 0)
           AS amount_overdue_rate"""

PORTFOLIO_RISK_SQL = f"""
SELECT DATE '2025-01-11' AS as_of, {_PORTFOLIO} FROM ({_STATUS}) s
"""

LOAN_COHORT_RISK_SQL = f"""
WITH c AS (SELECT order_id, strftime(min(repayment_time) - INTERVAL 1 MONTH, '%Y-%m') AS cohort
           FROM repayments GROUP BY 1)
SELECT cohort, count(DISTINCT order_id) AS loans, {_PORTFOLIO}
FROM ({_STATUS}) s JOIN c USING (order_id) GROUP BY cohort
"""

CPD_RATES_SQL = f"""
WITH per AS (SELECT order_id, max(CASE WHEN unpaid THEN age END) AS mo, max(age) AS ma
             FROM ({_STATUS}) s GROUP BY 1),
x AS (SELECT unnest([0, 1, 3, 7, 15, 30]) AS x),
c AS (SELECT x, count(CASE WHEN mo >= greatest(x, 1) THEN 1 END) AS overdue_contracts,
             count(CASE WHEN ma >= greatest(x, 1) THEN 1 END) AS due_contracts
      FROM x CROSS JOIN per GROUP BY x)
SELECT CAST(x AS INTEGER) AS x, overdue_contracts, due_contracts,
       overdue_contracts / nullif(due_contracts, 0) AS cpd_rate,
       coalesce(CAST(round(overdue_contracts / nullif(due_contracts, 0) * 100, 2) AS VARCHAR) || '%', '')
           AS cpd_text
FROM c
"""

OVERDUE_AMOUNT_RATE_SQL = f"""
WITH a AS (
  SELECT CAST(coalesce(sum(CASE WHEN unpaid AND age > 0 THEN due_capital_amount END), 0) AS DECIMAL(28,2)) AS op,
         CAST(sum(CASE WHEN age > 0 THEN due_capital_amount END) AS DECIMAL(28,2)) AS dp
  FROM ({_STATUS}) s)
SELECT DATE '2025-01-11' AS as_of, op AS overdue_principal, dp AS due_principal,
       CAST(op AS DOUBLE) / nullif(CAST(dp AS DOUBLE), 0) AS rate,
       CAST(round(CAST(op AS DOUBLE) / nullif(CAST(dp AS DOUBLE), 0) * 100, 2) AS VARCHAR) || '%' AS rate_text
FROM a
"""

FIRST_PAYMENT_OVERDUE_SQL = """
WITH f AS (
  SELECT order_id,
         max(CASE WHEN real_repayment_time IS NOT NULL AND real_repayment_time <= DATE '2025-01-11'
                  THEN real_repayment_time - repayment_time ELSE DATE '2025-01-11' - repayment_time END)
             AS late,
         max(DATE '2025-01-11' - repayment_time) AS age
  FROM repayments WHERE current_period = 1 GROUP BY 1),
x AS (SELECT unnest([0, 1, 3, 7, 15, 30]) AS x)
SELECT CAST(x AS INTEGER) AS x, count(CASE WHEN late >= greatest(x, 1) THEN 1 END) AS fpd_loans,
       count(CASE WHEN age >= greatest(x, 1) THEN 1 END) AS due_loans,
       count(CASE WHEN late >= greatest(x, 1) THEN 1 END)
           / nullif(count(CASE WHEN age >= greatest(x, 1) THEN 1 END), 0) AS fpd_rate
FROM x CROSS JOIN f GROUP BY x
"""

RISK_SUMMARY_SQL = f"""
WITH p AS ({PORTFOLIO_RISK_SQL}), c AS ({CPD_RATES_SQL}), t AS ({OVERDUE_AMOUNT_RATE_SQL}),
f AS ({FIRST_PAYMENT_OVERDUE_SQL})
SELECT p.as_of, p.outstanding_amount, p.overdue_amount,
       coalesce(CAST(round(p.loan_overdue_rate * 100, 2) AS VARCHAR) || '%', '') AS loan_overdue_text,
       coalesce(CAST(round(p.amount_overdue_rate * 100, 2) AS VARCHAR) || '%', '') AS amount_overdue_text,
       (SELECT cpd_text FROM c WHERE x = 0) AS cpd0_text, (SELECT cpd_text FROM c WHERE x = 3) AS cpd3_text,
       (SELECT cpd_text FROM c WHERE x = 30) AS cpd30_text, coalesce(t.rate_text, '') AS t1_text,
       coalesce((SELECT CAST(round(fpd_rate * 100, 2) AS VARCHAR) || '%' FROM f WHERE x = 1), '') AS fpd1_text
FROM p, t
"""

LOAN_COLLECTION_DAILY_SQL = """
WITH late AS (
  SELECT repayment_time + 1 AS entered, due_capital_amount AS amount,
         CASE WHEN real_repayment_time <= DATE '2025-01-11' THEN real_repayment_time END AS recovered
  FROM repayments WHERE (real_repayment_time IS NULL OR real_repayment_time > repayment_time)
    AND repayment_time < DATE '2025-01-11'),
days AS (SELECT CAST(unnest(generate_series(min(entered), DATE '2025-01-11', INTERVAL 1 DAY)) AS DATE) AS day FROM late)
SELECT day, count(*) FILTER (entered = day) AS entered_count,
       coalesce(sum(amount) FILTER (entered = day), 0) AS entered_amount,
       count(*) FILTER (recovered = day) AS recovered_count,
       coalesce(sum(amount) FILTER (recovered = day), 0) AS recovered_amount,
       count(*) FILTER (entered <= day AND (recovered IS NULL OR recovered > day)) AS open_count,
       coalesce(sum(amount) FILTER (entered <= day AND (recovered IS NULL OR recovered > day)), 0) AS open_amount,
       count(*) FILTER (entered = day AND recovered IS NOT NULL) AS entered_recovered_count
FROM days, late GROUP BY day
"""
