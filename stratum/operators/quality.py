"""Data-quality checks: key gates, duplicate lists, size and overlap reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class KeyCheckError(ValueError):
    """Raised when a key gate fails; carries the offending row counts."""

    def __init__(self, what: str, null_rows: int, duplicate_rows: int):
        super().__init__(f"{what}: {null_rows} rows with a NULL key, "
                         f"{duplicate_rows} duplicate rows")
        self.null_rows = null_rows
        self.duplicate_rows = duplicate_rows


def key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: row_count, null_key_rows, distinct_keys, duplicate_rows.

    Distinct keys are counted with a group-by on the key (a shuffle with
    partial aggregation), not with one task collecting every key.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = (df.select(*keys, any_null.alias("_null"))
               .groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("_n")))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_key_rows"),
        F.count(F.when(~F.col("_null"), F.lit(1))).cast("long").alias("distinct_keys"),
    ).withColumn("duplicate_rows",
                 F.col("row_count") - F.col("null_key_rows") - F.col("distinct_keys"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> dict:
    """Key statistics as a dict with ``passed`` (no NULL keys and no duplicates)."""
    r = key_stats(df, keys).first().asDict()
    r["passed"] = r["null_key_rows"] == 0 and r["duplicate_rows"] == 0
    return r


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Fail before writing when a key is NULL or repeats (a single duplicate fails)."""
    r = check_unique(df, keys)
    if not r["passed"]:
        raise KeyCheckError(what, r["null_key_rows"], r["duplicate_rows"])


def duplicate_keys(df: DataFrame, keys: Sequence[str], min_count: int = 2) -> DataFrame:
    """Keys occurring at least ``min_count`` times, with their count."""
    return df.groupBy(*keys).count().where(F.col("count") >= min_count)


def snapshot_growth(df: DataFrame, part_col: str = "dt") -> DataFrame:
    """Rows per partition and the change from the previous partition.

    The window runs over the per-partition counts, one row per day.
    """
    counts = df.groupBy(part_col).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.orderBy(part_col)
    return (counts.withColumn("prev_count", F.lag("row_count").over(w))
            .withColumn("growth", F.col("row_count") - F.col("prev_count")))


def key_overlap(a: DataFrame, b: DataFrame, group: Sequence[str], key: str,
                a_name: str, b_name: str) -> DataFrame:
    """Per group: sizes of two key sets and how many keys are on one side only or both."""
    left = a.select(*group, key).distinct().withColumn("_a", F.lit(1))
    right = b.select(*group, key).distinct().withColumn("_b", F.lit(1))
    both = left.join(right, [*group, key], "full")
    return both.groupBy(*group).agg(
        F.count("_a").alias(f"{a_name}_rows"),
        F.count("_b").alias(f"{b_name}_rows"),
        F.count(F.when(F.col("_b").isNull(), 1)).alias(f"only_in_{a_name}"),
        F.count(F.when(F.col("_a").isNull(), 1)).alias(f"only_in_{b_name}"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("in_both"),
    )


def filter_waterfall(df: DataFrame, group: Sequence[str], steps: Sequence[tuple[str, Column]],
                     amount: str) -> DataFrame:
    """Rows and amount left after each successive filter, per group, in one aggregate.

    ``steps`` are (name, predicate) pairs; step k keeps the rows passing the
    first k predicates, so counts never rise from one step to the next. The
    result has one row per group and step: step_no (from 1), step_name,
    row_count and amount (NULL amounts ignored, 0 when none).
    """
    aggs, cond = [], F.lit(True)
    for i, (_, pred) in enumerate(steps, start=1):
        cond = cond & pred
        aggs += [F.count(F.when(cond, 1)).alias(f"_n{i}"),
                 F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).alias(f"_a{i}")]
    wide = df.groupBy(*group).agg(*aggs)
    stack = ", ".join(f"{i}, '{name}', _n{i}, _a{i}" for i, (name, _) in enumerate(steps, start=1))
    return wide.selectExpr(*[f"`{g}`" for g in group],
                           f"stack({len(steps)}, {stack}) as (step_no, step_name, row_count, amount)")


def reconcile(a: DataFrame, b: DataFrame, keys: Sequence[str],
              gaps: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Measures of two feeds side by side per key, with ``gap = b - a`` columns.

    ``gaps`` are (name, column of a, column of b). Keys missing on one side
    keep NULL measures there; nothing is reconciled away.
    """
    j = a.join(b, list(keys), "full")
    return j.select("*", *[(F.col(cb) - F.col(ca)).alias(name) for name, ca, cb in gaps])


def exclude_test_rows(df: DataFrame, rules: dict[str, Sequence]) -> DataFrame:
    """Drop rows whose column holds a test value; a NULL in a ruled column drops the row too.

    The caller supplies the lists (test cities, drivers, products differ between jobs).
    """
    cond = F.lit(True)
    for c, values in rules.items():
        cond = cond & ~F.col(c).isin(*values)
    return df.where(cond)
