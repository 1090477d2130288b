"""Aggregation helpers: calendars, total labels and stacking sparse results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, first_day: str, last_day: str, name: str = "day",
               as_text: bool = False) -> DataFrame:
    """Every calendar day from ``first_day`` to ``last_day`` inclusive, no cap."""
    d = F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    spine = spark.range(1).select(d.alias(name))
    return spine.select(F.date_format(name, "yyyy-MM-dd").alias(name)) if as_text else spine


def label_totals(key: str, grouping_col: str, label, cast: str | None = None) -> Column:
    """The key's value, or ``label`` on rows where ``grouping_col`` (a ``grouping(key)`` result) is 1.

    A real NULL key stays NULL and stays apart from the rolled-up row.
    """
    value = F.col(key) if cast is None else F.col(key).cast(cast)
    lit = F.lit(label) if cast is None else F.lit(label).cast(cast)
    return F.when(F.col(grouping_col) == 1, lit).otherwise(value).alias(key)


def stack_and_collapse(parts: Sequence[DataFrame], keys: Sequence[str],
                       measures: Mapping[str, str]) -> DataFrame:
    """Stack sparse results sharing ``keys`` and collapse them into one row per key.

    Each part holds some of the measures; the others are NULL in its rows.
    Every part has at most one row per key, so the sum per key is that value,
    or NULL where no part gave the measure.
    """
    stacked = None
    for part in parts:
        cols = [F.col(k) for k in keys] + [
            (F.col(m) if m in part.columns else F.lit(None)).cast(t).alias(m)
            for m, t in measures.items()]
        p = part.select(*cols)
        stacked = p if stacked is None else stacked.unionByName(p)
    return stacked.groupBy(*keys).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures.items()])
