"""Join helpers: attach aggregates, flag existence, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(df: DataFrame, dim: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join to a dimension, broadcasting it only after checking its size.

    Beyond ``max_rows`` the join is left to the planner (sort-merge, or an
    adaptive broadcast if the runtime size turns out small).
    """
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return df.join(side, on, how)


def attach_aggregate(df: DataFrame, child: DataFrame, keys: Sequence[str],
                     aggs: Sequence[Column]) -> DataFrame:
    """Aggregate a child table per key, then left join; no match stays NULL.

    Aggregating first keeps the join one-to-one, so the row count of ``df``
    cannot change.
    """
    return df.join(child.groupBy(*keys).agg(*aggs), list(keys), "left")


def flag_exists(df: DataFrame, other: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a boolean column telling whether the key occurs in ``other``."""
    marks = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return (df.join(marks, list(keys), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))
