"""Next value within a key's ordered sequence, without one task per key.

``lead()`` over ``Window.partitionBy(key)`` sends every row of a key to one
task; a key holding a third of all rows then decides the job's run time and
memory. Here each key's sequence is cut into spans, such as days, which are
dealt out separately. Within a span ``lead()`` finds the next row; only the last
row of each span looks further, among one row per key and span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_sequence(df: DataFrame, keys: str | Sequence[str], order: str, out: str, span: Column) -> DataFrame:
    """Add ``out`` = the next ``order`` value of the same key (NULL for the last).

    ``(keys, order)`` must be unique, ``order`` non-NULL. ``span`` follows from
    ``order`` and never falls as it grows, like the day of a time.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    within = Window.partitionBy(*key_cols, "_span").orderBy(order)
    rows = df.withColumn("_span", span).withColumns(
        {out: F.lead(order).over(within), "_start": F.first(order).over(within)})
    # Rows that have their successor stay with their span; the others of a key meet and find the next span's start.
    between = Window.partitionBy(*key_cols, F.when(F.col(out).isNotNull(), F.col("_span"))).orderBy("_span")
    return rows.withColumn(out, F.coalesce(out, F.lead("_start").over(between))).drop("_span", "_start")
