"""Time spent in states, counted per hour or day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def cut_at_steps(intervals: DataFrame, start: str, end: str, first_ms: int, last_ms: int, step_ms: int = HOUR_MS) -> DataFrame:
    """Cut half-open intervals at the borders of equal steps.

    ``start`` and ``end`` name columns in epoch milliseconds. Time outside
    ``[first_ms, last_ms)`` doesn't count; a NULL end lasts to its end. Gives one
    row for each interval and step that it touches, with ``step_ms``, the step's
    beginning, and ``spent_ms``, the time spent in it.
    """
    begin = F.greatest(F.col(start), F.lit(first_ms))
    until = F.least(F.coalesce(F.col(end), F.lit(last_ms)), F.lit(last_ms))

    def step(at):
        return F.floor((at - first_ms) / step_ms)

    return (intervals.withColumns({"_begin": begin, "_until": until}).where("_until > _begin")
            .withColumn("_step", F.explode(F.sequence(step(F.col("_begin")), step(F.col("_until") - 1))))
            .withColumn("step_ms", F.col("_step") * step_ms + first_ms)
            .withColumn("spent_ms", F.least("_until", F.col("step_ms") + step_ms) - F.greatest("_begin", "step_ms"))
            .drop("_begin", "_until", "_step"))
