"""Funnels whose steps must come one after another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_steps(events: DataFrame, keys: Sequence[str], steps: Sequence[str], name: str = "event_name",
                  time: str = "event_time") -> DataFrame:
    """When each key first reached each step, looking for a step only from the one before it on.

    Gives one row per key with an event of the first step, and the times
    ``step_1``, ``step_2`` and so on, NULL from the first step that was missed.
    Two steps may happen at the same time. Each step is one aggregate of its own
    events, so a key with very many events is reduced before it is shuffled.
    """
    keys = list(keys)
    reached = events.where(F.col(name) == steps[0]).groupBy(*keys).agg(F.min(time).alias("step_1"))
    for i, step in enumerate(steps[1:], start=1):
        after = (events.where(F.col(name) == step).select(*keys, time).distinct()
                 .join(reached.select(*keys, f"step_{i}"), keys).where(F.col(time) >= F.col(f"step_{i}")))
        reached = reached.join(after.groupBy(*keys).agg(F.min(time).alias(f"step_{i + 1}")), keys, "left")
    return reached
