"""Dealing rows to tasks by their number instead of their compressed bytes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def task_count(rows: DataFrame, most: int = 500_000, fewest: int = 50_000) -> int:
    """Tasks that get about ``most`` of ``rows`` each, and no fewer than ``fewest`` if
    there are idle cores. Counting costs little for a stored table."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n / most), min(cores, math.ceil(n / fewest)), 1)


def dealt(rows: DataFrame, *keys: str, most: int = 500_000, fewest: int = 50_000) -> DataFrame:
    """``rows`` with those of equal ``keys`` in one task, in as many tasks as
    :func:`task_count` gives, however large the table is.

    Adaptive execution merges tasks by their compressed bytes, and rows take many
    times that in memory."""
    return rows.repartition(task_count(rows, most, fewest), *keys)
