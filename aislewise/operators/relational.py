"""Row filters and ranked reports shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every given column set. Unlike ``dropna`` this keeps NaN,
    which is a value; the predicate is pushed into the scan."""
    condition = F.lit(True)
    for c in cols:
        condition = condition & F.col(c).isNotNull()
    return df.filter(condition)


def drop_blank_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every given column is NULL (an all-empty line of
    a delivered file); bookkeeping columns such as the load time are left
    out of ``cols`` on purpose, since they are never empty."""
    return df.filter(F.greatest(*[F.col(c).isNotNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNotNull())


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    Planned as a top-k (each task keeps its best ``k`` rows, then one task
    merges them), so the input is never sorted or gathered whole; ``order``
    should end in a unique tie-breaker for repeatable ranks.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
