"""De-duplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL a key value of its own): the first by ``order``.

    Planned as a window with a group limit of one, which Spark applies
    partially before the shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep", F.row_number().over(w)).filter(F.col("_keep") == 1).drop("_keep")


def first_line_order() -> list[Column]:
    """Which of several lines of one order and product is kept: the lowest
    cart position, then the lowest reorder flag with NULL last."""
    return [F.col("add_to_cart_order").asc(), F.col("reordered").asc_nulls_last()]


def keep_first_line(lines: DataFrame) -> DataFrame:
    """One order line per (order_id, product_id) by :func:`first_line_order`."""
    return keep_first(lines, ["order_id", "product_id"], first_line_order())
