"""Editing and deleting rows of a table that has no primary key.

A row is identified by all of its values (NULLs equal) plus its number among
identical copies. As copies are identical, it does not matter which of them an
edit takes: rows that no edit names stay where they are, and of each named row
as many copies are written anew as the edits leave. So copies are only counted,
which Spark combines before the shuffle, and never numbered or brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.lookup import small_side

#: Copies of one row are written anew in blocks of so many, which are spread over tasks.
COPIES_AT_ONCE = 1024


class EditConflictError(ValueError):
    """Two edits name the same target row and occurrence."""


def _split(df: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that equal no ``_target`` of ``wanted``, and the others as
    ``_row`` with their number of ``_copies``. The targets are as many as the edits,
    so they are broadcast when their checked size allows, and the table is filtered
    where it lies."""
    rows = df.select(*df.columns, F.struct(*df.columns).alias("_row"))
    targets = small_side(wanted.select(F.col("_target").alias("_row")).distinct())
    named = rows.join(targets, "_row", "left_semi").groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
    return rows.join(targets, "_row", "left_anti").select(*df.columns), named


def _written_anew(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``_left`` copies of each ``_row``."""
    blocks = rows.filter("_left > 0").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_left") - 1) / COPIES_AT_ONCE))))
    size = F.least(F.col("_left") - F.col("_block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE)).cast("int")
    copies = blocks.repartition("_row", "_block").withColumn("_copy", F.explode(F.sequence(F.lit(1), size)))
    return copies.select(*[F.col("_row").getField(c).alias(c) for c in columns])


def update_rows(df: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits ``(target struct, occurrence int, new_row struct)``.

    An edit replaces copy ``occurrence`` of the rows equal to ``target`` with
    ``new_row``; an occurrence beyond the number of copies changes nothing.
    Two edits of the same target and occurrence raise
    :class:`EditConflictError` before anything is computed.
    """
    clashes = edits.groupBy("target", "occurrence").count().filter(F.col("count") > 1)
    if clashes.limit(1).count() > 0:
        raise EditConflictError("two edits name the same target row and occurrence")
    wanted = edits.select(F.col("target").alias("_target"), F.col("occurrence").alias("_occ"), F.col("new_row").alias("_new"))
    others, named = _split(df, wanted)
    valid = wanted.join(named, wanted["_target"] == named["_row"]).filter(F.col("_occ").between(1, F.col("_copies")))
    taken = valid.groupBy(F.col("_row").alias("_target")).agg(F.count(F.lit(1)).alias("_taken"))
    left = named.join(taken, named["_row"] == taken["_target"], "left").withColumn("_left", F.col("_copies") - F.coalesce("_taken", F.lit(0)))
    changed = valid.select(*[F.col("_new").getField(c).alias(c) for c in df.columns])
    return others.unionByName(_written_anew(left, df.columns)).unionByName(changed)


def delete_rows(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove ``min(n, copies)`` copies of each target ``(target struct, n)``;
    a target listed twice adds its counts."""
    wanted = targets.groupBy(F.col("target").alias("_target")).agg(F.sum("n").alias("_n"))
    others, named = _split(df, wanted)
    left = named.join(wanted, named["_row"] == wanted["_target"]).withColumn("_left", F.col("_copies") - F.greatest("_n", F.lit(0)))
    return others.unionByName(_written_anew(left, df.columns))
