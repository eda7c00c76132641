"""Facets for filter menus, and filtering rows by chosen facet values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def discover_facets(df: DataFrame, max_distinct: int = 50) -> DataFrame:
    """Each value (NULL included) of every string column with at most
    ``max_distinct`` distinct values, NULL counted as one, with its row count.

    A first pass screens all string columns at once with HyperLogLog
    sketches (fixed size, whatever the cardinality), so a high-cardinality
    column never builds an exact set. The survivors are unpivoted into
    (column, value) rows and counted with map-side combining; the exact
    count of values per column then settles the limit on a result that is at
    most a few times ``max_distinct`` rows per column.
    """
    empty = "column_name string, value string, row_count long"
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], empty)
    estimates = df.agg(*[F.approx_count_distinct(F.col(c), 0.05).alias(c) for c in text_cols]).first()
    # HLL++ with 5% relative error: twice the limit plus a margin keeps every
    # column that could be within the limit.
    candidates = [c for c in text_cols if estimates[c] <= 2 * max_distinct + 10]
    if not candidates:
        return df.sparkSession.createDataFrame([], empty)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in candidates]))
    counted = (
        df.select(pairs.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    values = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return counted.withColumn("_values", values).filter(F.col("_values") <= max_distinct).drop("_values")


def filter_facets(df: DataFrame, selections: Mapping[str, Sequence[object | None]]) -> DataFrame:
    """Rows whose every selected column holds one of its chosen values.

    A chosen ``None`` matches NULL; an empty choice matches nothing; matching
    is exact. The predicate is built from ``isin`` and ``isNull`` so it is
    pushed down into the scan.
    """
    condition = F.lit(True)
    for column, values in selections.items():
        values = list(values)
        present = [v for v in values if v is not None]
        c = F.col(column)
        match = c.isin(present) if present else F.lit(False)
        if any(v is None for v in values):
            match = match | c.isNull()
        condition = condition & F.coalesce(match, F.lit(False))
    return df.filter(condition)
