"""Column profiles: rows, NULLs, distinct values, least and greatest value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, TimestampNTZType, TimestampType


def _as_text(c, dtype):
    """The value in its type's standard text form (ISO dates and times)."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        zone = "xxx" if isinstance(dtype, TimestampType) else ""
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss" + zone)
        fraction = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" + zone)
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(fraction)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (DoubleType, FloatType)):
        # Plain digits (12345678.9, not 1.23456789E7) where a decimal holds
        # the value exactly; NaN, infinities and extreme magnitudes keep
        # Spark's own text.
        digits = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
        extreme = F.isnan(c) | (F.abs(c) >= F.lit(1e20)) | ((F.abs(c) < F.lit(1e-15)) & (c != F.lit(0.0)))
        return F.when(extreme | digits.isNull(), c.cast("string")).otherwise(digits)
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order, computed in a single aggregation
    pass over the table (distinct counts are exact)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            F.count_distinct(c).alias(f"d{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        rows.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"d{i}").alias("distinct_values"),
                _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
