"""Joins to lookup tables, broadcasting a side only below a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegralType, MapType, StringType, StructType

from aislewise.session import cut_lineage

# A lookup side is broadcast only when it holds at most this many rows and
# about this many bytes; above either, the join shuffles and adaptive
# execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _value_bytes(value: Column, kind: DataType) -> Column:
    size = F.lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum((_value_bytes(value.getField(f.name), f.dataType) for f in kind.fields), size)
    if isinstance(kind, MapType):
        return _value_bytes(F.map_keys(value), ArrayType(kind.keyType)) + _value_bytes(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType, StructType, MapType, ArrayType)):
            held = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + _value_bytes(x, kind.elementType))
        else:
            held = F.when(value.isNotNull(), F.size(value) * F.lit(8))
        return size + F.coalesce(held, F.lit(0))
    return size


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of a row: text by its length, arrays, maps and
    structs by all that they hold, every other field at eight bytes."""
    return sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0).cast("long"))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of at most ``max_bytes``
    in all. One job over at most ``max_rows + 1`` rows, so the check stays
    cheap even when the table turns out to be large."""
    probe = df.limit(max_rows + 1)
    rows, size = probe.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its size is checked to be small, else
    unchanged so that Spark picks a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def with_ids(df: DataFrame, ids: DataFrame, listed: bool = True, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``df`` whose id is in ``ids``, one column that both have, or with
    ``listed=False`` all others, those without an id included.

    Meant for rows that are too large to be shuffled for a list of ids. A list too
    long to be broadcast is sent as bitmaps, each of 32,768 neighbouring ids. Only if
    ids are so scattered that bitmaps are too large as well, or no whole numbers,
    ``df`` is shuffled."""
    key, how = ids.columns[0], "left_semi" if listed else "left_anti"
    if fits_broadcast(ids, max_rows):
        return df.join(F.broadcast(ids), key, how)
    if not all(isinstance(x.schema[key].dataType, IntegralType) for x in (df, ids)):
        return df.join(ids, key, how)
    known = ids.filter(F.col(key).isNotNull())
    bitmaps = cut_lineage(known.groupBy(F.bitmap_bucket_number(key).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("_bits")))
    if not fits_broadcast(bitmaps):
        return df.join(ids, key, how)
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(key) == F.col("_bucket"), "left")
    return marked.filter(found if listed else ~found).select(df.columns)
