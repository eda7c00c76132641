"""Delivered delimited files on storage: written line for line, read as typed rows.

Files are read as lines, which Spark splits across tasks, and each line is parsed
by the same expressions as lines held in a table (:mod:`aislewise.sources.landing`):
quoted fields may hold the separator, ``x`` or ``2.0`` in an integer field is NULL
and the row stays, short rows get NULLs, extra fields are dropped. Spark's own CSV
reader is not used, as it skips empty lines, which are rows here. Only the step that
leaves out each file's header sees the lines in Python, as Arrow batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.landing import CATALOG_SPECS, FILE_SPECS, clean_line, tokens, typed_fields

#: Longer deliveries are stored as several files, so that no task writes a huge one.
FILE_LINES = 1_000_000


def write_delivery(lines: DataFrame, folder: str, place: Column, file_lines: int = FILE_LINES) -> None:
    """Store delivered ``lines`` (path, line_number, line) as files under
    ``<folder>/place=<place>/``, unchanged and in order.

    A file of more than ``file_lines`` data lines becomes several, each with the
    header. ``place`` is an expression over the path; where it is NULL, the file is
    left out.
    """
    placed = lines.select(place.alias("place"), F.col("path").alias("file"), "line_number", "line").filter("place IS NOT NULL")
    part = F.greatest(F.floor((F.col("line_number") - 2) / file_lines), F.lit(0))
    data = placed.filter("line_number > 1").withColumn("part", part)
    parts = data.groupBy("file").agg(F.max("part").alias("last"))
    headers = placed.filter("line_number = 1").join(parts, "file", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0).cast("long"))))).drop("last")
    where = ["place", "file", "part"]
    ordered = data.unionByName(headers).repartition(*where).sortWithinPartitions(*where, "line_number")
    ordered.select(*where, "line").write.partitionBy(*where).option("lineSep", "\n").text(folder)


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out the first line of each file. A task reads one block of a file
    after the other, in order; ``block`` tells them apart and ``start`` is 0 in a
    file's first one."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        block, start = (np.asarray(batch.column(k)) for k in (0, 1))
        first = np.append(block[0] != last, block[1:] != block[:-1])
        last = block[-1]
        yield pa.RecordBatch.from_arrays(batch.columns[2:], names=batch.schema.names[2:]).filter(pa.array(~(first & (start == 0))))


def read_delimited(spark: SparkSession, path: str | list[str], kind: str, keep_path: bool = False) -> DataFrame:
    """Rows of every file of ``kind`` (sales, products, orders, lines,
    aisles or departments) under ``path``, typed by the kind's positional schema.
    Each file's first line is its header, whatever it says."""
    spec = (FILE_SPECS | CATALOG_SPECS)[kind]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    start = F.col("_metadata.file_block_start")
    source = [F.col("_metadata.file_path").alias("source_path")] * keep_path
    data = lines.select(F.xxhash64("_metadata.file_path", start).alias("block"), start.alias("start"), F.col("value").alias("line"), *source).mapInArrow(
        _without_headers, "line string" + ", source_path string" * keep_path
    )
    parsed = data.select(tokens(spec, clean_line("line")).alias("_raw"), *["source_path"] * keep_path)
    return parsed.select(*typed_fields(spec, F.col("_raw")), *["source_path"] * keep_path)


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Append ``ingested_at``: one load time for every row of a write, taken
    once on the driver so a retried task stamps the same value."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return df.withColumn("ingested_at", F.lit(at).cast("timestamp"))
