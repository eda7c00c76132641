"""From raw documents to packed training sequences.

The stages run in order. Each takes (spark, docs, folder), works on all that the
stage before kept, and returns a DataFrame that is written as Parquet and read
again for the next one. ``folder`` holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.near_duplicates import drop_near_duplicates
from aislewise.llm.packing import pack_documents
from aislewise.llm.repeated_lines import drop_repeated_lines
from aislewise.llm.toxicity import drop_toxic
from aislewise.session import scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, in pieces with their places in training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``. What each stage returns is kept in a
    new folder under the shared checkpoint folder."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
