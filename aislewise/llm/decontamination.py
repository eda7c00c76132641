"""Benchmark decontamination: test items that occur inside longer documents.

A document contains an item when it holds at least 80 % of the item's distinct
five-word shingles. Comparing MinHash signatures of both texts fails when the
document is much longer, so all shingles of the items are joined with those of the
documents, and exact containment decides. An item's signature, one more than a
fifth of its shingles, only confirms this: as at most a fifth of an item may be
missing, every document that contains the item holds one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.hashing import mix, shingle_hashes, text_slices, word_hashes
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage

WORDS = 5
CONTAINMENT = 80
#: The items' shingles are marked in a bitmap of this many bits (2 MB), which
#: every task gets. More items let more of the documents' shingles pass.
BITMAP_BITS = 24


def _item_shingles(words: int, containment: int):
    """item_id, width, n_shingles, shingle and whether it is in the signature."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, firsts = word_hashes(data, offsets)
                for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
                    own = np.unique(shingle_hashes(hashes[a:b], words))
                    own = own[np.argsort(mix(own))]
                    signature = np.arange(len(own)) < len(own) * (100 - containment) // 100 + 1
                    constant = lambda x, kind: pa.array([x] * len(own), kind)
                    yield pa.RecordBatch.from_arrays(
                        [constant(ids[first + k].as_py(), pa.int64()), constant(min(words, int(b - a)), pa.int32()),
                         constant(len(own), pa.int64()), pa.array(own.view(np.int64)), pa.array(signature)],
                        names=["item_id", "width", "n_shingles", "shingle", "signature"],
                    )

    return explode


def _marked_shingles(widths: list[int], bitmap: np.ndarray):
    """doc_id and shingle, for a document's shingles that the bitmap marks."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, firsts = word_hashes(data, offsets)
                for width in widths:
                    if len(hashes) < width:
                        continue
                    # Shingles of the whole slice; those that cross into the next text are left out.
                    found = shingle_hashes(hashes, width)
                    place = found >> np.uint64(64 - BITMAP_BITS)
                    hits = np.flatnonzero((bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                    text = np.searchsorted(firsts, hits, "right") - 1
                    inside = hits + width <= firsts[text + 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first + text[inside]], pa.int64()), pa.array(found[hits[inside]].view(np.int64))], names=["doc_id", "shingle"]
                    )

    return find


def find_contained_items(docs: DataFrame, items: DataFrame, words: int = WORDS, containment: int = CONTAINMENT) -> DataFrame:
    """doc_id, item_id, n_found and n_shingles for every document (integer
    doc_id, text) that contains an item (integer item_id, text): how many of the
    item's distinct shingles the document holds.

    An item with fewer than ``words`` words has one shingle, all of it, and is
    found within longer texts. Items and documents without words contain nothing.
    Rows without an id are left out; rows that share one count together. Other
    columns are ignored.
    """
    texts = lambda table, key: table.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), "text")
    wanted = cut_lineage(texts(items, "item_id").mapInArrow(
        _item_shingles(words, containment), "item_id long, width int, n_shingles long, shingle long, signature boolean"
    ).groupBy("item_id", "shingle").agg(F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature"), F.min("width").alias("width")))
    widths = sorted(x["width"] for x in wanted.select("width").distinct().collect())
    place = F.expr(f"shiftrightunsigned(shingle, {64 - BITMAP_BITS})")
    marks = wanted.groupBy(F.shiftright(place, 3).cast("int").alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)).cast("int"))).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[marks["byte"].to_numpy()] = marks["bits"].to_numpy().astype(np.uint8)
    held = texts(docs, "doc_id").mapInArrow(_marked_shingles(widths, bitmap), "doc_id long, shingle long").distinct()
    found = held.join(small_side(wanted), "shingle").groupBy("doc_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_found"), F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("candidate")
    )
    return found.filter(F.col("candidate") & (100 * F.col("n_found") >= containment * F.col("n_shingles"))).drop("candidate")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document contains none of the items."""
    found = cut_lineage(find_contained_items(docs, items).select("doc_id").distinct())
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)


def contained_items_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of the ``documents`` that contains an item of ``benchmark``."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return find_contained_items(read("documents"), read("benchmark"))
