"""How quality filters interact: what each removes in every order of application.

Each document fails some of five filters, which is a mask of five bits. In each of
the 120 orders of the filters, the first one that the document fails removes it.
A mask is mapped to one big integer with a 64-bit field for each order and step,
which is 1 where the mask is removed. Sums of these integers over the documents of
a part count all 600 outcomes at once, and no field can overflow into the next.
All other figures follow from the fields of these sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.hashing import mix, text_slices, word_hashes
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage

#: A: few words, B: few distinct words, C: many capitals, D: a sign, E: a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(x) for x in permutations(FILTERS)]
FIELD_BYTES = 8

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = f"part string, filter_order string, step int, {', '.join(f'{x} long' for x in COUNTS)}"


def failed_filters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mask of the filters A to D that each text of a slice fails."""
    texts = len(offsets) - 1

    def holding(table: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(offsets, np.flatnonzero(table[data]), "right") - 1, minlength=texts)

    words, firsts = word_hashes(data, offsets, fold=False)
    n_words = np.diff(firsts)
    text = np.repeat(np.arange(texts), n_words)
    order = np.lexsort((words, text)) if texts > 1 else np.argsort(words)
    again = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    distinct = n_words - np.bincount(text[order[1:][again]], minlength=texts)
    points = np.diff(offsets) - holding((np.arange(256) & 0xC0) == 0x80)
    fails = [n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words, 100 * holding(CAPITALS) > MAX_CAPITALS_PERCENT * points, holding(SIGNS) > 0]
    return sum(x.astype(np.int64) << k for k, x in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, part, mask and a digest of the text for every document."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(2)):
            rows, raw = batch.slice(first, len(offsets) - 1), data.tobytes()
            digests = [blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            masks = failed_filters(data, offsets).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(masks), pa.array(digests, pa.binary())], names=["doc_id", "part", "mask", "digest"])


@lru_cache(1)
def packed_removals() -> list[int]:
    """For each mask, the integer whose field for an order and step is 1 if that
    step removes documents with this mask."""
    packed = []
    for mask in range(1 << len(FILTERS)):
        fields = np.zeros((len(ORDERS), len(FILTERS)), f"<u{FIELD_BYTES}")
        for number, order in enumerate(ORDERS):
            removing = [k for k, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
            fields[number, removing[:1]] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def _audit_part(table: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its documents by mask and labels: at
    most 128 rows."""
    packed, rows = packed_removals(), table.to_pylist()

    def removals(chosen) -> np.ndarray:
        total = sum(packed[x["mask"]] * x["n"] for x in rows if chosen(x))
        fields = np.frombuffer(total.to_bytes(len(ORDERS) * len(FILTERS) * FIELD_BYTES, "little"), f"<u{FIELD_BYTES}")
        return fields.reshape(len(ORDERS), len(FILTERS)).astype(np.int64)

    removed = removals(lambda x: True)
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    # A filter that comes first removes all that fail it; one that comes last, what fails no other.
    by_filter = lambda step: np.array([removed[filters[:, step] == k, step][0] for k in range(len(FILTERS))])
    counts = [
        sum(x["n"] for x in rows) - removed.cumsum(1), removed, by_filter(0)[filters] - removed, by_filter(-1)[filters],
        removals(lambda x: x["good"]), removals(lambda x: x["toxic"]), np.bincount(filters.ravel(), removed.ravel()).astype(np.int64)[filters],
    ]
    cells, steps = len(ORDERS) * len(FILTERS), len(FILTERS)
    return pa.table({
        "part": pa.array([rows[0]["part"]] * cells), "filter_order": pa.array(np.repeat(ORDERS, steps).tolist()),
        "step": pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))), **{name: pa.array(x.ravel()) for name, x in zip(COUNTS, counts)},
    })


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What every step of every order of the five filters does to ``docs`` (doc_id,
    text and the column ``part``), counted in documents of each part: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail its filter, but are gone),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost`` (removed
    and labelled so) and ``shapley`` (removed by its filter, summed over all orders).

    ``labels`` (doc_id, quality, toxic) may cover some of the documents. A NULL text
    is empty, and a NULL part is the empty string. Of documents with equal texts all
    but the one with the smallest doc_id are copies; repeated rows are copies of each
    other, and a row without doc_id comes last. Other columns are ignored. An empty
    table gives no rows.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = texts.mapInArrow(_judge, f"doc_id {id_type}, part string, mask int, digest binary")
    judged = cut_lineage(judged.join(small_side(known), "doc_id", "left").fillna(False, ["good", "toxic"]))
    kind = ["part", "mask", "good", "toxic"]
    # The first document with a text is the least of a map-side aggregate, so that
    # texts with very many copies meet nowhere.
    firsts = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kind)).alias("first")).select("first.*")
    originals = firsts.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    every = judged.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    copies = every.unionByName(originals.withColumn("n", -F.col("n"))).withColumn("mask", F.col("mask") + COPY)
    counted = originals.unionByName(copies).groupBy(*kind).agg(F.sum("n").alias("n"))
    return counted.groupBy("part").applyInArrow(_audit_part, AUDIT)


def audit_filters_query(spark: SparkSession, folder: str) -> DataFrame:
    """How the filters interact on all ``documents``, by source."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return audit_filters(read("documents"), read("labels"))
