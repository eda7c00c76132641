"""Quality rules: does a document read like trusted text or like raw corpus text?

Hashed words and word pairs are counted over the trusted documents and over the
whole corpus. Each document gets the log-likelihood ratio of its n-grams under
the two multinomials, divided by their number. The threshold is the ratio that
all but a small share of the trusted documents reach, so every document is judged
alike and a rerun decides the same. Plain rules on length and repetition apply
before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.hashing import LINES, SPACE, WORDS_AND_SIGNS, mix, placed_hashes, shingle_hashes, text_slices, word_hashes
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage

BUCKET_BITS = 16
#: Share of the trusted documents that the threshold may reject.
REJECTED_TRUSTED = 0.005
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a slice, and the text of each. Signs
    count as words of their own."""
    hashes, firsts = word_hashes(data, offsets, WORDS_AND_SIGNS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    within = text[1:] == text[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[within]
    shift = np.uint64(64 - BUCKET_BITS)
    return (np.concatenate([hashes, pairs]) >> shift).astype(np.int64), np.concatenate([text, text[1:][within]])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """bucket, trusted and raw: the n-grams of one task's texts."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        trusted = np.asarray(batch.column(0)).astype(bool)
        for first, data, offsets in text_slices(batch.column(1)):
            buckets, text = ngram_buckets(data, offsets)
            counts[1] += np.bincount(buckets, minlength=counts.shape[1])
            counts[0] += np.bincount(buckets[trusted[first + text]], minlength=counts.shape[1])
    found = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(x[found]) for x in counts)], names=["bucket", "trusted", "raw"])


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MEASURES of each text of a slice, one row for each."""
    texts = len(offsets) - 1
    out = np.zeros((texts, len(MEASURES)), np.int64)
    if not len(data):
        return out
    between = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    out[:, 1] = between(~SPACE[data] & ((data & 0xC0) != 0x80))
    out[:, 2] = between(SYMBOLS[data])

    lines, starts = placed_hashes(data, offsets, LINES, fold=False)
    ends = np.append(starts[1:], len(data))
    visible = np.append(0, np.cumsum(~SPACE[data]))
    worded = visible[ends] > visible[starts]
    line_text = (np.searchsorted(offsets, starts, "right") - 1)[worded]
    _, kept = np.unique(mix(lines[worded] + line_text.astype(np.uint64)), return_index=True)
    out[:, 3] = np.bincount(line_text, minlength=texts) - np.bincount(line_text[kept], minlength=texts)

    words, firsts = word_hashes(data, offsets, fold=False)
    out[:, 0] = np.diff(firsts)
    if len(words) >= WINDOW:
        text = np.repeat(np.arange(texts), np.diff(firsts))
        whole = np.flatnonzero(text[WINDOW - 1 :] == text[: len(text) - WINDOW + 1])
        windows = mix(shingle_hashes(words, WINDOW)[whole] + text[whole].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        repeated = whole[order[np.append(same, False) | np.append(False, same)]]
        edges = np.bincount(repeated, minlength=len(words) + WINDOW + 1)
        edges[WINDOW:] -= np.bincount(repeated, minlength=len(words) + WINDOW + 1)[:-WINDOW]
        out[:, 4] = np.diff(np.append(0, np.cumsum(np.cumsum(edges)[: len(words)] > 0))[firsts])
    return out


def _measure(ratios: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ratio = np.zeros((batch.num_rows, len(MEASURES)), np.int64), np.zeros(batch.num_rows)
            for first, data, offsets in text_slices(batch.column(2)):
                own = slice(first, first + len(offsets) - 1)
                rows[own] = text_measures(data, offsets)
                buckets, text = ngram_buckets(data, offsets)
                texts = len(offsets) - 1
                ratio[own] = np.bincount(text, ratios[buckets], texts) / np.maximum(np.bincount(text, minlength=texts), 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, rows.T.copy()), pa.array(ratio)], names=["doc_id", "trusted", *MEASURES, "ratio"])

    return measure


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    five-word windows that recur in the text), base_failed, ratio and kept, for every
    row of ``docs`` (doc_id, text).

    ``trusted`` (doc_id) names the documents that are known to be good. A document
    fails the base rules with fewer than 10 words or over 20 % repeated words. It
    is kept if it passes them and its ratio reaches the threshold. NULL texts are
    empty and fail. Without trusted documents only the base rules decide. Repeated
    rows are judged alike; other columns are ignored.
    """
    known = small_side(trusted.filter("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("trusted", F.lit(True)))
    texts = docs.select("doc_id", "text").join(known, "doc_id", "left").select("doc_id", F.coalesce("trusted", F.lit(False)).alias("trusted"), "text")
    counted = texts.select("trusted", "text").mapInArrow(_count_ngrams, "bucket long, trusted long, raw long")
    # One row for each of the 2^16 buckets.
    counts = counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).toArrow()
    shares = np.ones((2, 1 << BUCKET_BITS))
    shares[:, counts["bucket"].to_numpy()] += np.stack([counts["trusted"].to_numpy(), counts["raw"].to_numpy()])
    ratios = np.log(shares[0] / shares[0].sum()) - np.log(shares[1] / shares[1].sum())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    judged = cut_lineage(texts.mapInArrow(_measure(ratios), f"doc_id {id_type}, trusted boolean, {', '.join(f'{x} long' for x in MEASURES)}, ratio double"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    threshold = judged.filter("trusted AND NOT base_failed").agg(F.percentile_approx("ratio", REJECTED_TRUSTED, 100_000)).first()[0]
    kept = ~F.col("base_failed") & (F.col("ratio") >= F.lit(float("-inf") if threshold is None else threshold))
    return judged.select("doc_id", *MEASURES, "base_failed", "ratio", kept.alias("kept"))


def judge_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts for all ``documents``, with those labelled as
    good for the trusted ones."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return judge_quality(read("documents"), read("labels").filter("quality = 1"))
