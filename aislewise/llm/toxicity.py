"""Toxicity scores from two Kneser-Ney language models, one for each class.

Word pairs of all labelled documents are counted by class; single words are
counted by the number of different words they follow. Each expression that recurs
has a log-likelihood ratio of its discounted counts, which back off to what both
classes share. Rare expressions differ by chance too, so a ratio is weighed by
the probability that the expression is typical of one class at all: a word seen a
few times in toxic texts only counts a little, and more with each further text. A
document's score is the sum over its words and word pairs, normalised by its
length and turned into a probability on labelled documents that the models have
not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.hashing import mix, text_slices, word_hashes
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage, scratch_dir

DISCOUNT = 0.75
#: Words are told apart by so many leading bytes: endings and compounds of an
#: offensive word are rarer than its stem, and punctuation after it says nothing.
STEM_BYTES = 5
#: Share of words, and of word pairs, expected to be typical of one class.
TYPICAL_WORDS, TYPICAL_PAIRS = 1e-3, 1e-4
#: How closely other expressions keep to the classes' overall shares: as if so many
#: counts of each were known beforehand. Topics make them differ by more than chance.
ALIKE = 20.0
#: Weights below this count as 0, which moves a word's share of a score by less than 0.002.
LEAST_WEIGHT = 1e-4
#: Labelled documents that fit the two weights of the logistic regression.
MAX_CALIBRATION = 50_000
#: Expressions that are looked up in memory (16 bytes each); longer lists are joined.
MAX_IN_MEMORY = 4_000_000
FOLDS = 5
PAIRS = "kind int, before long, word long, n long"


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4. Fold 0 is never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def pair_hashes(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word (0 at a text's start) and the pair's hash."""
    before = np.append(np.uint64(0), words[:-1])
    before[firsts[:-1][firsts[:-1] < len(words)]] = 0
    return before, combine(before, words)


def combine(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9FB21C651E98DF25) + words)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs of each slice of labelled texts, counted by the texts' kind."""
    for batch in batches:
        kinds = np.asarray(batch.column(0)).astype(np.int64)
        for first, data, offsets in text_slices(batch.column(1)):
            words, firsts = word_hashes(data, offsets, stem=STEM_BYTES)
            before, pairs = pair_hashes(words, firsts)
            kind = np.repeat(kinds[first : first + len(offsets) - 1], np.diff(firsts))
            text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(firsts))
            # A pair that a text repeats counts once, as one text's topic says little about its class.
            _, once = np.unique(mix(pairs + text), return_index=True)
            before, words, pairs, kind = before[once], words[once], pairs[once], kind[once]
            _, place, n = np.unique(mix(pairs) + kind.astype(np.uint64), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind[place], pa.int32()), pa.array(before[place].view(np.int64)), pa.array(words[place].view(np.int64)), pa.array(n, pa.int64())],
                names=["kind", "before", "word", "n"],
            )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving ``x`` up to where it is exact to 1e-9."""
    shifted = x + 6
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - sum(np.log(x + k) for k in range(6))


def _log_evidence(n0: np.ndarray, n1: np.ndarray, a0: float, a1: float) -> np.ndarray:
    """Log-probability of the counts if the classes' shares vary as Beta(a0, a1)."""
    return _log_gamma(n0 + a0) + _log_gamma(n1 + a1) - _log_gamma(n0 + n1 + a0 + a1) - lgamma(a0) - lgamma(a1) + lgamma(a0 + a1)


def weigh(n0: np.ndarray, n1: np.ndarray, shares: tuple[float, float], typical: float) -> tuple[np.ndarray, np.ndarray]:
    """The weight (0 to 1) and the log-likelihood ratio, toxic to ordinary, of
    expressions with these counts. ``shares`` are the classes' of all counts."""
    evidence = _log_evidence(n0, n1, 0.5, 0.5) - _log_evidence(n0, n1, ALIKE * shares[0], ALIKE * shares[1])
    weight = 1 / (1 + np.exp(-np.clip(evidence + np.log(typical / (1 - typical)), -50, 50)))
    common = np.minimum(n0, DISCOUNT) + np.minimum(n1, DISCOUNT) + 0.5
    own = [np.maximum(n - DISCOUNT, 0) / share + common for n, share in zip((n0, n1), shares)]
    return weight, np.log(own[1] / own[0])


def _weighed(counts: DataFrame, typical: float) -> DataFrame:
    """before, word, weight and ratio of the expressions in ``counts`` (before,
    word, n0, n1) that recur. Without counts of both classes there are none."""
    totals = [float(x or 0) for x in counts.agg(F.sum("n0"), F.sum("n1")).first()]
    shares = tuple(x / max(sum(totals), 1) for x in totals)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, ratio = weigh(*(np.asarray(batch.column(k)).astype(float) for k in (2, 3)), shares, typical)
            found = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(weight), pa.array(ratio)], names=["before", "word", "weight", "ratio"])
            yield found.filter(pa.array(weight >= LEAST_WEIGHT))

    recurring = counts.select("before", "word", "n0", "n1").filter(F.lit(min(totals) > 0) & (F.col("n0") + F.col("n1") >= 2))
    return recurring.mapInArrow(read, "before long, word long, weight double, ratio double")


def _count_expressions(labelled: DataFrame) -> DataFrame:
    """before, word and counts of all word pairs in ``labelled`` (toxic, sampled,
    text): n0 and n1 by class, and s0 and s1 of those in sampled documents."""
    kinds = labelled.select((F.col("toxic") + 2 * F.col("sampled").cast("int")).cast("int").alias("kind"), "text")
    of = lambda *kinds: F.sum(F.when(F.col("kind").isin(*kinds), F.col("n")).otherwise(0))
    counts = kinds.mapInArrow(_count_pairs, PAIRS).groupBy("before", "word").agg(
        of(0, 2).alias("n0"), of(1, 3).alias("n1"), of(2).alias("s0"), of(3).alias("s1")
    )
    # Most pairs occur once, and columns of small numbers take hardly any space as Parquet.
    path = scratch_dir(labelled.sparkSession, "word-pairs")
    counts.write.parquet(path)
    return labelled.sparkSession.read.schema(counts.schema).parquet(path)


def fit_expressions(counts: DataFrame) -> DataFrame:
    """before, word and value of all expressions that tell the classes apart, from
    ``counts`` of word pairs (before, word, n0, n1). A single word has no before.
    A text's difference is the sum of the values of its words and word pairs."""
    follows = counts.groupBy("word").agg(*[F.sum((F.col(f"n{c}") > 0).cast("long")).alias(f"n{c}") for c in (0, 1)])
    words = cut_lineage(_weighed(follows.withColumn("before", F.lit(None).cast("long")), TYPICAL_WORDS).select("before", "word", (F.col("weight") * F.col("ratio")).alias("value")))
    # The part of a pair that isn't its own backs off to its second word.
    pairs = _weighed(counts, TYPICAL_PAIRS).join(small_side(words.select("word", "value")), "word", "left")
    own = F.col("weight") * (F.col("ratio") - F.coalesce("value", F.lit(0.0)))
    return cut_lineage(words.unionByName(pairs.select("before", "word", own.alias("value"))))


def _keys(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a slice's expressions: of each word, and of each word pair."""
    return words, pair_hashes(words, firsts)[1]


def _keyed(expressions: DataFrame) -> DataFrame:
    """key and value of ``expressions``, with keys as in ``_keys``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (np.asarray(batch.column(k).fill_null(0)).astype(np.int64).view(np.uint64) for k in (0, 1))
            single = np.asarray(batch.column(0).is_null().cast(pa.int8())) > 0
            yield pa.RecordBatch.from_arrays([pa.array(np.where(single, word, combine(before, word)).view(np.int64)), batch.column(2)], names=["key", "value"])

    return expressions.select("before", "word", "value").mapInArrow(read, "key long, value double")


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys))
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, values[place], 0)


def _summed(known: np.ndarray, values: np.ndarray):
    """Adds up each text's values. The text is the last column; others are kept."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            difference, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for first, data, offsets in text_slices(batch.columns[-1]):
                words, firsts = word_hashes(data, offsets, stem=STEM_BYTES)
                if len(words):
                    rows = slice(first, first + len(offsets) - 1)
                    total = np.append(0, np.cumsum(sum(_looked_up(x, known, values) for x in _keys(words, firsts))))
                    difference[rows], count[rows] = total[firsts[1:]] - total[firsts[:-1]], np.diff(firsts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(difference), pa.array(count)], names=[*batch.schema.names[:-1], "difference", "n_words"])

    return add


def _text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text_key and key of all expressions of each text."""
    for batch in batches:
        texts = np.asarray(batch.column(0))
        for first, data, offsets in text_slices(batch.column(1)):
            words, firsts = word_hashes(data, offsets, stem=STEM_BYTES)
            owner = np.repeat(texts[first : first + len(offsets) - 1], np.diff(firsts))
            for keys in _keys(words, firsts):
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(keys.view(np.int64))], names=["text_key", "key"])


def class_differences(texts: DataFrame, expressions: DataFrame, max_in_memory: int = MAX_IN_MEMORY) -> DataFrame:
    """doc_id, difference (toxic less ordinary log-likelihood) and n_words for
    every row of ``texts`` (doc_id, text)."""
    keyed, id_type = _keyed(expressions), texts.schema["doc_id"].dataType.simpleString()
    if expressions.count() <= max_in_memory:
        table = keyed.toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        add = _summed(keys[order], table["value"].to_numpy()[order])
        return texts.select("doc_id", "text").mapInArrow(add, f"doc_id {id_type}, difference double, n_words long")
    # Equal texts have equal sums, so each distinct text is looked up once.
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sums = (
        texts.select("text_key", "text").dropDuplicates(["text_key"]).mapInArrow(_text_keys, "text_key long, key long")
        .join(keyed, "key").groupBy("text_key").agg(F.sum("value").alias("total"))
    )
    counted = texts.mapInArrow(_summed(np.zeros(0, np.uint64), np.zeros(0)), f"doc_id {id_type}, text_key long, difference double, n_words long")
    return counted.join(sums, "text_key", "left").select("doc_id", F.coalesce("total", "difference").alias("difference"), "n_words")


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: likelier toxic), predicted (1 from
    0.5), difference (log-likelihoods, toxic less ordinary) and n_words for every
    row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic 0 or 1) teach only outside fold 0, whose documents
    are marked held_out. Rows with NULL in labels are left out, and without any
    label every score is 0.5. Empty and NULL texts have a difference of 0. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").filter(fold(F.col("doc_id")) != 0).dropDuplicates(["doc_id"])
    # Fold 1 fits the logistic weights, or an even part of it if it is large.
    thinned = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, known.filter(fold(F.col("doc_id")) == 1).count()))) < MAX_CALIBRATION
    known = small_side(cut_lineage(known.withColumn("sampled", (fold(F.col("doc_id")) == 1) & thinned)))
    counts = _count_expressions(texts.join(known, "doc_id"))
    others = counts.select("before", "word", *[(F.col(f"n{c}") - F.col(f"s{c}")).alias(f"n{c}") for c in (0, 1)])
    sample = texts.join(small_side(known.filter("sampled")), "doc_id").select(F.struct("doc_id", "toxic").alias("doc_id"), "text")
    # Numbers only, of about MAX_CALIBRATION documents.
    unseen = class_differences(sample, fit_expressions(others)).select("difference", "n_words", "doc_id.toxic").toArrow()
    scored = cut_lineage(class_differences(texts, fit_expressions(counts)))
    # The chance part of a sum over n words grows with the root of n.
    normalised = unseen["difference"].to_numpy() / np.sqrt(np.maximum(unseen["n_words"].to_numpy(), 1))
    weights = _fit_logistic(np.stack([np.ones(len(unseen)), normalised], 1), unseen["toxic"].to_numpy().astype(float))
    level = F.lit(float(weights[0])) + F.col("difference") / F.sqrt(F.greatest("n_words", F.lit(1))) * float(weights[1])
    score = 1 / (1 + F.exp(-F.greatest(F.least(level, F.lit(700.0)), F.lit(-700.0))))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"), "difference", "n_words").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "difference", "n_words"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document isn't predicted to be toxic."""
    toxic = score_toxicity(docs, labels).filter("predicted = 1").select("doc_id").distinct()
    return docs.join(small_side(toxic), "doc_id", "left_anti").select(docs.columns)


def score_toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return score_toxicity(read("documents"), read("labels"))
