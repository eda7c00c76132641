"""Packing documents into fixed-length training sequences with little padding.

Documents are tokenised and cut into full sequences and one remainder each. The
remainders form a cutting-stock problem over their length histogram, which has
at most as many entries as a sequence has tokens, however large the corpus. A
linear program over patterns (how many pieces of each length fill a sequence) is
solved by column generation: its dual values price the lengths and a knapsack
dynamic program finds the pattern worth most. Rounded patterns are then assigned
to the pieces by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.llm.hashing import text_slices
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
#: Lengths are rounded up to a multiple of this share of a sequence for the
#: linear program, which keeps it to 128 lengths and costs few tokens a piece.
CLASSES = 128
#: Stop pricing when better patterns could save no more than this share of the
#: sequences, or after this many columns for each length; any patterns found by
#: then hold all pieces, only with more padding.
GAP, COLUMNS = 0.001, 40
#: How byte-level BPE splits text into words before it merges their bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of Latin letters, digits and ASCII signs only.
PLAIN_SPLIT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+")
PLAIN_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
CACHED_WORDS = 100_000
#: Mark between texts, which has the id after the vocabulary's last one wherever a text holds it.
TEXT_END = "<|endoftext|>"

PIECES = "doc_id long, start long, length long, size int, ids_crc32 long, doc_tokens long, ids binary, task int, place long"


class Tokenizer:
    """Token ids as little-endian 32-bit numbers, from a byte-level BPE vocabulary
    in rank form. Words recur, so the ids of the first CACHED_WORDS are kept,
    among which are all frequent ones."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens={TEXT_END: len(table)})
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def _new_word(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self.known) < CACHED_WORDS:
            self.known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if TEXT_END in text or not PLAIN_TEXT.fullmatch(text):
            return self._encode(text)
        known = self.known.get
        return b"".join([known(x) or self._new_word(x) for x in PLAIN_SPLIT.findall(text)])


@lru_cache(1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    """Kept by a Python worker for its next tasks, with the words it knows."""
    return Tokenizer(ranks)


def _unit(tokens: int) -> int:
    """Tokens by which length classes differ: the largest number that divides a
    sequence into at least CLASSES classes, or 1."""
    return next(x for x in range(max(1, tokens // CLASSES), 0, -1) if tokens % x == 0)


def _cut(ranks: bytes, tokens: int, with_ids: bool):
    """Pieces of each document. ``size`` is a piece's length class and ``place``
    its rank among those of that class that its task has cut."""
    unit = _unit(tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, cut_so_far = _tokenizer(ranks), TaskContext.get().partitionId(), Counter()
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                raw, rows = data.tobytes(), []
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    encoded = encode(raw[a:b].decode()) + end
                    for start in range(0, len(encoded), 4 * tokens):
                        piece = encoded[start : start + 4 * tokens]
                        length = len(piece) // 4
                        size = -(-length // unit)
                        rows.append((ids[first + k], start // 4, length, size, zlib.crc32(piece), len(encoded) // 4, piece if with_ids else None, task, cut_so_far[size]))
                        cut_so_far[size] += 1
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = [x.split()[0] for x in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    return cut


def best_pattern(values: np.ndarray, lengths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pieces of most value that fit into ``room``: an unbounded knapsack."""
    price = np.zeros(room + 1)
    price[lengths] = np.maximum(values, 0)
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        total = price[1 : size + 1] + best[size - 1 :: -1][:size]
        last[size] = total.argmax() + 1
        best[size] = total[last[size] - 1]
    counts, size, number = np.zeros(len(lengths), np.int64), room, {int(x): k for k, x in enumerate(lengths)}
    while size > 0 and best[size] > 0:
        if int(last[size]) in number and price[last[size]] > 0:
            counts[number[int(last[size])]] += 1
        size -= int(last[size])
    return float(best[room]), counts


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, room: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, which cover the demand
    with the fewest sequences up to ``gap``: the linear program's solution."""
    patterns = np.diag(room // lengths).astype(float)
    inverse, amount = np.diag(1 / patterns.diagonal()), demand / patterns.diagonal()
    for _ in range(COLUMNS * len(lengths)):
        value, column = best_pattern(inverse.sum(0), lengths, room)
        if value <= 1 + gap:  # dual values divided by this are feasible, which bounds the saving
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        patterns[:, out] = column
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    return patterns, amount


def fill_sequences(histogram: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (length to pieces) and the number of sequences of each, holding
    every piece of ``histogram`` once. Patterns are rounded down; the pieces left,
    fewer than the patterns' own, are filled in by decreasing length."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[int(x)] for x in lengths])
    patterns, amount = solve_patterns(lengths, left.astype(float), room)
    filled: Counter = Counter()
    for column, times in zip(patterns.T.astype(int), np.floor(amount + 1e-6).astype(int)):
        used = column > 0
        times = min(int(times), int((left[used] // column[used]).min()))
        if times > 0:
            left = left - times * column
            filled[tuple(zip(lengths[used].tolist(), column[used].tolist()))] += times
    while left.any():
        space, chosen = room, Counter()
        for k in range(len(lengths) - 1, -1, -1):
            taken = min(int(left[k]), space // int(lengths[k]))
            if taken:
                chosen[int(lengths[k])] += taken
                space -= taken * int(lengths[k])
        times = min(int(left[np.searchsorted(lengths, x)]) // n for x, n in chosen.items())
        for x, n in chosen.items():
            left[np.searchsorted(lengths, x)] -= n * times
        filled[tuple(sorted(chosen.items()))] += times
    return [(dict(pattern), times) for pattern, times in filled.items()]


def _slots(filled: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """For each length and pattern: the ranks it takes, the pieces in a sequence,
    the first sequence and the first piece's slot in it."""
    slots, sequence, taken = [], 0, Counter()
    for pattern, times in filled:
        slot = 0
        for length, count in pattern.items():
            slots.append((length, taken[length], taken[length] + count * times, count, sequence, slot))
            taken[length] += count * times
            slot += count
        sequence += times
    return slots


def default_vocabulary() -> str:
    """The rank file of the byte-level BPE in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of all ``docs`` (integer doc_id, text) and their places in
    sequences of at most ``tokens`` tokens: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset, and the ids themselves (little-endian
    32-bit) if ``with_ids``.

    A document is its text's ids and an end token. It is cut only where it
    exceeds a sequence. A NULL or empty text is the end token alone. Repeated rows
    are packed as often as they occur, and rows without doc_id like any other.
    Other columns are ignored. An empty table gives no pieces.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = file.read()
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_cut(ranks, tokens, with_ids), PIECES)
    pieces = cut_lineage(cut if with_ids else cut.drop("ids"))
    counts = cut_lineage(pieces.groupBy("size", "task").agg(F.count(F.lit(1)).alias("pieces")))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    # One row for each length class at most.
    histogram = {x["size"]: x["pieces"] for x in counts.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(fill_sequences(histogram, tokens // _unit(tokens))), "size int, low long, high long, per_sequence long, sequence long, first_slot long"
    )
    ranked = pieces.join(small_side(firsts), ["size", "task"]).withColumn("rank", F.col("first") + F.col("place"))
    placed = ranked.join(F.broadcast(slots), "size").filter("rank >= low AND rank < high")
    within = F.col("rank") - F.col("low")
    placed = placed.withColumns({
        "sequence_id": F.col("sequence") + F.floor(within / F.col("per_sequence")), "slot": F.col("first_slot") + within % F.col("per_sequence"),
    })
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset, *["ids"] * with_ids)


def pack_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all ``documents`` lies in the training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
