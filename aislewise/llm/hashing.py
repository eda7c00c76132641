"""Vectorised word and shingle hashes over Arrow string columns.

The operators that compare word sequences work on 64-bit hashes. Words are the
runs between ASCII white space (``\\x20``, ``\\x09``-``\\x0D``); A-Z count as a-z.
A whole column is hashed at once with numpy, a few megabytes at a time, so the
cost per character stays far below that of splitting strings in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Kinds of bytes for ``word_hashes``: 0 separates, and a change of kind ends a word.
WORDS = (~SPACE).astype(np.uint8)
LINES = (np.arange(256) != 10).astype(np.uint8)
WORDS_AND_SIGNS = WORDS.copy()
WORDS_AND_SIGNS[[x for x in range(33, 128) if not chr(x).isalnum()]] = 2
SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _FOLDED_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: One odd multiplier for each place of a word in a shingle.
_PLACES = _random.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over the word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:length]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes in slices of whole texts: the row of a slice's
    first text, the bytes, and the texts' offsets in them. NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    # The buffers are read where they are: a batch of long texts takes much memory.
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    # Spark keeps Python workers for later tasks, and Arrow would keep the memory of earlier batches.
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS, fold: bool = True, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and for each text the index of
    its first word (with the total at the end). ``fold``: A-Z count as a-z.
    ``stem``: only so many leading bytes of a word count, if not 0."""
    hashes, starts = placed_hashes(data, offsets, kinds, fold, stem)
    return hashes, np.searchsorted(starts, offsets, "left")


def placed_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS, fold: bool = True, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and where they start. A long text
    is read in parts of SLICE_BYTES, so that it takes memory for its words only."""
    sums, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    open_word = None  # where the last part's final word starts, if it goes on
    for first in range(0, len(data), SLICE_BYTES):
        part = data[first : first + SLICE_BYTES]
        inside = offsets[np.searchsorted(offsets, first) : np.searchsorted(offsets, first + len(part), "right")] - first
        kind = np.zeros(len(part) + 2, np.uint8)
        kind[1:-1] = kinds[part]
        cut = kind[1:] != kind[:-1]
        cut[inside] = True
        begin, end = np.flatnonzero(cut & (kind[1:] > 0)), np.flatnonzero(cut & (kind[:-1] > 0))
        goes_on = first > 0 and kind[1] > 0 and kinds[data[first - 1]] == kind[1] and not (len(inside) and inside[0] == 0)
        if stem:
            end = np.minimum(end, begin + stem)
            if goes_on:
                end[0] = min(int(end[0]), max(0, stem - first + open_word))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[part] * _power_table(_BASE, len(part)), out=total[1:])
        found = (total[end] - total[begin]) * _power_table(_BASE_INVERSE, len(part))[begin]
        if goes_on:
            sums[-1][-1:] += found[:1] * np.uint64(pow(_BASE, first - open_word, 1 << 64))
            found, begin = found[1:], begin[1:]
        if len(begin):
            open_word = first + int(begin[-1])
            sums.append(found)
            starts.append(begin + first)
    return mix(np.concatenate(sums)), np.concatenate(starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order. A text with
    fewer words has one shingle, its whole sequence; one without words none."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        total += words[place : place + len(total)] * _PLACES[place]
    return mix(total)


def column_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text of a column, the hashes of its shingles in order."""
    for _, data, offsets in text_slices(column):
        words, firsts = word_hashes(data, offsets)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield shingle_hashes(words[a:b], size)
