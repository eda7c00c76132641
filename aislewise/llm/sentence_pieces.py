"""Encoding texts by merge-type SentencePiece vocabularies, and decoding them.

A text starts as a run of characters. An agenda holds all adjacent pairs of symbols
that together are a piece of the vocabulary, the best score first and then the
leftmost. The pair at its top is merged, and the new symbol's pairs join the
agenda, until none is left. No piece of such a vocabulary holds a space after
another character, so texts are merged word by word. The agendas of all new words
of an Arrow batch are worked off side by side, and the result is checked against
the sentencepiece library before it is used.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aislewise.llm.hashing import text_slices

#: What stands for a space in pieces.
SPACE = "▁"
#: Words whose ids a task keeps for its next texts, and how long such a word may be.
CACHED_WORDS, SHORT = 300_000, 64
NEVER = np.iinfo(np.int32).max


class PieceEncoder:
    """Ids of texts as little-endian 32-bit numbers."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        named = {self.library.id_to_piece(k): k for k in range(self.library.get_piece_size())}
        self.bytes = [named.get(f"<0x{k:02X}>") for k in range(256)]
        if None in self.bytes:
            raise ValueError("the vocabulary has no pieces for single bytes")
        special = lambda k: self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k)
        self.pieces = {piece: k for piece, k in named.items() if not special(k)}
        scores = {piece: self.library.get_score(k) for piece, k in self.pieces.items()}
        order = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.splits = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Numbers symbols by piece id, and lists the pairs that make a piece."""
        unlisted = sorted({c for piece in self.pieces for c in piece} - self.pieces.keys())
        self.unlisted = dict(enumerate(unlisted, self.library.get_piece_size()))
        self.symbols = self.pieces | {x: k for k, x in self.unlisted.items()}
        rows = [
            (self.symbols[piece[:k]] << 32 | self.symbols[piece[k:]], self.ranks[piece], number)
            for piece, number in self.pieces.items() for k in range(1, len(piece)) if piece[:k] in self.symbols and piece[k:] in self.symbols
        ]
        self.pair, self.pair_rank, self.pair_piece = np.array(sorted(rows) + [(1 << 62, NEVER, 0)], np.int64).T.copy()
        # Characters outside the vocabulary get numbers below -1, by which they are found again.
        self.characters = -2 - np.arange(sys.maxunicode + 1)
        for x in self.symbols:
            if len(x) == 1:
                self.characters[ord(x)] = self.symbols[x]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs. A symbol below 0 makes no pair."""
        key = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.pair, key)
        place[(self.pair[np.minimum(place, len(self.pair) - 1)] != key) | (left < 0) | (right < 0)] = len(self.pair) - 1
        return self.pair_rank[place], self.pair_piece[place]

    def merged_words(self, words: list[str]) -> list[bytes]:
        """The ids of short runs of characters, about equally long. Row by row,
        ``agenda`` has the rank of each pair of neighbours."""
        lengths = np.array([len(x) for x in words])
        width = int(lengths.max()) + 2
        row, columns = np.arange(len(words)), np.arange(width)
        symbols = np.full((len(words), width), -1, np.int64)
        symbols[columns < lengths[:, None]] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        agenda, merged = (x.reshape(len(words), -1) for x in self._pairs(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()))
        while len(row):
            at = agenda.argmin(1)
            going = agenda[np.arange(len(row)), at] < NEVER
            if not going.all():  # words that are done leave
                row, at, agenda, merged = row[going], at[going], agenda[going], merged[going]
            if not len(row):
                break
            each, own = np.arange(len(row)), symbols[row]
            own[each, at + 1] = merged[each, at]
            moved = np.minimum(columns + (columns >= at[:, None]), width - 1)
            own = np.take_along_axis(own, moved, 1)
            agenda, merged = (np.take_along_axis(x, moved[:, :-1].clip(max=width - 2), 1) for x in (agenda, merged))
            agenda[each, at], merged[each, at] = self._pairs(own[each, at], own[each, at + 1])
            has_left = np.flatnonzero(at)
            before = at[has_left] - 1
            agenda[has_left, before], merged[has_left, before] = self._pairs(own[has_left, before], own[has_left, before + 1])
            symbols[row] = own
        lengths = (symbols != -1).sum(1).tolist()
        plain = ((symbols < self.library.get_piece_size()) & (symbols >= -1)).all(1).tolist()
        ids = symbols.astype("<u4")
        return [ids[k, :n].tobytes() if simple else self._ids(symbols[k, :n].tolist()) for k, (n, simple) in enumerate(zip(lengths, plain))]

    def merged(self, text: str) -> bytes:
        """The ids of one run of characters of any length. Its agenda is a heap, in
        which pairs stay that are out of date."""
        ranks, symbols = self.ranks, list(text)
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda = []

        def propose(left: int, right: int) -> None:
            both = symbols[left] + symbols[right]
            if both in ranks:
                heapq.heappush(agenda, (ranks[both], left, right, len(both)))

        for k in range(len(symbols) - 1):
            propose(k, k + 1)
        while agenda:
            _, left, right, length = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return self._ids([self.symbols.get(x) if x in self.symbols else -2 - ord(x) for x in symbols if x])

    def _ids(self, symbols: list[int]) -> bytes:
        """A character that is no piece is written as its bytes."""
        ids: list[int] = []
        for symbol in symbols:
            if 0 <= symbol < self.library.get_piece_size():
                ids.append(symbol)
            else:
                ids.extend([self.bytes[x] for x in (chr(-2 - symbol) if symbol < 0 else self.unlisted[symbol]).encode()])
        return np.array(ids, "<u4").tobytes()

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that aren't known yet, each compared with the library's."""
        words.sort(key=len)
        found, first = {}, 0
        while first < len(words) and len(words[first]) <= SHORT:
            longest = max(8, len(words[first]) * 5 // 4)
            last = next((k for k in range(first, len(words)) if len(words[k]) > longest), len(words))
            found.update(zip(words[first:last], self.merged_words(words[first:last])))
            first = last
        found.update({x: self.merged(x) for x in words[first:]})
        # The library puts a space before each text, if the vocabulary asks for it.
        prefix = self.library.normalize("a")[:-1]
        checked = [x for x in words if x != prefix]
        expected = self.library.encode([x.removeprefix(prefix) for x in checked], num_threads=1)
        if b"".join([found[x] for x in checked]) != np.array(list(chain.from_iterable(expected)), "<u4").tobytes():
            wrong = next(x for x, ids in zip(checked, expected) if found[x] != np.array(ids, "<u4").tobytes())
            raise ValueError(f"the library encodes {wrong[:100]!r} in another way")
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with begin and end ids."""
        begin, end = (np.array([x], "<u4").tobytes() for x in (self.library.bos_id(), self.library.eos_id()))
        normal = [self.library.normalize(x) for x in texts]
        parts = [self.words.findall(x) if self.splits else [x] * bool(x) for x in normal]
        new = self._new_words(list({x for words in parts for x in words if x not in self.known}))
        self.known.update(new)
        encoded = [b"".join([begin, *[self.known[x] for x in words], end]) for words in parts]
        full = len(self.known) > CACHED_WORDS
        for word in new:
            if full or len(word) > SHORT:
                del self.known[word]
        return encoded


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """Kept by a Python worker for its next tasks, with the words it knows."""
    return PieceEncoder(model)


def _encode(model: bytes, with_ids: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                raw = data.tobytes()
                encoded = encoder([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
                ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in encoded]
                decoded = encoder.library.decode([x.tolist() for x in ids], num_threads=1)
                digests, counts = [sha256(x).hexdigest() for x in encoded], [len(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(ids)), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded, pa.string()), pa.array(ids if with_ids else [None] * len(ids), pa.list_(pa.int32()))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded", "ids"],
                )

    return encode


def default_model() -> str:
    """The merge-type model in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str | None = None, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit numbers),
    decoded (the text that the ids stand for) and, if ``with_ids``, the ids, for
    every row of ``docs`` (doc_id, text). Begin and end ids count.

    ``model`` is the path of a merge-type SentencePiece model whose vocabulary has
    pieces for single bytes; it is read once and sent to the tasks. A ValueError
    tells of a word that the library encodes in another way. NULL and empty texts
    have the begin and end ids only. Repeated rows are encoded alike, and rows
    without doc_id like any other. Other columns are ignored.
    """
    with open(model or default_model(), "rb") as file:
        content = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(_encode(content, with_ids), f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded string, ids array<int>")
    return encoded if with_ids else encoded.drop("ids")


def encode_pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the piece ids of all ``documents`` and of the texts decoded from
    them."""
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
