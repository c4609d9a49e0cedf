"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut by the split pattern; each distinct piece is encoded once, many
at a time, as rows of padded matrices of similar length.  In every round each
row merges its leftmost pair of the lowest rank, so that ids equal those of a
piece-by-piece encoder.  Vocabularies are read, never trained.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from hydrospark.llm.words import mix, text_slices
from hydrospark.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text without two white characters in a row has a piece boundary before each space.
DOUBLE_SPACE = regex.compile(r"\s\s")
NONE = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
#: Pieces of more bytes are merged one by one with a heap instead of in a matrix.
WIDEST = 256
#: Encoded words and pieces kept between batches; a store is emptied when it is full.
KEPT = 500_000


class Vocabulary:
    """Token ranks with a hash table of the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        pairs = {(ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = pairs
        self.mask = (1 << max(4, (4 * len(pairs)).bit_length())) - 1
        self.keys = np.full(self.mask + 1, EMPTY)
        self.values = np.full(self.mask + 1, NONE, np.int32)
        keys, values = np.array([*pairs], np.uint64), np.array([*pairs.values()], np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) & np.uint64(self.mask)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair; NONE where the pair doesn't merge or a side is padding (-1)."""
        keys = (left.astype(np.int64).view(np.uint64) << np.uint64(32)) | (right.astype(np.int64).view(np.uint64) & np.uint64(2**32 - 1))
        keys[(left < 0) | (right < 0)] = EMPTY
        slots = self._slots(keys)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            seen = self.keys[slots[open_]]
            open_ = open_[(seen != keys[open_]) & (seen != EMPTY)]
        return np.where((self.keys[slots] == keys) & (keys != EMPTY), self.values[slots], NONE)

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        found = {piece: self._packed([self.ranks[piece]]) for piece in pieces if piece in self.ranks}
        buckets: dict[int, list[bytes]] = {}
        for piece in pieces:
            if len(piece) > WIDEST and piece not in found:
                found[piece] = self._packed(self._merge_long(piece))
            elif piece and piece not in found:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for size, same in buckets.items():
            rows = max(1, (1 << 20) >> size)
            for at in range(0, len(same), rows):
                self._merge_rows(same[at : at + rows], found)
        return found

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return np.fromiter(ids, "<u4").tobytes()

    def _merge_rows(self, pieces: list[bytes], found: dict[bytes, bytes]) -> None:
        lengths = np.array([len(piece) for piece in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        which = np.arange(len(pieces))
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(which):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            lowest = ranks[np.arange(len(ids)), best] if ranks.shape[1] else np.full(len(ids), NONE)
            done = lowest == NONE
            if done.any():
                packed, wide = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
                for at, (row, size) in enumerate(zip(which[done].tolist(), (ids[done] >= 0).sum(1).tolist(), strict=True)):
                    found[pieces[row]] = packed[at * wide : at * wide + 4 * size]
                which, ids, ranks, best, lowest = which[~done], ids[~done], ranks[~done], best[~done], lowest[~done]
                if not len(which):
                    break
            row = np.arange(len(ids))
            ids[row, best] = lowest
            keep = np.ones(ids.shape, bool)
            keep[row, best + 1] = False  # each row loses one element, so the rest is a matrix again
            ids = ids[keep].reshape(len(ids), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(ids), -1)
            for place in (best - 1, best):
                some = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                ranks[some, place[some]] = self.pair_ranks(ids[some, place[some]], ids[some, place[some] + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of (rank, place)."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rank = lambda at: self.pairs.get((ids[at] << 32) | ids[after[at]]) if after[at] >= 0 else None
        heap = [(found, at) for at in range(len(ids)) if (found := rank(at)) is not None]
        heapq.heapify(heap)
        while heap:
            lowest, at = heapq.heappop(heap)
            if ids[at] < 0 or rank(at) != lowest:
                continue  # an end of this pair has been merged meanwhile
            gone = after[at]
            ids[at], after[at], ids[gone] = lowest, after[gone], -1
            if after[at] >= 0:
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0 and (found := rank(place)) is not None:
                    heapq.heappush(heap, (found, place))
        return [token for token in ids if token >= 0]


@lru_cache(1)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """A vocabulary from the content of a file of base64 tokens and ranks."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token})


@lru_cache(1)
def encoder(rank_file: bytes) -> Encoder:
    """The encoder of this process, which a worker keeps from task to task."""
    return Encoder(vocabulary(rank_file))


class Encoder:
    """Encodes texts, keeping the ids of the words and pieces it has met."""

    def __init__(self, words: Vocabulary):
        self.vocabulary = words
        self.pattern = regex.compile(PATTERN)
        self.kept: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        # A piece may begin with a space but holds no other beside a solid character. So a word and the
        # single space before it are split alike anywhere, and each distinct word is split only once.
        cut = [[text] if DOUBLE_SPACE.search(text) else text.split(" ") for text in texts]
        self.kept = {} if len(self.kept) > KEPT else self.kept
        self.pieces = {} if len(self.pieces) > KEPT else self.pieces
        kept = self.kept
        new = [*{word for words in cut for word in words[1:] if word not in kept}]
        split = [self.pattern.findall(" " + word) for word in new]
        first = [self.pattern.findall(words[0]) for words in cut]
        self._learn({piece for group in (split, first) for some in group for piece in some})
        join = lambda some: b"".join([self.pieces[piece] for piece in some])
        kept.update(zip(new, map(join, split), strict=True))
        return [join(start) + b"".join([kept[word] for word in words[1:]]) for start, words in zip(first, cut, strict=True)]

    def _learn(self, pieces: set[str]) -> None:
        new = [*pieces.difference(self.pieces)]
        raw = [piece.encode() for piece in new]
        ids = self.vocabulary.encode_pieces(raw)
        self.pieces.update(zip(new, [ids[piece] for piece in raw], strict=True))


def encode_and_decode(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key column, ``ids`` (array of int) and ``decoded`` (the text got back from them).

    A null or empty text has no ids and decodes to an empty text.
    """
    return _encoded(docs, rank_file, key, text, "ids array<int>, decoded string", lambda ids, decoded: [
        pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())), pa.array([x.decode() for x in decoded], pa.string())])


def digest_tokens(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As :func:`encode_and_decode`, with token counts and SHA-256 digests of ids and decoded bytes in place of both."""
    digests = lambda values: pa.array([hashlib.sha256(value).hexdigest() for value in values], pa.string())
    return _encoded(docs, rank_file, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, decoded: [
        pa.array([len(x) // 4 for x in ids], pa.int64()), digests(ids), digests(decoded)])


def _encoded(docs: DataFrame, rank_file: bytes, key: str, text: str, columns: str, result) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(rank_file)  # one vocabulary file, whose size does not follow the data
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    names = [key, *(part.split()[0] for part in columns.split(", "))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(ranks.value)
        token = words.vocabulary.tokens.__getitem__
        for batch in text_slices(batches):
            ids = words.encode([text or "" for text in batch.column(1).to_pylist()])
            decoded = [b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), *result(ids, decoded)], names)

    return rows.mapInArrow(encode, f"`{key}` {rows.schema[key].dataType.simpleString()}, {columns}")
