"""Byte-level BPE from a table of ranks, with merges found by a segment tree.

The tree's leaves are the byte positions of a piece of text.  Each holds the
rank of the pair of tokens that begins there, and the root the lowest rank,
leftmost first.  A merge changes the pairs of its live neighbours only, so it
takes a logarithmic number of steps, and long pieces cost little more per byte
than short ones.  Short pieces are many, so their trees advance side by side in
NumPy arrays, one merge of each piece at a time.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm.segments import SegmentTable, blocks, spaced

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = (1 << 63) - 1  # above every rank


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, from a file with a Base64 token and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: its bytes, joined pair by pair, the lowest rank first and the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * size)  # rank << 32 | position
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank << 32 | i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n))  # where the next and the last token begin

    def update(start: int, value: int) -> None:
        at = size + start
        tree[at] = value
        while at > 1:
            value = min(value, tree[at ^ 1])
            at >>= 1
            if tree[at] == value:
                return
            tree[at] = value

    def pair(start: int) -> int:
        """What the leaf of a token holds now."""
        second = after[start]
        rank = ranks.get(piece[start:after[second]]) if second < n else None
        return _NONE if rank is None else rank << 32 | start

    while tree[1] != _NONE:
        left = tree[1] & 0xFFFFFFFF
        right = after[left]
        after[left] = after[right]
        before[after[left]] = left
        update(right, _NONE)
        update(left, pair(left))
        if left:
            update(before[left], pair(before[left]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class ShortPieces:
    """Merges many pieces of up to ``LONGEST`` bytes at once, each in its row of the arrays."""

    LONGEST, ROWS = 64, 2048

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        joined = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(joined))
        self.joined = np.array([joined[pair] for pair in self.pairs.tolist()])

    def _leaf(self, first: np.ndarray, second: np.ndarray, start: np.ndarray) -> np.ndarray:
        """What the leaf at ``start`` holds for these two tokens; -1 stands for no token."""
        pair = first << 32 | second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (second >= 0)
        return np.where(known, self.joined[at] << 32 | start, _NONE)

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        n, lengths = len(pieces), np.array([*map(len, pieces)])
        data = np.frombuffer(b"".join([piece.ljust(size, b"\0") for piece in pieces]), np.uint8).reshape(n, size)
        place = np.arange(size + 1)
        ids = np.full((n, size + 1), -1)
        ids[:, :-1] = np.where(place[:-1] < lengths[:, None], self.byte_ids[data], -1)
        after, before = np.tile(place + 1, (n, 1)), np.tile(place - 1, (n, 1))
        tree = np.empty((n, 2 * size), np.int64)
        tree[:, size:] = self._leaf(ids[:, :-1], ids[:, 1:], place[:-1])
        for level in (size >> i for i in range(1, size.bit_length())):
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(n, level, 2).min(axis=2)
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] < _NONE]):
            rank, left = tree[rows, 1] >> 32, tree[rows, 1] & 0xFFFFFFFF
            right = after[rows, left]
            end = after[rows, right]
            ids[rows, left], ids[rows, right] = rank, -1
            after[rows, left], before[rows, end] = end, left
            last = before[rows, left]
            tree[rows, size + right] = _NONE
            tree[rows, size + left] = self._leaf(rank, ids[rows, end], left)
            has, last = rows[last >= 0], last[last >= 0]
            tree[has, size + last] = self._leaf(ids[has, last], ids[has, after[has, last]], last)
            changed, at = np.r_[rows, rows, has], size + np.r_[right, left, last]
            while at[0] > 1:
                at = at >> 1
                tree[changed, at] = np.minimum(tree[changed, 2 * at], tree[changed, 2 * at + 1])
        packed, ends = ids[ids >= 0].astype(np.int32).tobytes(), 4 * np.cumsum((ids >= 0).sum(axis=1))
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """``(piece, packed ids)`` for every piece, in no set order."""
        by_size: dict[int, list[bytes]] = {}
        for piece in pieces:
            by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for size, group in by_size.items():
            for at in range(0, len(group), self.ROWS):
                part = group[at:at + self.ROWS]
                yield from zip(part, self._merge(part, size))


class Encoder:
    """Encodes whole texts; segments between spaces are encoded once and remembered."""

    def __init__(self, ranks_path: str, pattern: str):
        self.ranks, self.split = read_ranks(ranks_path), regex.compile(pattern).findall
        self.short = ShortPieces(self.ranks)
        self.table = SegmentTable(self._encode, max_chars=4_000_000)

    def _encode(self, segments: list[str]) -> Iterator[bytes]:
        split = [[piece.encode() for piece in self.split(segment)] for segment in segments]
        new = set(chain.from_iterable(split))
        short = [piece for piece in new if piece not in self.ranks and len(piece) <= self.short.LONGEST]
        ids = dict(self.short.merge(short))
        ids |= {piece: array("i", merge(piece, self.ranks)).tobytes() for piece in new.difference(ids)}
        return (b"".join(map(ids.__getitem__, pieces)) for pieces in split)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        segmented = [spaced(text) for text in texts]
        self.table.learn(segmented)
        return [np.frombuffer(b"".join(map(self.table.__getitem__, segments)), np.int32) for segments in segmented]


@lru_cache(maxsize=1)
def _encoder(ranks_path: str, pattern: str) -> Encoder:
    return Encoder(ranks_path, pattern)


@lru_cache(maxsize=1)
def _tokens(ranks_path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_path).items()}


def encode(docs: DataFrame, ranks_path: str, *, pattern: str = SPLIT_PATTERN, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, ids``, the token ids of the whole text as an array of integers.

    Each match of ``pattern`` is encoded by itself; it must not match across a
    space that follows a character other than white space.  Special tokens
    don't exist: their strings are ordinary text.  A null text is encoded as an
    empty one, without ids.  Null ids and repeated rows are kept; other columns
    are ignored; an empty table gives no rows.  Workers read the ranks from the
    same path.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_path, pattern)
        for batch in batches:
            at = 0
            for block in blocks(batch["text"]):
                yield batch[["doc_id"]][at:at + len(block)].assign(ids=encoder.encode(block))
                at += len(block)
        encoder.table.forget()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str, *, ids: str = "ids", to: str = "data") -> DataFrame:
    """The rows with one more column ``to``: the bytes that the ids stand for; null ids give null.

    The bytes of a cut sequence needn't be valid UTF-8.  An unknown id is an
    error.  A column already named ``to`` is replaced; all others are kept.
    """
    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _tokens(ranks_path).__getitem__
        for batch in batches:
            yield pd.Series([None if ids is None else b"".join(map(token, ids.tolist())) for ids in batch],
                            dtype=object)

    return encoded.withColumn(to, joined(ids))
