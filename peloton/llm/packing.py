"""Packing token sequences: vector bin packing with the dot-product rule.

A sequence has room for so many tokens, segments and loss-bearing tokens.  The
next piece to place is, among those that fit all three limits, the one whose
needs have the largest dot product with the room left.  Where none fits whole,
the best one is cut, so sequences fill up exactly.

Each Spark partition packs its own documents as they stream by, with a pool of
fixed size to choose from.  Nothing is shuffled, and at most one sequence per
partition stays short.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peloton.llm.segments import blocks

# Unicode's White_Space characters, where the byte-level split pattern can begin a new word.
_WHITE = "\t-\r \x85\xa0  -     　"
_RUNS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TWO_WHITE = re.compile(r"\s\s")
_BARE = "\ud800"  # marks a segment without a space before it; no text from Spark can hold it


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_core(spec: dict) -> tiktoken.Encoding | None:
    """The same byte-pair encoder run by tiktoken, which takes a quarter of the time on short segments.

    That is possible where a token's id is its rank among the merges, and where
    text is split by the usual byte-level pattern.
    """
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if (spec["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel"
            or not split.get("use_regex", True) or split["add_prefix_space"] or model["ignore_merges"]):
        return None
    joined = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if [model["vocab"].get(a + b) for a, b in joined] != list(range(256, 256 + len(joined))):
        return None
    byte = _byte_of()
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if i < 256 + len(joined)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _SegmentIds(dict):
    """Packed ids by segment, encoded when first asked for; emptied when ``max_chars`` have come in."""

    def __init__(self, encode, max_chars: int = 5_000_000):
        super().__init__()
        self.encode, self.max_chars, self.chars = encode, max_chars, 0

    def forget(self) -> None:
        self.clear()
        self.chars = 0

    def __missing__(self, segment: str) -> bytes:
        if self.chars > self.max_chars:
            self.forget()
        self.chars += len(segment)
        ids = self[segment] = array("I", self.encode(segment[1:] if segment[:1] == _BARE else " " + segment)).tobytes()
        return ids


class TextEncoder:
    """Whole texts to packed ids (little-endian unsigned 32-bit numbers), as the tokenizer file gives them.

    Texts that hold one of the file's added tokens go through the tokenizers
    library whole, as do all texts where the encoder can't work by segment.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        core = byte_level_core(spec)
        self.ids_of = core and _SegmentIds(core.encode_ordinary)
        self.added = [token["content"] for token in spec["added_tokens"]]

    def _segments(self, text: str) -> list[str]:
        """Segments by their white space; the space before one is left out, its absence is marked."""
        if _TWO_WHITE.search(text):
            return [s[1:] if s[0] == " " else _BARE + s for s in _RUNS.findall(text)]
        first, *rest = text.split(" ")
        return [_BARE + first, *rest]

    def encode(self, text: str) -> bytes:
        if self.ids_of is None or any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.ids_of.__getitem__, self._segments(text)))


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


class Packer:
    """Packs documents into sequences; pieces come out as ``(document, start, length, sequence, offset)``.

    A document is ``(key, n_tokens, n_prompt)``; the tokens after its first
    ``n_prompt`` ones bear loss.  A short sequence is cut into ones whose
    lengths are powers of two, which need no padding.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, pool: int = 256):
        if min(max_tokens, max_segments, max_loss) < 1:
            raise ValueError("limits must be at least 1")
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.needs = np.zeros((pool, 3))
        self.waiting: list[tuple] = []  # (document, start)
        self.sequences = 0

    def _put(self, i: int, document: tuple, start: int) -> None:
        _, n, prompt = document
        self.needs[i] = n - start, 1, n - max(start, prompt) if n > prompt else 0
        self.waiting[i:i + 1] = [(document, start)]

    def _take(self, i: int, room: np.ndarray) -> tuple | None:
        """As much of a waiting piece as there is room for."""
        document, start = self.waiting[i]
        _, n, prompt = document
        length = int(min(n - start, room[0], max(prompt - start, 0) + room[2]))
        if length < 1:
            return None
        room -= length, 1, max(0, start + length - max(start, prompt))
        if start + length < n:
            self._put(i, document, start + length)
        else:
            last = len(self.waiting) - 1
            self.needs[i] = self.needs[last]
            self.waiting[i] = self.waiting[last]
            self.waiting.pop()
        return document, start, length

    def _next(self) -> Iterator[tuple]:
        """Fill one sequence from the pool."""
        room, pieces = self.limits.copy(), []
        while self.waiting and room[0] >= 1 and room[1] >= 1:
            needs = self.needs[:len(self.waiting)]
            score = needs @ (room / self.limits ** 2)
            fits = (needs <= room).all(axis=1)
            piece = self._take(int(np.argmax(np.where(fits, score, -1) if fits.any() else score)), room)
            if piece is None:
                break
            pieces.append(piece)
        return self._close(pieces)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        left = sum(length for *_, length in pieces)
        size = offset = 0
        for document, start, length in pieces:
            while length:
                if not size:
                    size = left if left == self.limits[0] else 1 << left.bit_length() - 1
                part = min(length, size - offset)
                yield document, start, part, self.sequences, offset
                start, length, offset, left = start + part, length - part, offset + part, left - part
                if offset == size:
                    self.sequences, size, offset = self.sequences + 1, 0, 0

    def add(self, document: tuple) -> Iterator[tuple]:
        if document[1] < 1:
            return
        self._put(len(self.waiting), document, 0)
        while len(self.waiting) == len(self.needs) or self.needs[len(self.waiting) - 1, 0] >= self.limits[0]:
            yield from self._next()
            if not self.waiting:
                break

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._next()


def pack_documents(docs: DataFrame, tokenizer_path: str, *, end_id: int = 0, max_tokens: int = 1024,
                   max_segments: int = 256, max_loss: int = 1024, n_prompt: str | None = None,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into sequences.

    One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset``.  ``ids`` are packed as little-endian unsigned 32-bit numbers, and
    ``start`` counts the document's ids before the piece.  ``n_prompt`` names a
    column with the number of leading ids that bear no loss; without it only a
    document's first id, which nothing predicts, bears none.

    A null text is empty: its one id is ``end_id``.  A null ``n_prompt`` is 0.
    Null ids and repeated rows are packed like any other; other columns are
    ignored; an empty table gives no rows.  Workers read the tokenizer from the
    same path.
    """
    end = np.array([end_id], "<u4").tobytes()
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = _encoder(tokenizer_path), Packer(max_tokens, max_segments, max_loss)
        first = TaskContext.get().partitionId() << 40

        def rows(pieces: Iterator[tuple]) -> Iterator[tuple]:
            for ((key, ids), n, _), start, length, sequence, offset in pieces:
                yield key, start, length, ids[4 * start:4 * (start + length)], n, first + sequence, offset

        for batch in batches:
            documents = zip(batch["doc_id"], batch["n_prompt"])
            for block in blocks(batch["text"]):
                found: list[tuple] = []
                for ids, (key, prompt) in zip(map(encoder.encode, block), documents):
                    ids += end
                    found += rows(packer.add(((key, ids), len(ids) // 4, prompt)))
                yield pd.DataFrame(found, columns=columns)
        yield pd.DataFrame(rows(packer.finish()), columns=columns)
        if encoder.ids_of is not None:
            encoder.ids_of.forget()  # Spark keeps this Python worker for later stages

    prompt = F.coalesce(F.col(n_prompt).cast("int"), F.lit(0)) if n_prompt else F.lit(1)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                         prompt.alias("n_prompt"))
    return source.mapInPandas(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, start long, "
                                   "length long, ids binary, doc_tokens long, sequence_id long, offset long")
