"""Tokenising by segments: each distinct segment of text is encoded once and then looked up.

A tokenizer whose tokens never span the start of a run of white space gives
the same tokens for a text as for its segments one by one.  Words repeat, so a
lookup per segment is many times faster than encoding whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa

# Characters of text split at a time; bounds the memory that segments take.
BLOCK_CHARS = 2_000_000
_TWO_WHITE = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= )")


def blocks(texts: Iterable[str], max_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def spaced(text: str) -> list[str]:
    """The text cut before each space that follows a character other than white space.

    Neither byte-level split patterns nor pieces led by a space mark reach
    across these places.  The first segment can be empty.
    """
    if _TWO_WHITE.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class SegmentTable(dict):
    """What an encoder returns for each segment, in two tiers.

    ``frequent`` segments always stay.  Others are encoded in batches when they
    first appear and are kept until the table has taken in ``max_chars``
    characters of them; then they are dropped and filled in again as needed.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], max_chars: int = 4_000_000):
        super().__init__()
        self.encode, self.max_chars, self.chars, self.frequent = encode, max_chars, 0, {}

    def forget(self) -> None:
        """Give the memory back.  Tasks end with this, since Spark keeps their Python workers for later stages."""
        self.clear()
        self.frequent, self.chars = {}, 0
        pa.default_memory_pool().release_unused()

    def keep(self, frequent: dict) -> None:
        """Set the entries that always stay."""
        self.frequent = frequent
        self.update(frequent)

    def learn(self, segmented: list[list[str]]) -> None:
        """Make sure that every segment of these texts has an entry."""
        wanted = set(chain.from_iterable(segmented))
        if self.chars > self.max_chars:
            self.clear()
            self.update(self.frequent)
            self.chars = 0
        missing = list(wanted.difference(self))
        self.chars += sum(map(len, missing))
        self.update(zip(missing, self.encode(missing)))
