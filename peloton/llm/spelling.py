"""Spelling variants: words one code point apart, found in bidirectional FM-indexes.

A single error lies in one half of a word, so the other half is there exactly.
Words are dealt out by each half they could share with a neighbour.  A task
joins its words with delimiters to one text and indexes it both ways.  A search
matches one half exactly, from the middle outwards, and goes on across the
other half with one error allowed; it keeps suffix-rank intervals, never words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.session import cut_lineage

UNIT = ["first", "half", "held", "asked"]
LETTERS = r"[A-Za-z\u00C0-\u00FF]"


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the sorted suffixes of a text begin: sorted by the first few letters, then by twice as many each time."""
    n, bits = len(text), int(text.max() + 1).bit_length()
    step = 62 // bits
    padded = np.r_[text + 1, np.zeros(step, int)]
    key = np.zeros(n, int)
    for i in range(step):
        key = key << bits | padded[i:i + n]
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, int)
        rank[order] = np.cumsum(np.r_[False, np.diff(key[order]) != 0])
        if rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        step *= 2


class WordIndex:
    """A bidirectional FM-index of distinct words, each between two delimiters.

    A state is a triple of arrays: where the matched string's suffixes begin
    in sorted order, where those of its reverse do, and how many there are.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(f"\n{'\n'.join(words)}\n".encode("utf-32-le"), "<u4")
        self.letters, text = np.unique(text, return_inverse=True)  # the delimiter comes first
        self.word_at = np.cumsum(text == 0) - 1  # the word that begins at each delimiter
        self.order = _suffix_order(text)
        self.counts = [self._occurrences(text, self.order), self._occurrences(text[::-1], _suffix_order(text[::-1]))]
        self.first = np.r_[0, np.cumsum(np.bincount(text))[:-1]]
        self.size = len(text)

    def _occurrences(self, text: np.ndarray, order: np.ndarray) -> np.ndarray:
        """How often each letter comes before each place of the Burrows-Wheeler transform."""
        counts = np.zeros((len(text) + 1, len(self.letters)), np.int32)
        counts[np.arange(1, len(text) + 1), text[order - 1]] = 1
        return np.cumsum(counts, axis=0, out=counts)

    def encode(self, words: list[str], width: int) -> np.ndarray:
        """One row of letter numbers per word, between two delimiters; -1 for letters that the text lacks."""
        padded = "".join([f"\n{word}\n".ljust(width + 2, "\n") for word in words])
        data = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        at = np.minimum(np.searchsorted(self.letters, data), len(self.letters) - 1)
        return np.where(self.letters[at] == data, at, -1).reshape(len(words), -1)

    def _steps(self, state: tuple, right: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each letter put before (or after) the match: its count in the interval and where it begins."""
        near, _, size = state if not right else (state[1], state[0], state[2])
        low = self.counts[right][near]
        return self.counts[right][near + size] - low, self.first + low

    def extend(self, state: tuple, letter: np.ndarray, right: bool) -> tuple:
        """The states after one more letter on the left (or right)."""
        count, begin = self._steps(state, right)
        rows = np.arange(len(letter))
        smaller = np.where(np.arange(count.shape[1]) < letter[:, None], count, 0).sum(axis=1)
        near, far = begin[rows, letter], state[0 if right else 1] + smaller
        size = np.where(letter >= 0, count[rows, letter], 0)
        return (far, near, size) if right else (near, far, size)

    def branch(self, state: tuple, right: bool) -> tuple[np.ndarray, np.ndarray, tuple]:
        """All ways to go on by one letter: ``(row of the state, letter, new state)``; delimiters are none."""
        count, begin = self._steps(state, right)
        far = state[0 if right else 1][:, None] + np.cumsum(count, axis=1) - count
        row, letter = np.nonzero(count)
        row, letter = row[letter > 0], letter[letter > 0]
        near, far, size = begin[row, letter], far[row, letter], count[row, letter]
        return row, letter, (far, near, size) if right else (near, far, size)

    def near(self, words: list[str], exact_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` numbers of words that differ by one replaced or one missing letter.

        The error lies in the second half of the query, or in the first half
        if ``exact_first`` is false.
        """
        if not words:
            return np.zeros(0, int), np.zeros(0, int)
        lengths = np.array([*map(len, words)])
        letters = self.encode(words, lengths.max())
        half = lengths // 2
        # From the middle outwards over the exact half and its delimiter, then back across the other half.
        right = exact_first
        query = np.arange(len(words))
        at, stop = (half, np.full(len(words), -1)) if exact_first else (half + 1, lengths + 2)
        state = (np.zeros(len(words), int), np.zeros(len(words), int), np.full(len(words), self.size))
        step = -1 if exact_first else 1
        done = []
        while len(query):
            state = self.extend(state, letters[query, at], not right)
            at = at + step
            live, over = state[2] > 0, at == stop
            done.append((query[live & over], *(part[live & over] for part in state)))
            query, at, stop, *state = (part[live & ~over] for part in (query, at, stop, *state))
        query, *state = map(np.concatenate, zip(*done))

        step, end = -step, np.where(exact_first, lengths + 1, 0)
        at = (half + 1 if exact_first else half)[query]
        erred, found = np.zeros(len(query), bool), [(query[:0], query[:0])]
        while len(query):
            over = at == end[query]
            sure = erred | over  # only the next letter of the query can follow
            exact = self.extend(state, letters[query, at], right)
            live = exact[2] > 0
            finished = live & over & erred
            found.append((query[finished], exact[0][finished]))
            parts = [(query, at + step, erred, *exact)]
            keep = [live & ~over]
            open_state = tuple(part[~sure] for part in state)
            open_query, open_at = query[~sure], at[~sure]
            parts.append((open_query, open_at + step, np.ones(len(open_query), bool), *open_state))  # one is missing
            keep.append(np.ones(len(open_query), bool))
            row, letter, other = self.branch(open_state, right)
            replaced = letter != letters[open_query, open_at][row]
            parts.append((open_query[row], open_at[row] + step, np.ones(len(row), bool), *other))
            keep.append(replaced)
            query, at, erred, *state = (np.concatenate([column[k] for column, k in zip(columns, keep)])
                                        for columns in zip(*parts))
        query, place = map(np.concatenate, zip(*found))
        word = self.word_at[self.order[place]]
        pairs = np.unique(query * self.size + self.word_at[self.order[place]])
        return pairs // self.size, pairs % self.size


def word_counts(docs: DataFrame, *, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """``word, n`` of the words with enough letters that come up often enough in all texts together.

    Words are unbroken runs of Latin letters, accented ones of U+00C0 to U+00FF
    included, with A-Z in lower case.  Null texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({LETTERS}{{{min_letters},}})"))).alias("word"))
    return (runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # before lower-casing: few distinct runs are left
            .groupBy(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _units(words: DataFrame, unit_words: int) -> DataFrame:
    """Every word once for each half that a neighbour can have in common with it.

    ``holds`` marks words to index and ``asks`` those to look up.  A half that
    more than ``unit_words`` words have is split in shares, and each share's
    words are looked up in every share.
    """
    sides = []
    for first in (True, False):
        # The neighbour to be found is as long as the word asked for, or one letter shorter.
        for longer in (0, 1):
            half = f"((length(word) + {longer}) div 2)"
            kept = f"substring(word, 1, {half})" if first else f"right(word, length(word) + {longer} - {half})"
            size = "length(word) div 2" if first else "length(word) - length(word) div 2"
            rows = words.select("word", "n", F.lit(first).alias("first"), F.expr(kept).alias("half"),
                                F.lit(not longer).alias("asks"))
            sides.append(rows if not longer else rows.where(F.length("half") != F.expr(size)))
    rows = sides[0].union(sides[1]).union(sides[2]).union(sides[3])
    crowded = (rows.groupBy("first", "half").agg(F.ceil(F.count(F.lit(1)) / unit_words).alias("shares"))
               .where("shares > 1"))
    rows = rows.join(crowded, ["first", "half"], "left").fillna(1, ["shares"]).withColumn(
        "own", F.expr("pmod(xxhash64(word), shares)"))
    other = F.explode(F.expr("sequence(0L, shares - 1)")).alias("other")
    held = rows.select("*", other).select("first", "half", F.col("own").alias("held"), F.col("other").alias("asked"),
                                          "word", "n", "shares", F.expr("asks and own = other").alias("asks"),
                                          F.lit(True).alias("holds"))
    asked = rows.where("asks and shares > 1").select("*", other).where("own <> other").select(
        "first", "half", F.col("other").alias("held"), F.col("own").alias("asked"), "word", "n", "shares", "asks",
        F.lit(False).alias("holds"))
    return held.union(asked)


def _block_ends(rows: pd.DataFrame, unit_words: int) -> Iterator[int]:
    """Where to cut sorted rows for one index each: small units share one, shares of a split half never do."""
    unit = rows[UNIT].to_numpy()
    start, first, alone = 0, rows["first"].to_numpy(), rows["shares"].to_numpy() > 1
    for at in np.flatnonzero((unit[1:] != unit[:-1]).any(axis=1)) + 1:
        if at - start >= unit_words or alone[at] or alone[at - 1] or first[at] != first[at - 1]:
            yield at
            start = at


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Both directions of each pair of near words: ``word, near, near_n``."""
    first = bool(rows["first"].iat[0]) if len(rows) else True
    held = rows[rows["holds"]].drop_duplicates("word")
    asked = rows[rows["asks"]]
    words, queries = held["word"].to_numpy(), asked["word"].to_numpy()
    if not len(words) or not len(queries):
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    query, found = WordIndex(words.tolist()).near(queries.tolist(), first)
    a, b, a_n, b_n = queries[query], words[found], asked["n"].to_numpy()[query], held["n"].to_numpy()[found]
    shorter = np.array([len(x) > len(y) for x, y in zip(a, b)], bool)
    if not first:  # a letter missing from a run across the middle is found from both halves
        once = np.array([not y.startswith(x[:len(x) // 2]) for x, y in zip(a, b)], bool)
        a, b, a_n, b_n, shorter = a[once], b[once], a_n[once], b_n[once], shorter[once]
    return pd.DataFrame({"word": np.r_[a, b[shorter]], "near": np.r_[b, a[shorter]],
                         "near_n": np.r_[b_n, a_n[shorter]]})


def near_words(words: DataFrame, *, unit_words: int = 8192) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words (word, n)`` that are one letter apart.

    That letter is inserted, deleted or replaced.  Each pair comes up in both orders.  Words are distinct and not null, and
    have at least two letters.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ends = [0, *_block_ends(rows, unit_words)]
            for start, end in pairwise(ends):
                yield _search(rows[start:end])
            rest = rows[ends[-1]:]
        if rest is not None:
            yield _search(rest)

    units = _units(words, unit_words)
    return (units.repartition(*UNIT).sortWithinPartitions(*UNIT)
            .mapInPandas(run, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, *, ratio: int = 10, unit_words: int = 8192) -> DataFrame:
    """One row per word of ``words (word, n)``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent of the words one letter apart, ties to the
    smallest in code-point order, if it has at least ``ratio`` times the word's
    ``n``; otherwise it is null.  ``root`` follows the forms to the last one.
    ``n_near`` counts the words one letter apart.

    Words are distinct and have at least two letters; rows with a null word are
    left out.  An empty table gives no rows; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = cut_lineage(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    best = near_words(words, unit_words=unit_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_variant = -F.col("best.col1") >= ratio * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.near")).alias("form"),
        F.when(is_variant, -F.col("best.col1")).alias("form_n")))

    # Every form is at least ``ratio`` times as frequent, which bounds the way to the root; each turn doubles the steps.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
