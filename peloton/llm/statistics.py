"""Counts that describe a text's structure, and samples of labelled documents to fit models on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
_WINDOW = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What models see of a text's structure: shares and sizes, nothing that depends on its language.
FEATURES = ["log_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_share", "new_word_share",
            "upper_share", "digit_share", "bangs_per_word", "stops_per_word", "bars_per_word", "words_per_line"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found twice or more in the text, first ones included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = sum(codes[i:i + n] * _WINDOW[i] for i in range(window))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(words), bool)
    for i in range(window):
        repeated[order[1:][same] + i] = True
        repeated[order[:-1][same] + i] = True
    return int(repeated.sum())


def describe(text: str) -> tuple[list[int], list[float]]:
    """The values of COUNTS and of FEATURES for one text.

    Words are runs of characters other than the six ASCII white-space
    characters.  A text without words has zero everywhere.
    """
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = len(text) - int(seen[list(SPACES)].sum())
    symbols = int(seen[list(SYMBOLS)].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    twice, repeats, n = len(lines) - len(set(lines)), repeated_words(words), len(words)
    return [n, chars, symbols, twice, repeats], [
        float(np.log1p(n)), chars / n, symbols / n, twice / len(lines), repeats / n, len(set(words)) / n,
        seen[65:91].sum() / chars, seen[48:58].sum() / chars, seen[33] / n, seen[46] / n, seen[124] / n,
        n / len(lines)]


def is_held_out(doc_id: str) -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, columns: list[Column]) -> DataFrame:
    """The given columns and the 0/1 ``label`` of documents to fit on: none held out, ``max_rows`` at most.

    Documents are chosen by a hash of their id.  The chosen ids are few, so they
    are broadcast and other texts stay in place.  Of rows that share an id one is
    kept, chosen by a hash of its columns; tasks drop the others before the shuffle.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
              .groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", F.struct(*columns).alias("row")).join(F.broadcast(chosen), "doc_id")
    return (rows.groupBy("doc_id", "label").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
            .select("label", "row.*"))
