"""Removal of passages that an earlier document has word for word.

A passage of ``2b`` words or more holds a whole one of the blocks of ``b`` words
that its document divides into.  These blocks are the anchors.  Every window of
``b`` words of every document is looked up among them; only around hits are
longer windows compared, which extends the hits to maximal exact repeats.

Lookups travel packed: a few bytes per window, in one row per batch and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm.segments import blocks
from peloton.session import ensure_checkpoint_dir

STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so each has an inverse modulo 2 ** 64
BLOCK_CHARS = 2_000_000
BROADCAST_BYTES = 32 << 20
HOT_SHARE = 2000
LOOKUPS = 1 << 20  # windows that a task looks up at a time


@lru_cache(maxsize=4)
def _powers(step: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, step, np.uint64)], dtype=np.uint64)


def window_codes(codes: np.ndarray, width: int, step: int) -> np.ndarray:
    """A 64-bit code for each run of ``width`` words; equal runs have equal codes."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    size = max(1 << 20, 1 << len(codes).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(codes * _powers(step, size)[:len(codes)], dtype=np.uint64)]
    back = _powers(pow(step, -1, 1 << 64), size)
    return (sums[width:] - sums[:-width]) * back[:len(codes) - width + 1]


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers with their bytes grouped by place, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _pack(ids: np.ndarray, doc: np.ndarray, place: np.ndarray, codes: np.ndarray) -> tuple[bytes, ...]:
    """Windows in order of document and place: document ids, windows of each, gaps between places, and codes."""
    own, first = np.unique(doc, return_index=True)
    gaps = np.diff(place, prepend=0)
    gaps[first] = place[first]
    return ids[own].tobytes(), _planes(np.diff(np.r_[first, len(doc)])), _planes(gaps), _planes(codes)


def _unpack(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id, place and code of each window of packed rows."""
    ids, places = [], []
    for own, counts, gaps, _ in rows:
        count, total = _unplanes(counts), np.cumsum(_unplanes(gaps), dtype=np.int64)
        ids.append(np.repeat(np.frombuffer(own, np.int64), count))
        places.append(total - np.repeat(np.r_[0, total[np.cumsum(count)[:-1] - 1]], count))
    return np.concatenate(ids), np.concatenate(places), np.concatenate([_unplanes(row[3]) for row in rows])


def _lookups(docs: DataFrame, block: int, n_buckets: int) -> DataFrame:
    """Every window of ``block`` words, packed by bucket; anchors are also packed on their own, as ``kind`` 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, at = batch["doc_id"].to_numpy(np.int64), 0
            for texts in blocks(batch["text"], BLOCK_CHARS):
                words = [text.encode().split() for text in texts]
                sizes = np.array([len(w) for w in words])
                codes = window_codes(word_codes([w for own in words for w in own]), block, STEPS[0])
                del words
                doc = np.repeat(np.arange(len(texts)), sizes)
                place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                inside = np.flatnonzero(place[:len(codes)] + block <= sizes[doc[:len(codes)]])
                codes, doc, place = codes[inside], doc[inside], place[inside]
                bucket = ((codes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.uint32)
                order = np.argsort(bucket.astype(np.uint16) if n_buckets <= 1 << 16 else bucket, kind="stable")
                codes, doc, place = codes[order].astype(np.uint32), doc[order], place[order]
                edges = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
                rows = []
                for b in np.flatnonzero(edges[1:] > edges[:-1]):
                    part = slice(edges[b], edges[b + 1])
                    window = doc[part], place[part], codes[part]
                    anchor = window[1] % block == 0
                    if anchor.any():
                        rows.append((int(b), 0, *_pack(ids[at:], *(values[anchor] for values in window))))
                    rows.append((int(b), 1, *_pack(ids[at:], *window)))
                yield pd.DataFrame(rows, columns=["bucket", "kind", "ids", "counts", "gaps", "codes"])
                at += len(texts)

    return docs.mapInPandas(run, "bucket int, kind int, ids binary, counts binary, gaps binary, codes binary")


class _Anchors:
    """The anchors of one bucket, and which of them windows of other documents have.

    Holds one entry per anchor code, however many documents share it.
    """

    def __init__(self, block: int):
        self.block = block
        self.codes = np.zeros(0, np.uint32)
        self.low = self.high = np.zeros(0, np.int64)  # smallest and largest id of a document with this anchor
        self.shared = np.zeros(0, bool)
        self.waiting: list[np.ndarray] = []

    def add(self, rows: list[tuple]) -> None:
        ids, _, codes = _unpack(rows)
        codes, low, high = np.r_[self.codes, codes], np.r_[self.low, ids], np.r_[self.high, ids]
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        self.codes = codes[starts]
        self.low, self.high = np.minimum.reduceat(low[order], starts), np.maximum.reduceat(high[order], starts)
        self.shared = self.low < self.high

    def look_up(self, rows: list[tuple]) -> pd.DataFrame:
        """Windows that are an anchor of another document; a document's own anchors wait for :meth:`rest`."""
        ids, place, codes = _unpack(rows)
        if not len(self.codes):
            return self._cells(ids[:0], place[:0])
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = np.flatnonzero(self.codes[at] == codes)
        ids, cell, at = ids[known], place[known] // self.block, at[known]
        self.shared[at[self.low[at] != ids]] = True
        found = self.shared[at]
        self.waiting.append(np.unique(np.stack([at[~found], ids[~found], cell[~found]]), axis=1))
        return self._cells(ids[found], cell[found])

    def rest(self) -> pd.DataFrame:
        at, ids, cell = np.concatenate([np.zeros((3, 0), np.int64), *self.waiting], axis=1)
        found = self.shared[at]
        return self._cells(ids[found], cell[found])

    @staticmethod
    def _cells(ids: np.ndarray, cell: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": ids, "part": cell // 64,
                             "bits": np.left_shift(np.int64(1), cell % 64)}).drop_duplicates()


def _anchored(lookups: DataFrame, block: int) -> DataFrame:
    """Which blocks of each document hold a window found as an anchor: ``doc_id, part, bits``, 64 blocks a part.

    A task reads a bucket's anchors first and then its lookups, a bounded
    number at a time, so a passage that very many documents share takes no more memory.
    """
    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, list[tuple]]]:
        """Rows of one bucket and kind, with about ``LOOKUPS`` windows at most."""
        key, held, size = None, [], 0
        for batch in batches:
            for bucket, kind, *row in batch.itertuples(index=False):
                if held and ((bucket, kind) != key or size > LOOKUPS):
                    yield *key, held
                    held, size = [], 0
                key = bucket, kind
                held.append(row)
                size += len(row[3]) // 4
        if held:
            yield *key, held

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, anchors = None, _Anchors(block)
        for bucket, kind, rows in groups(batches):
            if bucket != current:
                yield anchors.rest()
                current, anchors = bucket, _Anchors(block)
            if kind == 0:
                anchors.add(rows)
            else:
                yield anchors.look_up(rows)
        yield anchors.rest()

    return (lookups.repartition("bucket").sortWithinPartitions("bucket", "kind")
            .mapInPandas(run, "doc_id long, part long, bits long")
            .groupBy("doc_id", "part").agg(F.bit_or("bits").alias("bits")))


def _set_bits(parts, size: int) -> np.ndarray:
    """A list of ``(part, bits)`` as one boolean array."""
    out = np.zeros((size + 63) // 64, np.uint64)
    for part in parts:
        out[part["part"]] = np.int64(part["bits"]).view(np.uint64)
    return np.unpackbits(out.view(np.uint8), bitorder="little")[:size].astype(bool)


def _attach(docs: DataFrame, marks: DataFrame, on: list[str], how: str, name: str = "_parts") -> DataFrame:
    """Join each document with its bit lists; they are broadcast only if they have been found small."""
    by_doc = marks.groupBy(*on).agg(F.collect_list(F.struct("part", "bits")).alias(name)).checkpoint()
    rows, parts = by_doc.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(name)), F.lit(0))).first()
    return docs.join(F.broadcast(by_doc) if 80 * rows + 40 * parts < BROADCAST_BYTES else by_doc, on, how)


def _long_windows(candidates: DataFrame, block: int, width: int) -> DataFrame:
    """Windows of ``width`` words around anchored blocks: ``a, b, doc_id, mark, start``; ``a, b`` is their code."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes = word_codes(row.text.encode().split())
                n = len(codes) - width + 1
                if n < 1:
                    continue
                near = _set_bits(row.parts, len(codes) // block + 2)
                near[:-1] |= near[1:]  # a window may begin in the block before
                start = np.flatnonzero(np.repeat(near, block)[:n])
                a, b = (window_codes(codes, width, step)[start].view(np.int64) for step in STEPS)
                yield pd.DataFrame({"a": a, "b": b, "doc_id": row.doc_id, "mark": row.mark, "start": start})

    return candidates.mapInPandas(run, "a long, b long, doc_id long, mark long, start long")


def _later(windows: DataFrame) -> DataFrame:
    """The windows that a document with a smaller id has too.

    Codes with over a ``HOT_SHARE``-th of all windows can't be more than that in number, so they
    are looked up by broadcast; their windows then spread over all tasks of the join for the rest.
    """
    earliest = (windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                              F.count(F.lit(1)).alias("n"))
                .where("first < last").drop("last").checkpoint())
    total = earliest.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = F.col("n") * HOT_SHARE > total
    marked = windows.join(F.broadcast(earliest.where(hot).select("a", "b", F.col("first").alias("hot"))),
                          ["a", "b"], "left")
    spread = marked.withColumn("a", F.when(F.col("hot").isNull(), F.col("a")).otherwise(F.xxhash64("doc_id", "start")))
    return (spread.join(earliest.where(~hot).select("a", "b", "first"), ["a", "b"], "left")
            .where(F.col("doc_id") > F.coalesce("hot", "first")))


def remove_repeats(docs: DataFrame, *, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, kept``.

    A word goes if a window of ``width`` words that covers it also starts in a
    document with a smaller id.  All windows are judged on the texts as given.
    ``kept`` holds the other words, joined by single spaces.  Words end at the
    six ASCII white-space characters.

    Ids are integers.  A null text has no words.  Rows with a null id keep all
    words and take none from others; rows that share an id take none from each
    other.  Repeated rows are kept; other columns are ignored.
    """
    marked = _with_repeats(docs, width, doc_id, text)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([_cut(*row, width) for row in zip(batch["text"], batch["_copy"], batch["_parts"])],
                               columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return (marked.select(F.col("_id").alias("doc_id"), F.col("_text").alias("text"), "_copy", "_parts")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string"))


def cut_repeats(docs: DataFrame, *, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated passages, with all columns.

    Texts without any stay as they are; documents of which nothing is left go.
    Columns may have any names.
    """
    names = docs.columns
    own = {name.lower(): f"c{i}" for i, name in enumerate(names)}
    docs, doc_id, text = docs.toDF(*own.values()), own[doc_id.lower()], own[text.lower()]

    @F.pandas_udf("string")
    def kept(texts: pd.Series, copies: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([_cut(*row, width)[2] for row in zip(texts, copies, parts)])

    marked = _with_repeats(docs, width, doc_id, text)
    touched = F.col("_copy").isNotNull() | F.col("_parts").isNotNull()
    return (marked.where(~touched).select(docs.columns)
            .union(marked.where(touched).withColumn(text, kept("_text", "_copy", "_parts")).where(F.col(text) != "")
                   .select(docs.columns)).toDF(*names))


def _cut(text: str, copy, parts, width: int) -> tuple[int, int, str]:
    """Words of a text, how many of them go, and the others; ``copy`` marks a copy of an earlier text."""
    words = text.encode().split()
    n, gone = len(words), 0
    if copy is not None and n >= width:
        words, gone = [], n
    elif parts is not None and n >= width:
        starts = np.flatnonzero(_set_bits(parts, n))
        change = np.zeros(n + 1, int)
        change[starts] += 1
        change[starts + width] -= 1
        covered = np.cumsum(change)[:n] > 0
        words, gone = [w for w, c in zip(words, covered.tolist()) if not c], int(covered.sum())
    return n, gone, b" ".join(words).decode()


def _with_repeats(docs: DataFrame, width: int, doc_id: str, text: str) -> DataFrame:
    """Add ``_id`` and ``_text``, ``_copy`` for later copies and ``_parts``: starts of repeated windows."""
    if width < 2:
        raise ValueError("width must be at least 2")
    spark, block = docs.sparkSession, width // 2
    ensure_checkpoint_dir(spark)
    rows = (docs.withColumn("_id", F.col(doc_id).cast("long"))
            .withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("_mark", F.xxhash64(text)))

    # Exact copies of an earlier text: all their windows start there too.  Only the first copy goes on.
    digests = rows.where("_id is not null").select("_id", "_mark", F.md5("_text").alias("digest"),
                                                   F.length("_text").alias("chars")).checkpoint()
    first = digests.groupBy("digest").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = (digests.join(first, "digest").where("_id > first")
              .select("_id", "_mark", F.lit(0).alias("part"), F.lit(0).alias("bits")).distinct())
    marked = _attach(rows, copies, ["_id", "_mark"], "left", "_copy")
    single = (marked.where("_copy is null and _id is not null")
              .select(F.col("_id").alias("doc_id"), F.col("_mark").alias("mark"), F.col("_text").alias("text")))

    chars = digests.agg(F.coalesce(F.sum("chars"), F.lit(0))).first()[0]
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // 8_000_000)
    anchored = _anchored(_lookups(single.select("doc_id", "text"), block, n_buckets), block)
    windows = _long_windows(_attach(single, anchored, ["doc_id"], "inner", "parts"), block, width)
    repeated = (_later(windows)
                .select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "start")
                .groupBy("_id", "_mark", F.expr("start div 64").alias("part"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(start % 64 as int))")).alias("bits")))

    return _attach(marked, repeated, ["_id", "_mark"], "left")
