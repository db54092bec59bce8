"""Alignment of two tokenizers' tokens over the same bytes, by merging many documents in lockstep.

One NumPy state vector holds, for every document of a batch, how many tokens of
each tokenizer it has passed.  A step links each document's two current tokens
and moves past the one that ends first, or past both where they end together,
which cuts the text into groups.  Documents that are done leave the vector.
Long documents are dealt out in stretches that begin where no token of either
tokenizer reaches across, so that a few of them don't hold up the rest.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm import sentencepiece_model as spm
from peloton.llm.packing import byte_level_core
from peloton.llm.segments import SegmentTable, blocks, spaced
from peloton.session import cut_lineage

STRETCH = 64  # segments that a lane of the state vector takes on


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray,
             n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts between two lists of tokens: ``(a index, b index, both end here)`` of each link.

    ``a_ends`` and ``b_ends`` rise strictly.  Lane ``i`` starts at tokens
    ``a[i]`` and ``b[i]`` and is done where ``n_tokens[i]`` tokens of the first
    kind are passed; both kinds must end together there.  Links come out in
    the order of the text.
    """
    lane = np.flatnonzero(n_tokens)
    a, b, stop = a[lane], b[lane], (a + n_tokens)[lane]
    links = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        if (done := a == stop).any():
            a, b, stop = a[~done], b[~done], stop[~done]
    if not links:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
    first, second, cut = map(np.concatenate, zip(*links))
    order = np.argsort(first + second, kind="stable")  # this sum rises along the text
    return first[order], second[order], cut[order]


class TokenPair:
    """Two tokenizers with the bytes of their tokens, and the ids that each gives for a segment of text."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        with open(byte_level_path, encoding="utf-8") as file:
            self.first = byte_level_core(json.load(file))
        model = spm.read_model(pieces_path)
        if self.first is None or not spm.splits_at_spaces(model):
            raise ValueError("no token of either kind may reach across a space after another character")
        self.second = spm.segment_processor(model)
        self.first_bytes = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        self.second_bytes = [bytes([int(piece.piece[3:-1], 16)]) if piece.type == piece.BYTE
                             else piece.piece.replace(spm.SPACE, " ").encode() for piece in model.pieces]
        self.lengths = [np.array([*map(len, tokens)]) for tokens in (self.first_bytes, self.second_bytes)]
        self.names = [f"{i}{mark}" for i in range(len(self.first_bytes)) for mark in ",|"]
        self.names += [f"{i}{mark}" for i in range(len(self.second_bytes)) for mark in ",;"]
        self.table = SegmentTable(self._encode, max_chars=4_000_000)

    def _encode(self, segments: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Per segment: packed ids of each kind; None where the tokens don't spell it out."""
        first, second = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        for at in range(0, len(segments), 4096):
            part = segments[at:at + 4096]
            for segment, b in zip(part, self.second.encode(part, num_threads=1)):
                a, raw = self.first.encode_ordinary(segment), segment.encode()
                same = b"".join(map(first, a)) == raw == b"".join(map(second, b))
                yield (array("I", a).tobytes(), array("I", b).tobytes()) if same else None

    def _lanes(self, segments: list[str]) -> list[tuple[bytes, bytes]]:
        """A text's packed tokens in stretches; none if any of its tokens don't spell it out."""
        found = [*map(self.table.__getitem__, segments)]
        if None in found:
            return []
        return [tuple(map(b"".join, zip(*found[at:at + STRETCH]))) for at in range(0, len(found), STRETCH)]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """``(n_a, n_b, n_groups, n_links, groups, pairs, counts)`` of each text."""
        segmented = [spaced(" " + text) if text else [] for text in texts]
        self.table.learn(segmented)
        by_text = [self._lanes(segments) for segments in segmented]
        lanes = [*chain.from_iterable(by_text)]
        a_ids, b_ids = (np.frombuffer(b"".join([lane[kind] for lane in lanes]), "<u4").astype(int) for kind in (0, 1))
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a_ids, b_ids)))
        sizes = np.array([[len(one) // 4, len(two) // 4] for one, two in lanes], int).reshape(-1, 2)
        starts = np.r_[[[0, 0]], np.cumsum(sizes, axis=0)]
        a, b, cut = lockstep(a_ends, b_ends, *starts[:-1].T, sizes[:, 0])

        names = self._group_names(a_ids, b_ids, a, b, cut)
        n_cuts = np.r_[0, np.cumsum(cut)]
        pairs = a_ids[a] << 32 | b_ids[b]
        edges = starts[[0, *accumulate(map(len, by_text))]]
        links = np.searchsorted(a, edges[:, 0])
        for (first, last), ((a_0, b_0), (a_1, b_1)) in zip(pairwise(links.tolist()), pairwise(edges.tolist())):
            groups = "".join(map(self.names.__getitem__, names[a_0 + b_0:a_1 + b_1].tolist()))[:-1]
            yield (a_1 - a_0, b_1 - b_0, n_cuts[last] - n_cuts[first], last - first, groups,
                   *np.unique(pairs[first:last], return_counts=True))

    def _group_names(self, a_ids, b_ids, a, b, cut) -> np.ndarray:
        """Places in ``names`` of all tokens, group by group, the first tokenizer's before the second's."""
        group = np.cumsum(cut) - cut
        ends = np.flatnonzero(cut)
        a_last, b_last = a[ends], b[ends]
        a_group, b_group = np.empty(len(a_ids), int), np.empty(len(b_ids), int)
        a_group[a], b_group[b] = group, group
        a_place, b_place = np.arange(len(a_ids)), np.arange(len(b_ids))
        out = np.empty(len(a_ids) + len(b_ids), int)
        out[a_place + np.r_[-1, b_last][a_group] + 1] = 2 * a_ids + (a_place == a_last[a_group])
        out[b_place + a_last[b_group] + 1] = 2 * (len(self.first_bytes) + b_ids) + (b_place == b_last[b_group])
        return out


@lru_cache(maxsize=1)
def _token_pair(byte_level_path: str, pieces_path: str) -> TokenPair:
    return TokenPair(byte_level_path, pieces_path)


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, *, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a SentencePiece model (B) overlap in each text.

    One row per input row: ``doc_id, n_a, n_b, n_groups, n_links, groups,
    pairs, counts``.  Both encode the text with a space before it, without
    special tokens.  Places where tokens of both end cut the text into groups;
    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``.  Tokens that share a byte
    are linked; ``pairs`` holds the distinct linked ids as ``a << 32 | b`` and
    ``counts`` how many links each has.

    Null and empty texts, and those that the tokens of either don't spell out
    byte by byte, have no tokens: zeros, an empty text and empty lists.  Null
    ids and repeated rows are kept; other columns are ignored; an empty table
    gives no rows.  Workers read both files from the same paths.
    """
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "counts"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _token_pair(byte_level_path, pieces_path)
        for batch in batches:
            at = 0
            for block in blocks(batch["text"]):
                found = pd.DataFrame(both.align(block), columns=columns)
                found.insert(0, "doc_id", batch["doc_id"][at:at + len(block)].to_numpy())
                at += len(block)
                yield found
        both.table.forget()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, "
                                 "n_groups long, n_links long, groups string, pairs array<long>, counts array<long>")


def score_links(aligned: DataFrame, *, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace ``pairs, counts`` by how common each row's links are in the whole table.

    ``n_best`` counts the links whose pair of ids has the most links of all
    pairs with the same B id, ties included; ``count_sum`` adds up the number
    of links that each link's pair has in the table.  Rows without links have
    zeros.  Other columns and repeated rows are kept.

    The most common pairs, ``broadcast_rows`` at most, are broadcast and looked
    up in place; only links of rarer pairs are shuffled.
    """
    rows = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = (rows.select("_row", F.explode(F.arrays_zip("pairs", "counts")).alias("link"))
             .select("_row", F.col("link.pairs").alias("pair"), F.col("link.counts").alias("n")))
    totals = cut_lineage(links.groupBy("pair").agg(F.sum("n").alias("total")))
    second = F.expr("pair & 4294967295")
    highest = totals.groupBy(second.alias("b")).agg(F.max("total").alias("highest"))
    totals = cut_lineage(totals.withColumn("b", second).join(highest, "b")
                         .select("pair", "total", (F.col("total") == F.col("highest")).alias("best")))

    # Pairs are common if their total is at least ``least``, a power of two that leaves few enough of them.
    sizes = totals.groupBy(F.floor(F.log2("total")).alias("size")).count().orderBy(F.desc("size")).collect()
    taken = [*accumulate(size["count"] for size in sizes)]
    fit = sum(n <= broadcast_rows for n in taken)
    least = F.lit(2 ** sizes[fit - 1]["size"] if fit else 2 ** 62)
    common = F.broadcast(totals.where(F.col("total") >= least))
    scored = links.join(common, "pair")
    if fit < len(sizes):
        rare = totals.where(F.col("total") < least)
        scored = scored.union(links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair")
                              .select(scored.columns))
    sums = scored.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    zero = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    kept = [name for name in aligned.columns if name not in ("pairs", "counts")]
    return rows.join(sums, "_row", "left").select(*kept, *zero)
