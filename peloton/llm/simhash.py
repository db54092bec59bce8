"""Near-duplicates by SimHash: 64-bit fingerprints, linked where they differ in few bits.

Two fingerprints that differ in at most ``k`` bits agree in at least one of
``k + 1`` blocks of bits.  Distinct fingerprints are dealt out by block and
joined there by a binary trie.  Each task gives back one link per member of a
group, not all pairs, and the links are joined to components across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm.bit_trie import link
from peloton.llm.components import components
from peloton.session import ensure_checkpoint_dir


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased; words end at the six ASCII white-space characters.  A
    bit is set if it is set in over half of the shingles' XXH64 values, repeats
    included.  Fewer words than a shingle has make one; none give zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8),
                                axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, *, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, bits`` per input row; a null text has no words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(bits=[fingerprint(t, shingle) for t in batch["text"]])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _links(distinct: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """Links ``u, v`` between distinct fingerprints that join all groups within ``max_bits``."""
    width = 64 // (max_bits + 1)
    turned = F.expr(f"shiftleft(bits, block * {width}) | shiftrightunsigned(bits, 64 - block * {width})")
    rows = (distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("block"))
            .select("block", F.when(F.col("block") == 0, F.col("bits")).otherwise(turned).alias("key"))
            .withColumn("head", F.shiftrightunsigned("key", 64 - width)))
    # A block value that very many fingerprints share is split: each pair of its shares meets in one unit.
    crowded = (rows.groupBy("block", "head").agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("shares"))
               .where("shares > 1"))
    own = F.pmod(F.xxhash64("key"), F.col("shares"))
    other = F.explode(F.expr("filter(sequence(0L, shares - 1), s -> s <> own)")).alias("other")
    joined = rows.join(crowded, ["block", "head"], "left")
    units = (joined.where("shares is null").select("block", "head", F.lit(-1).cast("long").alias("unit"), "key")
             .union(joined.where("shares > 1").withColumn("own", own).select("*", other)
                    .select("block", "head", F.expr("least(own, other) * shares + greatest(own, other)"), "key")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        whole = pd.concat(parts)
        whole["apart"] = whole["head"].where(whole["unit"] >= 0, -1)
        for (block, *_), group in whole.groupby(["block", "unit", "apart"]):
            keys = np.sort(group["key"].to_numpy().view(np.uint64))
            label = link(keys, max_bits, width)
            linked = np.flatnonzero(label != np.arange(len(keys)))
            back = np.uint64(block * width)
            bits = (keys >> back | keys << np.uint64(64) - back) if block else keys
            yield pd.DataFrame({"u": bits[linked].view(np.int64), "v": bits[label[linked]].view(np.int64)})

    return units.repartition("block", "head", "unit").mapInPandas(run, "u long, v long")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 3, group_rows: int = 50_000,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, bits, component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints that differ in ``max_bits`` or fewer bits.  Texts without words,
    null ones included, share the fingerprint zero.  Rows with a null id count
    as members but lend no id; a component of only such rows has a null one.
    Repeated rows are kept; other columns are ignored.
    """
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must be from 0 to 15")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle=shingle, doc_id=doc_id, text=text).checkpoint()
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(_links(distinct, max_bits, group_rows)).withColumnRenamed("node", "bits")
    classes = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    lowest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(classes.join(lowest, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def keep_one(docs: DataFrame, **settings) -> DataFrame:
    """The documents with the smallest id of each group of near-duplicates, with all columns.

    Documents without an id stay.
    """
    others = near_duplicates(docs, **settings).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
