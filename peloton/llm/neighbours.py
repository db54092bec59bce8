"""Nearest neighbours by inner product: few stable projections, a kd-tree and a chi-square stopping test.

Vectors get one more component that makes them equally long, so that the
largest inner product is the smallest distance.  Gaussian projections to a few
dimensions keep distances up to a factor with a known chi-square distribution.
Each block of rows has a kd-tree over its projections.  A query looks at
leaves from the nearest on, compares their vectors exactly, and stops once a
better one is unlikely to be left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
LEAF_ROWS = 128


def chi_square_tail(x: np.ndarray, freedom: int) -> np.ndarray:
    """Probability that a chi-square variable with an even number of degrees of freedom exceeds ``x``."""
    half = np.minimum(x / 2, 700.0)
    return np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(freedom // 2))


class ProjectedTree:
    """A block of vectors, ordered by the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 11):
        self.map = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        self.longest = longest
        scaled = vectors / longest  # so that 32 bits hold them, whatever their size
        rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))
        points = scaled @ self.map[:-1] + rest[:, None] * self.map[-1]
        leaves, todo = [], [np.argsort(ids, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            axis = int(np.argmax(np.ptp(points[rows], axis=0)))
            order = np.argsort(points[rows, axis], kind="stable")
            todo += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])
        self.ends = np.cumsum([len(rows) for rows in leaves])
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.rough = ids[order], vectors[order], scaled[order].astype(np.float32)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, miss: float) -> Iterator[tuple]:
        """``(query, ids, scores)`` of the ``k`` best rows for each query, leaving out rows with its own id."""
        scaled = queries / self.longest
        projected = scaled @ self.map[:-1]
        gaps = np.maximum(0, np.maximum(self.low - projected[:, None], projected[:, None] - self.high))
        bounds = (gaps ** 2).sum(axis=2)
        order = np.argsort(bounds, axis=1)
        scores = np.full((len(queries), len(self.ids)), -np.inf, np.float32)
        rough, square = scaled.astype(np.float32), (scaled ** 2).sum(axis=1)
        active, seen, n = np.arange(len(queries)), 0, len(self.ends)
        take = min(k + 1, len(self.ids))  # a query's own row may be among them
        while len(active):
            until = min(n, max(2 * seen, 4))
            visits = np.zeros((len(active), n), bool)
            np.put_along_axis(visits, order[active, seen:until], True, axis=1)
            for leaf in np.flatnonzero(visits.any(axis=0)):
                rows = slice(self.ends[leaf - 1] if leaf else 0, self.ends[leaf])
                who = active[visits[:, leaf]]
                scores[who, rows] = rough[who] @ self.rough[rows].T
            seen = until
            if seen == n:
                break
            worst = -np.partition(-scores[active], take - 1, axis=1)[:, take - 1]
            distance = np.maximum(square[active] + 1 - 2.0 * worst, 1e-9)
            ahead = bounds[active, order[active, seen]]
            active = active[chi_square_tail(ahead / distance, PROJECTIONS) > miss]
        for i, query in enumerate(queries):
            cut = -np.partition(-scores[i], take - 1)[take - 1]
            near = np.flatnonzero((scores[i] >= cut - 1e-5 * math.sqrt(square[i]))
                                  & np.isfinite(scores[i]) & (self.ids != own[i]))
            # Added up from the first component to the last: equal vectors get equal scores wherever they lie.
            exact = np.cumsum(self.vectors[near] * query, axis=1)[:, -1]
            best = np.lexsort([self.ids[near], -exact])[:k]
            yield own[i], self.ids[near][best], exact[best]


def nearest(vectors: DataFrame, is_query: str, *, k: int = 20, miss: float = 0.05, block_rows: int = 65_536,
            vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where the SQL condition ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    id; fewer than ``k`` rows where there are fewer candidates.  ``miss`` is the
    chance, for each block, that a better row is left when the search stops.

    Rows whose id or vector is null, and vectors that are empty, all zero or
    hold null or non-finite components, take no part.  Vectors of another
    length than the query's are no candidates, nor are rows with its id.  Rows
    with one id count once.  Other columns are ignored.  Every row is indexed, in blocks of about
    ``block_rows``; the queries pass by each block in turn.
    """
    spark = vectors.sparkSession
    rows = (vectors.withColumn("_query", F.coalesce(F.expr(is_query), F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"),
                    F.col("_query").alias("query"))
            .where("vec_id is not null and size(v) > 0 and exists(v, x -> x <> 0) and "
                   "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(1, math.ceil(n / block_rows), min(parallel, n // 8192))
    blocks = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"), F.lit(0).alias("asks"),
                         F.size("v").alias("width"), "vec_id", "v")
    asked = rows.where("query").select(F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")), F.lit(1),
                                       F.size("v"), "vec_id", "v")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # In each partition the rows of a block and width come first, then the queries for them.
        held: dict[tuple, list | ProjectedTree] = {}
        for batch in batches:
            for (block, width, asks), part in batch.groupby(["block", "width", "asks"]):
                ids, values = part["vec_id"].to_numpy(), np.stack(part["v"])
                if not asks:
                    if (block, width) not in held:
                        held = {(block, width): []}
                    held[block, width].append((ids, values))
                elif (block, width) in held:
                    tree = held[block, width]
                    if isinstance(tree, list):
                        known, rows_of = map(np.concatenate, zip(*tree))
                        known, one = np.unique(known, return_index=True)
                        tree = held[block, width] = ProjectedTree(known, rows_of[one], longest)
                    for at in range(0, len(ids), 128):
                        found = list(tree.search(ids[at:at + 128], values[at:at + 128], k, miss))
                        yield pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                                            "vec_id": np.concatenate([f[1] for f in found]),
                                            "score": np.concatenate([f[2] for f in found])})

    found = (blocks.union(asked).repartition(n_blocks, "block").sortWithinPartitions("block", "width", "asks")
             .mapInPandas(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
