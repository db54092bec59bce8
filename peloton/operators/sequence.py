"""Dense, order-preserving row numbers without a single-partition sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Here rows are first grouped into *buckets* that are monotone in
the sort order (for example season and a range of sheet row numbers, or the
high bits of a hash).  Only the per-bucket counts (one small row per bucket)
are prefix-summed; each bucket is then numbered in its own task and shifted
by its offset.  The result is exact, deterministic and independent of how
the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sheet row numbers per bucket.  All rows of a bucket go to one task, so small ones spread evenly over the tasks.
ROW_BUCKET = 1 << 14
# Hash bits kept for hash buckets: 2^20 buckets at most.
HASH_SHIFT = 44


def dense_ids(df: DataFrame, order_by: list[Column], bucket: Column,
              id_col: str = "id", start: int | Column = 1, counts: DataFrame | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_by``.

    ``bucket`` must be non-decreasing along ``order_by`` (a coarse prefix of
    the order).  Rows still tied after ``order_by`` are numbered
    consecutively in an arbitrary order.  ``counts`` (``_bucket, _n``) spares
    counting ``df`` where the rows per bucket can be had more cheaply.
    """
    b = df.withColumn("_bucket", bucket)
    if counts is None:
        counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (b.join(offsets, "_bucket")
             .withColumn(id_col, (F.row_number().over(within) + F.col("_offset") - 1
                                  + start_col).cast("bigint"))
             .drop("_bucket", "_offset"))


def sheet_bucket(season: str = "season", source_row: str = "source_row") -> Column:
    """Bucket monotone in (season, source_row): season and a block of row numbers."""
    return F.struct(F.col(season).alias("s"),
                    F.floor(F.col(source_row) / ROW_BUCKET).alias("b"))


def row_hash(df: DataFrame, seed: int, cols: list[str] | None = None) -> Column:
    """Seeded 64-bit hash of a row's values (repeatable across runs and layouts)."""
    cols = cols or df.columns
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def first_k_by_hash(df: DataFrame, k: int | Column, seed: int,
                    cols: list[str] | None = None, flag: str = "selected") -> DataFrame:
    """Flag exactly ``min(k, n)`` rows chosen by a seeded hash of their values.

    Rows are ordered by (hash, values); the first ``k`` are flagged.  Copies
    of one row tie and may land on either side of the cut.
    """
    cols = cols or df.columns
    h = row_hash(df, seed, cols)
    hashed = df.withColumn("_h", h)
    numbered = dense_ids(hashed, [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols],
                         F.shiftright(F.col("_h"), HASH_SHIFT), id_col="_pos")
    k_col = k if isinstance(k, Column) else F.lit(k)
    return numbered.withColumn(flag, F.col("_pos") <= k_col).drop("_h", "_pos")
