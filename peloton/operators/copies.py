"""Copies of whole rows, found by a hash so that rows without copies stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.operators.profile import q
from peloton.session import cut_lineage

# Hashes sent to every task at most, some 100 MB there.  With more of them rows are shuffled.
MAX_SENT = 2_000_000


def distinct_rows(df: DataFrame, copies: str = "copies", max_sent: int = MAX_SENT) -> DataFrame:
    """Every distinct row once, with the number of rows that are equal to it in every column.

    Only hashes are shuffled to find rows that may have copies; those rows
    alone are then compared in full.
    """
    columns = [q(name) for name in df.columns]
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))

    if repeated.count() > max_sent:
        return counted(df)
    sent = F.broadcast(repeated)
    single = hashed.join(sent, "_hash", "left_anti").select(*columns, F.lit(1).cast("long").alias(copies))
    return single.unionByName(counted(hashed.join(sent, "_hash", "left_semi")))
