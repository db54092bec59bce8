"""Elo-style form ratings from placings within stages, updated once per period.

Within a stage every finisher is compared with the rest of the field: the
actual score is the share of other finishers placed behind (ties count
half), and the expected score is the Elo expectation against the mean
rating of the other finishers.  This field-average form keeps the work
linear in the stage's field instead of emitting every pair of riders.
Ratings are frozen during a period; each rider's changes over the period
are summed and applied at its end.  Periods run in order, and each
period's ratings are checkpointed so the lineage stays one period long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peloton.session import cut_lineage

STAGE_KEY = ["stage"]


def stage_id() -> Column:
    """A stage's race, address and date as one digest of 16 bytes, so that shuffles carry no long texts; null if one is."""
    texts = [F.col(c) for c in ("race_url", "stage_url", "date_raw")]
    return F.unhex(F.md5(F.concat(*(part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), t)))))


def actual_scores(finishers: DataFrame, period_col: str) -> DataFrame:
    """Per finisher: stage field size and the share of the field placed behind (ties half).

    These do not depend on ratings, so they are computed once for all
    periods.  Field size comes from an aggregate per stage and the number of
    better-placed riders from counts per (stage, position), whose running
    sum walks only the distinct places of a stage; both are joined back, so
    even a huge stage is never gathered into one task.
    """
    field = finishers.groupBy(*STAGE_KEY).agg(F.count(F.lit(1)).alias("n"))
    places = finishers.groupBy(*STAGE_KEY, "position").agg(F.count(F.lit(1)).alias("equal"))
    before = Window.partitionBy(*STAGE_KEY).orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("better", F.coalesce(F.sum("equal").over(before), F.lit(0)))
    worse = F.col("n") - F.col("better") - F.col("equal")
    return (finishers.join(field, STAGE_KEY).join(places, STAGE_KEY + ["position"])
            .where(F.col("n") >= 2)
            .select(period_col, "rider", *STAGE_KEY, "n",
                    ((worse + 0.5 * (F.col("equal") - 1)) / (F.col("n") - 1)).alias("actual")))


def stage_deltas(scored: DataFrame, ratings: DataFrame, k: float, initial: float) -> DataFrame:
    """(rider, delta, stages): summed rating changes of one period's finishers.

    The expected score compares a rider with the mean rating of the rest of
    the stage's field; the stage's rating sum is an aggregate joined back.
    """
    r = scored.join(ratings, "rider", "left").withColumn("rating", F.coalesce("rating", F.lit(initial)))
    sums = r.groupBy(*STAGE_KEY).agg(F.sum("rating").alias("sum_r"))
    others = (F.col("sum_r") - F.col("rating")) / (F.col("n") - 1)
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (others - F.col("rating")) / 400.0))
    return (r.join(sums, STAGE_KEY).groupBy("rider")
             .agg(F.sum(F.lit(k) * (F.col("actual") - expected)).alias("delta"),
                  F.count(F.lit(1)).alias("stages")))


def elo_ratings(finishers: DataFrame, periods: list, period_col: str = "season",
                k: float = 32.0, initial: float = 1500.0) -> DataFrame:
    """(season, rider, stages, rating_before, rating_after) for every rider active per period.

    ``finishers`` holds rider, position, the stage key and ``period_col``;
    ``periods`` is the ordered list of periods (a bounded handful).  Actual
    scores are computed once; each period's result is checkpointed and a
    rider's current rating is the latest ``rating_after`` so far.
    """
    spark = finishers.sparkSession
    scored = cut_lineage(actual_scores(finishers, period_col))
    steps: list[DataFrame] = []
    ratings = spark.createDataFrame([], "rider string, rating double")
    for p in periods:
        deltas = stage_deltas(scored.where(F.col(period_col) == p), ratings, k, initial)
        step = cut_lineage(
            deltas.join(ratings, "rider", "left")
                  .select(F.lit(p).alias(period_col), "rider", "stages",
                          F.coalesce("rating", F.lit(initial)).alias("rating_before"),
                          (F.coalesce("rating", F.lit(initial)) + F.col("delta")).alias("rating_after")))
        steps.append(step)
        history = reduce(DataFrame.unionByName, steps)
        ratings = history.groupBy("rider").agg(F.max_by("rating_after", period_col).alias("rating"))
    return reduce(DataFrame.unionByName, steps)
