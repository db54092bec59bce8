"""Season points, the rider-by-race matrix and multi-season history features.

History counts back over the *seasons present in the data* by default: the
season index is the dense rank of the distinct seasons, so a missing year
(there is no 2013 sheet) is skipped.  Totals are taken over all raw result
rows before any join or filter, with null points counted as 0, so a rider
who raced without scoring has a total of 0 while a rider who did not race
has no total at all.

All lags come from one window over the per-(rider, season) totals, which
are far fewer than result rows and bounded per rider by the number of
seasons; a hot rider therefore never concentrates result rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def points_by_race(results: DataFrame) -> DataFrame:
    """Sum of points per (season, race_name, rider); all-null groups give 0."""
    return (results.where(F.col("race_name").isNotNull() & F.col("rider").isNotNull())
            .groupBy("season", "race_name", "rider")
            .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points")))


def season_totals(results: DataFrame, value: str = "points") -> DataFrame:
    """Sum of ``value`` per (season, rider) over rows with a race name; nulls as 0.

    Equal to the row sums of the rider-by-race matrix, without pivoting.
    """
    return (results.where(F.col("race_name").isNotNull() & F.col("rider").isNotNull())
            .groupBy("season", "rider")
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("points")))


# Cells of the matrix that a task holds at a time.
MATRIX_CELLS = 2_000_000


def points_matrix(results: DataFrame, season: int, races: list[str]) -> DataFrame:
    """One row per rider, one column per race of ``season``; null where absent.

    ``races`` fixes the columns (bounded metadata: races of one season).  Riders
    are grouped with the races that they rode only, and widened a few at a time.
    """
    per_race = points_by_race(results.where(F.col("season") == season))
    riders = per_race.groupBy("rider").agg(F.collect_list(F.struct("race_name", "points")).alias("cells"))
    names = ["rider", *races]
    step = max(1, MATRIX_CELLS // len(names))

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                race, points = part["cells"].flatten().flatten()
                column = pc.index_in(race, pa.array(races, race.type)).fill_null(-1).to_numpy()
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["cells"]).to_numpy())
                known = column >= 0
                values, absent = np.zeros((len(races), part.num_rows)), np.ones((len(races), part.num_rows), bool)
                values[column[known], row[known]] = points.to_numpy(zero_copy_only=False)[known]
                absent[column[known], row[known]] = False
                yield pa.RecordBatch.from_arrays(
                    [part["rider"], *(pa.array(v, mask=m) for v, m in zip(values, absent))], names)

    return riders.mapInArrow(widen, T.StructType(
        [riders.schema["rider"], *(T.StructField(race, T.DoubleType()) for race in races)]))


def season_index(results: DataFrame) -> DataFrame:
    """(season, season_idx): dense rank of the distinct seasons present.

    The input to the window is one row per season, a bounded handful.
    """
    seasons = results.where(F.col("season").isNotNull()).select("season").distinct()
    return seasons.withColumn("season_idx", F.row_number().over(Window.orderBy("season")))


def season_list(results: DataFrame) -> list[int]:
    """Sorted distinct seasons present (bounded metadata: one value per season)."""
    return sorted(r[0] for r in results.where(F.col("season").isNotNull())
                  .select("season").distinct().collect())


def position_of(seasons: list[int], col: str = "season") -> Column:
    """1-based position of a season among ``seasons``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(int(s)) for s in seasons]), F.col(col))
    return F.when(pos > 0, pos.cast("int"))


def lagged_totals(totals: DataFrame, lags: int = 3, step_col: str = "season_idx",
                  value: str = "points") -> DataFrame:
    """For each (rider, step) with a total, the totals at step-1 .. step-lags.

    A lag is null when the rider has no total at that step.
    """
    w = Window.partitionBy("rider").orderBy(step_col)
    cols = []
    for j in range(1, lags + 1):
        lag_w = w.rangeBetween(-j, -j)
        present = F.count(F.lit(1)).over(lag_w) > 0
        cols.append(F.when(present, F.sum(value).over(lag_w)).alias(f"sumres_{j}"))
    return totals.select("rider", step_col, *cols)


def history_features(results: DataFrame, lags: int = 3, by: str = "position",
                     require_all: bool = True, value: str = "points",
                     seasons: list[int] | None = None) -> DataFrame:
    """Add ``sumres_1..lags``: the rider's totals in each of the previous seasons.

    ``by='position'`` steps over the seasons present (their sorted list is
    collected once, a handful of values, and mapped to positions with a
    literal array, so no join is needed); ``by='calendar'`` steps over
    calendar years, so a missing year yields no total.  With
    ``require_all`` rows lacking any lag are dropped (inner-join
    semantics).  ``seasons`` overrides the season list when ``results``
    holds only part of the data (for example a subset of riders).
    """
    if by == "position":
        seasons = seasons if seasons is not None else season_list(results)
        step = position_of(seasons)
    elif by == "calendar":
        step = F.col("season")
    else:
        raise ValueError("by must be 'position' or 'calendar'")
    totals = season_totals(results, value).withColumn("_step", step)
    lagged = lagged_totals(totals, lags, "_step")
    rows = results.withColumn("_step", step)
    if require_all:
        complete = F.lit(True)
        for j in range(1, lags + 1):
            complete = complete & F.col(f"sumres_{j}").isNotNull()
        lagged = lagged.where(complete)
        rows = rows.where(F.col("_step") > lags) if by == "position" else rows
        how = "inner"
    else:
        how = "left"
    return rows.join(lagged, ["rider", "_step"], how).drop("_step")


def join_season_total(results: DataFrame, target_season: int, total_season: int) -> DataFrame:
    """Target-season rows with the rider's total from ``total_season``.

    Riders without a row in the total season disappear (inner join).
    """
    totals = season_totals(results.where(F.col("season") == total_season)).select(
        "rider", F.col("points").alias("season_total"))
    return results.where(F.col("season") == target_season).join(totals, "rider", "inner")
