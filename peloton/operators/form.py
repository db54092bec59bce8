"""Stages, riders' form, teams and specialities, from the result sheets.

Inputs carry ``season`` beside the sheet's columns.  Copies of a sheet row
(same ``source_file`` and ``source_row``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peloton.functions import position, race_date, time_seconds

STAGE = ["season", "race_name", "stage_name", "date_raw"]
SHEET_ROW = ["source_file", "source_row"]


def starts(results: DataFrame, *columns: str) -> DataFrame:
    """One copy of each sheet row, with ``columns`` only."""
    wanted = dict.fromkeys([*SHEET_ROW, *columns])
    return results.select(*wanted).dropDuplicates(SHEET_ROW)


def score_in_season(stages: DataFrame, value: str, score: str) -> DataFrame:
    """Add the share of the season's other stages with a smaller ``value``; null where that is null.

    Ranks come from the counts of distinct values, which stay few however many stages there are.
    """
    counts = stages.where(F.col(value).isNotNull()).groupBy("season", value).agg(F.count(F.lit(1)).alias("_c"))
    season = Window.partitionBy("season")
    below = F.coalesce(F.sum("_c").over(season.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("_c").over(season) - 1
    scores = counts.select("season", value, F.when(others > 0, below / others).otherwise(0.0).alias(score))
    return stages.join(scores, ["season", value], "left")


def stages(results: DataFrame) -> DataFrame:
    """One row per stage: ``n_starts, gap_spread, abandon_share, time_trial``.

    ``gap_spread`` is the distance between the quartiles of the finishers'
    gaps to the winner, in seconds.  Classifications, which have no length,
    and rows without a full stage name are left out.
    """
    place = position()
    gap = F.when(place == 1, F.lit(0)).when(place.isNotNull(), time_seconds())
    rows = starts(results, *STAGE, "rank_raw", "time_raw", "length_raw", "stage_type").where(
        " AND ".join(f"{c} IS NOT NULL" for c in STAGE))
    started = F.count_if(F.col("rank_raw").isNull() | (F.col("rank_raw") != "DNS"))
    # Gaps are whole seconds, so a stage has few distinct ones.
    quartiles = F.percentile(gap, F.array(F.lit(0.25), F.lit(0.75)))
    return (rows.groupBy(*STAGE).agg(
                started.alias("n_starts"), quartiles.alias("_q"), F.count_if(F.col("rank_raw") == "DNF").alias("_dnf"),
                F.count_if(F.col("length_raw") == "0 km").alias("_no_length"),
                (F.count_if(F.col("stage_type") == "ITT") > 0).alias("time_trial"))
            .where("_no_length = 0")
            .select(*STAGE, "n_starts", (F.get("_q", F.lit(1)) - F.get("_q", F.lit(0))).alias("gap_spread"),
                    F.when(F.col("n_starts") > 0, F.col("_dnf") / F.col("n_starts")).alias("abandon_share"),
                    "time_trial"))


def race_difficulty(results: DataFrame) -> DataFrame:
    """Stages with ``difficulty``: the mean rank, 0 to 1, of spread and abandons within the season."""
    scored = score_in_season(score_in_season(stages(results), "gap_spread", "_gap"), "abandon_share", "_dnf")
    return scored.select(*STAGE, "n_starts", "gap_spread", "abandon_share",
                         ((F.col("_gap") + F.col("_dnf")) / 2).alias("difficulty"))


def form_trend(results: DataFrame, last: int = 10) -> DataFrame:
    """Each start with the rider's mean place over the ``last`` starts and its change since the season before.

    Both windows share one shuffle by rider; a career has a few thousand starts at most.
    """
    rows = (starts(results, "season", "rider", "rank_raw", "date_raw")
            .select("season", "source_row", "rider", race_date().alias("race_date"), "rank_raw")
            .where(F.col("race_date").isNotNull() & (F.col("rank_raw").isNull() | (F.col("rank_raw") != "DNS")))
            .withColumn("position", position()).drop("rank_raw"))
    career = Window.partitionBy("rider")
    recent = career.orderBy("race_date", "season", "source_row").rowsBetween(1 - last, 0)
    earlier = career.orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
    start = F.struct("season", "race_date", "source_row", "form")
    return (rows.withColumn("form", F.avg("position").over(recent))
            .withColumn("n_placed", F.count("position").over(recent).cast("int"))
            .withColumn("season_change", F.col("form") - F.max(start).over(earlier)["form"])
            .select("season", "source_row", "rider", "race_date", "position", "form", "n_placed", "season_change"))


def team_history(results: DataFrame) -> DataFrame:
    """Each rider's teams in order of season and first race, with starts and points for each."""
    rows = starts(results, "season", "rider", "team", "rank_raw", "points", "date_raw").where(
        "rider IS NOT NULL AND team IS NOT NULL")
    spells = rows.groupBy("rider", "season", "team").agg(
        F.count_if(F.col("rank_raw").isNull() | (F.col("rank_raw") != "DNS")).alias("starts"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.min(race_date()).alias("_first"))
    order = [F.col("season"), F.col("_first").asc_nulls_last(), F.col("team")]
    return spells.select(
        "rider", "season", "team", F.row_number().over(Window.partitionBy("rider").orderBy(*order)).alias("seq"),
        "starts", "points",
        (F.row_number().over(Window.partitionBy("rider", "team").orderBy(*order)) == 1).alias("new_team"))


def speciality_profile(results: DataFrame) -> DataFrame:
    """Per rider and kind of stage (time trial, hard, easy): finishes and the mean share of finishers beaten.

    A road stage is hard if its finishing gaps spread more than those of the season's middle road stage.
    """
    rated = stages(results)
    middle = rated.where(~F.col("time_trial")).groupBy("season").agg(F.median("gap_spread").alias("_middle"))
    kinds = (rated.join(middle, "season", "left")
             .withColumn("kind", F.when(F.col("time_trial"), "time_trial")
                         .when(F.col("gap_spread") > F.col("_middle"), "hard")
                         .when(F.col("gap_spread").isNotNull(), "easy"))
             .where("kind IS NOT NULL").select(*STAGE, "kind"))
    stage = Window.partitionBy(*STAGE)
    finishes = (starts(results, *STAGE, "rider", "rank_raw").withColumn("position", position())
                .where("position IS NOT NULL")
                .withColumn("_n", F.count(F.lit(1)).over(stage))
                .withColumn("_beaten", F.percent_rank().over(stage.orderBy(F.desc("position"))))
                .where("_n > 1 AND rider IS NOT NULL"))
    return finishes.join(kinds, STAGE).groupBy("rider", "kind").agg(
        F.count(F.lit(1)).alias("n_finishes"), F.avg("_beaten").alias("mean_beaten"))
