"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peloton.operators.riders import expand_attributes, riders_table
from peloton.sources.tables import read_source, with_season

# SQL fragment: stage_results with its season, for the reference statements.
RESULTS_CTE = """r AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'Results([0-9]{4})', 1), '') AS INTEGER) AS season
  FROM stage_results)"""


def results(spark: SparkSession, source_dir: str) -> DataFrame:
    """stage_results with ``season`` parsed from the sheet name."""
    return with_season(read_source(spark, source_dir, "stage_results"))


def rider_infos(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "rider_infos")


def riders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed riders table (rider_id, fullname, current_team, ...)."""
    return riders_table(rider_infos(spark, source_dir))


def riders_expanded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders with their key and the eight dictionary values as doubles."""
    return expand_attributes(riders(spark, source_dir))
