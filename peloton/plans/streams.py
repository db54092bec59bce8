"""Streaming jobs over the result sheets of a source folder.

The source folder's ``stage_results`` file is the stream's input; state and
outputs live under the shared work folder, so calling a job again resumes
from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from peloton.plans.inputs import RESULTS_CTE, riders_expanded
from peloton.plans.modelling import top30_folder
from peloton.session import work_dir
from peloton.streaming import results as S

def _sheets(source_dir: str) -> str:
    """The results table as a pattern, which a stream can read whether it is one file or a folder of them."""
    return f"{source_dir.rstrip('/')}/stage_results.parque[t]"


def stream_results_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed results table fed by a stream; repeated sheet rows dropped across batches."""
    return S.ingest_results(spark, _sheets(source_dir), work_dir(spark, source_dir, "stream_ingest"))


STREAM_RESULTS_INGEST_SQL = f"""
WITH {RESULTS_CTE}
SELECT DISTINCT ON (season, source_row) season, source_row, rank_raw, rider, team, race_name, stage_name,
  CASE WHEN regexp_full_match(date_raw, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}')
       THEN try_strptime(date_raw, '%d %B %Y')::DATE END AS race_date,
  CASE WHEN regexp_full_match(split_part(length_raw, ' ', 1), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN TRY_CAST(split_part(length_raw, ' ', 1) AS DOUBLE) END AS length_km,
  CASE WHEN len(list_filter(string_split(replace(time_raw, ',,', ''), ':'), lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0 THEN NULL
       WHEN len(string_split(replace(time_raw, ',,', ''), ':')) = 3 THEN
         CAST(string_split(replace(time_raw, ',,', ''), ':')[1] AS BIGINT) * 3600
         + CAST(string_split(replace(time_raw, ',,', ''), ':')[2] AS BIGINT) * 60
         + CAST(string_split(replace(time_raw, ',,', ''), ':')[3] AS BIGINT)
       WHEN len(string_split(replace(time_raw, ',,', ''), ':')) = 2 THEN
         CAST(string_split(replace(time_raw, ',,', ''), ':')[1] AS BIGINT) * 60
         + CAST(string_split(replace(time_raw, ',,', ''), ':')[2] AS BIGINT)
  END AS time_sec,
  gc, points, uci_points, scraped_at
FROM r
"""


def stream_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running season points per rider, kept current as rows (late ones included) arrive."""
    return S.running_season_points(spark, _sheets(source_dir), work_dir(spark, source_dir, "stream_points"))


STREAM_SEASON_POINTS_SQL = f"""
WITH {RESULTS_CTE}, d AS (SELECT DISTINCT ON (season, source_row) * FROM r)
SELECT season, rider, sum(coalesce(points, 0)) AS points FROM d
WHERE rider IS NOT NULL AND race_name IS NOT NULL AND season IS NOT NULL GROUP BY season, rider
"""


def stream_score_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-30 probabilities of qualifying rows, scored as rows arrive with the saved model."""
    folder = top30_folder(spark, source_dir)
    # Each model version has its own checkpoint: a newer model starts a new stream, the same one resumes.
    return S.live_scores(spark, _sheets(source_dir), f"{folder}/stream", PipelineModel.load(f"{folder}/model"),
                         riders_expanded(spark, source_dir))
