"""Forecasts for a coming season from what was known before it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton import schemas
from peloton.model import features as MF
from peloton.model import logistic as LR
from peloton.model import metrics as M
from peloton.plans.inputs import RESULTS_CTE, results
from peloton.session import cut_lineage, new_folder
from peloton.sources.tables import read_source

KEYS = MF.KEY_COLUMNS
TARGET_PRECISION = 0.75


def season_ahead_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model table without knowledge of the future, labelled by top-10 finishes."""
    return MF.season_ahead_rows(results(spark, source_dir), read_source(spark, source_dir, "rider_snapshots"))


def _value(column: str, key: str) -> str:
    text = f"json_extract_string(TRY_CAST(replace({column}, '''', '\"') AS JSON), '$.\"{key}\"')"
    return f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


SEASON_AHEAD_TABLE_SQL = f"""
WITH {RESULTS_CTE},
s AS (SELECT season, row_number() OVER (ORDER BY season) AS idx
      FROM (SELECT DISTINCT season FROM r WHERE season IS NOT NULL)),
t AS (SELECT s.idx, r.rider, coalesce(sum(r.points), 0) AS pts FROM r JOIN s USING (season)
      WHERE r.rider IS NOT NULL AND r.race_name IS NOT NULL GROUP BY s.idx, r.rider),
x AS (SELECT DISTINCT ON (s.season, fullname, birthdate) s.season, fullname,
        md5(fullname || '_' || birthdate) AS rider_id, height, weight,
        {', '.join(f"{_value('pps', k)} AS {c}" for k, c in schemas.PPS_KEYS.items())},
        {', '.join(f"{_value('rdr', k)} AS {c}" for k, c in schemas.RDR_KEYS.items())}
      FROM rider_snapshots JOIN s ON captured_on < make_date(s.season, 1, 1)
      ORDER BY s.season, fullname, birthdate, captured_on DESC, snapshot_id DESC),
o AS (SELECT r.season, r.source_row, x.rider_id, (TRY_CAST(r.rank_raw AS INTEGER) <= 10)::INTEGER AS label, r.age::DOUBLE AS age,
        CASE WHEN regexp_full_match(split_part(r.length_raw, ' ', 1), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
             THEN TRY_CAST(split_part(r.length_raw, ' ', 1) AS DOUBLE) END AS length_km,
        {', '.join(f"x.{c}" for c in MF.RIDER_ATTRS)},
        t1.pts AS sumres_1, t2.pts AS sumres_2, t3.pts AS sumres_3,
        coalesce((r.stage_type = 'RR')::DOUBLE, 0) AS stage_type_rr
      FROM r JOIN s USING (season) JOIN x ON x.fullname = r.rider AND x.season = r.season
      JOIN t t1 ON t1.rider = r.rider AND t1.idx = s.idx - 1
      JOIN t t2 ON t2.rider = r.rider AND t2.idx = s.idx - 2
      JOIN t t3 ON t3.rider = r.rider AND t3.idx = s.idx - 3
      WHERE regexp_full_match(r.rank_raw, '[0-9]+'))
SELECT * FROM o WHERE COLUMNS(*) IS NOT NULL
"""


def season_ahead_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chances of a top-10 finish in the latest season, by a model of the seasons before.

    The model, its measures against the target precision and the shortlist of
    riders by mean chance are written beside the forecast.
    """
    return forecast_latest(cut_lineage(season_ahead_table(spark, source_dir)),
                           new_folder(spark, source_dir, "season_ahead"))


def forecast_latest(table: DataFrame, folder: str) -> DataFrame:
    """Forecast the latest season of ``table``; no rows if the others don't hold both classes."""
    spark = table.sparkSession
    latest = table.agg(F.max("season")).first()[0]
    train, test = table.where(F.col("season") < latest), table.where(F.col("season") == latest)
    if train.select("label").distinct().count() < 2:
        return spark.createDataFrame(
            [], "season int, source_row bigint, rider_id string, label int, p1 double, prediction int")
    model = LR.fit(train, MF.SEASON_AHEAD_FEATURES)
    model.save(f"{folder}/model")
    LR.score(model, test, KEYS).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    M.precision_against_target(scored, "top10", TARGET_PRECISION).write.parquet(f"{folder}/measures")
    (scored.groupBy("rider_id").agg(F.avg("p1").alias("mean_p1"), F.count(F.lit(1)).alias("n"))
     .orderBy(F.desc("mean_p1"), "rider_id").write.parquet(f"{folder}/shortlist"))
    return scored.select(*KEYS, "label", "p1", "prediction")
