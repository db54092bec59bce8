"""Continuous ingestion, running season points and live scoring of result rows.

All three jobs read result sheet files as a file stream with the declared
schema, keep a checkpoint in the shared folder and can be stopped and
restarted at any point: the checkpoint records which files were consumed
and every sink is either Spark's exactly-once file sink or a per-batch
folder that a replayed batch overwrites.

Late rows are accepted whatever their delay, so no watermark bounds the
de-duplication and aggregation state; the RocksDB state store keeps that
state on local disk (backed up to the checkpoint) instead of executor heap.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peloton import schemas
from peloton.functions import length_km, race_date, season_of, time_seconds
from peloton.model import features as MF
from peloton.model import logistic as LR
from peloton.operators.history import season_list
from peloton.sources import sinks

STORED_ROWS = T.StructType(schemas.STAGE_RESULTS.fields + [T.StructField("batch_id", T.LongType())])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session chose a provider explicitly."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def result_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Result rows arriving as Parquet files in ``folder`` (oldest file first)."""
    r = (spark.readStream.schema(schemas.STAGE_RESULTS)
         .option("pathGlobFilter", glob).option("latestFirst", "false"))
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def typed_results(rows: DataFrame) -> DataFrame:
    """Season and parsed date, length and time beside the raw result values."""
    return rows.select(
        season_of("source_file").alias("season"), "source_row", "rank_raw", "rider", "team",
        "race_name", "stage_name", race_date("date_raw").alias("race_date"),
        length_km("length_raw").alias("length_km"), time_seconds("time_raw").alias("time_sec"),
        "gc", "points", "uci_points", "scraped_at")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest

def ingest_results(spark: SparkSession, folder: str, root: str, glob: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Append typed, de-duplicated rows (one per season and sheet row) to ``root``/results."""
    use_rocksdb_state(spark)
    stream = typed_results(result_stream(spark, folder, glob, files_per_trigger))
    deduped = stream.dropDuplicates(["season", "source_row"])
    q = (deduped.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/results"))
    _run(q)
    return spark.read.parquet(f"{root}/results")


# ---------------------------------------------------------------- season points

def running_season_points(spark: SparkSession, folder: str, root: str, glob: str = "*.parquet",
                          files_per_trigger: int | None = None) -> DataFrame:
    """Keep per (season, rider) point totals current; copies of a sheet row count once.

    Each micro-batch writes the totals it changed into its own folder; the
    current table is the latest total per key.  Totals of past seasons are
    updated when late rows arrive.
    """
    use_rocksdb_state(spark)
    rows = result_stream(spark, folder, glob, files_per_trigger).select(
        season_of("source_file").alias("season"), "source_row", "rider", "race_name", "points")
    totals = (rows.dropDuplicates(["season", "source_row"])
              .where(F.col("rider").isNotNull() & F.col("race_name").isNotNull()
                     & F.col("season").isNotNull())
              .groupBy("season", "rider")
              .agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("points")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    q = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return current_season_points(spark, root)


def current_season_points(spark: SparkSession, root: str) -> DataFrame:
    """Latest total per (season, rider) across the written micro-batches."""
    schema = "season int, rider string, points double, batch_id bigint"
    if not sinks.table_exists(spark, f"{root}/updates"):
        return spark.createDataFrame([], schema).drop("batch_id")
    updates = spark.read.parquet(f"{root}/updates")
    return updates.groupBy("season", "rider").agg(
        F.max_by("points", "batch_id").alias("points"))


# ---------------------------------------------------------------- live scoring

def live_scores(spark: SparkSession, folder: str, root: str, model: PipelineModel,
                riders_expanded: DataFrame, glob: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """Score qualifying result rows as they arrive, rescoring riders whose history changed.

    Every micro-batch stores its raw rows; then, for the riders it touches
    (all riders when a new season appears, since season positions shift),
    it rebuilds their model rows from all stored rows and scores them with
    the saved pipeline.  The current scores of a rider are those of the
    latest batch that rescored them.
    """
    stream = result_stream(spark, folder, glob, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
        stored = spark.read.schema(STORED_ROWS).parquet(
            f"{root}/rows").where(F.col("batch_id") <= batch_id)
        res = stored.withColumn("season", season_of("source_file"))
        seasons = season_list(res)
        before = res.where(F.col("batch_id") < batch_id).select("season").distinct()
        new_season = batch.select(season_of("source_file").alias("season")).where(
            F.col("season").isNotNull()).distinct().join(before, "season", "left_anti").limit(1).count() > 0
        if new_season:
            affected = res.where(F.col("rider").isNotNull()).select("rider").distinct()
        else:
            affected = batch.where(F.col("rider").isNotNull()).select("rider").distinct()
        rows = res.join(affected, "rider", "left_semi")
        table = MF.training_rows(rows, riders_expanded, keep=["rider"], seasons=seasons)
        scored = LR.score(model, table, MF.KEY_COLUMNS + ["rider"], label=None)
        scored.select(*MF.KEY_COLUMNS, "rider", "p1", "prediction").write.mode("overwrite").parquet(
            f"{root}/scores/batch_id={batch_id}")
        affected.write.mode("overwrite").parquet(f"{root}/rescored/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return current_scores(spark, root)


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores from each rider's latest rescoring batch, one row per model-table key."""
    if not sinks.table_exists(spark, f"{root}/scores"):
        return spark.createDataFrame(
            [], "season int, source_row bigint, rider_id string, p1 double, prediction int")
    latest = spark.read.parquet(f"{root}/rescored").groupBy("rider").agg(
        F.max("batch_id").alias("batch_id"))
    scores = spark.read.parquet(f"{root}/scores")
    return (scores.join(latest, ["rider", "batch_id"], "inner")
                  .dropDuplicates(MF.KEY_COLUMNS)
                  .select(*MF.KEY_COLUMNS, "p1", F.col("prediction").cast("int").alias("prediction")))
