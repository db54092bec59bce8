"""Streaming jobs: micro-batches, restarts, late and repeated rows."""

import os
import tempfile

from pyspark.sql import functions as F

from peloton.functions import season_of
from peloton.streaming import results as S
from peloton.sources.tables import read_source


def landing(spark, source_dir, parts):
    """Write result rows into numbered files by capture time; return the folder and the chunks."""
    rows = read_source(spark, source_dir, "stage_results")
    folder = tempfile.mkdtemp(prefix="landing-")
    ts = rows.withColumn("_t", F.unix_micros(F.col("scraped_at").cast("timestamp")))
    qs = ts.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + qs + [float("inf")]
    chunks = []
    for i in range(parts):
        chunk = ts.where((F.col("_t") > edges[i]) & (F.col("_t") <= edges[i + 1])).drop("_t")
        chunks.append(chunk)
    return folder, chunks


def drop_file(chunk, folder, i):
    path = os.path.join(folder, f"part-{i:03d}")
    chunk.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(path, name), os.path.join(folder, f"batch-{i:03d}.parquet"))


def test_ingest_survives_restart_and_drops_copies(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, chunks = landing(spark, src, 3)
    root = tempfile.mkdtemp(prefix="ingest-")
    drop_file(chunks[0], folder, 0)
    drop_file(chunks[1], folder, 1)
    S.ingest_results(spark, folder, root, files_per_trigger=1)
    drop_file(chunks[2], folder, 2)
    # Re-deliver a file: its rows are copies of rows already ingested.
    drop_file(chunks[0], folder, 3)
    out = S.ingest_results(spark, folder, root, files_per_trigger=1)
    again = S.ingest_results(spark, folder, root)
    rows = read_source(spark, src, "stage_results")
    keys = rows.select(season_of("source_file").alias("season"), "source_row").distinct()
    assert out.count() == keys.count() == again.count()
    assert out.select("season", "source_row").distinct().count() == out.count()


def test_season_points_with_late_rows(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, chunks = landing(spark, src, 4)
    root = tempfile.mkdtemp(prefix="points-")
    # Deliver the newest rows first; older (late) rows arrive afterwards.
    for i, chunk in enumerate(reversed(chunks)):
        drop_file(chunk, folder, i)
        got = S.running_season_points(spark, folder, root, files_per_trigger=1)
    rows = read_source(spark, src, "stage_results").withColumn("season", season_of("source_file"))
    want = (rows.dropDuplicates(["season", "source_row"])
            .where(F.col("rider").isNotNull() & F.col("race_name").isNotNull())
            .groupBy("season", "rider").agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("want")))
    joined = got.join(want, ["season", "rider"], "full")
    assert joined.where(F.col("points").isNull() | F.col("want").isNull()).count() == 0
    assert joined.where(F.abs(F.col("points") - F.col("want")) > 1e-9).count() == 0


def test_streams_read_tables_stored_as_part_files(spark, tmp_path):
    from conftest import data_dir
    from peloton.plans import streams
    from peloton.sources.tables import read_source

    src = str(tmp_path / "parts")
    rows = read_source(spark, data_dir("sf0.001"), "stage_results")
    rows.repartition(3).write.parquet(f"{src}/stage_results.parquet")
    for job in (streams.stream_results_ingest, streams.stream_season_points):
        whole, parts = job(spark, data_dir("sf0.001")), job(spark, src)
        assert parts.count() == whole.count() > 0
