"""Warehouse loads: round trip, reruns, blocking violations and incremental resume."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from peloton.operators import riders as R
from peloton.operators.sequence import dense_ids


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_ids_are_dense_with_shared_names_without_counting_the_join(spark, monkeypatch):
    # Made-up riders: three share a name, and one has none.
    riders = spark.createDataFrame([("a", "A"), ("b", "A"), ("c", "A"), ("d", "D"), ("e", None), ("f", None)],
                                   "rider_id string, fullname string")
    names = ["A", "D", None, "A", "Z"]
    rows = spark.createDataFrame([(2012 + i % 2, i, names[i % 5]) for i in range(40)],
                                 "season int, source_row long, rider string")
    for limit in (0, R.SHARED_NAMES):
        monkeypatch.setattr(R, "SHARED_NAMES", limit)
        counts = R.rows_per_bucket(rows, riders, F.col("season"))
        joined = R.attach_rider_id(rows, riders)
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, joined.groupBy("season").count().collect()))
        ids = dense_ids(joined, [F.col("season"), F.col("source_row")], F.col("season"), counts=counts)
        assert sorted(r.id for r in ids.collect()) == list(range(1, joined.count() + 1))


def test_missing_source_is_reported_and_others_continue(spark, tmp_path):
    from peloton.plans import profiling
    from peloton.sources.tables import read_source, source_load_report, unseasoned_rows

    src = tmp_path / "partial"
    src.mkdir()
    full = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("rider_infos", "rider_urls", "team_urls"):
        read_source(spark, full, name).write.parquet(str(src / f"{name}.parquet"))
    report = {r.source: r for r in source_load_report(spark, str(src)).collect()}
    assert report["stage_results"].status == "failed" and report["stage_results"].n_rows is None
    assert report["stage_results"].message
    assert report["rider_infos"].status == "ok" and report["rider_infos"].n_columns == 10
    prof = profiling.profile_sources(spark, str(src))
    status = {r.source: r.metric for r in prof.where("section = 'status'").collect()}
    assert status["stage_results"] == "failed" and status["results_export"] == "failed"
    assert status["rider_infos"] == "ok" and status["all_sheets"] == "ok"
    assert prof.where("source = 'stage_results' AND section <> 'status'").count() == 0
    assert prof.where("source = 'all_sheets' AND section = 'shape' AND metric = 'n_rows'").first().value == \
        sum(read_source(spark, full, n).count() for n in ("rider_infos", "rider_urls", "team_urls"))
    assert unseasoned_rows(spark, full).count() == 0


def test_season_scan_reports_what_it_leaves_out(spark, sf_dir, tmp_path):
    from peloton.sources.tables import read_source, season_scan_to

    sheets = read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "stage_results")
    odd = sheets.limit(7).withColumn("source_file", F.lit("notes.csv"))  # made up: a sheet without a season
    sheets.union(odd).write.parquet(f"{tmp_path}/in/stage_results.parquet")
    rows, report = season_scan_to(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows.count() == sheets.count() and rows.where("season is null").count() == 0
    assert [tuple(r) for r in report.collect()] == [(sheets.count(), 7, ["notes.csv"])]


def test_reconciliation_counts_the_columns_that_are_stored(spark, tmp_path):
    from peloton.plans.reconcile import reconcile_sources

    full = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("stage_results", "results_export"):
        df = spark.read.parquet(f"{full}/{name}.parquet")
        df.withColumnRenamed("category", f"category_{name}").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.check: r.value for r in reconcile_sources(spark, str(tmp_path)).collect()}
    assert (found["columns_both"], found["columns_only_a"], found["columns_only_b"]) == (22, 4, 2)
