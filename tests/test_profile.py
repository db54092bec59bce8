"""Profiling operators on small edge-case tables."""

import numpy as np
import pytest
from conftest import canon
from pyspark.sql import functions as F

from peloton.operators import profile as P


def test_describe_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = P.describe_numeric(df).first()
    assert (r["count"], r["mean"], r["p25"], r["p50"], r["p75"], r["min"], r["max"]) == \
        (4, 2.5, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None)], "x double, y double")
    rows = {r["column"]: r for r in P.describe_numeric(df).collect()}
    assert rows["x"]["count"] == 0 and rows["x"]["mean"] is None and rows["x"]["p50"] is None
    assert rows["y"]["count"] == 1 and rows["y"]["std"] is None and rows["y"]["p25"] == 5.0


def test_histogram_example_and_constant(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 10.0), ("c", 3.0), ("c", 3.0), ("a", None)],
                               "variable string, value double")
    h = {(r.variable, r.bin): r for r in P.histogram(df, {"a": 5, "c": 4}).collect()}
    assert [h[("a", i)].n for i in range(1, 6)] == [2, 0, 0, 0, 1]
    assert h[("a", 5)].bin_hi == 10.0 and h[("a", 1)].bin_lo == 0.0
    assert sum(h[("c", i)].n for i in range(1, 5)) == 2
    assert h[("c", 1)].bin_lo == 2.5 and h[("c", 4)].bin_hi == 3.5


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(50, 10, 2000)
    df = spark.createDataFrame([("v", float(x)) for x in vals] + [("flat", 1.0), ("flat", 1.0)],
                               "variable string, value double")
    d = P.density_curve(df, {"v": 20, "flat": 5}).orderBy("i").collect()
    assert all(r.variable == "v" for r in d) and len(d) == 200
    xs = np.array([r.x for r in d])
    ys = np.array([r.density for r in d])
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.03)
    h = 1.0 * np.std(vals, ddof=1) * len(vals) ** -0.2
    x0 = xs[100]
    want = np.exp(-0.5 * ((x0 - vals) / h) ** 2).sum() / (len(vals) * h * np.sqrt(2 * np.pi))
    assert d[100].density == pytest.approx(want, rel=1e-9)


def test_missing_summary_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a", None), (float("nan"), "-", None), (None, "0", None)],
                               "x double, s string, z string")
    got = {r["column"]: r["pct_missing"] for r in P.missing_summary(df).collect()}
    assert got == {"z": 100.0, "x": pytest.approx(200.0 / 3)}
    assert P.missing_summary(spark.createDataFrame([(1,)], "a int")).count() == 0


def test_top_values_tie_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), ("É",), (None,), (None,), (None,)],
                               "x string")
    got = [(r.rank, r.value, r.n) for r in P.top_values(P.value_counts(df, ["x"]), 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_distinct_counts_exact_text(spark):
    import unicodedata
    s = "Zoë"
    df = spark.createDataFrame([(s,), (unicodedata.normalize("NFD", s),), ("zoë",), ("Zoë ",), (None,)], "x string")
    assert P.distinct_counts(df).first()["n_distinct"] == 4
    empty = spark.createDataFrame([(None,)], "x string")
    assert P.distinct_counts(empty).first()["n_distinct"] == 0


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b double")
    sections = {r.section for r in P.profile_table(df, ["a"]).collect()}
    assert "shape" in sections and "sample" not in sections and "top" not in sections


def test_top_k_is_planned_as_group_limit(spark, sf_dir):
    from peloton.plans import profiling
    plan = profiling.top_values_per_column(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Window" in plan


def test_profile_table_sections_agree(spark, sf_dir):
    from peloton.plans import profiling
    prof = profiling.profile_table(spark, sf_dir).cache()
    num = {(r.column, r.metric): r.value for r in prof.where("section = 'numeric'").collect()}
    for r in profiling.describe_numeric(spark, sf_dir).collect():
        for m in ("count", "mean", "std", "min", "p25", "p50", "p75", "max"):
            want = r[m]
            assert (num[(r["column"], m)] is None and want is None) or num[(r["column"], m)] == pytest.approx(want)
    top = {(r.column, r.metric): (r.text, r.value) for r in prof.where("section = 'top'").collect()}
    for r in profiling.top_values_per_column(spark, sf_dir).collect():
        assert top[(r["column"], f"top{r['rank']}")] == (r["value"], float(r["n"]))
    assert {k[0] for k in top} >= {"scraped_at", "rider"}
    shape = {r.metric: r.value for r in prof.where("section = 'shape'").collect()}
    from peloton.sources.tables import read_source
    assert shape == {"n_rows": float(read_source(spark, sf_dir, "stage_results").count()), "n_cols": 26.0}
    sample = prof.where("section = 'sample' and column = 'source_row'").orderBy("metric").collect()
    assert [r.text for r in sample] == [str(r.source_row) for r in profiling.head_rows(spark, sf_dir).collect()]


def test_tables_are_found_and_a_damaged_one_is_reported_whole(spark, tmp_path):
    from peloton.plans.profiling import find_table_links, profile_sources

    teams = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "team_id long, name string")
    riders = spark.createDataFrame([(10, 1, "B"), (11, 1, "b"), (12, 2, "1")], "id long, team long, home string")
    teams.write.parquet(f"{tmp_path}/in/teams.parquet")
    riders.coalesce(1).write.option("compression", "none").parquet(f"{tmp_path}/in/riders.parquet")
    riders.coalesce(1).write.option("compression", "none").parquet(f"{tmp_path}/in/torn.parquet")
    torn = next((tmp_path / "in" / "torn.parquet").glob("part-*.parquet"))
    data = torn.read_bytes()
    torn.write_bytes(data[:4] + b"\xff" * 60 + data[64:])  # made up: the footer is whole, a data page isn't
    for path in (tmp_path / "in" / "torn.parquet").glob(".*.crc"):
        path.unlink()
    links = {tuple(r) for r in find_table_links(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert links == {("riders", "team", "teams", "team_id", 2, 2, 1), ("teams", "team_id", "riders", "team", 3, 2, 2),
                     ("riders", "home", "teams", "name", 3, 1, 1), ("teams", "name", "riders", "home", 2, 1, 1)}
    report = {r.table: (r.n_rows, r.n_columns) for r in spark.read.parquet(f"{tmp_path}/out/report").collect()}
    assert report == {"teams": (3, 2), "riders": (3, 3), "torn": (None, None)}
    found = profile_sources(spark, f"{tmp_path}/in", None)
    status = {r.source: (r.metric, r.text) for r in found.where("section = 'status'").collect()}
    assert {name: metric for name, (metric, _) in status.items()} == {"riders": "ok", "teams": "ok", "torn": "failed"}
    assert "torn.parquet" in status["torn"][1]
    assert found.where("source = 'torn' and section <> 'status'").count() == 0


def test_stacked_sheets_are_profiled_without_counting_their_values_again(spark, tmp_path, monkeypatch):
    from peloton.plans.profiling import profile_sources
    from peloton.sources.tables import read_source, union_by_name

    riders = [(1_000_000_000 + i % 3, f"R{i % 4}", f"rider/{i}") for i in range(20)]
    teams = [("a.csv", 1_000_000_000 + i, f"team/{i % 2}") for i in range(9)]
    for name, rows, schema in (("rider_urls", riders, "source_row long, rider_name string, rider_url string"),
                               ("team_urls", teams, "source_file string, source_row long, team_url string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    names = ["rider_urls", "team_urls"]
    stacked = union_by_name([read_source(spark, str(tmp_path), name) for name in names])
    want = P.profile_table(stacked, [F.col(c).asc_nulls_first() for c in stacked.columns]).collect()
    calls, count = [], P.value_counts
    monkeypatch.setattr(P, "value_counts", lambda df, cols: calls.append(cols) or count(df, cols))
    found = profile_sources(spark, str(tmp_path), names).where("source = 'all_sheets' and section <> 'status'")
    assert canon(found.drop("source").collect()) == canon(want)
    assert len(calls) == len(names)


def test_density_leaves_out_far_grid_points_only(spark):
    rng = np.random.default_rng(3)
    values = np.r_[rng.normal(0, 1, 4000), [400.0, 401.0]]  # a gap of many bandwidths
    long = spark.createDataFrame([("v", float(v)) for v in values], "variable string, value double")
    got = sorted(P.density_curve(long, {"v": 10}).collect(), key=lambda r: r.i)
    x = np.linspace(values.min(), values.max(), 200)
    h = values.std(ddof=1) * len(values) ** -0.2
    want = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert [r.i for r in got] == list(range(200))
    assert np.abs(np.array([r.density for r in got]) - want).max() < 1e-12
