"""Model table, split, scaling, logistic optimum and metrics."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from peloton import schemas
from peloton.model import metrics as M
from peloton.plans import modelling
from peloton.sources.tables import read_source

from conftest import assert_same, duck


@pytest.fixture(scope="module")
def table(spark, sf_dir):
    return modelling.training_table(spark, sf_dir).cache()


def test_training_table_matches_sql(spark, sf_dir, table):
    assert_same(table, duck(sf_dir), modelling.TRAINING_TABLE_SQL)


def test_split_sizes_and_repeatability(spark, table):
    a = modelling.split_rows(table.repartition(3))
    b = modelling.split_rows(table.repartition(11))
    n = table.count()
    assert a.where("is_test").count() == math.ceil(0.2 * n)
    assert sorted(a.collect()) == sorted(b.collect())
    small = spark.createDataFrame([(i,) for i in range(11)], "x long")
    assert modelling.split_rows(small).where("is_test").count() == 3


def test_standardize_law(spark, sf_dir):
    z = modelling.standardize_features(spark, sf_dir)
    stats = z.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(schemas.FEATURES)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(schemas.FEATURES)]).first()
    for i in range(len(schemas.FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s{i}"] == pytest.approx(0.0, abs=1e-12)


def newton_optimum(X, y, c=1.0, iters=100):
    """Exact optimum of 1/2|w|^2 + c * sum logloss with an unpenalised intercept."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = c * Xb.T @ (p - y) + reg @ beta
        hess = c * (Xb * (p * (1 - p))[:, None]).T @ Xb + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_metrics_example(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    scored = spark.createDataFrame(rows, "label int, prediction int")
    assert M.accuracy(scored).first()["accuracy"] == pytest.approx(0.7)
    cm = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(scored).collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (1, 0): 2, (0, 0): 5}
    rep = {r["class"]: r for r in M.classification_report(scored).collect()}
    assert rep["top30"]["precision"] == pytest.approx(2 / 3)
    assert rep["top30"]["recall"] == pytest.approx(0.5)
    assert rep["top30"]["f1"] == pytest.approx(4 / 7)
    assert rep["top30"]["support"] == 4
    assert rep["accuracy"]["f1"] == pytest.approx(0.7) and rep["accuracy"]["precision"] is None
    empty = spark.createDataFrame([(0, 0)], "label int, prediction int")
    rep0 = {r["class"]: r for r in M.classification_report(empty).collect()}
    assert rep0["top30"]["precision"] == 0.0 and rep0["top30"]["f1"] == 0.0
    cm0 = M.confusion_matrix(empty).collect()
    assert len(cm0) == 4 and sum(r.n for r in cm0) == 1


def test_balanced_sample(spark, sf_dir, table):
    out = modelling.balanced_training_sample(spark, sf_dir)
    ones = table.where("label = 1").count()
    zeros = table.where("label = 0").count()
    assert out.where("label = 1").count() == ones
    assert out.where("label = 0").count() == min(ones, zeros)


def test_training_table_is_renewed_when_its_source_changes(spark, sf_dir, tmp_path):
    src = str(tmp_path)
    sheets = read_source(spark, sf_dir, "stage_results")
    read_source(spark, sf_dir, "rider_infos").write.parquet(f"{src}/rider_infos.parquet")
    late = F.col("source_file").contains("2017")
    sheets.where(~late).write.parquet(f"{src}/stage_results.parquet")
    before = modelling.training_table(spark, src)
    n, files = before.count(), before.inputFiles()
    assert modelling.training_table(spark, src).inputFiles() == files  # nothing has changed
    sheets.where(late).write.mode("append").parquet(f"{src}/stage_results.parquet")
    after = modelling.training_table(spark, src)
    assert after.where("season = 2017").count() > 0 and after.count() > n


@pytest.fixture
def observed(spark):
    """The session after it has observed a query."""
    seen = Observation()
    spark.range(3).observe(seen, F.count("id").alias("n")).collect()
    assert seen.get["n"] == 3
    return spark


def test_top10_comparison_runs_after_an_observed_query(observed, sf_dir):
    rows = {r.approach: r for r in modelling.top10_model_vs_uci_baseline(observed, sf_dir).collect()}
    assert set(rows) == {"logistic_top10", "uci_points_baseline"}
    assert rows["logistic_top10"].support == rows["uci_points_baseline"].support > 0


def test_gc_regression_trains_its_split_after_an_observed_query(observed, sf_dir, tmp_path):
    for name in ("stage_results", "rider_infos"):  # a folder without a trained model
        read_source(observed, sf_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = modelling.gc_regression(observed, str(tmp_path)).collect()
    assert sum(r.kind == "coefficient" for r in rows) == len(schemas.FEATURES) - 1
