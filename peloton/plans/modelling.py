"""Model jobs: the training table, the top-30 classifier and its evaluation.

``train_top30_classifier`` publishes its outputs (split membership, fitted
pipeline, scored test rows, metrics) as a new version that outlives the Spark
application; the evaluation and scoring jobs use the latest version and train
first only if there is none.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton import schemas
from peloton.model import features as MF
from peloton.model import logistic as LR
from peloton.model import metrics as M
from peloton.operators import history as H
from peloton.operators.quantiles import exact_quantiles
from peloton.operators.sequence import first_k_by_hash, row_hash
from peloton.plans.inputs import RESULTS_CTE, results, riders_expanded
from peloton.session import cut_lineage, new_folder, run_dir, work_dir
from peloton.sources import sinks, versions
from peloton.sources.tables import source_path

SEED = 12
TEST_FRACTION = 0.2
KEYS = MF.KEY_COLUMNS
TABLE_COLUMNS = KEYS + ["label"] + schemas.FEATURES


def training_rows(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    """Finishers (fourth present season on) with rider attributes, three lags and a top-n label (lazy)."""
    return MF.training_rows(results(spark, source_dir), riders_expanded(spark, source_dir), n)


def training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top-30 model table, stored once per application and again whenever a source file has changed."""
    root = run_dir(spark, source_dir, "training_table")
    source = versions.file_marks(spark, *(source_path(source_dir, name) for name in ("stage_results", "rider_infos")))
    last = versions.published(spark, root)
    folder = last.folder if last and last.source == source else versions.replace_tables(
        spark, root, lambda new: sinks.replace_table(training_rows(spark, source_dir), new), source)
    return spark.read.parquet(folder).select(*TABLE_COLUMNS)


def _dict(col: str, key: str) -> str:
    val = f"json_extract_string(TRY_CAST(replace({col}, '''', '\"') AS JSON), '$.\"{key}\"')"
    return f"CASE WHEN regexp_full_match({val}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({val}) AS DOUBLE) END"


TRAINING_TABLE_SQL = f"""
WITH {RESULTS_CTE},
s AS (SELECT season, row_number() OVER (ORDER BY season) AS idx
      FROM (SELECT DISTINCT season FROM r WHERE season IS NOT NULL)),
t AS (SELECT s.idx, r.rider, coalesce(sum(r.points), 0) AS pts FROM r JOIN s USING (season)
      WHERE r.rider IS NOT NULL AND r.race_name IS NOT NULL GROUP BY s.idx, r.rider),
x AS (SELECT fullname, md5(fullname || '_' || birthdate) AS rider_id, height, weight,
      {', '.join(f"{_dict('pps', k)} AS {c}" for k, c in schemas.PPS_KEYS.items())},
      {', '.join(f"{_dict('rdr', k)} AS {c}" for k, c in schemas.RDR_KEYS.items())}
      FROM rider_infos),
o AS (
SELECT r.season, r.source_row, x.rider_id,
  (TRY_CAST(r.rank_raw AS INTEGER) <= 30)::INTEGER AS label,
  r.gc, r.age::DOUBLE AS age,
  CASE WHEN regexp_full_match(split_part(r.length_raw, ' ', 1), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN TRY_CAST(split_part(r.length_raw, ' ', 1) AS DOUBLE) END AS length_km,
  x.height, x.weight, x.pps_one_day, x.pps_gc, x.pps_time_trial, x.pps_sprint, x.pps_climber,
  x.rdr_pcs, x.rdr_uci, x.rdr_all_time,
  t1.pts AS sumres_1, t2.pts AS sumres_2, t3.pts AS sumres_3,
  coalesce((r.stage_type = 'RR')::DOUBLE, 0) AS stage_type_rr
FROM r JOIN s USING (season)
JOIN x ON x.fullname = r.rider
JOIN t t1 ON t1.rider = r.rider AND t1.idx = s.idx - 1
JOIN t t2 ON t2.rider = r.rider AND t2.idx = s.idx - 2
JOIN t t3 ON t3.rider = r.rider AND t3.idx = s.idx - 3
WHERE regexp_full_match(r.rank_raw, '[0-9]+'))
SELECT * FROM o WHERE COLUMNS(*) IS NOT NULL
"""


def half_precision_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table with every feature rounded to binary16, ties to even."""
    return MF.half_precision_features(training_table(spark, source_dir))


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training table features centred and scaled by the population deviation of all rows."""
    table = training_table(spark, source_dir)
    return LR.standardize(table, LR.scaling_stats(table, schemas.FEATURES))


STANDARDIZE_FEATURES_SQL = f"""
WITH tt AS ({TRAINING_TABLE_SQL})
SELECT season, source_row, rider_id, label, """ + ", ".join(
    f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () > 0 THEN stddev_pop({c}) OVER () ELSE 1 END AS {c}"
    for c in schemas.FEATURES) + " FROM tt"


def split_rows(table: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Flag exactly ceil(fraction * n) rows ``is_test`` by a seeded hash of their values."""
    n = table.count()
    return first_k_by_hash(table, math.ceil(fraction * n), seed, flag="is_test")


def split_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every training row once with ``is_test``; a fifth (rounded up) are test rows."""
    return split_rows(training_table(spark, source_dir)).select(*KEYS, "label", "is_test")


# ---------------------------------------------------------------- top-30 classifier

def train_top30_classifier_to(spark: SparkSession, source_dir: str, root: str, c: float = 1.0) -> DataFrame:
    """Persist table and split, fit and save the pipeline, score the test rows, save metrics."""
    table = training_table(spark, source_dir)
    sinks.replace_table(split_rows(table), f"{root}/membership")
    membership = spark.read.parquet(f"{root}/membership")
    train = membership.where(~F.col("is_test"))
    test = membership.where(F.col("is_test"))
    model = LR.fit(train, schemas.FEATURES, c)
    model.write().overwrite().save(f"{root}/model")
    sinks.replace_table(LR.score(model, test, KEYS), f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    sinks.replace_table(M.accuracy(scored), f"{root}/metrics/accuracy")
    sinks.replace_table(M.confusion_matrix(scored), f"{root}/metrics/confusion_matrix")
    sinks.replace_table(M.classification_report(scored), f"{root}/metrics/classification_report")
    return scored.select(*KEYS, "label", "prediction", "p0", "p1")


def _latest_top30(spark: SparkSession, source_dir: str) -> str | None:
    """The folder of the model published last, in this or an earlier application."""
    published = work_dir(spark, source_dir, "top30", "published")
    if not sinks.table_exists(spark, published):
        return None
    return spark.read.parquet(published).agg(F.max_by("folder", "trained_at")).first()[0]


def train_top30_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the scaled logistic top-30 model on four fifths; return the scored test fifth.

    Each call publishes a new version, which other jobs then use.
    """
    folder = new_folder(spark, source_dir, "top30")
    scored = train_top30_classifier_to(spark, source_dir, folder)
    (spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("trained_at"))
     .write.mode("append").parquet(work_dir(spark, source_dir, "top30", "published")))
    return scored


def top30_folder(spark: SparkSession, source_dir: str) -> str:
    """Where the latest top-30 model lies; trains one only if there is none yet."""
    if _latest_top30(spark, source_dir) is None:
        train_top30_classifier(spark, source_dir)
    return _latest_top30(spark, source_dir)


def scored_test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored held-out rows of the latest top-30 model."""
    return spark.read.parquet(f"{top30_folder(spark, source_dir)}/scored")


def saved_top30_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The latest top-30 pipeline, loaded from storage."""
    return PipelineModel.load(f"{top30_folder(spark, source_dir)}/model")


def top30_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of correct predictions on the held-out rows."""
    return M.accuracy(scored_test_rows(spark, source_dir))


def top30_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows per (actual, predicted) class, all four cells."""
    return M.confusion_matrix(scored_test_rows(spark, source_dir))


def top30_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    return M.classification_report(scored_test_rows(spark, source_dir))


def score_new_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the saved top-30 pipeline to the latest season's training rows."""
    model = saved_top30_model(spark, source_dir)
    table = training_table(spark, source_dir)
    latest = results(spark, source_dir).agg(F.max("season")).first()[0]
    rows = table.where(F.col("season") == latest)
    return LR.score(model, rows, KEYS).select(*KEYS, "label", "p0", "p1", "prediction")


def explain_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per held-out row and feature: coefficient x scaled value (sums to the log-odds)."""
    root = top30_folder(spark, source_dir)
    model = saved_top30_model(spark, source_dir)
    test = spark.read.parquet(f"{root}/membership").where(F.col("is_test"))
    return LR.contributions(model, test, KEYS)


def balanced_training_sample(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """All top-30 rows plus as many other rows, chosen by a seeded hash."""
    table = training_table(spark, source_dir)
    m = table.where(F.col("label") == 1).count()
    ones = table.where(F.col("label") == 1)
    zeros = first_k_by_hash(table.where(F.col("label") == 0), m, seed).where("selected").drop("selected")
    return ones.unionByName(zeros).select(*KEYS, "label")


# ---------------------------------------------------------------- tuning and alternatives

def cross_validated_tuning_to(spark: SparkSession, source_dir: str, root: str,
                              grid: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0),
                              k: int = 3, seed: int = SEED) -> DataFrame:
    """k-fold accuracy per inverse regularisation c; refit and save the best on all rows."""
    table = training_table(spark, source_dir)
    folds = table.withColumn("fold", F.pmod(row_hash(table, seed, TABLE_COLUMNS), F.lit(k)).cast("int"))
    sinks.replace_table(folds, f"{root}/folds")
    folds = spark.read.parquet(f"{root}/folds")
    def mean_accuracy(c: float) -> tuple[float, float]:
        accs = []
        for f in range(k):
            model = LR.fit(folds.where(F.col("fold") != f), schemas.FEATURES, c)
            acc = M.accuracy(LR.score(model, folds.where(F.col("fold") == f), KEYS)).first()["accuracy"]
            accs.append(acc if acc is not None else 0.0)
        return float(c), float(np.mean(accs))

    # Grid points are independent Spark jobs; a few run concurrently.
    with ThreadPoolExecutor(max_workers=min(4, len(grid))) as pool:
        rows = list(pool.map(mean_accuracy, grid))
    best = max(rows, key=lambda r: (r[1], -abs(math.log10(r[0]))))[0]
    LR.fit(folds, schemas.FEATURES, best).write().overwrite().save(f"{root}/model")
    return spark.createDataFrame([(c, a, c == best) for c, a in rows],
                                 "c double, mean_accuracy double, chosen boolean")


def cross_validated_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose C for the top-30 model by 3-fold cross-validation on the training table."""
    return cross_validated_tuning_to(spark, source_dir, run_dir(spark, source_dir, "tuning"))


def _held_out_metrics(name: str, scored: DataFrame) -> tuple:
    """(model, n, accuracy, precision, recall, f1, auc) of one scored held-out set."""
    rep = M.classification_report(scored).where(F.col("class") == "top30").first()
    acc = M.accuracy(scored).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="label_d").evaluate(
        scored.withColumn("label_d", F.col("label").cast("double")))
    return (name, acc["n"], acc["accuracy"], rep["precision"], rep["recall"], rep["f1"], float(auc))


def tree_ensemble_top30(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest and gradient-boosted trees against the logistic model, on the same split."""
    root = top30_folder(spark, source_dir)
    scored_lr = scored_test_rows(spark, source_dir)
    membership = spark.read.parquet(f"{root}/membership")
    assembler = VectorAssembler(inputCols=schemas.FEATURES, outputCol="features")
    data = assembler.transform(membership.withColumn("label_d", F.col("label").cast("double")))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    out = [_held_out_metrics("logistic", scored_lr)]
    for name, est in (
            ("random_forest", RandomForestClassifier(labelCol="label_d", numTrees=60, maxDepth=8, seed=SEED)),
            ("gradient_boosted_trees", GBTClassifier(labelCol="label_d", maxIter=40, maxDepth=5, seed=SEED))):
        model = LR.stored(est.fit(train), spark)
        p1 = F.get(vector_to_array("probability"), 1)
        scored = model.transform(test).select(
            F.col("label").cast("int").alias("label"), p1.alias("p1"),
            (p1 > 0.5).cast("int").alias("prediction"))
        out.append(_held_out_metrics(name, scored))
    return spark.createDataFrame(out, "model string, n bigint, accuracy double, precision double, "
                                      "recall double, f1 double, auc double")


def gc_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear regression of the race standing on the other features; coefficients and fit."""
    root = top30_folder(spark, source_dir)
    scored_test_rows(spark, source_dir)
    membership = spark.read.parquet(f"{root}/membership")
    feats = [f for f in schemas.FEATURES if f != "gc"]
    stats = LR.scaling_stats(membership.where(~F.col("is_test")), feats)
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(LR.standardize(membership, stats))
    model = LinearRegression(featuresCol="features", labelCol="gc", regParam=0.0, solver="normal").fit(
        data.where(~F.col("is_test")))
    test_summary = model.evaluate(data.where(F.col("is_test")))
    rows = [("intercept", "intercept", float(model.intercept))]
    rows += [("coefficient", f, float(v)) for f, v in zip(feats, model.coefficients.toArray())]
    rows += [("train", "r2", float(model.summary.r2)), ("train", "rmse", float(model.summary.rootMeanSquaredError)),
             ("test", "r2", float(test_summary.r2)), ("test", "rmse", float(test_summary.rootMeanSquaredError))]
    return spark.createDataFrame(rows, "kind string, name string, value double")


def top10_model_vs_uci_baseline(spark: SparkSession, source_dir: str, target: float = 0.75) -> DataFrame:
    """Top-10 logistic model vs 'scored UCI points last season' baseline, against a precision target.

    Both are evaluated on the same held-out fifth.  The baseline predicts a
    top-10 place when the rider's UCI points in the previous present season
    are at least the median of positive previous-season UCI totals of
    training rows.
    """
    res = results(spark, source_dir)
    table = MF.training_rows(res, riders_expanded(spark, source_dir), n=10, keep=["rider"])
    uci = H.history_features(res.where(F.col("rider").isNotNull()), lags=1, require_all=False,
                             value="uci_points").select("season", "source_row", "rider",
                                                        F.coalesce("sumres_1", F.lit(0.0)).alias("uci_prev"))
    uci = uci.dropDuplicates(["season", "source_row", "rider"])
    table = cut_lineage(table.join(uci, ["season", "source_row", "rider"], "left").drop("rider"))
    split = split_rows(table.select(*TABLE_COLUMNS, "uci_prev"))
    split = cut_lineage(split)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = LR.fit(train, schemas.FEATURES, 1.0)
    scored = LR.score(model, test, KEYS)
    positive = train.where(F.col("uci_prev") > 0).select(F.lit("uci").alias("k"), "uci_prev")
    med = exact_quantiles(positive, ["k"], "uci_prev", [0.5]).first()
    thr = med["q0"] if med is not None else 0.0
    base = test.select(*KEYS, F.col("label").cast("int").alias("label"),
                       (F.col("uci_prev") >= F.lit(max(thr, 1e-9))).cast("int").alias("prediction"))
    out = []
    for name, sc in (("logistic_top10", scored), ("uci_points_baseline", base)):
        rep = M.classification_report(sc, positive="top10").where(F.col("class") == "top10").first()
        n_pos = sc.agg(F.count_if(F.col("prediction") == 1)).first()[0]
        out.append((name, rep["precision"], rep["recall"], rep["support"], n_pos, target,
                    rep["precision"] >= target))
    return spark.createDataFrame(out, "approach string, precision double, recall double, support bigint, "
                                      "predicted_positive bigint, target_precision double, meets_target boolean")


def rider_attribute_pca(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explained variance ratio per principal component of standardised rider attributes.

    The 10 x 10 covariance matrix is assembled from one aggregate of
    pairwise products; only its 55 distinct sums reach the driver, where
    the eigenvalues are taken.
    """
    attrs = MF.RIDER_ATTRS
    rid = riders_expanded(spark, source_dir).na.drop("any", subset=attrs)
    stats = LR.scaling_stats(rid, attrs)
    z = LR.standardize(rid.select(*attrs), stats)
    pairs = [(i, j) for i in range(len(attrs)) for j in range(i, len(attrs))]
    row = z.agg(F.count(F.lit(1)).alias("n"),
                *[F.sum(F.col(attrs[i]) * F.col(attrs[j])).alias(f"p{i}_{j}") for i, j in pairs]).first()
    n = row["n"]
    cov = np.zeros((len(attrs), len(attrs)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] or 0.0) / max(n - 1, 1)
    eig = np.sort(np.clip(np.linalg.eigvalsh(cov), 0.0, None))[::-1]
    total = eig.sum()
    ratios = eig / total if total > 0 else eig
    return spark.createDataFrame([(k + 1, float(v)) for k, v in enumerate(ratios)],
                                 "component int, explained_ratio double")
