"""Training jobs: fit, evaluate, sweep and save classifiers with Spark ML.

Features are computed once per job and written to a scratch table in the
shared output folder; every fit and every evaluation reads that table, so a
lost executor recomputes from the written features, not from raw lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machinewatch import session
from machinewatch.functions import spectrum
from machinewatch.operators import evaluation, scoring, training
from machinewatch.sources import models, records
from machinewatch.sources.models import LinearModel
from machinewatch.sources.tables import read_table

TEST_FILES = [f"test_{i}.txt" for i in range(1, 6)]


def _parsed(spark: SparkSession, data_dir: str, set_name: str, spread: bool = False) -> DataFrame:
    """Records of one set.  ``spread`` deals the lines out to all tasks: a few megabytes of Parquet can hold hours of recordings."""
    lines = read_table(spark, data_dir, "record_lines").where(records.set_filter(set_name))
    if spread:
        lines = lines.repartition("file_path", "line_no")
    return records.parse_records(lines, records.RECORD_SETS[set_name])


def _split_files(recs: DataFrame, train_names: list[str], test_names: list[str]) -> DataFrame:
    base = F.regexp_extract("file_path", r"([^/]*)$", 1)
    side = F.when(base.isin(*train_names), F.lit("train")).when(base.isin(*test_names), F.lit("test"))
    return recs.withColumn("split", side).where(F.col("split").isNotNull()).withColumn(
        "test_set", records.test_set_name(F.col("file_path")))


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write once to a fresh scratch folder and read back: features are
    computed a single time and later stages do not depend on raw lines."""
    spark = df.sparkSession
    path = session.new_run_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _time_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _split_files(records.valid(_parsed(spark, data_dir, "motor_bin")), ["train.txt"], TEST_FILES)
    out = training.TimeFeatureVector(inputCol="samples", outputCol="features").transform(recs)
    return _materialize(out.select("file_path", "line_no", "label", "split", "test_set", "features"),
                        "time_features")


def _fitted_linear(model, name: str, family: str) -> LinearModel:
    coef = [float(v) for v in model.coefficients.toArray()]
    th = model.getThreshold() if family == "logistic" else model.getOrDefault("threshold")
    return LinearModel(name, family, tuple(coef), float(model.intercept), float(th))


def _predict_rows(table: DataFrame, model: LinearModel) -> DataFrame:
    is_array = isinstance(table.schema["features"].dataType, T.ArrayType)
    feats = F.col("features") if is_array else vector_to_array(F.col("features"))
    return table.select("file_path", "line_no", "label", "test_set",
                        scoring.predict(feats, model).cast("int").alias("prediction"))


def _train_time_svm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LinearModel]:
    table = _time_feature_table(spark, data_dir)
    train = table.where((F.col("split") == "train") & F.col("features").isNotNull())
    return table, training.fit_svm_sgd(train, iterations=100, step=1.0, reg_param=0.01, name="time_svm")


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (SGD, 100 iterations, step 1, regParam 0.01) on time
    features of motor_bin train.txt; one prediction per test_1..test_5 record."""
    table, lin = _train_time_svm(spark, data_dir)
    return _predict_rows(table.where(F.col("split") == "test"), lin).select(
        "file_path", "line_no", "label", "prediction")


def _spectrum_table(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _split_files(records.valid(_parsed(spark, data_dir, "motor_bin", spread=True)), ["train.txt"], TEST_FILES)
    out = recs.select("file_path", "line_no", "label", "split", "test_set",
                      spectrum.dft_magnitude(F.col("samples")).alias("__m"))
    return _materialize(out.select("file_path", "line_no", "label", "split", "test_set",
                                   array_to_vector(F.col("__m")).alias("features")), "spectra")


def train_logistic(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """Logistic regression on full DFT magnitudes of motor_bin records."""
    table = _spectrum_table(spark, data_dir)
    model = training.logistic(0.01, iterations).fit(table.where(F.col("split") == "train"))
    lin = _fitted_linear(model, "logistic", "logistic")
    return _predict_rows(table.where(F.col("split") == "test"), lin).select(
        "file_path", "line_no", "label", "prediction")


def _press_table(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _split_files(records.valid(_parsed(spark, data_dir, "press_pvdf2")), ["train.txt"], ["test.txt"])
    return _materialize(recs.select("file_path", "line_no", "label", "split",
                                    array_to_vector(F.col("samples")).alias("features")),
                        "press_features")


def train_forest(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Three-class forest on raw pvdf2 samples; predictions for test.txt."""
    table = _press_table(spark, data_dir)
    model = training.forest(seed=seed).fit(table.where(F.col("split") == "train"))
    pred = model.transform(table.where(F.col("split") == "test"))
    return pred.select("file_path", "line_no", "label", F.col("prediction").cast("int").alias("prediction"))


def train_kernel_svm(spark: SparkSession, data_dir: str, n_components: int = 300, seed: int = 7) -> DataFrame:
    """RBF-kernel SVM (gamma = 1 / (3 * variance of all values)), approximated
    with random Fourier features and a one-against-rest linear SVM, scored on
    its own training rows."""
    complete, _ = records.read_feature_table(read_table(spark, data_dir, "feature_rows"))
    # A few megabytes of these rows become gigabytes of kernel features, so all tasks get a share.
    rows = _materialize(complete.repartition(spark.sparkContext.defaultParallelism), "kernel_rows")
    var = rows.select(F.explode("features").alias("v")).agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (3.0 * var) if var else 1.0
    x = [F.col("features")[i] for i in range(3)]
    feats = _materialize(rows.select(
        F.col("label").cast("double").alias("label"),
        array_to_vector(training.random_fourier_features(x, gamma, n_components, seed)).alias("features")),
        "kernel_features").persist(StorageLevel.DISK_ONLY)  # the fits hold the rows in memory
    model = training.kernel_svm(reg_param=1.0 / max(1, feats.count())).fit(feats)
    report = model.transform(feats).agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    report = _materialize(report, "kernel_report")
    feats.unpersist()
    return report


def _save_time_svm(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, LinearModel]:
    """Fit and save the time-feature SVM; returns the feature table and the reloaded classifier.

    Fails unless the reloaded pipeline has the same feature settings and
    predicts every test record as before, from the features already written.
    """
    table, lin = _train_time_svm(spark, data_dir)
    training.save_pipeline(training.time_svm_model(lin), path)
    features, scorer = training.load_pipeline(path).stages
    if (features.getInputCol(), features.getOutputCol()) != ("samples", "features"):
        raise RuntimeError("the reloaded model has other feature settings")
    test = table.where(F.col("split") == "test")
    again = scorer.linear_model()
    differ = test.where(~scoring.predict(F.col("features"), lin).eqNullSafe(scoring.predict(F.col("features"), again))).count()
    if differ:
        raise RuntimeError(f"reloaded model disagrees on {differ} test records")
    return table, again


def save_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the time-feature SVM, save it as a pipeline (feature stage plus
    scorer), reload it and check that it predicts every test record
    identically."""
    path = path or session.output_path(spark, "models", "time_svm")
    _, lin = _save_time_svm(spark, data_dir, path)
    return spark.createDataFrame([("time_svm", path, lin.n_features)], "model_name string, model_path string, n_features int")


def train_time_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read motor_bin, time features once, train the SVM, save it, evaluate
    the saved model on the five test files, and write the metrics report."""
    parsed = _parsed(spark, data_dir, "motor_bin")
    session.write_table(records.quarantined(parsed), session.output_path(spark, "time_svm_job", "quarantine"))
    table, lin = _save_time_svm(spark, data_dir, session.output_path(spark, "time_svm_job", "model"))
    scored = _predict_rows(table.where(F.col("split") == "test"), lin)
    report = evaluation.multi_set_metrics(scored, "test_set", 1)
    path = session.output_path(spark, "time_svm_job", "metrics")
    session.write_table(report, path)
    return spark.read.parquet(path)


_TRIAL_SCHEMA = T.StructType([
    T.StructField("iterations", T.IntegerType()),
    T.StructField("test_set", T.StringType()),
    T.StructField("tp", T.LongType()), T.StructField("fp", T.LongType()),
    T.StructField("tn", T.LongType()), T.StructField("fn", T.LongType()),
])


def _score_trials(test: DataFrame, iterations: list[int], weights: np.ndarray, positive: int = 1) -> DataFrame:
    """Confusion counts of every trial on every test set in one pass.

    The trials' coefficients (trials x features, fixed by the sweep, not by
    the data) are broadcast; each partition multiplies its feature block by
    them in NumPy and emits partial counts, which one aggregate sums.
    """
    spark = test.sparkSession
    bw = spark.sparkContext.broadcast(weights)
    iters = np.asarray(iterations, dtype=np.int32)

    def count(batches):
        w = bw.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            pred = (x @ w.T > 0).astype(np.int64)            # margin > 0 <=> p > 0.5
            lab = (pdf["label"].to_numpy() == positive).astype(np.int64)[:, None]
            sets = pdf["test_set"].to_numpy()
            for s in np.unique(sets):
                m = sets == s
                p, y = pred[m], lab[m]
                yield pd.DataFrame({
                    "iterations": iters, "test_set": s,
                    "tp": (p * y).sum(0), "fp": (p * (1 - y)).sum(0),
                    "tn": ((1 - p) * (1 - y)).sum(0), "fn": ((1 - p) * y).sum(0)})

    arr = test.select("label", "test_set", vector_to_array("features").alias("x"))
    parts = arr.mapInPandas(count, _TRIAL_SCHEMA)
    return parts.groupBy("iterations", "test_set").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")])


def sweep_iterations(spark: SparkSession, data_dir: str, max_iterations: int = 150) -> DataFrame:
    """Fit logistic regression with 1..max_iterations iterations on the same
    written features; evaluate every fit on test_1..test_5 in one pass.
    One row per iterations value with the ``mean`` metrics.

    The shorter fits are the steps of the longest one, so the training rows
    are read a few times per iterations value, not once for each iteration of
    each fit."""
    table = _spectrum_table(spark, data_dir)
    iterations = list(range(1, max_iterations + 1))
    weights = training.logistic_path(table.where(F.col("split") == "train"), 0.01, max_iterations)
    counts = _score_trials(table.where(F.col("split") == "test"), iterations, weights)
    per_set = evaluation.metrics_from_confusion(counts, keep=["iterations", "test_set"])
    p, r = F.avg("precision"), F.avg("recall")
    return per_set.groupBy("iterations").agg(
        F.avg("error_rate").alias("error_rate"), F.avg("accuracy").alias("accuracy"),
        p.alias("precision"), r.alias("recall"),
        F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)).alias("f_measure"),
    ).select(F.col("iterations").cast("int"), "error_rate", "accuracy", "precision", "recall", "f_measure")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_trial(sweep_iterations(spark, data_dir))


def logistic_sweep_job(spark: SparkSession, data_dir: str, max_iterations: int = 150) -> DataFrame:
    """Sweep, write the trials table, report the best trial."""
    trials = sweep_iterations(spark, data_dir, max_iterations)
    path = session.output_path(spark, "logistic_sweep", "trials")
    session.write_table(trials, path)
    return evaluation.best_trial(spark.read.parquet(path))


def temperature_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM on motor_1s fields as given, normal (class 0) against the rest."""
    recs = _split_files(records.valid(_parsed(spark, data_dir, "motor_1s")), ["train.csv"], ["test.csv"])
    table = _materialize(recs.select(
        "file_path", "line_no", "split", (F.col("label") == 0).cast("int").alias("label"),
        F.lit("test").alias("test_set"), array_to_vector(F.col("samples")).alias("features")),
        "temperature_features")
    lin = training.fit_svm_sgd(table.where(F.col("split") == "train"), iterations=100, step=1.0,
                               reg_param=0.1, name="temp_svm")
    training.save_pipeline(PipelineModel(stages=[training.scorer_for(lin)]),
                           session.output_path(spark, "temperature_svm_job", "model"))
    report = evaluation.binary_metrics(_predict_rows(table.where(F.col("split") == "test"), lin))
    path = session.output_path(spark, "temperature_svm_job", "metrics")
    session.write_table(report, path)
    return spark.read.parquet(path)


def press_model_job(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Train the press forest (3 classes) and the punch/empty-punch SVM on
    pvdf2 records, save both, write the SVM's metrics and return the
    forest's confusion matrix on test.txt.

    Both are also written as the tables saved_models and forest_nodes in the
    job's ``serving`` folder, from which the press service can load them.
    """
    table = _press_table(spark, data_dir)
    train, test = table.where(F.col("split") == "train"), table.where(F.col("split") == "test")
    rf = training.forest(seed=seed).fit(train)

    def two(df: DataFrame) -> DataFrame:
        return df.where(F.col("label").isin(1, 2)).withColumn("label", F.col("label") - 1)

    lin = training.fit_svm_sgd(two(train), iterations=100, step=1.0, reg_param=0.001,
                               name="mold_svm_layer1")
    base = session.output_path(spark, "press_model_job")
    training.save_pipeline(PipelineModel(stages=[rf]), base + "/forest")
    training.save_pipeline(PipelineModel(stages=[training.scorer_for(lin)]), base + "/svm")
    session.write_table(models.linear_model_rows(spark, [lin], "press", base + "/svm"), base + "/serving/saved_models.parquet")
    session.write_table(models.forest_rows(spark, base + "/forest", "mold_random_forest"), base + "/serving/forest_nodes.parquet")
    svm_rows = _predict_rows(two(test).withColumn("test_set", F.lit("test")), lin)
    session.write_table(evaluation.binary_metrics(svm_rows), base + "/svm_metrics")
    pred = rf.transform(test).select("label", F.col("prediction").cast("int").alias("prediction"))
    cm = evaluation.confusion_matrix(pred)
    session.write_table(cm, base + "/forest_confusion")
    return spark.read.parquet(base + "/forest_confusion")
