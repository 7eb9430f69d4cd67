"""Scoring, evaluation and cascade jobs with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.functions import spectrum
from machinewatch.operators import cascade, evaluation, features, framing, scoring
from machinewatch.operators.cascade import Stage
from machinewatch.sources import captures, models, records
from machinewatch.sources.tables import read_table

TEST_SETS = ["test_1", "test_2", "test_3", "test_4", "test_5"]
THREE_STAGE_STATES = [("Normal", 0), ("OneBolt", 1), ("TwoBolt", 2), ("Rag", 3)]
TWO_STAGE_STATES = [("Normal", 0), ("OneBolt", 1), ("Rag", 3)]


def _linear(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, models.LinearModel]:
    return models.load_linear_models(read_table(spark, data_dir, "saved_models"), names)


def _forest(spark: SparkSession, data_dir: str, name: str) -> models.Forest:
    return models.load_forest(read_table(spark, data_dir, "forest_nodes"), name)


def _time_vector(df: DataFrame, keep: list[str]) -> DataFrame:
    tf = features.time_features(df, keep=keep)
    return tf.select(*keep, F.array("max", "min", "rms", "crest", "skewness", "kurtosis").alias("features"))


def _null_if_incomplete(features_col: str = "features"):
    return F.when(F.forall(features_col, lambda v: v.isNotNull()), F.col(features_col))


def score(spark: SparkSession, data_dir: str, n_features: int = 827) -> DataFrame:
    """Every motor_1s record under every saved linear model of its width."""
    feats = features.spectrum_with_covariates(records.load_records(spark, data_dir, "motor_1s"))
    chosen = list(models.load_linear_models(read_table(spark, data_dir, "saved_models"), n_features=n_features).values())
    out = scoring.score_models(feats, chosen, keep=["file_path", "line_no"])
    return out.select("file_path", "line_no", "model_name", "margin", "prediction")


def score_forest(spark: SparkSession, data_dir: str, forest_name: str = "random_forest") -> DataFrame:
    feats = features.spectrum_with_covariates(records.load_records(spark, data_dir, "motor_1s"))
    return scoring.score_forest(feats, _forest(spark, data_dir, forest_name), 827,
                                keep=["file_path", "line_no"])


def score_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-domain features with time_svm and spectra with svm_layer1."""
    recs = records.load_records(spark, data_dir, "motor_1s")
    lin = _linear(spark, data_dir, ["time_svm", "svm_layer1"])
    t = _time_vector(recs, ["file_path", "line_no"]).select(
        "file_path", "line_no", F.lit("time").alias("domain"),
        scoring.predict(_null_if_incomplete(), lin["time_svm"]).alias("prediction"))
    f = features.spectrum_with_covariates(recs, keep=["file_path", "line_no"]).select(
        "file_path", "line_no", F.lit("frequency").alias("domain"),
        scoring.predict(F.col("features"), lin["svm_layer1"]).alias("prediction"))
    return t.unionByName(f)


def scored_test_records(spark: SparkSession, data_dir: str, model_name: str = "time_svm") -> DataFrame:
    """motor_bin test_1..test_5 records predicted by a time-feature model."""
    lines = read_table(spark, data_dir, "record_lines").where(
        records.set_filter("motor_bin") & records.file_name_filter(*[f"{s}.txt" for s in TEST_SETS]))
    recs = records.valid(records.parse_records(lines, records.RECORD_SETS["motor_bin"]))
    model = _linear(spark, data_dir, [model_name])[model_name]
    tv = _time_vector(recs, ["file_path", "line_no", "label"])
    return tv.select("file_path", "line_no", "label",
                     records.test_set_name(F.col("file_path")).alias("test_set"),
                     scoring.predict(_null_if_incomplete(), model).alias("prediction"))


def binary_confusion(spark: SparkSession, data_dir: str, positive_label: int = 1,
                     swap_errors: bool = False) -> DataFrame:
    return evaluation.binary_confusion(scored_test_records(spark, data_dir), positive_label, swap_errors)


def binary_metrics(spark: SparkSession, data_dir: str, positive_label: int = 1,
                   swap_errors: bool = False) -> DataFrame:
    return evaluation.binary_metrics(scored_test_records(spark, data_dir), positive_label, swap_errors)


def multi_set_metrics(spark: SparkSession, data_dir: str, positive_label: int = 1) -> DataFrame:
    return evaluation.multi_set_metrics(scored_test_records(spark, data_dir), "test_set", positive_label)


def filter_predictions(spark: SparkSession, data_dir: str, mode: str = "wrong") -> DataFrame:
    """Scored test records are written once, then filtered: a filter on the
    prediction would otherwise be pushed into the feature expressions and
    inline them many times over."""
    scored = scored_test_records(spark, data_dir).select(
        "file_path", "line_no", "label", F.col("prediction").cast("int").alias("prediction"))
    path = session.new_run_path(spark, "scored_test_records")
    scored.write.parquet(path)
    return evaluation.filter_predictions(spark.read.parquet(path), mode)


def press_forest_predictions(spark: SparkSession, data_dir: str, forest_name: str = "mold_random_forest") -> DataFrame:
    lines = read_table(spark, data_dir, "record_lines").where(
        records.set_filter("press_pvdf2") & records.file_name_filter("test.txt"))
    recs = records.valid(records.parse_records(lines, records.RECORD_SETS["press_pvdf2"]))
    return scoring.score_forest(recs.withColumnRenamed("samples", "features"),
                                _forest(spark, data_dir, forest_name), 824,
                                keep=["file_path", "line_no", "label"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(press_forest_predictions(spark, data_dir))


def any_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per motor capture: Normal when any of its first frames is predicted 0."""
    motor = captures.load_capture(spark, data_dir, "motor", 3 * 1651)
    frames = framing.frames_with_covariate_means(motor, 1651, 3)
    feats = frames.select(
        "capture_id", "frame_idx",
        F.concat(spectrum.dft_magnitude(F.slice("samples", 1, 825)),
                 F.array("outdoor_temp", "indoor_temp")).alias("features"))
    model = _linear(spark, data_dir, ["svm_layer1"])["svm_layer1"]
    scored = feats.select("capture_id", scoring.predict(F.col("features"), model).alias("prediction"))
    return cascade.any_verdict(scored, normal_class=0)


def _test_file_records(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    lines = read_table(spark, data_dir, "record_lines").where(
        records.set_filter(set_name) & records.file_name_filter("test.csv"))
    return records.valid(records.parse_records(lines, records.RECORD_SETS[set_name]))


def cascade_three_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """lr_layer1..3, each exiting on class 1 (Normal, OneBolt, TwoBolt), else Rag."""
    feats = features.spectrum_with_covariates(_test_file_records(spark, data_dir, "motor_1s"), 825)
    lin = _linear(spark, data_dir, ["lr_layer1", "lr_layer2", "lr_layer3"])
    stages = [Stage(lin["lr_layer1"], 1, "Normal"), Stage(lin["lr_layer2"], 1, "OneBolt"),
              Stage(lin["lr_layer3"], 1, "TwoBolt")]
    return cascade.run_cascade(feats, stages, "Rag", keep=["file_path", "line_no", "label"])


def cascade_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """svm_4k_stage1 exits Normal on 1; svm_4k_stage2 names OneBolt (1) or Rag."""
    feats = features.spectrum_with_covariates(_test_file_records(spark, data_dir, "motor_4k"), 3999)
    lin = _linear(spark, data_dir, ["svm_4k_stage1", "svm_4k_stage2"])
    stages = [Stage(lin["svm_4k_stage1"], 1, "Normal"), Stage(lin["svm_4k_stage2"], 1, "OneBolt")]
    return cascade.run_cascade(feats, stages, "Rag", keep=["file_path", "line_no", "label"])


def cascade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cascade_report(cascade_three_stage(spark, data_dir), THREE_STAGE_STATES)


def three_stage_cascade_evaluation(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Read motor_1s test records, run the three-stage cascade, report hits
    per state in one pass; malformed lines are quarantined."""
    lines = read_table(spark, data_dir, "record_lines").where(
        records.set_filter("motor_1s") & records.file_name_filter("test.csv"))
    parsed = records.parse_records(lines, records.RECORD_SETS["motor_1s"])
    if write:
        session.write_table(records.quarantined(parsed),
                            session.output_path(spark, "three_stage_cascade", "quarantine"))
    feats = features.spectrum_with_covariates(records.valid(parsed), 825)
    lin = _linear(spark, data_dir, ["lr_layer1", "lr_layer2", "lr_layer3"])
    stages = [Stage(lin["lr_layer1"], 1, "Normal"), Stage(lin["lr_layer2"], 1, "OneBolt"),
              Stage(lin["lr_layer3"], 1, "TwoBolt")]
    report = evaluation.cascade_report(
        cascade.run_cascade(feats, stages, "Rag", keep=["file_path", "line_no", "label"]), THREE_STAGE_STATES)
    if not write:
        return report
    path = session.output_path(spark, "three_stage_cascade", "report")
    session.write_table(report, path)
    return spark.read.parquet(path)


def two_stage_cascade_evaluation(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Hits per state of the two-stage cascade; passed_stage1 is the share of
    rows that reached stage 2."""
    report = evaluation.cascade_report(cascade_two_stage(spark, data_dir), TWO_STAGE_STATES)
    if not write:
        return report
    path = session.output_path(spark, "two_stage_cascade", "report")
    session.write_table(report, path)
    return spark.read.parquet(path)


def diagnose_mold(spark: SparkSession, data_dir: str) -> DataFrame:
    """mold_gate on the spectrum of samples 0..823 plus sample 824 twice."""
    recs = records.read_unlabeled_records(read_table(spark, data_dir, "record_lines"))
    feats = features.mold_gate_features(recs)
    gate = _linear(spark, data_dir, ["mold_gate"])["mold_gate"]
    state, _ = cascade.cascade_columns(F.col("features"), [Stage(gate, 1, "Normal")], "abNormal")
    return feats.select("file_path", "line_no", state.alias("state"))


def batch_score_unlabelled_frames(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Score unlabelled frames with time_svm (loaded once) and write the predictions."""
    recs = records.read_unlabeled_records(read_table(spark, data_dir, "record_lines"))
    model = _linear(spark, data_dir, ["time_svm"])["time_svm"]
    out = _time_vector(recs, ["file_path", "line_no"]).select(
        "file_path", "line_no", scoring.predict(_null_if_incomplete(), model).alias("prediction"))
    if not write:
        return out
    path = session.output_path(spark, "unlabelled_predictions")
    session.write_table(out, path)
    return spark.read.parquet(path)


def load_models(spark: SparkSession, data_dir: str, required: list[str] | None = None) -> DataFrame:
    """Inventory of saved models; fails when a required model is unusable."""
    inv = models.model_inventory(read_table(spark, data_dir, "saved_models"),
                                 read_table(spark, data_dir, "forest_nodes"))
    if required:
        bad = inv.where(F.col("model_name").isin(*required) & ~F.col("usable")).select("model_name").collect()
        found = {r[0] for r in inv.where(F.col("model_name").isin(*required)).select("model_name").collect()}
        missing = sorted(set(required) - found) + [r[0] for r in bad]
        if missing:
            raise RuntimeError(f"required models not usable: {missing}")
    return inv
