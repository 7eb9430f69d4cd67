"""Spectra, scores and verdicts of whole tables against plain NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import evaluation, labels, scoring
from machinewatch.plans import records as rec
from machinewatch.plans import scoring as sc
from machinewatch.plans import serving as sv
from machinewatch.plans import training as tr
from machinewatch.sources import records
from machinewatch.sources.models import LinearModel, load_forest
from machinewatch.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def samples(spark, tables, name):
    return {(r.file_path, r.line_no): np.array(r.samples) for r in records.load_records(spark, tables, name).collect()}


def model(spark, tables, name):
    return read_table(spark, tables, "saved_models").where(F.col("model_name") == name).first()


def predicted(x, m):
    """The class of each row, and whether it lies so near the threshold that it may be either."""
    margin = x @ np.array(m.weights) + m.intercept
    score = margin if m.family == "svm" else 1 / (1 + np.exp(-margin))
    return float(score > m.threshold), abs(score - m.threshold) < 1e-9 * (1 + abs(margin))


def with_temperatures(x, n):
    return np.concatenate([np.abs(np.fft.fft(x[:n])), x[-2:]])


def test_spectra(spark, tables):
    motor, press = samples(spark, tables, "motor_1s"), samples(spark, tables, "press_pvdf2")
    rows = rec.spectrum_with_covariates(spark, tables).collect()
    assert len(rows) == len(motor) > 0
    for r in rows:
        np.testing.assert_allclose(r.features, with_temperatures(motor[r.file_path, r.line_no], 825), atol=1e-8)
    rows = rec.spectrum_low_bins(spark, tables).collect()
    assert len(rows) == len(press) > 0
    for r in rows:
        np.testing.assert_allclose(r.features, np.abs(np.fft.fft(press[r.file_path, r.line_no]))[:60], atol=1e-8)


def test_compared_spectra(spark, tables):
    mold = samples(spark, tables, "mold")
    a, b = sorted(mold)[0], sorted(mold)[-1]
    rows = sorted(rec.spectrum_compare(spark, tables, a, b).collect())
    assert [r.bin for r in rows] == list(range(200))
    for key, got in ((a, [r.amp_a for r in rows]), (b, [r.amp_b for r in rows])):
        np.testing.assert_allclose(got, (np.abs(np.fft.fft(mold[key])) / len(mold[key]))[:200], atol=1e-10)
    assert rec.spectrum_compare(spark, tables, a, (b[0], 10**9)).count() == 0


def test_scores_by_domain(spark, tables):
    motor = samples(spark, tables, "motor_1s")
    spectral = model(spark, tables, "svm_layer1")
    rows = sc.score_by_domain(spark, tables).collect()
    assert sorted((r.file_path, r.line_no, r.domain) for r in rows) == sorted((*k, d) for k in motor for d in ("time", "frequency"))
    for r in rows:
        if r.domain == "frequency":
            want, either = predicted(with_temperatures(motor[r.file_path, r.line_no], 825), spectral)
            assert either or r.prediction == want


def test_two_stage_cascade(spark, tables):
    long = samples(spark, tables, "motor_4k")
    first, second = (model(spark, tables, f"svm_4k_stage{i}") for i in (1, 2))
    rows = sc.cascade_two_stage(spark, tables).collect()
    assert len(rows) == sum(k[0].endswith("test.csv") for k in long) > 0
    for r in rows:
        x = with_temperatures(long[r.file_path, r.line_no], 3999)
        (one, unsure), (two, unsure_too) = predicted(x, first), predicted(x, second)
        want = ("Normal", 1) if one == 1 else ("OneBolt" if two == 1 else "Rag", 2)
        assert unsure or unsure_too or (r.state, r.exit_stage) == want


def test_mold_gate(spark, tables):
    gate = model(spark, tables, "mold_gate")
    frames = {(r.file_path, r.line_no): np.array(r.samples)
              for r in records.read_unlabeled_records(read_table(spark, tables, "record_lines")).collect()}
    rows = sc.diagnose_mold(spark, tables).collect()
    assert len(rows) == len(frames) > 0
    for r in rows:
        x = frames[r.file_path, r.line_no]
        want, either = predicted(np.concatenate([np.abs(np.fft.fft(x[:824])), [x[824], x[824]]]), gate)
        assert either or r.state == ("Normal" if want == 1 else "abNormal")


def test_models_of_several_widths_and_null_features(spark):
    two, one = LinearModel("two", "svm", (1.0, 2.0), 0.5, 0.0), LinearModel("one", "svm", (3.0,), 0.0, None)
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0]), (3, None), (4, [None, 1.0]), (5, [])], "id int, features array<double>")
    got = {(r.id, r.model_name): (r.margin, r.prediction) for r in scoring.score_models(df, [two, one]).collect()}
    assert len(got) == 10
    assert {k: v for k, v in got.items() if v != (None, None)} == {(1, "two"): (3.5, 1.0), (2, "one"): (6.0, 6.0)}


def test_encoded_labels(spark):
    frames = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("c", 0), ("d", 0)], "capture_id string, frame_idx int")
    listed = spark.createDataFrame([("a", 1, True), ("b", 3, True), ("c", None, False)], "capture_id string, label int, accepted boolean")
    for mode, want in (("class", [("a", 0, 1), ("a", 1, 1), ("b", 0, 3)]), ("binary", [("a", 0, 1), ("a", 1, 1), ("b", 0, 0)])):
        got = labels.encode_labels(frames, listed, mode).select("capture_id", "frame_idx", "label").collect()
        assert sorted(map(tuple, got)) == want
    with pytest.raises(ValueError):
        labels.encode_labels(frames, listed, "other")


def test_filtered_predictions(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 1, 1), (4, 1, None)], "id int, label int, prediction int")
    for mode, want in (("wrong", [2]), ("correct", [1, 3]), ("label=1", [3, 4]), ("prediction=1", [2, 3])):
        assert sorted(r.id for r in evaluation.filter_predictions(df, mode).collect()) == want


def test_interleaved_classes(spark):
    rows = [("f", i, label) for i, label in enumerate([0, 3, 0, 1, 3, 0, 3, 3, 0])]
    df = spark.createDataFrame(rows, "file_path string, line_no long, label int")
    got = sorted((r.position, r.line_no, r.label) for r in labels.interleave_classes(df, first=1, count=2).collect())
    assert got == [(0, 2, 0), (1, 4, 3), (2, 5, 0), (3, 6, 3)]


def test_trained_press_models_can_serve(spark, tables):
    tr.press_model_job(spark, tables)
    base = session.output_path(spark, "press_model_job")
    forest = load_forest(read_table(spark, base + "/serving", "forest_nodes"), "mold_random_forest", strict=True)
    press = records.load_records(spark, tables, "press_pvdf2").select("file_path", "line_no", F.col("samples").alias("features"))
    ours = {tuple(r[:2]): r.prediction for r in scoring.score_forest(press, forest, 824).collect()}
    fitted = PipelineModel.load(base + "/forest").stages[0]
    vectors = press.withColumn("features", array_to_vector("features")).collect()
    for r in vectors:  # each tree alone, then the majority
        votes = np.bincount([int(t.predict(r.features)) for t in fitted.trees], minlength=3)
        assert ours[r.file_path, r.line_no] == votes.argmax()
    answers = sv.press_diagnosis_service(spark, tables, models_dir=base + "/serving").collect()
    assert {"stop", "punch", "empty_punch"} >= {r.prediction for r in answers if r.response_message == "Success."} != set()
    with pytest.raises(KeyError):  # no motor models there
        sv.motor_diagnosis_service(spark, tables, models_dir=base + "/serving")
