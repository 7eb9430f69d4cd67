"""Reports on machine states against plain NumPy and Python."""

from __future__ import annotations

from itertools import groupby

import numpy as np

from machinewatch.functions.profiles import runs_of_equal_values, vector_moments
from machinewatch.plans import captures, health, records, serving
from machinewatch.streaming import diagnosis


def test_runs_go_on_across_ranges(spark):
    """One machine with most of the rows, long runs over several ranges, and single rows."""
    rng = np.random.default_rng(3)
    rows = [("motor", "a", str(s), i) for i, s in enumerate(np.repeat(rng.integers(0, 3, 40), rng.integers(1, 400, 40)))]
    rows += [("motor", f"b{i % 7}", str(rng.integers(0, 2)), i) for i in range(300)] + [("press", None, "x", 5), ("press", "a", "0", 1)]
    want = []
    for (kind, key), series in groupby(sorted(rows, key=lambda r: (r[0], r[1] or "", r[3])), lambda r: r[:2]):
        for value, run in groupby(series, lambda r: r[2]):
            at = [r[3] for r in run]
            want.append((kind, key, value, at[0], at[-1], len(at)))
    df = spark.createDataFrame(rows, "kind string, key string, value string, at long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in runs_of_equal_values(df).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert runs_of_equal_values(df.limit(0)).collect() == []


def test_moments_of_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(1000, 1, (500, 6))
    rows = [(int(i % 3), [float(v) for v in r]) for i, r in enumerate(x)] + [(0, None), (0, [1.0]), (1, [None] * 6), (None, [1.0] * 6)]
    got = {(r.label, r.place): r for r in vector_moments(spark.createDataFrame(rows, "label int, vector array<double>").repartition(7), 6).collect()}
    assert len(got) == 18
    for (label, place), r in got.items():
        of = x[label::3, place]
        assert r.n == len(of) and np.allclose([r.mean, r.sd], [of.mean(), of.std()], rtol=1e-10)


def test_episodes_hold_all_verdicts_of_the_streams(spark, sf001):
    verdicts = {}
    for kind, run in (("motor", diagnosis.stream_motor_diagnosis), ("press", diagnosis.stream_press_diagnosis)):
        for r in run(spark, sf001).where("state is not null").collect():
            verdicts.setdefault((kind, r.machine_id), []).append((r.second, r.state))
    want = set()
    for (kind, machine), found in verdicts.items():
        for state, run in groupby(sorted(found), lambda v: v[1]):
            run = list(run)
            want.add((kind, machine, state, run[0][0], run[-1][0], len(run)))
    assert {tuple(r) for r in health.machine_state_episodes(spark, sf001).collect()} == want != set()


def test_state_spectra(spark, sf001):
    labels = {r.capture_id: r.label for r in captures.list_captures(spark, sf001).where("layout = 'motor' and accepted").collect()}
    spectra = {}
    for r in captures.frame_tumbling(spark, sf001, max_frames=None).collect():
        if r.capture_id in labels:
            spectra.setdefault(labels[r.capture_id], []).append(np.abs(np.fft.fft(r.samples))[1:825])
    got = health.state_spectrum_profile(spark, sf001).orderBy("label", "bin").toPandas()
    assert set(got.label) == set(spectra)
    for label, rows in got.groupby("label"):
        x = np.array(spectra[label])
        assert list(rows.bin) == list(range(1, 825)) and set(rows.n_frames) == {len(x)}
        assert np.allclose(rows.mean_amplitude, x.mean(axis=0)) and np.allclose(rows.sd_amplitude, x.std(axis=0), atol=1e-9)


def test_drift_between_training_and_service(spark, sf001):
    got = health.serving_drift_report(spark, sf001).orderBy("feature_idx").toPandas()
    served = np.array([r.features for r in serving.ingest_vector_messages(spark, sf001).collect() if r.error is None and len(r.features) == 827])
    train = np.array([r.features for r in records.spectrum_with_covariates(spark, sf001).where("file_path like '%/train.csv'").collect()])
    assert list(got.feature_idx) == list(range(827))
    assert set(got.n_train) == {len(train)} and set(got.n_served) == {len(served)}
    assert np.allclose(got["shift"], (served.mean(axis=0) - train.mean(axis=0)) / train.std(axis=0), rtol=1e-6)
