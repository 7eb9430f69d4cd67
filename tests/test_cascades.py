"""Training of cascades, and their judgement of machines."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from machinewatch.operators import layers
from machinewatch.plans import captures, cascades

STATES = {"Normal": 0, "OneBolt": 1, "TwoBolt": 2, "Rag": 3}


@pytest.fixture(scope="module")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def test_layers_with_one_side_or_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (1, [2.0, 5.0])], "label int, features array<double>")
    [fitted] = layers.fit_layers([table], [0, 1, 2], 2)
    assert [m.name for m in fitted] == ["layer1", "layer2", "layer3"]
    assert any(fitted[0].weights)
    assert (fitted[1].weights, fitted[1].intercept) == ((0.0, 0.0), 1.0)   # only class 1 is left
    assert (fitted[2].weights, fitted[2].intercept) == ((0.0, 0.0), -1.0)  # nothing is left


def test_folds_follow_the_order_of_keys(spark):
    keys = [None, *"abcdefg"]
    rows = spark.createDataFrame([(k, i) for i in range(3) for k in keys], "machine string, i int")
    for parts in (1, 5):
        got = layers.folds_by_key(rows.repartition(parts), "machine", 3).collect()
        assert {r.machine: r.fold for r in got} == {k: i % 3 for i, k in enumerate(keys)}
        assert len(got) == len(keys)


def test_trained_cascade_names_the_states(spark, sf01):
    rows = cascades.train_cascade_job(spark, sf01).collect()
    assert len(rows) >= 30
    assert np.mean([STATES[r.state] == r.label for r in rows]) >= 0.8
    assert all(r.exit_stage == {"Normal": 1, "OneBolt": 2}.get(r.state, 3) for r in rows)


def test_no_machine_is_judged_by_a_cascade_that_knows_it(spark, sf01):
    rows = cascades.cross_machine_validation(spark, sf01).collect()
    assert len({r.machine_id for r in rows}) == len({(r.machine_id, r.fold) for r in rows}) >= 20
    assert {r.fold for r in rows} == set(range(5))
    assert np.mean([r.prediction == r.label for r in rows]) >= 0.8


def test_one_machine_alone_has_no_prediction(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/capture_files.parquet").withColumn("machine_id", F.lit("only"))
    files.write.parquet(f"{tmp_path}/capture_files.parquet")
    spark.read.parquet(f"{sf001}/capture_lines.parquet").write.parquet(f"{tmp_path}/capture_lines.parquet")
    rows = cascades.cross_machine_validation(spark, str(tmp_path)).collect()
    assert rows and all((r.fold, r.prediction) == (0, None) for r in rows)


def test_confusion_by_machine_equals_plain_scoring(spark, sf001):
    files = {r.capture_id: r for r in captures.list_captures(spark, sf001).where("layout = 'motor' and accepted").collect()}
    saved = {r.model_name: r for r in spark.read.parquet(f"{sf001}/saved_models.parquet").collect()}
    want, hits, total = Counter(), Counter(), Counter()
    means = {(r.capture_id, r.frame_idx): (r.outdoor_temp, r.indoor_temp)
             for r in captures.frame_covariate_means(spark, sf001, max_frames=None).collect()}
    for r in captures.frame_tumbling(spark, sf001, max_frames=None).collect():
        if r.capture_id not in files:
            continue
        x = np.append(np.abs(np.fft.fft(r.samples[:825])), means[r.capture_id, r.frame_idx])
        ones = [i for i in range(3) if (m := saved[f"lr_layer{i + 1}"]) and 1 / (1 + np.exp(-(x @ m.weights + m.intercept))) > m.threshold]
        found, of = min([*ones, 3]), files[r.capture_id]
        want[of.machine_id, of.label, found] += 1
        hits[of.machine_id] += found == of.label
        total[of.machine_id] += 1
    got = cascades.cascade_confusion_by_machine(spark, sf001).collect()
    assert {(r.machine_id, r.label, c): r[f"pred_{c}"] for r in got for c in range(4) if r[f"pred_{c}"]} == want
    assert all(r.machine_hit_rate == hits[r.machine_id] / total[r.machine_id] for r in got)
    assert sum(r.total for r in got) == sum(total.values())
