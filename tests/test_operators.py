"""Operators on small rows built here, against hand-computed values."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.functions import moments, spectrum, tokens
from machinewatch.operators import cascade, evaluation, features, framing, labels, scoring
from machinewatch.operators.cascade import Stage
from machinewatch.sources import captures, records
from machinewatch.sources.models import Forest, LinearModel, load_forest


def one(spark, arr):
    return spark.createDataFrame([(arr,)], "samples array<double>")


def test_time_features_example(spark):
    r = moments.with_time_features(one(spark, [1.0, 2.0, 3.0, 4.0, 10.0]), "samples").first()
    assert (r["max"], r["min"]) == (10.0, 1.0)
    assert r["rms"] == pytest.approx(3.162278, abs=1e-6)
    assert r["crest"] == pytest.approx(3.162278, abs=1e-6)
    assert r["skewness"] == pytest.approx(1.138420, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(2.788, abs=1e-6)


def test_time_features_shortened_extrema_and_divisor(spark):
    r = moments.with_time_features(one(spark, [1.0, 2.0, 3.0, 4.0, 10.0]), "samples",
                                   extrema_length=4, divisor=4).first()
    assert (r["max"], r["min"]) == (4.0, 1.0)
    assert r["rms"] == pytest.approx(3.708099, abs=1e-6)
    assert r["crest"] == pytest.approx(1.078720, abs=1e-6)
    assert r["skewness"] == pytest.approx(0.122582, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(1.294545, abs=1e-6)


def test_constant_frame_has_zero_rms_and_null_shape(spark):
    r = moments.with_time_features(one(spark, [0.1, 0.1, 0.1]), "samples").first()
    assert r["rms"] == 0.0
    assert r["crest"] is None and r["skewness"] is None and r["kurtosis"] is None


def test_long_form_equals_array_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=500).tolist()
    long = spark.createDataFrame([("c", i, v, True) for i, v in enumerate(x)],
                                 "capture_id string, sample_idx long, value double, valid boolean")
    a = features.time_features_long(long.repartition(7)).first()
    b = moments.with_time_features(one(spark, x), "samples").first()
    for k in moments.FEATURE_NAMES:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12)
    assert a["n_samples"] == 500


def test_dft_examples(spark):
    df = one(spark, [1.0, 2.0, 3.0, 4.0])
    r = df.select(spectrum.dft_magnitude(F.col("samples")).alias("m"),
                  spectrum.dft_magnitude(F.col("samples"), scale_by_length=True).alias("n"),
                  spectrum.dft_complex(F.col("samples")).alias("c")).first()
    assert r["m"] == pytest.approx([10, 2.828427, 2, 2.828427], abs=1e-6)
    assert r["n"] == pytest.approx([2.5, 0.707107, 0.5, 0.707107], abs=1e-6)
    assert r["c"]["re"] == pytest.approx([10, -2, -2, -2], abs=1e-9)
    assert r["c"]["im"] == pytest.approx([0, 2, 0, -2], abs=1e-9)


def test_dft_against_direct_sum_and_parseval(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=37)
    n = len(x)
    k = np.arange(n)
    direct = np.abs(np.exp(-2j * np.pi * np.outer(k, k) / n) @ x)
    m = np.array(one(spark, x.tolist()).select(spectrum.dft_magnitude(F.col("samples")).alias("m")).first()["m"])
    assert np.allclose(m, direct, atol=1e-9 * direct.max())
    assert np.allclose(m[1:], m[1:][::-1])
    assert (m ** 2).sum() == pytest.approx(n * (x ** 2).sum(), rel=1e-9)


def test_dft_passes_nulls_and_mixed_lengths(spark):
    df = spark.createDataFrame([([1.0, 2.0],), (None,), ([1.0, 0.0, 0.0],)], "samples array<double>")
    got = [r["m"] for r in df.select(spectrum.dft_magnitude(F.col("samples")).alias("m")).collect()]
    assert got[1] is None
    assert got[0] == pytest.approx([3.0, 1.0]) and got[2] == pytest.approx([1.0, 1.0, 1.0])


def test_one_sided_spectrum_example(spark):
    x = [0, 1, 0, -1, 0, 1, 0, -1]
    df = spark.createDataFrame([("c", i, float(v), True) for i, v in enumerate(x)],
                               "capture_id string, sample_idx long, value double, valid boolean")
    rows = sorted((r["freq_hz"], round(r["amplitude"], 9)) for r in features.spectrum_one_sided(df).collect())
    assert rows == [(3200.0, 0.0), (6400.0, 4.0), (9600.0, 0.0)]


def test_compact_tokens_format(spark):
    df = spark.createDataFrame([([0.0] * 4, 0.03125, -1.5)], "samples array<double>, o double, i double")
    tok = df.select(spectrum.compact_tokens(F.col("samples"), F.col("o"), F.col("i"), bins=2)
                    .alias("t")).first()["t"]
    assert tok == ["54", "00000", "00000", "00312", "-15000", "66"]
    df2 = spark.createDataFrame([([0.0], 0.5, 24.20488)], "samples array<double>, o double, i double")
    tok2 = df2.select(spectrum.compact_tokens(F.col("samples"), F.col("o"), F.col("i"), bins=1)
                      .alias("t")).first()["t"]
    assert tok2[2:4] == ["05000", "242049"]


def samples_df(spark, values, capture="c", invalid=()):
    rows = [(capture, i, float(v), i not in invalid) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "capture_id string, sample_idx long, vibration double, valid boolean")


def test_tumbling_and_hopping_frames(spark):
    df = samples_df(spark, range(10))
    got = sorted((r["frame_idx"], r["samples"]) for r in framing.frame_tumbling(df, 4, None).collect())
    assert got == [(0, [0.0, 1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0, 7.0])]
    hop = sorted((r["frame_idx"], r["samples"]) for r in framing.frame_hopping(df, 2, 4).collect())
    assert hop == [(0, [0.0, 1.0]), (1, [4.0, 5.0]), (2, [8.0, 9.0])]


def test_frames_drop_invalid_positions_and_ignore_partitioning(spark):
    df = samples_df(spark, range(12), invalid={5})
    a = sorted(r["frame_idx"] for r in framing.frame_tumbling(df, 4, None).collect())
    b = sorted(r["frame_idx"] for r in framing.frame_tumbling(df.repartition(5), 4, None).collect())
    assert a == b == [0, 2]


def test_block_ranking_matches_a_window(spark):
    rows = [("big", n, "x") for n in range(0, 3000, 3)] + [("small", n, "y") for n in (5, 1, 9)]
    rows += [("big", 300, "x")]  # made-up repeated copy of one line
    df = spark.createDataFrame(rows, "capture_id string, line_no long, line string").repartition(6)
    got = {(r["capture_id"], r["line_no"]): r["sample_idx"]
           for r in captures.rank_by_blocks(df, ["capture_id"], ["line_no"], "sample_idx", 64).collect()}
    assert len(got) == 1003
    assert got[("big", 0)] == 0 and got[("big", 2997)] == 999
    assert [got[("small", n)] for n in (1, 5, 9)] == [0, 1, 2]


def test_line_numbers_match_a_window(spark):
    # Made-up lines with gaps over several blocks, and a repeated copy.
    rows = [("big", n, "x") for n in range(0, 3000, 3)] + [("small", n, "y") for n in (5, 1, 9)] + [("big", 300, "x")]
    df = spark.createDataFrame(rows, "capture_id string, line_no long, line string").repartition(6)
    expected = {("big", n): n // 3 for n in range(0, 3000, 3)} | {("small", 1): 0, ("small", 5): 1, ("small", 9): 2}
    for first in (None, 1, 2, 100, 5000):
        got = captures.number_lines(df, first, block_lines=64).collect()
        assert len({(r["capture_id"], r["line_no"]) for r in got}) == len(got)
        assert {(r["capture_id"], r["line_no"]): r["sample_idx"] for r in got} == {
            k: v for k, v in expected.items() if first is None or v < first}


def test_first_lines_drop_later_blocks_before_the_shuffle(spark):
    df = spark.range(5000).select(F.lit("a").alias("capture_id"), F.col("id").alias("line_no"), F.lit("x").alias("line"))
    plan = captures.number_lines(df, 10, block_lines=64)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.index("Window") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_capture_reader_rules(spark):
    # Made-up capture lines: header, CRLF, blank line, trailing tab, bad tokens.
    lines = [(0, "No.\tV\tO\tI\r"), (1, "1\t0.5\t20\t40\r"), (2, ""), (3, "2\t1_0\t20\t40"),
             (4, "3\t 0.25 \t21\t41\t"), (5, "4\t1d\t20\t40"), (6, "\r"), (7, "5\t-2e-1\t20\t40")]
    cl = spark.createDataFrame([("m [1].tsv", n, t) for n, t in lines], "capture_id string, line_no long, line string")
    cf = spark.createDataFrame([("m [1].tsv", "motor")], "capture_id string, layout string")
    got = sorted((r["sample_idx"], r["line_no"], r["vibration"], r["valid"])
                 for r in captures.read_capture(cl, cf, "motor").collect())
    assert got == [(0, 1, 0.5, True), (1, 3, None, False), (2, 4, 0.25, True), (3, 5, None, False),
                   (4, 7, -0.2, True)]


def test_capture_files_are_read_in_parts(spark, tmp_path):
    """Names that readers often skip or decode, and files of several parts, keep every line's position."""
    long = ["counter\tv\to\ti\r"] + ["" if i % 7 == 0 else f"{i}\t{i / 2}\t1\t2\r" for i in range(3000)]
    files = {"plant 1/motor/a+b [1].tsv": long, "plant 1/motor/blank.tsv": [""] * 9000, "c.tsv": ["counter", "0\t1.5\t2\t3"],
             "_raw/.late/%41 {b}.tsv": ["x", "", "y"], "_raw/plain.tsv": ["1"], ".first.tsv": long, "rag/_=1?#.tsv": ["z"], "rag/empty.tsv": []}
    tmp_path = tmp_path / "_in [1] %20"
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = captures.read_capture_files(spark, str(tmp_path))
        got = {}
        for r in sorted(read.collect(), key=lambda r: (r.capture_id, r.line_no)):
            got.setdefault(r.capture_id, []).append(r)
        listing = spark.createDataFrame([(name, "motor") for name in files], "capture_id string, layout string")
        samples = captures.read_capture(read, listing, "motor").where("capture_id like 'plant%'").collect()
        listed = {r.capture_id: (r.class_dir, r.file_bytes) for r in captures.list_capture_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {name: [r.line for r in rows] for name, rows in got.items()} == {name: lines for name, lines in files.items() if lines}
    for rows in got.values():
        assert [r.line_no for r in rows] == list(range(len(rows)))
    assert set(listed) == set(files)
    assert listed["c.tsv"][0] is None and listed["rag/empty.tsv"] == ("rag", 0) and listed["_raw/.late/%41 {b}.tsv"] == (".late", 5)
    kept = [i for i in range(3000) if i % 7]
    assert sorted((r.sample_idx, r.vibration) for r in samples) == [(n, i / 2) for n, i in enumerate(kept)]


def test_only_files_with_hidden_names_are_mounted(spark, tmp_path):
    for name in ("a/b.tsv", "_c/d.tsv", "_c/.e.tsv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("1\n")
    scanned = captures.read_capture_files(spark, str(tmp_path))
    assert {r.capture_id for r in scanned.collect()} == {"a/b.tsv", "_c/d.tsv", "_c/.e.tsv"}
    rows, _ = captures._files_below(spark, str(tmp_path), "text")
    assert sorted(file.split(":")[0] for file in rows.inputFiles()) == ["file", "file", "viewfs"]


def test_record_parsing_rules(spark):
    lines = [(0, "1,2,3\r"), (1, "0\t4\t5\t"), (2, ""), (3, "1,2"), (4, "1,NaN,3"), (5, "1.5,2,3"),
             (6, "2,0.5f,1")]
    df = spark.createDataFrame([("datasets/x/a.csv", n, t) for n, t in lines],
                               "file_path string, line_no long, line string")
    parsed = {r["line_no"]: (r["label"], r["samples"], r["reason"])
              for r in records.parse_records(df, 3).collect()}
    assert parsed[0] == (1, [2.0, 3.0], None)
    assert parsed[1] == (0, [4.0, 5.0], None)
    assert 2 not in parsed
    assert parsed[3][2] == "wrong_width" and parsed[4][2] == "bad_token"
    assert parsed[5][2] == "bad_label" and parsed[6][2] == "bad_token"


def test_records_are_parsed_once_and_after_they_are_dealt_out(spark):
    lines = spark.createDataFrame([("a", 0, "1,2, 3.5"), ("a", 1, "1,2,3 4")], "file_path string, line_no long, line string")
    rows = records.valid(records.parse_records(lines.repartition("line_no"), 3))
    assert [r["samples"] for r in rows.collect()] == [[2.0, 3.5]]
    above, below = rows._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert above.count("as array<double>") == 1 and "split(" not in below


def test_split_by_capture_counts(spark):
    rows = [("a0", 0)] + [(f"b{i}", 1) for i in range(4)] + [(f"c{i}", 2) for i in range(5)]
    df = spark.createDataFrame(rows, "capture_id string, label int")
    out = labels.split_by_capture(df).groupBy("label", "split").count().collect()
    got = {(r["label"], r["split"]): r["count"] for r in out}
    assert got.get((0, "train"), 0) == 0 and got[(0, "test")] == 1
    assert (got[(1, "train")], got[(1, "test")]) == (3, 1)
    assert (got[(2, "train")], got[(2, "test")]) == (3, 2)


def test_split_random_is_repeatable(spark):
    df = spark.createDataFrame([("f", i, i % 2) for i in range(2000)], "file_path string, line_no long, label int")
    a = {(r[0], r[1]): r[3] for r in labels.split_random(df, 0.8, 7).collect()}
    b = {(r[0], r[1]): r[3] for r in labels.split_random(df.repartition(9), 0.8, 7).collect()}
    assert a == b
    n_train = sum(v == "train" for v in a.values())
    assert abs(n_train - 1600) <= 3 * math.sqrt(2000 * 0.16)


def scored_rows(spark):
    rows = [(1, 1.0)] * 3 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(0, 0.0)] * 4 + [(1, None)]
    return spark.createDataFrame(rows, "label int, prediction double")


def test_binary_metrics_examples(spark):
    m = evaluation.binary_metrics(scored_rows(spark)).first()
    assert m["n"] == 10
    assert (m["error_rate"], m["accuracy"], m["precision"], m["recall"]) == pytest.approx((0.3, 0.7, 0.75, 0.6))
    assert m["f_measure"] == pytest.approx(0.666667, abs=1e-6)
    m0 = evaluation.binary_metrics(scored_rows(spark), positive_label=0).first()
    assert (m0["precision"], m0["recall"]) == pytest.approx((0.666667, 0.8), abs=1e-6)
    assert m0["f_measure"] == pytest.approx(0.727273, abs=1e-6)
    ms = evaluation.binary_metrics(scored_rows(spark), swap_errors=True).first()
    assert (ms["precision"], ms["recall"]) == pytest.approx((0.6, 0.75))
    c = evaluation.binary_confusion(scored_rows(spark)).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"], c["n_unscored"]) == (3, 1, 4, 2, 1)


def test_mean_f_uses_mean_precision_and_recall(spark):
    rows = [("s1", 1, 1.0), ("s1", 1, 0.0), ("s2", 1, 1.0), ("s2", 0, 1.0)]
    df = spark.createDataFrame(rows, "test_set string, label int, prediction double")
    out = {r["test_set"]: r for r in evaluation.multi_set_metrics(df).collect()}
    assert out["s1"]["precision"] == 1.0 and out["s1"]["recall"] == 0.5
    assert out["mean"]["f_measure"] == pytest.approx(0.75)
    assert out["mean"]["n"] == 4


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0.0)], "label int, prediction double")
    m = evaluation.binary_metrics(df).first()
    assert (m["precision"], m["recall"], m["f_measure"]) == (0.0, 0.0, 0.0)


def test_best_trial_skips_perfect_and_prefers_earliest(spark):
    rows = [(1, 0.5), (2, 0.9), (3, 1.0), (4, 0.9)]
    df = spark.createDataFrame(rows, "iterations int, f_measure double").withColumn(
        "accuracy", F.lit(0.0)).withColumn("precision", F.lit(0.0)).withColumn("recall", F.lit(0.0))
    assert evaluation.best_trial(df).first()["iterations"] == 2
    assert evaluation.best_trial(df.where("iterations = 3")).count() == 0


def test_confusion_matrix_is_zero_filled(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (2, 2), (2, None)], "label int, prediction int")
    got = {r["label"]: (r["pred_0"], r["pred_1"], r["pred_2"], r["total"])
           for r in evaluation.confusion_matrix(df).collect()}
    assert got == {0: (1, 0, 1, 2), 1: (0, 0, 0, 0), 2: (0, 0, 1, 1)}


def test_margin_at_threshold_is_class_zero(spark):
    m = LinearModel("m", "svm", (1.0, -1.0), 0.0, 0.0)
    df = spark.createDataFrame([([2.0, 2.0],), ([3.0, 1.0],), ([1.0],)], "features array<double>")
    got = [r[0] for r in df.select(scoring.predict(F.col("features"), m)).collect()]
    assert got == [0.0, 1.0, None]
    lr = LinearModel("l", "logistic", (1.0,), 0.0, 0.5)
    assert spark.createDataFrame([([0.0],), ([0.1],)], "features array<double>").select(
        scoring.predict(F.col("features"), lr)).rdd.flatMap(lambda r: r).collect() == [0.0, 1.0]
    cleared = LinearModel("c", "svm", (2.0,), 1.0, None)
    assert spark.createDataFrame([([3.0],)], "features array<double>").select(
        scoring.predict(F.col("features"), cleared)).first()[0] == 7.0


def test_three_stage_cascade_states(spark):
    def stage(i):  # fixed weights: predicts 1 when feature i is positive
        w = [0.0, 0.0, 0.0]
        w[i] = 1.0
        return LinearModel(f"s{i}", "svm", tuple(w), 0.0, 0.0)

    stages = [Stage(stage(0), 1, "Normal"), Stage(stage(1), 1, "OneBolt"), Stage(stage(2), 1, "TwoBolt")]
    rows = [(1, [1.0, 5.0, 5.0]), (2, [-1.0, 1.0, 5.0]), (3, [-1.0, -1.0, 1.0]), (4, [-1.0, -1.0, -1.0]),
            (5, [1.0])]
    df = spark.createDataFrame(rows, "id int, features array<double>")
    got = {r["id"]: (r["state"], r["exit_stage"]) for r in cascade.run_cascade(df, stages, "Rag").collect()}
    assert got == {1: ("Normal", 1), 2: ("OneBolt", 2), 3: ("TwoBolt", 3), 4: ("Rag", 3), 5: (None, None)}


def test_any_verdict(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 0.0), ("b", 1.0)], "capture_id string, prediction double")
    got = {r["capture_id"]: r["verdict"] for r in cascade.any_verdict(df).collect()}
    assert got == {"a": "Normal", "b": "unNormal"}


def stump(name, low, high, width_feature=0):
    return Forest(name, {0: {1: (width_feature, 0.5, 2, 3, None), 2: (None, None, None, None, low),
                             3: (None, None, None, None, high)}})


def test_forest_votes_and_broken_tree_abstains(spark):
    # Made-up forest: two sound stumps and one tree whose right child is missing.
    f = Forest("f", {0: {1: (0, 0.5, 2, 3, None), 2: (None, None, None, None, 0), 3: (None, None, None, None, 1)},
                     1: {1: (0, 0.5, 2, 3, None), 2: (None, None, None, None, 0), 3: (None, None, None, None, 1)},
                     2: {1: (0, 0.5, 2, 9, None), 2: (None, None, None, None, 1)}})
    df = spark.createDataFrame([([0.0],), ([1.0],), ([0.5, 1.0],)], "features array<double>")
    got = [(r["prediction"], r["votes"]) for r in scoring.score_forest(df, f, 1).collect()]
    assert got == [(0, [2, 1]), (1, [0, 2]), (None, None)]


def test_a_required_forest_must_be_whole(spark):
    # Made-up forest whose root lacks its right child.
    nodes = spark.createDataFrame([("f", 0, 1, 0, 0.5, 2, None, None), ("f", 0, 2, None, None, None, None, 1)],
                                  "model_name string, tree int, node int, feature int, split double, left_child int, right_child int, leaf_class int")
    assert load_forest(nodes, "f").classes == [0, 1]
    with pytest.raises(ValueError, match="not usable"):
        load_forest(nodes, "f", strict=True)


def test_only_one_carriage_return_is_stripped(spark):
    row = spark.createDataFrame([("1.5\r\r",)], "t string").select(
        tokens.strip_cr(F.col("t")).alias("once"), tokens.is_decimal(F.lit("1.5\r")).alias("number")).first()
    assert row["once"] == "1.5\r" and not row["number"]


def test_a_killed_write_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception):
        session.write_table(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("x")), path)
    session.write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
