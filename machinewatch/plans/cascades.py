"""Jobs that train the motor cascade and test it on machines it has not seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.functions import spectrum
from machinewatch.operators import cascade, evaluation, features, framing, layers, scoring
from machinewatch.operators.cascade import Stage
from machinewatch.plans.scoring import THREE_STAGE_STATES
from machinewatch.sources import captures, models, records
from machinewatch.sources.models import LinearModel
from machinewatch.sources.tables import read_table

WIDTH = 827
FRAME = 1651


def train_cascade_job(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """Train the three layers of the motor cascade, save them, and name the state of every test record.

    Layer 1 tells normal machines from the rest, layer 2 one loose bolt from
    two bolts and rag, layer 3 two bolts from rag.  The layers are saved as a
    ``saved_models`` table in the job's ``serving`` folder, and the states are
    those of the models read back from it.  Malformed lines and the hits per
    state are written beside it.
    """
    base = session.output_path(spark, "train_cascade_job")
    lines = read_table(spark, data_dir, "record_lines").where(
        records.set_filter("motor_1s") & records.file_name_filter("train.csv", "test.csv"))
    parsed = records.parse_records(lines, records.RECORD_SETS["motor_1s"])
    session.write_table(records.quarantined(parsed), f"{base}/quarantine")
    table = session.staged(features.spectrum_with_covariates(records.valid(parsed)), "cascade_features")
    is_test = records.file_name_filter("test.csv")
    [fitted] = layers.fit_layers([table.where(~is_test)], [0, 1, 2], WIDTH, iterations)
    session.write_table(models.linear_model_rows(spark, fitted, "motor", f"{base}/serving"), f"{base}/serving/saved_models.parquet")
    saved = models.load_linear_models(read_table(spark, f"{base}/serving", "saved_models"))
    if [saved.get(m.name) for m in fitted] != fitted:
        raise RuntimeError("the saved layers differ from the trained ones")
    stages = [Stage(saved[m.name], 1, state) for m, (state, _) in zip(fitted, THREE_STAGE_STATES)]
    states = session.staged(cascade.run_cascade(table.where(is_test), stages, "Rag", keep=["file_path", "line_no", "label"]), "cascade_states")
    session.write_table(evaluation.cascade_report(states, THREE_STAGE_STATES), f"{base}/report")
    return states


def machine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete frame of every accepted motor capture: machine_id, capture_id, frame_idx, label, features."""
    files = read_table(spark, data_dir, "capture_files")
    listed = (captures.list_captures(files).where((F.col("layout") == "motor") & F.col("accepted"))
              .groupBy("capture_id").agg(F.min(F.struct("machine_id", "label")).alias("of")).select("capture_id", "of.*"))
    motor = captures.read_capture(read_table(spark, data_dir, "capture_lines"), files.join(listed, "capture_id", "left_semi"), "motor")
    frames = framing.frames_with_covariate_means(motor, FRAME, None).join(listed, "capture_id")
    return frames.select("machine_id", "capture_id", "frame_idx", "label", spectrum.with_covariates(
        spectrum.dft_magnitude(F.slice("samples", 1, 825)), F.col("outdoor_temp"), F.col("indoor_temp")).alias("features"))


def _class_of(margins: Column, fitted: list[LinearModel], first: int = 0) -> Column:
    """0, 1 or 2 for the first layer that predicts 1, else 3; null where a layer cannot score."""
    hits = [scoring.predict_from_margin(F.get(margins, first + i), m) == 1 for i, m in enumerate(fitted)]
    found = F.when(hits[0].isNull(), F.lit(None).cast("int"))
    for i, hit in enumerate(hits):
        found = found.when(hit, F.lit(i))
    return found.otherwise(F.lit(len(fitted)))


def cascade_confusion_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved cascade's confusion counts per machine, to find machines whose recordings it misjudges."""
    saved = models.load_linear_models(read_table(spark, data_dir, "saved_models"), ["lr_layer1", "lr_layer2", "lr_layer3"])
    fitted = [saved[f"lr_layer{i}"] for i in (1, 2, 3)]
    scored = machine_frames(spark, data_dir).select("machine_id", "label", scoring.margins(F.col("features"), fitted).alias("margins"))
    found = scored.select("machine_id", "label", _class_of(F.col("margins"), fitted).alias("found")).where("found is not null")
    counts = session.staged(found.groupBy("machine_id", "label").agg(
        *[F.count_if(F.col("found") == c).alias(f"pred_{c}") for c in range(4)], F.count("*").alias("total"),
        F.count_if(F.col("found") == F.col("label")).alias("hits")), "machine_confusion")
    rates = counts.groupBy(F.col("machine_id").alias("of")).agg((F.sum("hits") / F.sum("total")).alias("machine_hit_rate"))
    return counts.join(rates, F.col("machine_id").eqNullSafe(F.col("of"))).drop("of", "hits")


def cross_machine_validation(spark: SparkSession, data_dir: str, folds: int = 5, iterations: int = 100) -> DataFrame:
    """Classify every frame with a cascade that has seen no frame of its machine.

    Machines are dealt into folds.  The features are computed once; each fold's
    frames are judged by the layers trained on all other folds, in one pass.
    The hit rate of each machine is written beside the result.
    """
    frames = machine_frames(spark, data_dir)
    dealt = layers.folds_by_key(frames, "machine_id", folds).withColumnRenamed("machine_id", "of")
    table = session.staged(frames.join(dealt, F.col("machine_id").eqNullSafe(F.col("of"))).drop("of"), "validation_features")
    used = {r.fold for r in table.select("fold").distinct().collect()}
    judged = sorted(f for f in used if used - {f})
    fitted = layers.fit_layers([table.where(F.col("fold") != f) for f in judged], [0, 1, 2], WIDTH, iterations)
    margins = scoring.margins(F.col("features"), [m for cascade_of in fitted for m in cascade_of]) if judged else F.array()
    found = F.lit(None).cast("int")
    for i, f in reversed(list(enumerate(judged))):
        found = F.when(F.col("fold") == f, _class_of(F.col("margins"), fitted[i], 3 * i)).otherwise(found)
    key = ["machine_id", "capture_id", "frame_idx", "fold", "label"]
    scored = session.staged(table.select(*key, margins.alias("margins")).select(*key, found.alias("prediction")), "validation")
    session.write_table(scored.groupBy("machine_id").agg(F.count("*").alias("n_frames"), F.avg(
        (F.col("prediction") == F.col("label")).cast("double")).alias("hit_rate")), session.output_path(spark, "cross_machine_validation", "machines"))
    return scored
