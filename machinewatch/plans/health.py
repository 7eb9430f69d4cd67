"""Reports on the states of machines over time, and on what tells the states apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.functions import spectrum
from machinewatch.functions.profiles import runs_of_equal_values, vector_moments
from machinewatch.operators import diagnosis, features, framing
from machinewatch.sources import captures, messages, records
from machinewatch.sources.tables import read_table
from machinewatch.streaming.diagnosis import motor_verdicts, press_verdicts

FRAME = 1651
MOTOR_RATE_HZ = 1652.0
WIDTH = 827


def machine_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each machine, the periods in which its diagnosed state stayed the same.

    The verdict of a second is that of its first message, as in the diagnosis
    streams.  Seconds without a verdict neither end nor split an episode.
    """
    tables = read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "forest_nodes")
    arrived = read_table(spark, data_dir, "sensor_messages")
    verdicts = motor_verdicts(arrived.where("machine_kind = 'motor'"), diagnosis.MotorModels.load(*tables)).unionByName(
        press_verdicts(arrived.where("machine_kind = 'press'"), diagnosis.PressModels.load(*tables)))
    first = verdicts.groupBy("machine_kind", "machine_id", "second").agg(F.min(F.struct("seq", "msg_id", "state")).alias("v"))
    runs = runs_of_equal_values(first.where("v.state is not null").select(
        F.col("machine_kind").alias("kind"), F.col("machine_id").alias("key"), F.col("v.state").alias("value"), F.col("second").alias("at")))
    return runs.toDF("machine_kind", "machine_id", "state", "first_second", "last_second", "n_verdicts")


def state_spectrum_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amplitude spectrum of each motor state over all frames, to see which frequencies tell the states apart."""
    files = read_table(spark, data_dir, "capture_files")
    listed = captures.list_captures(files).where((F.col("layout") == "motor") & F.col("accepted")).groupBy("capture_id").agg(
        F.min("label").alias("label"))
    motor = captures.read_capture(read_table(spark, data_dir, "capture_lines"), files.join(listed, "capture_id", "left_semi"), "motor")
    bins = (FRAME - 1) // 2
    found = vector_moments(framing.frame_tumbling(motor, FRAME, None).join(listed, "capture_id").select("label", F.slice(
        spectrum.dft_magnitude(F.col("samples"), bins), 2, bins - 1).alias("vector")), bins - 1)
    return found.select("label", (F.col("place") + 1).alias("bin"), ((F.col("place") + 1) * MOTOR_RATE_HZ / FRAME).alias("freq_hz"),
                        F.col("n").alias("n_frames"), F.col("mean").alias("mean_amplitude"), F.col("sd").alias("sd_amplitude"))


def serving_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that the motor models were trained on beside those arriving in service, to see when to train again.

    ``shift`` is the distance of the means in standard deviations of the training side.
    """
    lines = read_table(spark, data_dir, "record_lines").where(records.set_filter("motor_1s") & records.file_name_filter("train.csv"))
    trained = features.spectrum_with_covariates(records.valid(records.parse_records(lines, records.RECORD_SETS["motor_1s"])))
    served = messages.ingest_vector_messages(read_table(spark, data_dir, "sensor_messages")).where("error is null")
    found = vector_moments(trained.select(F.lit(0).alias("label"), F.col("features").alias("vector")).unionByName(
        served.select(F.lit(1).alias("label"), F.col("features").alias("vector"))), WIDTH)
    sides = []
    for label, side in enumerate(("train", "served")):
        of = F.col("label") == label
        sides += [F.coalesce(F.max(F.when(of, F.col("n"))), F.lit(0)).alias(f"n_{side}"),
                  F.max(F.when(of, F.col("mean"))).alias(f"{side}_mean"), F.max(F.when(of, F.col("sd"))).alias(f"{side}_sd")]
    report = spark.range(WIDTH).select(F.col("id").cast("int").alias("feature_idx")).join(
        found.withColumnRenamed("place", "feature_idx"), "feature_idx", "left").groupBy("feature_idx").agg(*sides)
    shift = F.when(F.col("train_sd") >= 1e-9, (F.col("served_mean") - F.col("train_mean")) / F.col("train_sd"))
    return report.select("feature_idx", "n_train", "n_served", "train_mean", "train_sd", "served_mean", "served_sd", shift.alias("shift"))
