"""Dataset builders: from raw captures to labelled, split frame datasets.

Each builder reads the listing and the lines with explicit schemas, rejects
captures of unknown class directories, quarantines unusable lines, drops
incomplete frames, assigns whole captures to train or test, and writes the
result under ``split=train`` / ``split=test`` folders, replacing an earlier
run's output (never appending).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.functions import spectrum
from machinewatch.operators import framing, labels
from machinewatch.sources import captures
from machinewatch.sources.tables import read_table

MOTOR_FRAME = 1651
MOTOR_MAX_FRAMES = 3


def _motor_inputs(spark: SparkSession, data_dir: str, name: str, quarantine: bool = True, first: int | None = None):
    lines, files = read_table(spark, data_dir, "capture_lines"), read_table(spark, data_dir, "capture_files")
    listed = captures.list_captures(files)
    accepted = listed.where((F.col("layout") == "motor") & F.col("accepted"))
    if quarantine:
        session.write_table(captures.quarantined_lines(lines, files, "motor"),
                            session.output_path(spark, name, "quarantine"))
    samples = captures.read_capture(lines, files.join(accepted.select("capture_id"), "capture_id", "left_semi"),
                                    "motor", first)
    splits = labels.split_by_capture(accepted)
    return samples, splits


def _write_split(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = session.output_path(spark, name, "records")
    session.write_table(df, path, partition_by=["split"])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def motor_frames(spark: SparkSession, data_dir: str, name: str = "motor_dataset",
                 quarantine: bool = True) -> DataFrame:
    samples, splits = _motor_inputs(spark, data_dir, name, quarantine, MOTOR_MAX_FRAMES * MOTOR_FRAME)
    frames = framing.frames_with_covariate_means(samples, MOTOR_FRAME, MOTOR_MAX_FRAMES, MOTOR_FRAME)
    return frames.join(splits, "capture_id").select(
        "split", "capture_id", "frame_idx", "label", "samples", "outdoor_temp", "indoor_temp")


def build_motor_dataset(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Labelled one-second frames (first three per capture) with mean
    temperatures, split by capture."""
    out = motor_frames(spark, data_dir, quarantine=write)
    return _write_split(out, spark, "motor_dataset") if write else out


def build_long_frame_dataset(spark: SparkSession, data_dir: str, length: int = 4000,
                             divisor: float = 1652, write: bool = True) -> DataFrame:
    """One 4000-sample frame per capture; temperatures are the frame's sums
    divided by ``divisor`` (1652, as the long-frame recordings were built)."""
    samples, splits = _motor_inputs(spark, data_dir, "long_frame_dataset", write, length)
    frames = framing.frames_with_covariate_means(samples, length, 1, divisor)
    out = frames.join(splits, "capture_id").select(
        "split", "capture_id", "label", "samples", "outdoor_temp", "indoor_temp")
    return _write_split(out, spark, "long_frame_dataset") if write else out


def build_mold_dataset(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """824 of every 1651 samples, binary label (one bolt against the rest)."""
    samples, splits = _motor_inputs(spark, data_dir, "mold_dataset", quarantine=write)
    frames = framing.frame_hopping(samples, 824, 1651)
    out = frames.join(splits, "capture_id").select(
        "split", "capture_id", "frame_idx", (F.col("label") == 1).cast("int").alias("label"), "samples")
    return _write_split(out, spark, "mold_dataset") if write else out


def build_press_dataset(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Aligned three-channel 10,000-sample frames of accepted press captures."""
    lines, files = read_table(spark, data_dir, "capture_lines"), read_table(spark, data_dir, "capture_files")
    accepted = captures.list_captures(files).where((F.col("layout") == "press") & F.col("accepted"))
    samples = captures.read_capture(lines, files.join(accepted.select("capture_id"), "capture_id", "left_semi"),
                                    "press")
    frames = framing.frame_multichannel(samples, 10000)
    out = frames.join(accepted.select("capture_id", "label"), "capture_id").select(
        "capture_id", "frame_idx", "label", "pvdf1", "pvdf2", "pvdf3")
    if not write:
        return out
    path = session.output_path(spark, "press_dataset", "frames")
    session.write_table(out, path)
    return spark.read.parquet(path).select(*out.columns)


def record_line(label, values) -> F.Column:
    """``label,v1,v2,...``: integer label, then each double in a decimal form
    that parses back to the same double."""
    nums = F.transform(values, lambda v: v.cast("string"))
    return F.concat_ws(",", label.cast("string"), F.array_join(nums, ","))


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of the motor dataset as headerless comma-separated lines under
    train/ and test/ folders; rerunning replaces the files."""
    frames = motor_frames(spark, data_dir, "record_files", quarantine=True)
    values = F.concat("samples", F.array("outdoor_temp", "indoor_temp"))
    lines = frames.select("split", "capture_id", "frame_idx", "label",
                          record_line(F.col("label"), values).alias("line"))
    staged = session.new_run_path(spark, "record_lines")
    lines.write.parquet(staged)
    written = spark.read.parquet(staged)
    session.write_table(written.select("split", "line"), session.output_path(spark, "record_files", "text"),
                        partition_by=["split"], fmt="text")
    return written.select("split", "capture_id", "frame_idx", "label", "line")


def compact_frames(frames: DataFrame) -> DataFrame:
    """34 tokens per frame: ``54``, |X_k| for k < 30 of the first 1650 samples,
    both mean temperatures, ``66``."""
    return frames.select(
        "capture_id", "frame_idx",
        spectrum.compact_tokens(F.slice("samples", 1, MOTOR_FRAME - 1), F.col("outdoor_temp"),
                                F.col("indoor_temp")).alias("tokens"))


def export_compact_features(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Compact link records of the first three frames of every motor capture,
    written as one comma-joined text line per frame."""
    samples = captures.read_capture(read_table(spark, data_dir, "capture_lines"),
                                    read_table(spark, data_dir, "capture_files"), "motor",
                                    MOTOR_MAX_FRAMES * MOTOR_FRAME)
    frames = framing.frames_with_covariate_means(samples, MOTOR_FRAME, MOTOR_MAX_FRAMES)
    out = compact_frames(frames)
    if not write:
        return out
    staged = session.new_run_path(spark, "compact_features")
    out.write.parquet(staged)
    saved = spark.read.parquet(staged)
    session.write_table(saved.select(F.array_join("tokens", ",").alias("value")),
                        session.output_path(spark, "compact_features", "text"), fmt="text")
    return saved
