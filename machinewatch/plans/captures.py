"""Jobs over raw sensor captures: listing, reading, framing, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import features, framing, labels
from machinewatch.sources import captures
from machinewatch.sources.tables import read_table

FRAME_LENGTH = {"motor": 1651, "press": 10000}


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "capture_lines"), read_table(spark, data_dir, "capture_files")


def list_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files with their class and the number of files per class."""
    return captures.list_captures(read_table(spark, data_dir, "capture_files"))


def import_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder tree of recording files into the lines that every capture reader takes.

    The listing of all files, empty ones included, with their class directories
    and sizes is written beside it, to show what has arrived.
    """
    session.write_table(captures.list_capture_files(spark, folder), session.output_path(spark, "capture_import", "listing"))
    return captures.read_capture_files(spark, folder)


def _quarantine(spark: SparkSession, data_dir: str, layout: str) -> None:
    """Write the unusable data lines of one layout with their text and reason."""
    session.write_table(captures.quarantined_lines(*_inputs(spark, data_dir), layout),
                        session.output_path(spark, "quarantine", "captures", layout))


def read_motor_capture(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    """One row per motor data line: vibration and both temperatures; an
    unusable line keeps its position with null values and valid false."""
    if write_quarantine:
        _quarantine(spark, data_dir, "motor")
    return captures.read_capture(*_inputs(spark, data_dir), "motor").select(
        "capture_id", "sample_idx", "line_no", "vibration", "outdoor_temp", "indoor_temp", "valid")


def read_press_capture(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    if write_quarantine:
        _quarantine(spark, data_dir, "press")
    return captures.read_capture(*_inputs(spark, data_dir), "press").select(
        "capture_id", "sample_idx", "line_no", "pvdf1", "pvdf2", "pvdf3", "valid")


def read_interleaved_capture(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    if write_quarantine:
        _quarantine(spark, data_dir, "interleaved")
    return captures.read_capture(*_inputs(spark, data_dir), "interleaved").select(
        "capture_id", "sample_idx", "pvdf1", "pvdf2", "pvdf3", "pvdf4", "pvdf5", "valid")


def read_single_channel_capture(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    if write_quarantine:
        _quarantine(spark, data_dir, "single")
    return captures.read_capture(*_inputs(spark, data_dir), "single").select(
        "capture_id", "sample_idx", "value", "valid")


def frame_tumbling(spark: SparkSession, data_dir: str, length: int = 1651,
                   max_frames: int | None = 3) -> DataFrame:
    motor = captures.read_capture(*_inputs(spark, data_dir), "motor", max_frames and max_frames * length)
    return framing.frame_tumbling(motor, length, max_frames)


def frame_hopping(spark: SparkSession, data_dir: str, length: int = 824, hop: int = 1651) -> DataFrame:
    motor = captures.read_capture(*_inputs(spark, data_dir), "motor")
    return framing.frame_hopping(motor, length, hop)


def frame_multichannel(spark: SparkSession, data_dir: str, length: int = 10000) -> DataFrame:
    press = captures.read_capture(*_inputs(spark, data_dir), "press")
    return framing.frame_multichannel(press, length)


def frame_covariate_means(spark: SparkSession, data_dir: str, length: int = 1651,
                          max_frames: int | None = 3, divisor: float | None = None) -> DataFrame:
    motor = captures.read_capture(*_inputs(spark, data_dir), "motor", max_frames and max_frames * length)
    return framing.frames_with_covariate_means(motor, length, max_frames, divisor).select(
        "capture_id", "frame_idx", "outdoor_temp", "indoor_temp")


def time_axis(spark: SparkSession, data_dir: str, duration_s: float = 17.06) -> DataFrame:
    single = captures.read_capture(*_inputs(spark, data_dir), "single")
    return framing.time_axis(single, duration_s)


def time_features_long(spark: SparkSession, data_dir: str, divisor: float | None = None) -> DataFrame:
    single = captures.read_capture(*_inputs(spark, data_dir), "single")
    return features.time_features_long(single, divisor=divisor)


def spectrum_one_sided(spark: SparkSession, data_dir: str, sample_rate_hz: float = 25600.0) -> DataFrame:
    single = captures.read_capture(*_inputs(spark, data_dir), "single")
    return features.spectrum_one_sided(single, sample_rate_hz)


def split_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = captures.list_captures(read_table(spark, data_dir, "capture_files"))
    accepted = listed.where((F.col("layout") == "motor") & F.col("accepted"))
    return labels.split_by_capture(accepted)


def encode_labels(spark: SparkSession, data_dir: str, mode: str = "class") -> DataFrame:
    lines, files = _inputs(spark, data_dir)
    frames = framing.frame_hopping(captures.read_capture(lines, files, "motor"))
    listed = captures.list_captures(files)
    return labels.encode_labels(frames, listed, mode).select("capture_id", "frame_idx", "label")


def motor_frame_features(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Six time features and mean temperatures of every complete motor frame."""
    motor = captures.read_capture(*_inputs(spark, data_dir), "motor")
    frames = framing.frames_with_covariate_means(motor, FRAME_LENGTH["motor"], None)
    out = features.time_features(frames, keep=["capture_id", "frame_idx", "outdoor_temp", "indoor_temp"])
    out = out.select("capture_id", "frame_idx", "max", "min", "rms", "crest", "skewness", "kurtosis",
                     "outdoor_temp", "indoor_temp")
    if not write:
        return out
    path = session.output_path(spark, "motor_frame_features")
    session.write_table(out, path)
    return spark.read.parquet(path)


def capture_quality_report(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Per listed capture: data lines, invalid lines and complete frames.

    All layouts are validated in one scan and one numbering pass (each line
    by its layout's reader rules); the counts are partial aggregates per
    frame and capture, so no capture is gathered in one task.
    Quarantined lines (with their text and reason) are written next to the
    report.
    """
    lines, files = _inputs(spark, data_dir)
    rows = captures.validate_all_layouts(lines, files)
    length = F.when(F.col("layout") == "motor", F.lit(FRAME_LENGTH["motor"])).when(
        F.col("layout") == "press", F.lit(FRAME_LENGTH["press"]))
    per_frame = rows.select("capture_id", "valid", length.alias("__len"),
                            F.floor(F.col("sample_idx") / length).alias("__f")).groupBy(
        "capture_id", "__f", "__len").agg(F.count(F.lit(1)).alias("__n"), F.count_if("valid").alias("__v"))
    counts = per_frame.groupBy("capture_id").agg(
        F.sum("__n").alias("data_lines"),
        F.sum(F.col("__n") - F.col("__v")).alias("invalid_lines"),
        F.count_if(F.col("__len").isNotNull() & (F.col("__v") == F.col("__len"))).alias("complete_frames"))
    length_of = F.when(F.col("layout") == "motor", F.lit(FRAME_LENGTH["motor"])).when(
        F.col("layout") == "press", F.lit(FRAME_LENGTH["press"]))
    report = files.select("capture_id", "layout").join(counts, "capture_id", "left").select(
        "capture_id", "layout",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("invalid_lines", F.lit(0)).cast("long").alias("invalid_lines"),
        length_of.cast("int").alias("frame_length"),
        F.when(length_of.isNotNull(), F.coalesce("complete_frames", F.lit(0))).cast("long")
        .alias("complete_frames"),
    )
    if not write:
        return report
    bad = rows.where(~F.col("valid")).select("capture_id", "layout", "line_no", "line",
                                             F.lit("bad_channel").alias("reason"))
    session.write_table(bad, session.output_path(spark, "capture_quality", "quarantine"))
    path = session.output_path(spark, "capture_quality", "report")
    session.write_table(report, path)
    return spark.read.parquet(path)


def machine_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per motor and recording day: frames seen and the mean and spread of
    their rms, crest factor and kurtosis, to watch a machine drift before a
    diagnosis names a fault.  Captures without a recording time are grouped
    under a null day.  Partial aggregates over the frame features; the
    listing join is left to AQE's size check.
    """
    lines, files = _inputs(spark, data_dir)
    motor = captures.read_capture(lines, files, "motor")
    frames = framing.frames_with_covariate_means(motor, FRAME_LENGTH["motor"], None)
    feats = features.time_features(frames, keep=["capture_id", "frame_idx"])
    listing = files.select("capture_id", "machine_id", F.to_date("recorded_at").alias("day"))
    stats = []
    for c in ("rms", "crest", "kurtosis"):
        stats += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return feats.join(listing, "capture_id").groupBy("machine_id", "day").agg(
        F.count(F.lit(1)).alias("n_frames"), *stats)
