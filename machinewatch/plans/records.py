"""Jobs over dataset record files (one frame per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import evaluation, features, labels
from machinewatch.sources import records
from machinewatch.sources.captures import rank_by_blocks
from machinewatch.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    return records.load_records(spark, data_dir, set_name)


def read_labeled_records(spark: SparkSession, data_dir: str, set_name: str = "motor_1s",
                         write_quarantine: bool = True) -> DataFrame:
    """Valid records of one set; malformed lines can be written with reasons."""
    lines = read_table(spark, data_dir, "record_lines").where(records.set_filter(set_name))
    parsed = records.parse_records(lines, records.RECORD_SETS[set_name], True)
    if write_quarantine:
        session.write_table(records.quarantined(parsed),
                            session.output_path(spark, "quarantine", "records", set_name))
    return records.valid(parsed)


def read_unlabeled_records(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    """Valid unlabelled frames; malformed lines are written with reasons."""
    lines = read_table(spark, data_dir, "record_lines").where(records.set_filter("unlabelled"))
    parsed = records.parse_records(lines, records.RECORD_SETS["unlabelled"], False)
    if write_quarantine:
        session.write_table(records.quarantined(parsed),
                            session.output_path(spark, "quarantine", "records", "unlabelled"))
    return records.valid(parsed).drop("label")


def read_feature_table(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    """Complete feature rows; rows with an empty cell are written aside."""
    complete, incomplete = records.read_feature_table(read_table(spark, data_dir, "feature_rows"))
    if write_quarantine:
        session.write_table(incomplete, session.output_path(spark, "quarantine", "feature_rows"))
    return complete


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.decode_labels(_records(spark, data_dir, "motor_1s"))


def class_counts(spark: SparkSession, data_dir: str, set_name: str = "motor_1s") -> DataFrame:
    return evaluation.class_counts(_records(spark, data_dir, set_name))


def split_random(spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    return labels.split_random(_records(spark, data_dir, "motor_1s"), train_share, seed)


def interleave_classes(spark: SparkSession, data_dir: str, class_a: int = 0, class_b: int = 3,
                       first: int = 800, count: int = 200) -> DataFrame:
    return labels.interleave_classes(_records(spark, data_dir, "motor_1s"), class_a, class_b, first, count)


def split_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_record(_records(spark, data_dir, "motor_1s"))


def assemble_features(spark: SparkSession, data_dir: str, set_name: str = "press_pvdf2") -> DataFrame:
    return features.assemble_features(_records(spark, data_dir, set_name))


def time_features(spark: SparkSession, data_dir: str, set_name: str = "motor_bin") -> DataFrame:
    out = features.time_features(_records(spark, data_dir, set_name),
                                 keep=["file_path", "line_no", "label"])
    return out


def time_features_with_covariates(spark: SparkSession, data_dir: str, extrema_length: int | None = 3999,
                                  divisor: float | None = 3999) -> DataFrame:
    return features.time_features_with_covariates(_records(spark, data_dir, "motor_4k"), 4000,
                                                  extrema_length, divisor)


def spectrum_magnitude(spark: SparkSession, data_dir: str, set_name: str = "motor_bin") -> DataFrame:
    return features.spectrum_magnitude(_records(spark, data_dir, set_name))


def spectrum_with_covariates(spark: SparkSession, data_dir: str, set_name: str = "motor_1s") -> DataFrame:
    fft_length = {"motor_1s": 825, "motor_4k": 3999}[set_name]
    return features.spectrum_with_covariates(_records(spark, data_dir, set_name), fft_length)


def spectrum_low_bins(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    return features.spectrum_magnitude(_records(spark, data_dir, "press_pvdf2"), bins=bins, out="features")


def spectrum_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.spectrum_magnitude(_records(spark, data_dir, "mold"), scale_by_length=True)


def spectrum_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.spectrum_complex(_records(spark, data_dir, "motor_bin"), 1650)


def spectrum_compare(spark: SparkSession, data_dir: str,
                     record_a: tuple[str, int] | None = None,
                     record_b: tuple[str, int] | None = None, bins: int = 200) -> DataFrame:
    """First ``bins`` normalised magnitudes of two mold records side by side.

    A record that is not given is the first or second line of the first mold file.
    """
    recs = _records(spark, data_dir, "mold")
    if record_a is None or record_b is None:
        first = (read_table(spark, data_dir, "record_lines").where(records.set_filter("mold"))
                 .agg(F.min("file_path")).first()[0])
        record_a, record_b = record_a or (first, 0), record_b or (first, 1)

    def pick(rec, name):
        one = recs.where((F.col("file_path") == rec[0]) & (F.col("line_no") == rec[1]))
        mags = features.spectrum_magnitude(one, bins=bins, scale_by_length=True, keep=[])
        return mags.select(F.posexplode("magnitudes").alias("bin", name))

    a, b = pick(record_a, "amp_a"), pick(record_b, "amp_b")
    return a.join(b, "bin").select(F.col("bin").cast("int").alias("bin"), "amp_a", "amp_b")


def export_index_documents(spark: SparkSession, data_dir: str, id_offset: int = 400,
                           write: bool = True) -> DataFrame:
    """One JSON document per motor_1s record: id, temperatures, vibration."""
    recs = _records(spark, data_dir, "motor_1s")
    numbered = rank_by_blocks(recs, [], ["file_path", "line_no"], "__no", drop_repeats=False)
    docs = numbered.select(
        (F.col("__no") + id_offset).cast("long").alias("id"),
        F.element_at("samples", 828).alias("indoor_temperature"),
        F.element_at("samples", 827).alias("outdoor_temperature"),
        F.slice("samples", 1, 826).alias("vibration"),
    )
    if not write:
        return docs
    path = session.output_path(spark, "index_documents")
    session.write_table(docs, path, fmt="json")
    return spark.read.schema(docs.schema).json(path)
