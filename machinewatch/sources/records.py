"""Dataset record files: one frame per text line, numeric fields.

Each line is parsed independently, so parsing is a narrow projection over
any number of files.  A line is cleaned (one trailing CR, then one
trailing delimiter, removed), split on tab when it holds one and on comma
otherwise, and every trimmed field must be a plain decimal number.

``parse_records`` keeps every non-blank line and sets ``reason`` for the
malformed ones (``bad_token``, ``wrong_width``, ``bad_label``), so one scan
feeds both the valid rows and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.functions.tokens import strip_cr
from machinewatch.sources.tables import read_table

# Record sets and their field count per line (label included where present).
RECORD_SETS = {
    "motor_1s": 829,
    "motor_4k": 4003,
    "motor_bin": 1654,
    "mold": 825,
    "press_pvdf2": 825,
    "unlabelled": 1653,
}
LABELED_SETS = {"motor_1s", "motor_4k", "motor_bin", "mold", "press_pvdf2"}


def set_filter(set_name: str) -> Column:
    return F.col("file_path").contains(f"datasets/{set_name}/")


def file_name_filter(*names: str) -> Column:
    """Lines of files with one of these base names (any folder)."""
    base = F.regexp_extract("file_path", r"([^/]*)$", 1)
    return base.isin(*names)


def test_set_name(path: Column) -> Column:
    """File name without folder and extension, e.g. ``test_3``."""
    return F.regexp_extract(path, r"([^/]*?)(\.[^./]*)?$", 1)


def parse_records(lines: DataFrame, width: int, labeled: bool = True) -> DataFrame:
    """Parse record lines into ``label`` and ``samples``, flagging bad lines.

    Output: file_path, line_no, label (int, null when unlabeled or bad),
    samples (array<double>, null when bad), reason (null when valid).
    Blank lines produce no row.
    """
    cleaned = strip_cr(F.col("line"))
    line = F.col("__l")
    has_tab = F.instr(line, "\t") > 0
    chopped = F.expr("substring(__l, 1, length(__l) - 1)")
    body = (
        F.when(has_tab & line.endswith("\t"), chopped)
        .when(~has_tab & line.endswith(","), chopped)
        .otherwise(line)
    )
    fields = F.when(has_tab, F.split(body, "\t", -1)).otherwise(F.split(body, ",", -1))
    # In a line of these characters, only plain decimal numbers can be cast.
    numbers = F.when(F.regexp_like(body, F.lit(r"\A[0-9+.eE, \t-]*\z")), fields.try_cast("array<double>")).otherwise(F.array(F.lit(None)))
    # Each line is parsed once: Spark does not move filters on an exploded column below it, where they would parse again.
    df = (
        lines.select("file_path", "line_no", cleaned.alias("__l"))
        .where(F.col("__l") != "")
        .select("file_path", "line_no", F.explode(F.array(F.when(F.size(fields) == width, numbers))).alias("__v"))
    )
    values = F.col("__v")
    df = df.select(
        "file_path", "line_no",
        F.when(values.isNull(), F.lit("wrong_width")).when(F.exists(values, F.isnull), F.lit("bad_token")).alias("reason"),
        "__v",
    )
    if labeled:
        lab = F.col("__v")[0]
        label_ok = (lab == F.floor(lab)) & (F.abs(lab) <= 2147483647)
        reason = F.when(F.col("reason").isNull() & ~label_ok, F.lit("bad_label")).otherwise(F.col("reason"))
        ok = reason.isNull()
        return df.select(
            "file_path", "line_no",
            F.when(ok, lab.cast("int")).alias("label"),
            F.when(ok, F.slice("__v", 2, width - 1)).alias("samples"),
            reason.alias("reason"),
        )
    ok = F.col("reason").isNull()
    return df.select(
        "file_path", "line_no",
        F.lit(None).cast("int").alias("label"),
        F.when(ok, F.col("__v")).alias("samples"),
        F.col("reason"),
    )


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed lines with the reason they were rejected."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def read_labeled_records(record_lines: DataFrame, set_name: str) -> DataFrame:
    """Valid records of one labelled set: file_path, line_no, label, samples."""
    parsed = parse_records(record_lines.where(set_filter(set_name)), RECORD_SETS[set_name], True)
    return valid(parsed)


def read_unlabeled_records(record_lines: DataFrame, width: int = RECORD_SETS["unlabelled"]) -> DataFrame:
    """Valid unlabelled frames: file_path, line_no, samples (every field)."""
    parsed = parse_records(record_lines.where(set_filter("unlabelled")), width, False)
    return valid(parsed).drop("label")


def read_feature_table(feature_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete rows as ``features`` [value1, value2, value3] and ``label``;
    rows with any null go to the second, quarantine, DataFrame."""
    complete = (F.col("value1").isNotNull() & F.col("value2").isNotNull()
                & F.col("value3").isNotNull() & F.col("label").isNotNull())
    rows = feature_rows.select(
        F.array(F.col("value1").cast("double"), F.col("value2").cast("double"),
                F.col("value3").cast("double")).alias("features"),
        F.col("label").cast("int").alias("label"),
        complete.alias("__complete"),
    )
    return (rows.where("__complete").drop("__complete"),
            rows.where(~F.col("__complete")).drop("__complete"))


def load_records(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    return read_labeled_records(read_table(spark, data_dir, "record_lines"), set_name)
