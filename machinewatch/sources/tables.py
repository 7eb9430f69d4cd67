"""Explicit schemas of the input tables and a loader over a folder of them.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading
with a declared schema (instead of inferring one) keeps jobs stable when
files drift and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURE_FILES = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("class_dir", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("sample_rate_hz", T.IntegerType()),
])

CAPTURE_LINES = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECORD_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("machine_kind", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("second", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

DIAGNOSIS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("machine_kind", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("second_text", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

FEATURE_ROWS = T.StructType([
    T.StructField("value1", T.DoubleType()),
    T.StructField("value2", T.DoubleType()),
    T.StructField("value3", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
])

SAVED_MODELS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("machine_kind", T.StringType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

FOREST_NODES = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("leaf_class", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "capture_files": CAPTURE_FILES,
    "capture_lines": CAPTURE_LINES,
    "record_lines": RECORD_LINES,
    "sensor_messages": SENSOR_MESSAGES,
    "diagnosis_requests": DIAGNOSIS_REQUESTS,
    "feature_rows": FEATURE_ROWS,
    "saved_models": SAVED_MODELS,
    "forest_nodes": FOREST_NODES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
