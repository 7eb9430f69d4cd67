"""Serving jobs: answer diagnosis requests from stored sensor messages.

A run reads the request and message tables with explicit schemas, loads
and validates the models once, diagnoses every request in one projection,
writes the responses and publishes each successful verdict once: a verdict
is identified by its request_id, and ids already published by an earlier
run are skipped (an anti join against the published table).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import diagnosis
from machinewatch.sources import messages
from machinewatch.sources.tables import read_table


def _model_tables(spark: SparkSession, models_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, models_dir, "saved_models"), read_table(spark, models_dir, "forest_nodes")


def lookup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = messages.lookup_messages(read_table(spark, data_dir, "diagnosis_requests"),
                                   read_table(spark, data_dir, "sensor_messages"))
    return out.select("request_id", "machine_kind", "machine_id", "second", "method", "msg_id", "payload")


def ingest_vector_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.ingest_vector_messages(read_table(spark, data_dir, "sensor_messages"))


def ingest_channel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.ingest_channel_messages(read_table(spark, data_dir, "sensor_messages"))


def _looked_up(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return messages.lookup_messages(read_table(spark, data_dir, "diagnosis_requests"),
                                    read_table(spark, data_dir, "sensor_messages")).where(
        F.col("machine_kind") == kind)


def diagnose_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    motor = diagnosis.MotorModels.load(*_model_tables(spark, data_dir))
    return diagnosis.diagnose_motor(_looked_up(spark, data_dir, "motor"), motor).select("request_id", "state")


def diagnose_press(spark: SparkSession, data_dir: str) -> DataFrame:
    press = diagnosis.PressModels.load(*_model_tables(spark, data_dir))
    return diagnosis.diagnose_press(_looked_up(spark, data_dir, "press"), press).select("request_id", "state")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _model_tables(spark, data_dir)
    motor, press = diagnosis.MotorModels.load(*tables), diagnosis.PressModels.load(*tables)
    return diagnosis.prediction_responses(read_table(spark, data_dir, "diagnosis_requests"),
                                          read_table(spark, data_dir, "sensor_messages"), motor, press)


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _responses(spark, data_dir).select("request_id", "response_message", "time_stamp", "prediction")


def publish_predictions(spark: SparkSession, data_dir: str,
                        sink: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Hand the bodies of the successful responses to ``sink`` and return them.

    ``sink`` raises on a failed delivery, which fails the job.  Responses are
    staged first, so that the status filter does not score them twice.
    """
    staged = session.new_run_path(spark, "responses")
    _responses(spark, data_dir).write.parquet(staged)
    bodies = diagnosis.publish_predictions(spark.read.parquet(staged))
    if sink is not None:
        sink(bodies)
    return bodies


def deliver(bodies: DataFrame, sink: Callable[[DataFrame], None] | None, published_path: str) -> DataFrame:
    """Hand not-yet-published bodies to ``sink`` and record them as published.

    ``sink`` receives a DataFrame (request_id, machine_kind, machine_id,
    second, body) and must raise on failure; the ids are recorded only after
    it returns, so a failed delivery fails the run and is retried next time.
    Without a sink the bodies are written as JSON lines (an outbox).
    """
    spark = bodies.sparkSession
    fresh = bodies
    if session.path_exists(spark, published_path):
        done = spark.read.parquet(published_path).select("request_id")
        fresh = bodies.join(done, "request_id", "left_anti")
    stage = session.new_run_path(spark, "outbox")
    fresh.write.mode("errorifexists").json(stage)
    batch = spark.read.schema(fresh.schema).json(stage)
    if sink is not None:
        sink(batch)
    batch.select("request_id").write.mode("append").parquet(published_path)
    return batch


def _answer(spark: SparkSession, data_dir: str, kind: str, motor: diagnosis.MotorModels | None,
            press: diagnosis.PressModels | None, sink: Callable[[DataFrame], None] | None, write: bool) -> DataFrame:
    requests = read_table(spark, data_dir, "diagnosis_requests").where(F.col("machine_kind") == kind)
    responses = diagnosis.prediction_responses(requests, read_table(spark, data_dir, "sensor_messages"),
                                               motor, press)
    rows = responses.select("request_id", "machine_id", "response_message", "time_stamp", "prediction")
    if not write:
        return rows
    base = session.output_path(spark, f"{kind}_service")
    resp_path = base + "/responses"
    staged = session.new_run_path(spark, f"{kind}_responses")
    responses.write.parquet(staged)
    saved = spark.read.parquet(staged)
    session.write_table(saved.select("request_id", "machine_id", "response_message", "time_stamp",
                                     "prediction"), resp_path)
    deliver(diagnosis.publish_predictions(saved), sink, base + "/published")
    return spark.read.parquet(resp_path)


def motor_diagnosis_service(spark: SparkSession, data_dir: str, sink: Callable[[DataFrame], None] | None = None,
                            write: bool = True, models_dir: str | None = None) -> DataFrame:
    """Answer every motor request and publish each successful verdict once.

    ``models_dir`` holds the tables saved_models and forest_nodes, by default
    the data folder.  A missing or unusable model stops the job at its start.
    """
    motor = diagnosis.MotorModels.load(*_model_tables(spark, models_dir or data_dir), strict=True)
    return _answer(spark, data_dir, "motor", motor, None, sink, write)


def press_diagnosis_service(spark: SparkSession, data_dir: str, sink: Callable[[DataFrame], None] | None = None,
                            write: bool = True, models_dir: str | None = None) -> DataFrame:
    """Answer every press request (pvdf2 only) and publish successful verdicts once.

    ``models_dir`` is as for motors; it may be the ``serving`` folder that
    ``press_model_job`` writes.
    """
    press = diagnosis.PressModels.load(*_model_tables(spark, models_dir or data_dir), strict=True)
    return _answer(spark, data_dir, "press", None, press, sink, write)
