"""Continuous diagnosis of arriving sensor messages.

Messages arrive as files of the sensor-message table.  Each message is
diagnosed on its own (a stateless projection with the compiled models);
the verdict of a (machine, second) is that of its first message: lowest
seq, then lowest msg_id.

The first message of every key is kept in the state store of the query, so the
work of a micro-batch depends on its own messages, however long the stream has
run.  A verdict is written and published in the batch in which it becomes
current: a lower-seq message arriving late replaces the verdict, and repeated
deliveries change nothing.  A replayed batch finds the state as it was before
it, writes its own folder of the change table again, and is published unless
that was recorded.  Progress and state live in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import diagnosis
from machinewatch.sources import messages as msgs
from machinewatch.sources.tables import SCHEMAS, read_table

_KEY = ["machine_id", "second"]
# State on the disks of the executors; each batch saves only what it changed.
_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
          "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def message_stream(spark: SparkSession, path: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["sensor_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("machine_kind") == kind)


def motor_verdicts(stream: DataFrame, models: diagnosis.MotorModels, method: str = "random_forest") -> DataFrame:
    # Features first become a column: the models reference them at every
    # tree node, and a column reference is cheap where the parse is not.
    p = msgs.parse_vector(F.col("payload"))
    parsed = stream.select("machine_id", "second", "seq", "msg_id", "machine_kind",
                           p.getField("features").alias("features"))
    return parsed.select("machine_id", "second", "seq", "msg_id", "machine_kind",
                         diagnosis.motor_state(F.col("features"), F.lit(method), models).alias("state"))


def press_verdicts(stream: DataFrame, models: diagnosis.PressModels, method: str = "random_forest") -> DataFrame:
    p = msgs.parse_channels(F.col("payload"))
    parsed = stream.select("machine_id", "second", "seq", "msg_id", "machine_kind",
                           p.getField("pvdf2").alias("pvdf2"))
    return parsed.select("machine_id", "second", "seq", "msg_id", "machine_kind",
                         diagnosis.press_state(F.col("pvdf2"), F.lit(method), models).alias("state"))


def first_verdicts(verdicts: DataFrame) -> DataFrame:
    """The verdict of the first message of each key, and whether it arrived in the newest batch of that key."""
    first = F.min(F.struct("seq", "msg_id", "arrived", "state"))
    return verdicts.groupBy(*_KEY).agg(first.alias("v"), F.max("arrived").alias("last")).select(
        *_KEY, "v.seq", "v.msg_id", "v.state", (F.col("v.arrived") == F.col("last")).alias("is_new"))


def current_verdicts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current verdict per (machine_id, second) from the change table."""
    if not session.path_exists(spark, changes_path):
        return spark.createDataFrame([], "machine_id string, second bigint, msg_id bigint, state string")
    first = F.min(F.struct("seq", "msg_id", "state"))
    return spark.read.parquet(changes_path).groupBy(*_KEY).agg(first.alias("v")).select(*_KEY, "v.msg_id", "v.state")


def start(verdicts: DataFrame, out_dir: str, checkpoint: str,
          publish: Callable[[DataFrame], None] | None = None, available_now: bool = True):
    """Start the upserting query; returns the ``StreamingQuery``.

    ``publish`` receives machine_id, second, msg_id and body, and raises when
    the delivery fails.  The first three identify a verdict: a run stopped
    between the delivery and its record delivers the batch again, and the
    receiver can tell by them.
    """
    spark = verdicts.sparkSession
    out_dir = out_dir.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/changes/batch_id={batch_id}"
        batch.where("is_new").drop("is_new").write.mode("overwrite").parquet(folder)
        published = f"{out_dir}/published/batch_id={batch_id}"
        if session.path_exists(spark, f"{published}/_SUCCESS"):
            return
        bodies = spark.read.schema(batch.schema).parquet(folder).where(F.col("state").isNotNull()).select(
            *_KEY, "msg_id", diagnosis.publish_body(F.col("state"), F.col("second")).alias("body"))
        if publish is not None:
            publish(bodies)
        bodies.write.mode("overwrite").parquet(published)

    # The batch's own time, which a replay keeps.
    first = first_verdicts(verdicts.withColumn("arrived", F.current_timestamp()))
    with session.settings(spark, _STATE):
        writer = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()


def _run(spark: SparkSession, data_dir: str, kind: str, method: str, out_dir: str | None,
         checkpoint: str | None, publish) -> DataFrame:
    sm, fn = read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "forest_nodes")
    # A glob naming exactly the table's file lets the file source watch it.
    path = f"{data_dir.rstrip('/')}/sensor_messages.parque[t]"
    stream = message_stream(spark, path, kind)
    if kind == "motor":
        verdicts = motor_verdicts(stream, diagnosis.MotorModels.load(sm, fn), method)
    else:
        verdicts = press_verdicts(stream, diagnosis.PressModels.load(sm, fn), method)
    base = out_dir or session.new_run_path(spark, f"{kind}_diagnosis_stream")
    ckpt = checkpoint or base.rstrip("/") + "/_checkpoint"
    q = start(verdicts, base, ckpt, publish)
    q.awaitTermination()
    return current_verdicts(spark, base.rstrip("/") + "/changes")


def stream_motor_diagnosis(spark: SparkSession, data_dir: str, method: str = "random_forest",
                           out_dir: str | None = None, checkpoint: str | None = None,
                           publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Run the motor diagnosis stream over all available messages and return
    the current verdict per (machine_id, second)."""
    return _run(spark, data_dir, "motor", method, out_dir, checkpoint, publish)


def stream_press_diagnosis(spark: SparkSession, data_dir: str, method: str = "random_forest",
                           out_dir: str | None = None, checkpoint: str | None = None,
                           publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    return _run(spark, data_dir, "press", method, out_dir, checkpoint, publish)
