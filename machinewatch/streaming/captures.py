"""Compact link records of motor captures, as their lines arrive.

Each micro-batch keeps the first lines of every capture it touches, joins
them with those kept before, and computes the compact record of the
capture's first frame.  Later lines are dropped before any shuffle, so no
task ever holds a whole recording.  Both tables have a folder per batch that
a replayed batch writes again, so a restart neither loses nor repeats a
capture, and lines that arrive in a later file still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import framing
from machinewatch.plans.datasets import MOTOR_FRAME, compact_frames
from machinewatch.sources import captures
from machinewatch.sources.tables import SCHEMAS, read_table


def current_tokens(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest compact record of each capture whose first frame is complete and valid."""
    path = f"{out_dir}/tokens"
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], "capture_id string, tokens array<string>")
    latest = F.max(F.struct("batch_id", "tokens"))
    return spark.read.parquet(path).groupBy("capture_id").agg(latest.alias("r")).select(
        "capture_id", F.col("r.tokens").alias("tokens")).where("tokens is not null")


def start(lines: DataFrame, listing: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the query over a stream of capture lines; returns the ``StreamingQuery``.

    ``listing`` names the captures with their layout; only motor captures count.
    """
    spark = listing.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        kept = f"{out_dir}/first_lines/batch_id={batch_id}"
        captures.first_lines(batch, listing, "motor", MOTOR_FRAME).write.mode("overwrite").parquet(kept)
        touched = spark.read.parquet(kept).select("capture_id").distinct()
        known = spark.read.parquet(f"{out_dir}/first_lines").join(touched, "capture_id", "left_semi")
        samples = captures.read_capture(known, listing, "motor", MOTOR_FRAME)
        frames = framing.frames_with_covariate_means(samples, MOTOR_FRAME, 1)
        touched.join(compact_frames(frames), "capture_id", "left").select("capture_id", "tokens") \
            .write.mode("overwrite").parquet(f"{out_dir}/tokens/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_capture_compact_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over all available capture lines and return each motor
    capture's compact record.  A given ``out_dir`` continues an earlier run."""
    out_dir = (out_dir or session.new_run_path(spark, "capture_stream")).rstrip("/")
    # A glob naming exactly the table's file lets the file source watch it.
    lines = spark.readStream.schema(SCHEMAS["capture_lines"]).parquet(f"{data_dir.rstrip('/')}/capture_lines.parque[t]")
    start(lines, read_table(spark, data_dir, "capture_files"), out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return current_tokens(spark, out_dir)
