"""Labels, state names and dataset splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.sources.captures import rank_by_blocks

# State names of the motor classes, as the serving forest spells them.
MOTOR_STATE_NAMES = {0: "Normal", 1: "OneBolt", 2: "TwoBolt", 3: "rag"}


def encode_labels(frames: DataFrame, captures: DataFrame, mode: str = "class") -> DataFrame:
    """Attach the class (``class``) or one-bolt-vs-rest (``binary``) label of
    each frame's capture; frames of rejected captures are dropped."""
    accepted = captures.where("accepted").select("capture_id", "label")
    out = frames.join(accepted, "capture_id")
    if mode == "binary":
        out = out.withColumn("label", (F.col("label") == 1).cast("int"))
    elif mode != "class":
        raise ValueError(f"unknown label mode {mode!r}")
    return out


def state_name(label: Column, names: dict[int, str] = MOTOR_STATE_NAMES) -> Column:
    """Class number to state name; unknown numbers give null."""
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, label.cast("int"))


def decode_labels(records: DataFrame, names: dict[int, str] = MOTOR_STATE_NAMES) -> DataFrame:
    return records.select("file_path", "line_no", "label", state_name(F.col("label"), names).alias("state"))


def split_by_capture(captures: DataFrame, train_fraction_num: int = 3, train_fraction_den: int = 4) -> DataFrame:
    """Per class with n captures ordered by capture_id, the first
    floor(3n/4) are ``train`` and the rest ``test``.

    The listing is written in ranges of (label, capture_id).  A capture's rank
    is its place in its range plus the size of the ranges before, so no task
    holds a whole class.
    """
    spark = captures.sparkSession
    ranged = captures.select("capture_id", "label").repartitionByRange("label", "capture_id").withColumn(
        "__range", F.spark_partition_id())
    path = session.new_run_path(spark, "captures_by_class")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    sizes = ranged.groupBy("label", "__range").agg(F.count(F.lit(1)).alias("__size"))
    of_class = Window.partitionBy("label")
    before = of_class.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("label", "__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"),
                           F.sum("__size").over(of_class).alias("__n"))
    place = F.row_number().over(Window.partitionBy("label", "__range").orderBy("capture_id")) - 1
    cut = F.floor(F.col("__n") * train_fraction_num / train_fraction_den)
    return ranged.withColumn("__place", place).join(offsets, ["label", "__range"]).select(
        "capture_id", "label",
        F.when(F.col("__before") + F.col("__place") < cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def split_random(records: DataFrame, train_share: float = 0.8, seed: int = 42,
                 key: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Seeded split by a hash of the record key: the same seed and key always
    give the same side, whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30)))
    return records.select(*key, "label",
                          F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")).alias("split"))


def interleave_classes(records: DataFrame, class_a: int = 0, class_b: int = 3, first: int = 800,
                       count: int = 200) -> DataFrame:
    """Ranks first..first+count-1 of two classes, alternating a, b, a, b...

    Ranks come from block-wise ranking, so a large class is never gathered
    into one task.
    """
    two = records.where(F.col("label").isin(class_a, class_b))
    ranked = rank_by_blocks(two, ["label"], ["file_path", "line_no"], "__rank", drop_repeats=False)
    kept = ranked.where((F.col("__rank") >= first) & (F.col("__rank") < first + count))
    side = F.when(F.col("label") == class_a, F.lit(0)).otherwise(F.lit(1))
    return kept.select(((F.col("__rank") - first) * 2 + side).cast("long").alias("position"),
                       "file_path", "line_no", "label")
