"""Count-based frames over numbered samples.

Input rows are one sample each (capture_id, sample_idx, channels..., valid),
as the capture readers return them.  A frame is a bounded group of
``length`` consecutive positions, so grouping by (capture, frame) never
puts more than one frame in a group, however long a recording is.
Samples are collected with their index and sorted inside the group,
because ``collect_list`` alone has no order.

A frame is returned only when all ``length`` positions exist and are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut_frames(samples: DataFrame, channels: list[str], length: int, *, hop: int | None = None,
               max_frames: int | None = None, sums: list[str] | None = None,
               key: str = "capture_id") -> DataFrame:
    """Frames of ``length`` samples starting every ``hop`` positions.

    Output: key, frame_idx, one array<double> per channel (sample order),
    and ``<name>_sum`` for every column in ``sums`` (the frame's total).
    Positions beyond ``max_frames`` frames are filtered before the shuffle.
    """
    hop = hop or length
    if hop < length:
        raise ValueError("overlapping frames are not supported: hop must be >= length")
    pos = F.col("sample_idx")
    df = samples
    if hop != length:
        df = df.where(pos % hop < length)
    if max_frames is not None:
        df = df.where(pos < F.lit(max_frames * hop))
    df = df.withColumn("frame_idx", F.floor(pos / F.lit(hop)).cast("long"))
    sums = sums or []
    carried = list(dict.fromkeys(channels + sums))
    keep = [key, "frame_idx", "sample_idx", "valid", *carried]
    points = F.struct("sample_idx", *carried)
    frames = df.select(*keep).groupBy(key, "frame_idx").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("valid")).alias("__valid"),
        F.sort_array(F.collect_list(points)).alias("__pts"),
    )
    complete = (F.col("__n") == length) & (F.col("__valid") == length)
    # Totals are folded over the sorted frame, in sample order, so reruns
    # give bit-identical values (a shuffle-side sum adds in arrival order).
    return frames.where(complete).select(
        key, "frame_idx",
        *[F.col("__pts").getField(c).alias(c) for c in channels],
        *[F.aggregate(F.col("__pts").getField(c), F.lit(0.0), lambda acc, v: acc + v).alias(f"{c}_sum")
          for c in sums],
    )


def frame_tumbling(samples: DataFrame, length: int = 1651, max_frames: int | None = 3,
                   channel: str = "vibration") -> DataFrame:
    """The first ``max_frames`` (or all) complete consecutive frames."""
    return cut_frames(samples, [channel], length, max_frames=max_frames).withColumnRenamed(
        channel, "samples")


def frame_hopping(samples: DataFrame, length: int = 824, hop: int = 1651,
                  channel: str = "vibration") -> DataFrame:
    """The first ``length`` samples out of every ``hop``, over the whole capture."""
    return cut_frames(samples, [channel], length, hop=hop).withColumnRenamed(channel, "samples")


def frame_multichannel(samples: DataFrame, length: int = 10000,
                       channels: tuple[str, ...] = ("pvdf1", "pvdf2", "pvdf3")) -> DataFrame:
    """Aligned frames holding every channel, cut in one shuffle."""
    return cut_frames(samples, list(channels), length)


def frames_with_covariate_means(samples: DataFrame, length: int = 1651, max_frames: int | None = 3,
                                divisor: float | None = None) -> DataFrame:
    """Vibration frames plus mean outdoor and indoor temperature per frame.

    The means are ``sum / divisor`` (default: the frame length), computed in
    the same aggregation as the frame itself.
    """
    frames = cut_frames(samples, ["vibration"], length, max_frames=max_frames,
                        sums=["outdoor_temp", "indoor_temp"])
    div = F.lit(float(divisor if divisor is not None else length))
    return frames.select(
        "capture_id", "frame_idx", F.col("vibration").alias("samples"),
        (F.col("outdoor_temp_sum") / div).alias("outdoor_temp"),
        (F.col("indoor_temp_sum") / div).alias("indoor_temp"),
    )


def time_axis(samples: DataFrame, duration_s: float = 17.06, value: str = "value") -> DataFrame:
    """Time of each sample on a fixed-duration axis: idx * duration / (n - 1).

    n per capture comes from a partial aggregate joined back (AQE broadcasts
    it when small), not from a window over the whole capture.
    """
    counts = samples.groupBy("capture_id").agg((F.max("sample_idx") + 1).alias("__n"))
    t = F.when(F.col("__n") <= 1, F.lit(0.0)).otherwise(
        F.col("sample_idx") * F.lit(float(duration_s)) / (F.col("__n") - 1))
    return samples.join(counts, "capture_id").select(
        "capture_id", "sample_idx", t.alias("t_s"), F.col(value).alias("value"))
