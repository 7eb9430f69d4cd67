"""Time-domain features of a frame held as an array column.

For samples x of length N, mean = sum(x)/N and m_k = sum((x-mean)^k)/N:

  max, min   signed extremes
  rms        sqrt(m_2), the population standard deviation of the frame
  crest      max / rms
  skewness   m_3 / rms^3
  kurtosis   m_4 / rms^4 (not excess kurtosis)

A constant frame has rms 0 and null crest, skewness and kurtosis.

``extrema_length`` and ``divisor`` reproduce recordings whose extremes were
taken over a shorter prefix and whose sums were divided by another count.
Everything runs as JVM higher-order functions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_NAMES = ["max", "min", "rms", "crest", "skewness", "kurtosis"]


def _sum(arr: Column, fn=None) -> Column:
    if fn is None:
        return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + fn(v))


def with_time_features(df: DataFrame, samples: str, *, extrema_length: int | None = None,
                       divisor: float | None = None, prefix: str = "") -> DataFrame:
    """Add the six time features of array column ``samples``.

    Two projections: the mean first, then the central moments around it, so
    the mean is computed once per row rather than inside every moment.
    """
    x = F.col(samples)
    n = F.size(x).cast("double")
    d = n if divisor is None else F.lit(float(divisor))
    ext = x if extrema_length is None else F.slice(x, 1, extrema_length)
    tmp_mean, tmp = "__tf_mean", "__tf_"
    df = df.withColumn(tmp_mean, F.when(F.size(x) > 0, _sum(x) / d))
    mean = F.col(tmp_mean)
    df = df.select(
        "*",
        F.array_max(ext).alias(tmp + "max"),
        F.array_min(ext).alias(tmp + "min"),
        (_sum(x, lambda v: (v - mean) * (v - mean)) / d).alias(tmp + "m2"),
        (_sum(x, lambda v: (v - mean) * (v - mean) * (v - mean)) / d).alias(tmp + "m3"),
        (_sum(x, lambda v: (v - mean) * (v - mean) * (v - mean) * (v - mean)) / d).alias(tmp + "m4"),
    )
    return _finish(df, tmp, prefix, constant=None if divisor is not None else
                   (F.array_max(x) == F.array_min(x))).drop(tmp_mean)


def _finish(df: DataFrame, tmp: str, prefix: str, constant: Column | None) -> DataFrame:
    m2, m3, m4 = F.col(tmp + "m2"), F.col(tmp + "m3"), F.col(tmp + "m4")
    rms = F.sqrt(m2)
    if constant is None:
        constant = rms == 0
    constant = F.coalesce(constant, F.lit(False))
    rms_out = F.when(constant, F.lit(0.0)).otherwise(rms)
    df = df.select(
        "*",
        F.col(tmp + "max").alias(prefix + "max"),
        F.col(tmp + "min").alias(prefix + "min"),
        rms_out.alias(prefix + "rms"),
        F.when(~constant, F.col(tmp + "max") / rms).alias(prefix + "crest"),
        F.when(~constant, m3 / (rms * rms * rms)).alias(prefix + "skewness"),
        F.when(~constant, m4 / (m2 * m2)).alias(prefix + "kurtosis"),
    )
    return df.drop(*[tmp + s for s in ("max", "min", "m2", "m3", "m4")])


def time_feature_aggs(value: str, prefix: str = "") -> list[Column]:
    """Partial aggregates for the long form (one row per sample).

    Spark's ``var_pop``, ``skewness`` and ``kurtosis`` keep streaming central
    moments that merge across partitions, so a signal of any length is
    reduced in one pass with map-side combine, and a single huge signal is
    spread over every task that holds a piece of it.
    """
    v = F.col(value)
    return [
        F.count(v).alias(prefix + "n"),
        F.max(v).alias(prefix + "max"),
        F.min(v).alias(prefix + "min"),
        F.var_pop(v).alias(prefix + "m2"),
        F.skewness(v).alias(prefix + "g1"),
        F.kurtosis(v).alias(prefix + "g2"),
    ]


def finish_time_feature_aggs(df: DataFrame, divisor: float | None = None, prefix: str = "") -> DataFrame:
    """Turn ``time_feature_aggs`` output into the six features.

    With ``divisor`` the central sums are divided by it instead of N (the
    mean itself always divides by N).
    """
    n = F.col(prefix + "n").cast("double")
    m2n = F.col(prefix + "m2")
    m3n = F.col(prefix + "g1") * F.pow(m2n, 1.5)
    m4n = (F.col(prefix + "g2") + 3.0) * m2n * m2n
    scale = F.lit(1.0) if divisor is None else n / F.lit(float(divisor))
    tmp = "__tfa_"
    df = df.select(
        "*",
        F.col(prefix + "max").alias(tmp + "max"),
        F.col(prefix + "min").alias(tmp + "min"),
        (m2n * scale).alias(tmp + "m2"),
        (m3n * scale).alias(tmp + "m3"),
        (m4n * scale).alias(tmp + "m4"),
    ).drop(prefix + "max", prefix + "min", prefix + "m2", prefix + "g1", prefix + "g2")
    return _finish(df, tmp, prefix, constant=F.col(tmp + "max") == F.col(tmp + "min"))
