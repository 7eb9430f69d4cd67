"""Feature operators over record and frame tables.

Time features stay in JVM higher-order functions; spectra go through one
Arrow pandas UDF per projection.  Every operator is a narrow projection
(one row in, one row out), so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.functions import long_spectrum, moments, spectrum


def time_features(records: DataFrame, samples: str = "samples", keep: list[str] | None = None) -> DataFrame:
    """max, min, rms, crest, skewness, kurtosis of each row's samples."""
    keep = keep if keep is not None else [c for c in records.columns if c != samples]
    out = moments.with_time_features(records.select(*keep, samples), samples)
    return out.select(*keep, *moments.FEATURE_NAMES)


def time_features_with_covariates(records: DataFrame, vibration_length: int = 4000,
                                  extrema_length: int | None = 3999,
                                  divisor: float | None = 3999) -> DataFrame:
    """Time features of the vibration part plus both trailing temperatures.

    ``extrema_length`` and ``divisor`` default to the values of the long
    motor recordings (3999 and 3999); pass ``None`` for the standard ones.
    """
    v = F.slice("samples", 1, vibration_length)
    df = records.select(
        "file_path", "line_no", "label", v.alias("__v"),
        F.element_at("samples", vibration_length + 1).alias("outdoor_temp"),
        F.element_at("samples", vibration_length + 2).alias("indoor_temp"),
    )
    out = moments.with_time_features(df, "__v", extrema_length=extrema_length, divisor=divisor)
    return out.select("file_path", "line_no", "label", *moments.FEATURE_NAMES,
                      "outdoor_temp", "indoor_temp")


def time_features_long(samples: DataFrame, key: str = "capture_id", value: str = "value",
                       divisor: float | None = None) -> DataFrame:
    """The six features from one row per sample, in one partial aggregate."""
    agg = samples.where(F.col("valid") & F.col(value).isNotNull()).groupBy(key).agg(
        *moments.time_feature_aggs(value))
    out = moments.finish_time_feature_aggs(agg, divisor=divisor)
    return out.select(key, F.col("n").cast("long").alias("n_samples"), *moments.FEATURE_NAMES)


def split_record(records: DataFrame, vibration_length: int = 826) -> DataFrame:
    """Vibration samples apart from the two trailing temperatures."""
    return records.select(
        "file_path", "line_no", "label",
        F.slice("samples", 1, vibration_length).alias("vibration"),
        F.element_at("samples", vibration_length + 1).alias("outdoor_temp"),
        F.element_at("samples", vibration_length + 2).alias("indoor_temp"),
    )


def assemble_features(records: DataFrame) -> DataFrame:
    """The fields after the label, unchanged, as the feature array."""
    return records.select("file_path", "line_no", "label", F.col("samples").alias("features"))


def spectrum_magnitude(records: DataFrame, bins: int | None = None, scale_by_length: bool = False,
                       out: str = "magnitudes", keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else ["file_path", "line_no", "label"]
    return records.select(*keep, spectrum.dft_magnitude(F.col("samples"), bins, scale_by_length).alias(out))


def spectrum_with_covariates(records: DataFrame, fft_length: int = 825,
                             keep: list[str] | None = None) -> DataFrame:
    """Magnitudes of the first ``fft_length`` samples, then the two
    temperatures (the record's last two fields), as ``features``."""
    keep = keep if keep is not None else ["file_path", "line_no", "label"]
    n = F.size("samples")
    mags = spectrum.dft_magnitude(F.slice("samples", 1, fft_length))
    return records.select(
        *keep,
        spectrum.with_covariates(mags, F.element_at("samples", n - 1),
                                 F.element_at("samples", n)).alias("features"),
    )


def spectrum_complex(records: DataFrame, length: int = 1650) -> DataFrame:
    c = spectrum.dft_complex(F.slice("samples", 1, length))
    return records.select("file_path", "line_no", c.getField("re").alias("re"),
                          c.getField("im").alias("im"))


def spectrum_one_sided(samples: DataFrame, sample_rate_hz: float = 25600.0,
                       key: str = "capture_id", value: str = "value") -> DataFrame:
    """One-sided amplitudes (bins 1 .. N/2 - 1) and their frequencies.

    ``samples`` numbers the samples of each signal from 0 in ``sample_idx``.
    Signals with any invalid sample give no rows.  A long signal is transformed
    by many tasks.  The mean is taken off first: it is bin 0 alone, and a large
    one would cost the other bins digits.
    """
    samples = session.staged(samples.select(key, "sample_idx", value, "valid"), "signals")
    signals = samples.groupBy(key).agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.count_if(~F.col("valid")).alias("bad"))
    signals = session.staged(signals.where("bad = 0 and n >= 4").drop("bad"), "signal_lengths")
    found = long_spectrum.one_sided_amplitudes(samples.join(signals, key).select(
        key, "n", F.col("sample_idx").alias("at"), (F.col(value) - F.col("mean")).alias("x")), key)
    return found.select(key, "bin", (F.col("bin") * F.lit(float(sample_rate_hz)) / F.col("n")).alias("freq_hz"), "amplitude")


def mold_gate_features(records: DataFrame, fft_length: int = 824) -> DataFrame:
    """Magnitudes of samples 0..823 followed by sample 824 twice (826 wide)."""
    mags = spectrum.dft_magnitude(F.slice("samples", 1, fft_length))
    cov = F.element_at("samples", fft_length + 1)
    return records.select("file_path", "line_no",
                          spectrum.with_covariates(mags, cov, cov).alias("features"))
