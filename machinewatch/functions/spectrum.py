"""Discrete Fourier transforms of array columns, as Arrow pandas UDFs.

Spark has no built-in FFT, so the transform runs in NumPy on the executors,
one Arrow batch at a time.  Inside a batch the frames are grouped by length
and stacked into one matrix, so ``numpy.fft`` runs once per length rather
than once per row.  Null or empty frames pass through as null.

The transform is X_k = sum_j x_j * exp(-2*pi*i*j*k/N) with no window,
detrending or padding (lengths are kept exactly, so bins never move).
Slice the input with ``F.slice`` before calling, and keep only the bins you
need (``bins``) inside the UDF, so the Arrow transfer stays small.

The UDF bodies import only NumPy and pandas, and this module is pickled
by value, so executors need nothing beyond the Python environment Spark
already requires for pandas UDFs (the package itself need not be shipped).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY = T.ArrayType(T.DoubleType())
_COMPLEX = T.StructType([T.StructField("re", _ARRAY), T.StructField("im", _ARRAY)])


def _by_length(series):
    """Yield (positions, matrix) for the non-empty frames of each length."""
    import numpy as np

    groups: dict[int, list[int]] = {}
    for pos, arr in enumerate(series):
        if arr is None:
            continue
        n = len(arr)
        if n:
            groups.setdefault(n, []).append(pos)
    for positions in groups.values():
        yield positions, np.stack([np.asarray(series.iloc[p], dtype=np.float64) for p in positions])


def _magnitude_udf(bins: int | None, scale_by_length: bool):
    @pandas_udf(_ARRAY)
    def dft_magnitude(frames):
        import numpy as np
        import pandas as pd

        out = [None] * len(frames)
        for positions, mat in _by_length(frames):
            spec = np.abs(np.fft.fft(mat, axis=1))
            if scale_by_length:
                spec = spec / mat.shape[1]
            if bins is not None:
                spec = spec[:, :bins]
            for row, pos in enumerate(positions):
                out[pos] = spec[row]
        return pd.Series(out, dtype=object)

    return dft_magnitude


def dft_magnitude(frames: Column, bins: int | None = None, scale_by_length: bool = False) -> Column:
    """|X_k| for every bin (or the first ``bins``), optionally divided by N."""
    return _magnitude_udf(bins, scale_by_length)(frames)


@pandas_udf(_COMPLEX)
def _dft_complex(frames):
    import numpy as np
    import pandas as pd

    re = [None] * len(frames)
    im = [None] * len(frames)
    for positions, mat in _by_length(frames):
        spec = np.fft.fft(mat, axis=1)
        for row, pos in enumerate(positions):
            re[pos] = spec[row].real
            im[pos] = spec[row].imag
    return pd.DataFrame({"re": re, "im": im})


def dft_complex(frames: Column) -> Column:
    """Struct of ``re`` and ``im`` arrays of X_k."""
    return _dft_complex(frames)


def _compact_udf(bins: int, header: str, trailer: str):
    @pandas_udf(T.ArrayType(T.StringType()))
    def compact_tokens(frames, outdoor, indoor):
        import numpy as np
        import pandas as pd

        def fmt(v: float) -> str:
            # Four decimals of the exact binary value, half to even, point removed.
            return ("%.4f" % v).replace(".", "")

        out = [None] * len(frames)
        for positions, mat in _by_length(frames):
            spec = np.abs(np.fft.fft(mat, axis=1))[:, :bins]
            for row, pos in enumerate(positions):
                o, i = outdoor.iloc[pos], indoor.iloc[pos]
                if o is None or i is None or pd.isna(o) or pd.isna(i):
                    continue
                out[pos] = [header] + [fmt(v) for v in spec[row]] + [fmt(o), fmt(i), trailer]
        return pd.Series(out, dtype=object)

    return compact_tokens


def compact_tokens(frames: Column, outdoor: Column, indoor: Column, bins: int = 30,
                   header: str = "54", trailer: str = "66") -> Column:
    """Header, the first ``bins`` magnitudes, two covariates and a trailer,
    each number written with four decimals and no decimal point.

    Formatting runs in the same Arrow batch as the transform: Spark's
    ``format_string`` rounds the decimal text half up, while the link format
    rounds the exact binary value half to even.
    """
    return _compact_udf(bins, header, trailer)(frames, outdoor, indoor)


def with_covariates(magnitudes: Column, *covariates: Column) -> Column:
    """Append scalar covariates to a magnitude array."""
    return F.concat(magnitudes, F.array(*covariates))
