"""Machine condition monitoring on Spark.

Reads motor and punch-press sensor recordings, cuts them into frames,
computes time-domain and spectral features, scores and trains linear and
forest classifiers, chains them into diagnosis cascades and answers
diagnosis requests, in batch and as Structured Streaming queries.

Modules:
  sources     explicit-schema readers for captures, dataset lines, messages, models
  functions   column-level building blocks (token parsing, moments, DFT, text)
  operators   DataFrame -> DataFrame operators (framing, features, scoring, ...)
  plans       whole jobs that compose the operators over a folder of tables
  streaming   the streaming counterparts of the capture and diagnosis jobs
"""

__version__ = "0.1.0"
