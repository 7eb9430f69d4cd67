"""Whole jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)`` - the folder that holds the
``<table>.parquet`` datasets - plus optional parameters, and returns a
DataFrame.  Jobs meant to write something (datasets, reports,
models) write below the session's output root (see ``machinewatch.session``)
and return what they wrote.
"""
