"""Row-set comparison of Spark and DuckDB results.

Doubles are compared after rounding to 6 decimals (sums taken in another
order differ in the last bits), arrays element by element, and rows as a
sorted multiset.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np

TABLES = ["capture_files", "capture_lines", "record_lines", "sensor_messages", "diagnosis_requests",
          "feature_rows", "saved_models", "forest_nodes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (np.floating,)):
        return norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(recs, columns)
