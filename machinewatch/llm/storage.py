"""Tables written between the steps of one job.

A written table cuts lineage in the shared folder of the cluster, so a lost
executor costs only the tasks of the current step, and later steps read
columnar files with just the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machinewatch.session import new_run_path

BROADCAST_IDS = 1_000_000
ROW = "__row"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared output root and read it back."""
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ids_for_join(ids: DataFrame, name: str) -> DataFrame:
    """Ids written and marked for broadcast where they are few enough (8 MB).

    Larger sets join by a shuffle, with the same result.
    """
    ids = written(ids, name)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def with_plain_names(docs: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` under their names, and all others as c0, c1 and so on, in order.

    An operator that adds columns of its own then meets no clashing name;
    ``toDF(*docs.columns)`` gives the names back.
    """
    return docs.toDF(*[c if c in kept else f"c{i}" for i, c in enumerate(docs.columns)])


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own in the new column ``ROW``.

    It is the doc_id where no row lacks one or shares it.  Otherwise all rows
    are numbered anew and written, so that the numbers stay the same.
    """
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    if ids.where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
