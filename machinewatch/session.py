"""Session-level helpers: where jobs write their outputs.

Jobs that persist results (datasets, reports, models, quarantined lines)
write below one shared output root.  The root is, in order of preference:

1. the session setting ``spark.machinewatch.output.dir``;
2. a ``machinewatch`` folder inside the cluster's shared checkpoint folder
   (``spark.checkpoint.dir``, or the directory set with
   ``SparkContext.setCheckpointDir``);
3. only when Spark runs in local mode and neither is set: a fresh
   temporary folder, which is then also registered as checkpoint folder.

On a cluster without either setting the jobs refuse to run rather than
write to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.machinewatch.output.dir"
_MARKER = ".machinewatch-output"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.split("[")[0] == "local":
        local = tempfile.mkdtemp(prefix="machinewatch-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    return None


def output_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir"
        )
    root = ckpt.rstrip("/") + "/machinewatch"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run of a job (scratch or streams)."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    It is computed once, a lost executor costs only the current step, and the
    planner knows its size.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing an earlier output of this library.

    Reruns replace what an earlier run wrote, never append.  A folder that
    exists but was not written by this library is refused, so a mistyped
    path cannot wipe unrelated data.
    """
    _guard_overwrite(df.sparkSession, path)
    _mark(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path as its object, and the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _marker(path: str) -> str:
    """A file beside the folder, written first, so that a killed write can be repeated."""
    return path.rstrip("/") + _MARKER


def _guard_overwrite(spark: SparkSession, path: str) -> None:
    fs, jpath, jvm = file_system(spark, path)
    if not fs.exists(jpath):
        return
    if fs.exists(jvm.org.apache.hadoop.fs.Path(_marker(path))):
        return
    if len(fs.listStatus(jpath)) == 0:
        return
    raise RuntimeError(f"refusing to replace {path}: it was not written by this library")


def _mark(spark: SparkSession, path: str) -> None:
    fs, _, jvm = file_system(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(_marker(path)), True).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = file_system(spark, path)
    return bool(fs.exists(jpath))
