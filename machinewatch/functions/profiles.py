"""Means and deviations of whole vectors, and runs of equal values in sorted rows.

Both are first worked out within each task and then merged, so that what is
shuffled grows with the number of tasks and not with the rows.  The module is
pickled by value, so executors need only NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machinewatch import session

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGED = 256  # partial results that the last merge of a group takes at most

_PARTS = "label int, slot int, n long, mean binary, spread binary"


def _merged(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and sum of squared deviations of several parts together."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] / n * p[1] for p in parts)
    return n, mean, sum(p[2] + p[0] * (p[1] - mean) ** 2 for p in parts)


def _part_table(rows: list[tuple[int, int, tuple[int, np.ndarray, np.ndarray]]]) -> pa.Table:
    return pa.table({
        "label": pa.array([r[0] for r in rows], pa.int32()), "slot": pa.array([r[1] for r in rows], pa.int32()),
        "n": pa.array([r[2][0] for r in rows], pa.int64()), "mean": pa.array([r[2][1].tobytes() for r in rows], pa.binary()),
        "spread": pa.array([r[2][2].tobytes() for r in rows], pa.binary())})


def vector_moments(rows: DataFrame, width: int) -> DataFrame:
    """Mean and population standard deviation of every place of the vectors of each label.

    ``rows`` has ``label`` (int) and ``vector``, an array of ``width`` numbers;
    rows with another width, or with a null, are left out.  Returns label, n,
    place (from 0), mean and sd.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in batches:
            labels = batch.column(0).to_numpy()
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), width)
            for label in np.unique(labels):
                x = values[labels == label]
                part = (len(x), x.mean(axis=0), ((x - x.mean(axis=0)) ** 2).sum(axis=0))
                found[label] = _merged([found[label], part]) if label in found else part
        slot = TaskContext.get().partitionId() % MERGED
        yield from _part_table([(int(label), slot, part) for label, part in found.items()]).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        parts = [(n, np.frombuffer(mean), np.frombuffer(spread)) for n, mean, spread in
                 zip(*(table.column(c).to_pylist() for c in ("n", "mean", "spread")))]
        return _part_table([(table.column("label")[0].as_py(), 0, _merged(parts))])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, _, n, mean, spread in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array([label] * width, pa.int32()), "n": pa.array([n] * width, pa.int64()),
                    "place": pa.array(np.arange(width, dtype=np.int32)), "mean": np.frombuffer(mean), "sd": np.sqrt(np.frombuffer(spread) / n)})

    whole = (F.size("vector") == width) & F.forall("vector", lambda v: v.isNotNull())
    return (rows.where(F.col("label").isNotNull() & whole).select(F.col("label").cast("int"), F.col("vector").cast("array<double>"))
            .mapInArrow(summed, _PARTS)
            .groupBy("label", "slot").applyInArrow(merge, _PARTS)
            .groupBy("label").applyInArrow(merge, _PARTS)
            .mapInArrow(unpack, "label int, n long, place int, mean double, sd double"))


_RUNS = "kind string, key string, value string, first long, last long, n long, part int, at_edge boolean"


def runs_of_equal_values(rows: DataFrame) -> DataFrame:
    """The longest runs of equal values in each series: kind, key, value, first, last, n.

    ``rows`` has kind, key and value (strings) and ``at`` (long), which orders a
    series and does not repeat in it.  The rows are sorted in ranges, so a long
    series is spread over tasks.  Only the first and the last run of a range
    can go on in another one; these few are joined in order.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_, is_first = TaskContext.get().partitionId(), None, True
        for batch in batches:
            if not len(batch):
                continue
            names = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            at = batch.column(3).to_numpy()
            starts = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in names], axis=0)))
            ends = np.append(starts[1:], len(at))
            found = [[*(x[a] for x in names), int(at[a]), int(at[b - 1]), int(b - a), part, False] for a, b in zip(starts, ends)]
            if open_ and open_[:3] == found[0][:3]:
                found[0][3], found[0][5] = open_[3], open_[5] + found[0][5]
            elif open_:
                found.insert(0, open_)
            open_ = found.pop()
            if found and is_first:
                found[0][7], is_first = True, False
            if found:
                yield _run_batch(found)
        if open_:
            yield _run_batch([[*open_[:7], True]])

    order = ["kind", "key", "at"]
    runs = session.staged(rows.select("kind", "key", "value", "at").repartitionByRange(*order).sortWithinPartitions(*order)
                          .mapInArrow(cut, _RUNS), "runs")
    # Two rows for each range at most.
    in_order = Window.orderBy("part", "kind", "key", "first")
    same = F.lit(True)
    for c in ("kind", "key", "value"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    goes_on = same & (F.lag("part").over(in_order) != F.col("part"))
    edges = runs.where("at_edge").withColumn("starts", F.when(goes_on, 0).otherwise(1))
    joined = edges.withColumn("run", F.sum("starts").over(in_order)).groupBy("run", "kind", "key", "value").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("run")
    return runs.where("not at_edge").drop("part", "at_edge").unionByName(joined)


def _run_batch(rows: list[list]) -> pa.RecordBatch:
    types = [pa.string()] * 3 + [pa.int64()] * 3 + [pa.int32(), pa.bool_()]
    names = ["kind", "key", "value", "first", "last", "n", "part", "at_edge"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
