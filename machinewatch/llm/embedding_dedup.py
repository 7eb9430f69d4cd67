"""Near-duplicate vectors by the signs of random projections.

Vectors are dealt into buckets by the sides of random planes on which they lie,
many times over with new planes.  All vectors of a bucket are compared, however
many there are, so a link is missed only if no deal puts its two vectors into
one bucket.  The number of deals follows from the angle of the threshold and
keeps that chance below one in 10,000 for every link, whatever else is in the
data.  A first pass compares blocks of each bucket; a second one compares the
rest of the buckets that took several blocks, except within components already
found, so large groups of copies stay cheap.  The links of a vector are then
counted within its component: members are sorted by their angle to the
component's mean into blocks, and angle bounds settle most pairs of blocks
without comparing vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm.graph import connected_components, spanning_links
from machinewatch.llm.storage import written

THRESHOLD = 0.95
MISSED = 1e-4  # chance that a link at the threshold shares no bucket
COPY_COST = 4000  # comparisons that take as long as dealing a vector once more
SAMPLE = 1000
BLOCK = 1024

_EDGES = "a long, b long"
_DEALT = "deal int, bucket long, component long, vec_id long, v binary"


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def unit_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Vectors of length 1 in double precision as bytes: vec_id, v.

    Leaves out null and zero vectors and those with null or non-finite
    components.  A shorter vector counts as padded with zeros.
    """
    rows = embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("v")).where("v is not null")
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            at = column.offsets.to_numpy().astype(np.int64)
            values = np.asarray(column.values.to_numpy(zero_copy_only=False), np.float64)[at[0]:at[-1]]
            counts = np.diff(at)
            out = np.zeros((len(batch), size))
            out[np.repeat(np.arange(len(batch)), counts), np.arange(len(values)) - np.repeat(at[:-1] - at[0], counts)] = values
            with np.errstate(all="ignore"):
                out /= np.abs(out).max(axis=1, keepdims=True)
                out /= np.linalg.norm(out, axis=1, keepdims=True)
            good = np.isfinite(out).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array([v.tobytes() for v in out[good]], pa.binary())],
                                             names=["vec_id", "v"])

    return rows.mapInArrow(scale, "vec_id long, v binary").dropDuplicates(["vec_id"])


def deals(vectors: DataFrame, n: int) -> tuple[int, int]:
    """The cheapest number of planes, and how often to deal so that no more than ``MISSED`` of the links are lost."""
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // SAMPLE))) == 0).select("v").limit(2 * SAMPLE).toArrow()
    if sample.num_rows < 2:
        return 0, 1
    v = _matrix(sample.column("v").combine_chunks())
    cosine = v @ v.T
    together = 1 - np.arccos(np.clip(cosine[cosine < THRESHOLD], -1, 1)) / np.pi
    share = len(together) / cosine.size
    linked = 1 - np.arccos(THRESHOLD) / np.pi
    best = (float(COPY_COST + n), 0, 1)
    for planes in range(1, 40):
        times = int(np.ceil(np.log(MISSED) / np.log1p(-linked**planes)))
        met = n * share * (together**planes).mean() if len(together) else 0.0
        best = min(best, (times * (COPY_COST + met), planes, times))
    return best[1:]


def deal(members: DataFrame, planes: int, times: int) -> DataFrame:
    """Every vector (component, vec_id, v) once for each deal, with its bucket."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v = _matrix(batch.column(2))
            normals = np.random.default_rng(0).normal(size=(v.shape[1], times * planes))
            bucket = ((v @ normals).reshape(len(v), times, planes) > 0) @ (1 << np.arange(planes))
            for i in range(times):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), i, np.int32)), pa.array(bucket[:, i].astype(np.int64)), *batch.columns],
                                                 names=["deal", "bucket", "component", "vec_id", "v"])

    return members.select("component", "vec_id", "v").mapInArrow(project, _DEALT)


def _bucket_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``BLOCK`` sorted rows, each from one bucket."""
    deal_, bucket = (batch.column(i).to_numpy() for i in range(2))
    starts = np.flatnonzero(np.append(True, (np.diff(deal_) != 0) | (np.diff(bucket) != 0))) if len(batch) else []
    for lo, hi in zip(starts, np.append(starts[1:], len(batch))):
        for at in range(lo, hi, BLOCK):
            yield batch.slice(at, min(BLOCK, hi - at))


def links_in_blocks(dealt: DataFrame) -> DataFrame:
    """Links within blocks of each bucket, one row per block: deal, bucket, a, b (spanning links)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _bucket_blocks(batch):
                ids, v = part.column(3).to_numpy(), _matrix(part.column(4))
                a, b = spanning_links(ids, ids, v @ v.T >= THRESHOLD)
                yield pa.RecordBatch.from_pydict({
                    "deal": pa.array([part.column(0)[0].as_py()], pa.int32()), "bucket": [part.column(1)[0].as_py()],
                    "a": pa.array([a], pa.list_(pa.int64())), "b": pa.array([b], pa.list_(pa.int64()))})

    order = ["deal", "bucket", F.xxhash64("deal", "vec_id")]
    return written(dealt.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(compare, "deal int, bucket long, a array<long>, b array<long>"), "compared")


def links_between_blocks(dealt: DataFrame) -> DataFrame:
    """Links between the components that share a bucket, all members compared: a, b (components)."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _bucket_blocks(batch):
                component = part.column(2).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "deal": pa.array([part.column(0)[0].as_py()], pa.int32()), "bucket": [part.column(1)[0].as_py()],
                    "block": [part.column(3)[0].as_py()], "low": [int(component[0])], "high": [int(component[-1])],
                    "ids": [component.tobytes()], "v": [b"".join(part.column(4).to_pylist())]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, ids_2, v, v_2 = (batch.column(k)[i].as_py() for k in range(4))
                ids, ids_2 = np.frombuffer(ids, np.int64), np.frombuffer(ids_2, np.int64)
                v, v_2 = np.frombuffer(v, np.float64).reshape(len(ids), -1), np.frombuffer(v_2, np.float64).reshape(len(ids_2), -1)
                a, b = spanning_links(ids, ids_2, v @ v_2.T >= THRESHOLD)
                apart = a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[apart]), pa.array(b[apart])], names=["a", "b"])

    order = ["deal", "bucket", "component", "vec_id"]
    blocks = written(dealt.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        block, "deal int, bucket long, block long, low long, high long, ids binary, v binary"), "buckets")
    key = ["deal", "bucket"]
    heads = blocks.select(*key, "block", "low", "high")
    pairs = (heads.join(heads.select(*key, *[F.col(c).alias(f"{c}_2") for c in ("block", "low", "high")]), key)
             .where("block <= block_2 and least(low, low_2) < greatest(high, high_2)").select(*key, "block", "block_2"))
    side = blocks.select(*key, "block", "ids", "v")
    return written(pairs.join(side, [*key, "block"]).join(side.select(*key, *[F.col(c).alias(f"{c}_2") for c in ("block", "ids", "v")]), [*key, "block_2"])
                   .select("ids", "ids_2", "v", "v_2").mapInArrow(compare, _EDGES).distinct(), "between")


def components(vectors: DataFrame) -> DataFrame:
    """The component of every linked vector: id, component."""
    planes, times = deals(vectors, vectors.count())
    compared = links_in_blocks(deal(vectors.withColumn("component", F.col("vec_id")), planes, times))
    groups = connected_components(compared.select(F.explode(F.arrays_zip("a", "b")).alias("e")).select("e.a", "e.b"))
    several = written(compared.groupBy("deal", "bucket").count().where("count > 1").select("deal", "bucket"), "several")
    if several.isEmpty():
        return groups
    groups = written(groups, "groups")
    members = vectors.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))
    between = links_between_blocks(deal(members, planes, times).join(several, ["deal", "bucket"], "left_semi"))
    if between.isEmpty():
        return groups
    return connected_components(between.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def count_links(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """Links of each vector within its component: vec_id, n_links."""
    members = groups.join(vectors, groups["id"] == vectors["vec_id"]).select("component", "vec_id", "v")
    angle = np.arccos(THRESHOLD)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                component, at = np.unique(batch.column(0).to_numpy(), return_inverse=True)
                sums = np.zeros((len(component), len(batch.column(1)[0].as_py()) // 8))
                np.add.at(sums, at, _matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(component), pa.array(list(sums))], names=["component", "s"])

    sums = members.select("component", "v").mapInArrow(total, "component long, s array<double>")
    means = written(sums.select("component", F.posexplode("s")).groupBy("component", "pos").agg(F.sum("col").alias("x"))
             .groupBy("component").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p["x"]).alias("mean")), "means")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                mean = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
                cosine = (_matrix(batch.column(2)) * mean).sum(axis=1) / np.maximum(np.linalg.norm(mean, axis=1), 1e-300)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.arccos(np.clip(cosine, -1, 1)))],
                                                 names=["component", "vec_id", "v", "angle"])

    turned = written(members.join(means, "component").select("component", "vec_id", "v", "mean")
                     .mapInArrow(turn, "component long, vec_id long, v binary, angle double"), "turned")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            component = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(component, prepend=-1 - component[:1]))
            for lo, hi in zip(starts, np.append(starts[1:], len(batch))):
                for a in range(lo, hi, BLOCK):
                    part = batch.slice(a, min(BLOCK, hi - a))
                    angles = part.column(3).to_numpy()
                    yield pa.RecordBatch.from_pydict({
                        "component": [int(component[lo])], "block": [int(part.column(1)[0].as_py())], "low": [angles[0]], "high": [angles[-1]],
                        "ids": [part.column(1).to_numpy().tobytes()], "v": [b"".join(part.column(2).to_pylist())]})

    blocks = written(turned.repartitionByRange("component", "angle", "vec_id").sortWithinPartitions("component", "angle", "vec_id")
                     .mapInArrow(block, "component long, block long, low double, high double, ids binary, v binary"), "blocks")
    heads = blocks.select("component", "block", "low", "high", F.expr("octet_length(ids) div 8").alias("n"))
    other = heads.select("component", *[F.col(c).alias(f"{c}_2") for c in ("block", "low", "high", "n")])
    pairs = heads.join(other, "component")
    apart = (F.greatest(F.col("low_2") - F.col("high"), F.col("low") - F.col("high_2")) > angle + 1e-6)
    sure = F.col("high") + F.col("high_2") < angle - 1e-6
    whole = pairs.where(sure).groupBy("component", "block").agg(F.sum("n_2").alias("all"))
    open_ = pairs.where(~sure & ~apart).select("component", "block", "block_2")
    side = blocks.select("component", "block", "ids", "v")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, one, two = (batch.column(k)[i].as_py() for k in range(3))
                own = np.frombuffer(own, np.int64)
                one, two = (np.frombuffer(x, np.float64).reshape(-1, len(one) // 8 // len(own)) for x in (one, two))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array((one @ two.T >= THRESHOLD).sum(axis=1))], names=["vec_id", "n"])

    compared = (open_.join(side, ["component", "block"])
                .join(side.select("component", F.col("block").alias("block_2"), F.col("v").alias("v_2")), ["component", "block_2"])
                .select("ids", "v", "v_2").mapInArrow(compare, "vec_id long, n long"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), n))], names=["vec_id", "n"])

    settled = side.join(whole, ["component", "block"]).select("ids", "all").mapInArrow(spread, "vec_id long, n long")
    return compared.unionByName(settled).groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links"))


def vector_groups(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least 0.95, and their components.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable by links) and kept
    (vec_id = component_id).  Vectors that are null, zero or hold null or
    non-finite components link with nothing.  Rows that repeat a vec_id count as
    one vector; a null vec_id links with nothing and is kept.  Other columns are
    ignored.
    """
    vectors = written(unit_vectors(embeddings, vector), "vectors")
    groups = written(components(vectors), "components")
    counts = count_links(groups, vectors)
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
            .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all vectors."""
    return vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
