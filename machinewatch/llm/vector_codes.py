"""Product quantisation of embeddings, with nearest entries found in a GNAT.

A vector of whole numbers is cut into equal parts, and each part is replaced
by the index of the nearest entry of that part's codebook.  The entries of a
codebook form a geometric near-neighbour access tree: every node has split
points, every other entry belongs to its nearest one, and for each pair of
split points the node knows how near and how far the second one's entries lie
from the first.  A query's distances to the split points then rule out whole
subtrees.

A subtree goes only when it is certainly farther than the best entry so far:
ranges and distances are widened for rounding, and equal distances keep a
subtree, since a lower index may wait in it.  What decides are squared
distances in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm.storage import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_SPLITS = 12
_LEAF = 24
_ROWS = 1 << 14
_WIDER = 1e-9
BROADCAST_LABELS = 1_000_000


@dataclass
class Node:
    """Split points of one tree node; ``near`` and ``far`` bound, for points i and j, i's distance to j's entries."""

    entries: np.ndarray
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    children: list["Node | None"] | None = None


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers.

    Takes one product in doubles where every sum fits in their 53 bits, and
    64-bit integers otherwise.
    """
    largest = max((int(np.abs(x).max()) if x.size else 0) for x in (a, b))
    if 4 * largest * largest * a.shape[1] < 1 << 53:
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)).astype(np.int64)
    out = np.zeros((len(a), len(b)), np.int64)
    for column in range(a.shape[1]):
        step = a[:, None, column] - b[None, :, column]
        out += step * step
    return out


def grow(codebook: np.ndarray, entries: np.ndarray | None = None) -> Node:
    """The tree over some entries of a codebook."""
    entries = np.arange(len(codebook)) if entries is None else entries
    if len(entries) <= _LEAF:
        return Node(entries)
    points = [0]
    apart = squared_distances(codebook[entries], codebook[entries[:1]])[:, 0]
    while len(points) < _SPLITS and apart.max() > 0:  # each next point is the one farthest from those chosen
        points.append(int(apart.argmax()))
        apart = np.minimum(apart, squared_distances(codebook[entries], codebook[entries[points[-1:]]])[:, 0])
    if len(points) == 1:
        return Node(entries)
    distance = np.sqrt(squared_distances(codebook[entries[points]], codebook[entries]).astype(np.float64))
    owner = distance.argmin(axis=0)
    owner[points] = np.arange(len(points))
    near, far, children = np.zeros((len(points),) * 2), np.zeros((len(points),) * 2), []
    for j in range(len(points)):
        rest = np.setdiff1d(np.flatnonzero(owner == j), points)
        children.append(grow(codebook, entries[rest]) if len(rest) else None)
        if len(rest):
            near[:, j] = distance[:, rest].min(axis=1) * (1 - _WIDER)
            far[:, j] = distance[:, rest].max(axis=1) * (1 + _WIDER)
    return Node(entries[points], near, far, children)


def nearest(codebook: np.ndarray, tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each query's nearest entry; ties go to the lower index."""
    index = np.full(len(queries), len(codebook), np.int64)
    error = np.full(len(queries), np.iinfo(np.int64).max)
    todo = [(tree, np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        node, rows, least = todo.pop()
        rows = rows[least <= np.sqrt(error[rows].astype(np.float64)) * (1 + _WIDER)]
        if not len(rows):
            continue
        squares = squared_distances(queries[rows], codebook[node.entries])
        low = squares.min(axis=1)
        first = np.where(squares == low[:, None], node.entries[None, :], len(codebook)).min(axis=1)
        better = (low < error[rows]) | (low == error[rows]) & (first < index[rows])
        index[rows[better]], error[rows[better]] = first[better], low[better]
        if node.children is None:
            continue
        away = np.sqrt(squares.astype(np.float64))
        for j in np.argsort([-len(c.entries) if c else 0 for c in node.children]):
            if node.children[j] is not None:
                bound = np.maximum(away * (1 - _WIDER) - node.far[:, j], node.near[:, j] - away * (1 + _WIDER)).max(axis=1)
                todo.append((node.children[j], rows, np.maximum(bound, 0)))
    return index, error


def _whole(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a vector column, and their vectors in whole numbers, one row per vector and part."""
    width = -(-size // PARTS)
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = np.diff(lists.offsets.to_numpy())
    usable = (lengths == size) & lists.is_valid().to_numpy(zero_copy_only=False)
    at = lists.offsets.to_numpy()[:-1][usable]
    values = lists.values.to_numpy(zero_copy_only=False)
    if not len(at) or not size:
        return np.zeros(0, np.int64), np.zeros((0, PARTS, max(width, 1)), np.int64)
    vectors = values[at[:, None] + np.arange(size)]
    finite = np.isfinite(vectors).all(axis=1)
    limit = float(1 << ((62 - max(width - 1, 1).bit_length()) // 2 - 1))  # squared distances stay below 2^63
    out = np.zeros((int(finite.sum()), PARTS * width), np.int64)
    out[:, :size] = np.clip(np.floor(vectors[finite] * SCALE), -limit, limit)
    return np.flatnonzero(usable)[finite], out.reshape(-1, PARTS, width)


def _usable(vectors: DataFrame) -> DataFrame:
    x = F.col("embedding")
    return vectors.where(x.isNotNull() & F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)))


def _sums(vectors: DataFrame, codebooks: np.ndarray, size: int) -> DataFrame:
    """Per part and entry: how many parts are nearest to it, and their sum."""
    width = codebooks.shape[2]
    trees = [grow(book) for book in codebooks]
    names = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(codebooks.shape[:2], np.int64)
        total = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for lo in range(0, len(batch), _ROWS):
                _, parts = _whole(batch.column(0).slice(lo, _ROWS), size)
                for p, tree in enumerate(trees):
                    index, _ = nearest(codebooks[p], tree, parts[:, p])
                    count[p] += np.bincount(index, minlength=len(codebooks[p]))
                    np.add.at(total[p], index, parts[:, p])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                          *[pa.array(total[part, entry, i]) for i in range(width)]], names=["part", "entry", "n", *names])

    schema = "part long, entry long, n long, " + ", ".join(f"{c} long" for c in names)
    return vectors.select("embedding").mapInArrow(add, schema).groupBy("part", "entry").agg(
        F.sum("n"), *[F.sum(c) for c in names])


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> tuple[np.ndarray, int]:
    """Codebooks (part, entry, component), learnt from all usable vectors, and the vectors' length.

    They start as the vectors with the smallest vec_ids.  In each round every
    vector's parts go to their nearest entries, which then become the means of
    their parts, rounded down.  Only the sums of the parts reach the driver.
    """
    start = _usable(vectors).where("vec_id is not null").orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()
    if not start:
        return np.zeros((PARTS, 0, 1), np.int64), 0
    size = len(start[0][0])
    _, parts = _whole(pa.array([r[0] for r in start], pa.list_(pa.float64())), size)
    codebooks = np.ascontiguousarray(parts.transpose(1, 0, 2))
    for _ in range(rounds if size else 0):
        for part, entry, n, *total in _sums(vectors, codebooks, size).collect():
            codebooks[part, entry] = [t // n for t in total]
    return codebooks, size


def encode(vectors: DataFrame, codebooks: np.ndarray, size: int) -> DataFrame:
    """Code and error of every usable vector: vec_id, label, code, error."""
    trees = [grow(book) for book in codebooks]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), _ROWS):
                part_of = batch.slice(lo, _ROWS)
                rows, parts = _whole(part_of.column(2), size)
                found = [nearest(codebooks[p], tree, parts[:, p]) for p, tree in enumerate(trees)]
                digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                kept = part_of.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([
                    kept.column(0), kept.column(1), pa.array([d.tobytes().hex() for d in digits], pa.string()),
                    pa.array(sum(error for _, error in found)),
                ], names=["vec_id", "label", "code", "error"])

    schema = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return vectors.select("vec_id", "label", "embedding").mapInArrow(assign, schema)


def codebooks_digest(codebooks: np.ndarray, size: int) -> str:
    """sha256 of all entries' components as decimal text, by part, entry and place."""
    width = max(1, -(-size // PARTS))
    real = np.arange(PARTS * width).reshape(PARTS, 1, width) < size
    return hashlib.sha256(",".join(map(str, codebooks[np.broadcast_to(real, codebooks.shape)].tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Code of every vector in columns vec_id, embedding and label.

    Returns vec_id, code, error, label_error (the errors of all vectors with the
    same label; null labels count as one) and codebooks_sha256.  Vectors that
    are null or hold null or non-finite components are left out, and so are
    those of another length than the one with the smallest vec_id.  A length
    that four does not divide is filled up with zeros.  Components so large
    that squared distances would not fit in 64 bits (beyond 200,000 for parts
    of 16) count as the largest that do.  Repeated rows are coded each.  No
    usable vectors give no rows; other columns are ignored.
    """
    codebooks, size = learn_codebooks(vectors)
    if not size:
        return vectors.select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
                              F.lit("").alias("codebooks_sha256")).where("false")
    coded = written(encode(vectors, codebooks, size), "vector_codes")
    totals = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label"), "label_errors")
    totals = F.broadcast(totals) if totals.count() <= BROADCAST_LABELS else totals
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks, size)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings of a folder."""
    return compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
