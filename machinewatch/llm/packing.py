"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``max_tokens`` ids.  Pieces are dealt at
random into blocks of bounded size, and a grouping genetic algorithm packs
every block: whole well-filled sequences of one parent are injected into the
other, duplicates are removed, and displaced pieces go where they fit best.
Several islands evolve each block on different executors, and after every
epoch each island receives the best packing of its neighbour.  A block leaves
at most about one sequence partly filled, whatever the size of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm import words
from machinewatch.llm.storage import written

MAX_TOKENS = 1024
END_ID = 2
PIECES_PER_BLOCK = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PACKING = "sequences int, filled double, sequence array<int>, offset array<int>"


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document's whole text, cut only where it is longer than ``max_tokens``.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length, and ids as little-endian unsigned 32-bit integers.  ``end_id``
    closes each document.  The first piece of a long document may be shorter;
    the others are full.  A null or empty text gives one piece with the end id.
    Rows with null or repeated doc_id are documents like others; columns other
    than doc_id and text are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words.batch_tokenizer(tokenizer)
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(1))
            for lo, hi in words.row_slices(offsets):
                part = offsets[lo:hi + 1]
                ids, ends = encoder.encode(buf[part[0]:part[-1]], part - part[0])
                ids, ends = words.with_end_ids(ids, ends, end_id)
                size = np.diff(ends)
                n_pieces = -(-size // max_tokens)
                row = np.repeat(np.arange(hi - lo), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = size - (n_pieces - 1) * max_tokens
                start = np.where(piece > 0, first[row] + (piece - 1) * max_tokens, 0)
                length = np.where(piece > 0, max_tokens, first[row])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length),
                     words.binary_column(ids, np.append(ends[row] + start, ends[-1]))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


class Packing:
    """One packing of a block: the sequence of every piece."""

    def __init__(self, lengths: np.ndarray, sequence: list[int], capacity: int):
        self.sequence = sequence
        self.fill = np.bincount(sequence, weights=lengths).astype(int) if sequence else np.zeros(0, int)
        used = self.fill > 0
        self.score = (-int(used.sum()), float(((self.fill[used] / capacity) ** 2).mean()) if used.any() else 0.0)


def best_fit(lengths: list[int], order: list[int], sequence: list[int], fill: list[int], capacity: int) -> None:
    """Put the pieces of ``order`` into the fullest sequences they fit, opening new ones at need.

    ``room`` has a bit for every free length that some sequence offers, so the
    best place is its lowest bit at or above the piece's length.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room = 0
    for s, used in enumerate(fill):
        if used < capacity:
            by_room[capacity - used].append(s)
            room |= 1 << (capacity - used)
    for i in order:
        need = lengths[i]
        fits = room >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            s = by_room[free].pop()
            if not by_room[free]:
                room ^= 1 << free
        else:
            free, s = capacity, len(fill)
            fill.append(0)
        sequence[i] = s
        fill[s] += need
        free -= need
        if free:
            by_room[free].append(s)
            room |= 1 << free


def cross(lengths: np.ndarray, a: Packing, b: Packing, capacity: int, rng: np.random.Generator) -> Packing:
    """Inject well-filled sequences of ``a`` into ``b`` and best-fit what they displace."""
    share = rng.uniform(0.3, 0.9)
    full = np.argsort(-(a.fill + rng.uniform(0, capacity * 0.02, len(a.fill))))[:int(share * len(a.fill))]
    of_a, of_b = np.array(a.sequence), np.array(b.sequence)
    chosen = np.zeros(len(a.fill), bool)
    chosen[full] = True
    injected = chosen[of_a]
    broken = np.zeros(len(b.fill), bool)
    broken[of_b[injected]] = True
    kept = ~injected & ~broken[of_b]
    sequence = np.full(len(lengths), -1)
    placed = injected | kept
    _, sequence[placed] = np.unique(np.where(injected, of_a, of_b + len(a.fill))[placed], return_inverse=True)
    fill = np.bincount(sequence[placed], weights=lengths[placed]).astype(int).tolist()
    left = np.flatnonzero(~placed)
    order = left[np.argsort(-lengths[left], kind="stable")]
    out = sequence.tolist()
    best_fit(lengths.tolist(), order.tolist(), out, fill, capacity)
    return Packing(lengths, out, capacity)


def evolve(lengths: np.ndarray, parents: list[list[int]], capacity: int, seed: int) -> Packing:
    """The best packing of one island after an epoch.

    Stops as soon as the number of sequences reaches the total length's lower
    bound, which no packing can beat.
    """
    rng = np.random.default_rng(seed)
    bound = -(-int(lengths.sum()) // capacity)
    population = [Packing(lengths, p, capacity) for p in parents]
    while len(population) < POPULATION and (not population or -max(p.score for p in population)[0] > bound):
        noise = rng.normal(0, 0.02 * capacity * len(population), len(lengths))
        sequence, fill = [0] * len(lengths), []
        best_fit(lengths.tolist(), np.argsort(-(lengths + noise), kind="stable").tolist(), sequence, fill, capacity)
        population.append(Packing(lengths, sequence, capacity))
    population.sort(key=lambda p: p.score, reverse=True)
    for _ in range(GENERATIONS):
        if -population[0].score[0] <= bound or len(population) < 2:
            break
        for _ in range(POPULATION // 2):
            i, j = rng.choice(len(population), 2, replace=False)
            population.append(cross(lengths, population[min(i, j)], population[max(i, j)], capacity, rng))
        population = sorted(population, key=lambda p: p.score, reverse=True)[:POPULATION]
    return population[0]


def _island(capacity: int):
    """A pandas UDF that runs one epoch of one island on a block's piece lengths."""
    def run(lengths: pd.Series, parents: pd.Series, seed: pd.Series) -> pd.DataFrame:
        rows = []
        for length, given, s in zip(lengths, parents, seed):
            length = np.asarray(length, np.int64)
            small = np.flatnonzero(length < capacity)
            own = [np.asarray(p)[small] for p in (given if given is not None else [])]
            best = evolve(length[small], [np.unique(p, return_inverse=True)[1].tolist() for p in own], capacity, int(s))
            sequence = np.zeros(len(length), np.int64)
            sequence[small] = best.sequence
            whole = np.flatnonzero(length >= capacity)
            sequence[whole] = len(best.fill) + np.arange(len(whole))
            order = np.argsort(sequence, kind="stable")
            before = np.cumsum(length[order]) - length[order]
            first = np.concatenate([[True], np.diff(sequence[order]) > 0]) if len(order) else np.zeros(0, bool)
            offset = np.zeros(len(length), np.int64)
            offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
            rows.append((len(np.unique(sequence)), best.score[1], sequence.tolist(), offset.tolist()))
        return pd.DataFrame(rows, columns=["sequences", "filled", "sequence", "offset"])

    return F.pandas_udf(run, _PACKING)


def pack(pieces: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """Give every piece a sequence and its place there.

    ``pieces`` has a column length, between 1 and ``capacity``; its other
    columns are passed through unchanged.  Adds sequence_id (long) and offset
    (long, gapless from 0 in each sequence).  Repeated rows are packed like
    others.  An empty input gives an empty result.
    """
    pieces = written(pieces, "pieces")
    n_blocks = max(1, -(-pieces.count() // PIECES_PER_BLOCK))
    own = pieces.columns
    fields = [F.col(c).alias(f"c{i}") for i, c in enumerate(own)]
    blocks = written(
        pieces.withColumn("_block", F.pmod(F.xxhash64(*own), F.lit(n_blocks)))
        .groupBy("_block").agg(F.collect_list(F.struct(*fields)).alias("members")),
        "blocks")
    length = f"c{own.index('length')}"
    island = _island(capacity)
    lengths = F.transform("members", lambda m: m[length].cast("int"))
    tasks = blocks.select("_block", lengths.alias("lengths"),
                          F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    elites = tasks.withColumn("parents", F.lit(None).cast("array<array<int>>"))
    for epoch in range(EPOCHS):
        seed = F.xxhash64("_block", "island", F.lit(epoch)).bitwiseAND(F.lit(2**31 - 1))
        elites = written(elites.repartition(n_blocks * ISLANDS, "_block", "island")
                         .select("_block", "island", island("lengths", "parents", seed).alias("best")), "elites")
        ring = elites.select("_block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best.sequence").alias("s"))
        both = ring.unionByName(elites.select("_block", "island", F.col("best.sequence").alias("s")))
        elites_in = both.groupBy("_block", "island").agg(F.collect_list("s").alias("parents"))
        if epoch + 1 < EPOCHS:
            elites = tasks.join(elites_in, ["_block", "island"])
    best = elites.groupBy("_block").agg(
        F.min_by("best", F.struct("best.sequences", -F.col("best.filled"), "island")).alias("best"))
    placed = blocks.join(best, "_block").select(
        "_block", F.explode(F.arrays_zip("members", "best.sequence", "best.offset")).alias("p"))
    return placed.select(*[F.col(f"p.members.c{i}").alias(c) for i, c in enumerate(own)],
                         (F.col("_block") * (1 << 20) + F.col("p.sequence")).alias("sequence_id"),
                         F.col("p.offset").cast("long").alias("offset"))


def pack_corpus(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of all documents with a checksum of their ids, packed."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
