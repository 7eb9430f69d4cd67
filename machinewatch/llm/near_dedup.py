"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its runs of five words.  Every distinct run
drives Poisson processes over dyadic levels of its count, and each signature
register keeps the first point that falls on it.  Two registers agree with
probability equal to the weighted Jaccard similarity.  Documents that agree on
a band of registers become candidates of their neighbours in the sorted band
and of its first member, so a large group costs a number of pairs linear in
its size.  Candidates are verified on their whole texts.  Where a band still
holds several groups after that, as in a family of texts on one template, all
its members of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm import words
from machinewatch.llm.graph import connected_components, spanning_links
from machinewatch.llm.storage import ids_for_join, written

RUN = 5
SIMILARITY = 0.8
BANDS = 16
COMPARED = 3  # members of a band that the sorted neighbours and the first one pair completely
BLOCK = 256
BLOCK_BYTES = 8 << 20
COLUMNS = 8192
ROWS = 4
REGISTERS = BANDS * ROWS
LEAST_ESTIMATE = 0.5  # six standard errors below the threshold

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15


def word_runs(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of five words; a shorter text is one run of all its words.

    Words are runs of letters and digits in lower case.
    """
    lower = _LOWER[buf]
    accented = np.flatnonzero(buf[:-1] == 0xC3) + 1
    accented = accented[(buf[accented] >= 0x80) & (buf[accented] <= 0x9E) & (buf[accented] != 0x97)]
    lower[accented] += 32
    starts, ends = words.word_spans(buf, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    row = np.searchsorted(offsets[1:], starts, "right")
    hashes = words.span_hashes(lower, starts, ends)
    total = np.zeros(len(row), np.uint64)
    whole = np.zeros(len(row), bool)
    for j in range(RUN):
        same = row[j:] == row[:len(row) - j]
        total[:len(row) - j] += np.where(same, hashes[j:] * np.uint64(2 * j + 0x85EBCA6B), np.uint64(0))
        if j == RUN - 1:
            whole[:len(row) - j] = same
    size = np.bincount(row, minlength=len(offsets) - 1)
    first = np.diff(row, prepend=-1) > 0
    whole |= first & (size[row] < RUN)
    return row[whole], words.mix(total[whole])


def counted(row: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each row with their counts, ordered by row."""
    order = np.lexsort((runs, row))
    row, runs = row[order], runs[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (runs[1:] != runs[:-1])
    at = np.flatnonzero(new)
    return row[at], runs[at], np.diff(np.append(at, len(row)))


def _salt(i: int) -> np.uint64:
    return np.uint64(i * _STEP % (1 << 64))


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((words.mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(row: np.ndarray, runs: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash registers of ``n`` weighted multisets; 0 where a row has no runs.

    Level 0 covers a run's first occurrence, level j the next 2^(j-1) ones, so
    a run costs a number of processes logarithmic in its count.  A point counts
    if its place on the level axis lies below the count.  Points are drawn only
    up to a time by which all registers are likely filled, and further for the
    few rows where one is not.
    """
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    row, run, count = (np.repeat(x, levels) for x in (row, runs, count))
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    keys = words.mix(run + level.astype(np.uint64) * _salt(1))
    weight = np.bincount(row, weights=np.minimum(width, np.maximum(count - low, 0)), minlength=n)
    out = np.zeros((n, REGISTERS), np.uint32)
    todo = weight > 0
    limit = (np.log(REGISTERS) + 4) / np.maximum(weight, 1)
    while todo.any():
        first = np.full(n * REGISTERS, np.inf)
        winner = np.zeros(n * REGISTERS, np.uint32)
        active = np.flatnonzero(todo[row])
        time = np.zeros(len(active))
        places, times, marks = [], [], []
        step = 0
        while len(active):
            key = keys[active] + _salt(4 * step)
            time = time - np.log(_uniform(key)) / (REGISTERS * width[active])
            live = time < limit[row[active]]
            active, time, key = active[live], time[live], key[live]
            valid = low[active] + width[active] * _uniform(key + _salt(1)) < count[active]
            mark = words.mix(key + _salt(2))
            places.append((row[active] * REGISTERS + (mark >> np.uint64(32)) % np.uint64(REGISTERS).astype(np.int64))[valid].astype(np.int64))
            times.append(time[valid])
            marks.append(mark[valid].astype(np.uint32))
            step += 1
        places, times, marks = (np.concatenate(x) for x in (places, times, marks))
        np.minimum.at(first, places, times)
        best = times == first[places]
        winner[places[best]] = marks[best]
        full = np.isfinite(first).reshape(n, -1).all(axis=1) & todo
        out[full] = winner.reshape(n, -1)[full]
        todo &= ~full
        limit *= 2
    return out


_SIGNED = "doc_id long, n_runs long, bag_a long, bag_b long, bands array<long>, registers binary"


def sign(docs: DataFrame) -> DataFrame:
    """Signature, band keys and an order-free 128-bit hash of each document that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(1))
            for lo, hi in words.row_slices(offsets, 2 << 20):
                at, n = offsets[lo:hi + 1], hi - lo
                row, runs = word_runs(buf[at[0]:at[-1]], at - at[0])
                size = np.bincount(row, minlength=n)
                has = np.flatnonzero(size)
                if not len(has):
                    continue
                begins = np.searchsorted(row, has)
                bag_a, bag_b = (np.add.reduceat(words.mix(runs + _salt(i)), begins).astype(np.int64) for i in (1, 2))
                registers = signatures(*counted(row, runs), n)[has]
                salted = registers.astype(np.uint64) * (np.arange(REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(0xC2B2AE3D))
                bands = words.mix(salted.reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(has + lo)), pa.array(size[has]), pa.array(bag_a), pa.array(bag_b),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
                     words.binary_column(registers.astype("<u2").ravel(), np.arange(len(has) + 1) * REGISTERS)],
                    names=["doc_id", "n_runs", "bag_a", "bag_b", "bands", "registers"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SIGNED)


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs a < b of documents that share a band.

    Bands are sorted by key and then by the next band's key, which brings the
    most similar members together.  Each member meets the one before it and the
    first of its band.  The range partitioning splits a band that holds many
    rows; the last row of each partition meets the first of the next.
    """
    rows = signed.select("doc_id", F.posexplode("bands").alias("band", "key"), "bands").select(
        "band", "key", F.element_at("bands", (F.col("band") + 1) % BANDS + 1).alias("next"), "doc_id")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        lead, opening = None, None
        for batch in batches:
            if not len(batch):
                continue
            band, key, doc = (batch.column(i).to_numpy() for i in range(3))
            if last is None:
                opening = (band[0], key[0], doc[0])
                last, lead = opening, doc[0]
            same = np.empty(len(doc), bool)
            same[0] = (band[0], key[0]) == last[:2]
            same[1:] = (band[1:] == band[:-1]) & (key[1:] == key[:-1])
            previous = np.append(last[2], doc[:-1])
            group = np.cumsum(~same)
            leads = np.append(lead, doc[~same])[group]
            last, lead = (band[-1], key[-1], doc[-1]), leads[-1]
            a, b = np.concatenate([previous[same], leads[same]]), np.concatenate([doc[same], doc[same]])
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "part": np.full(len(a), -1), "key": np.zeros(len(a), np.int64)})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"a": [int(last[2]), -1], "b": [-1, int(opening[2])], "part": [part + 1, part],
                                              "key": [int(last[1]), int(opening[1])]})

    found = written(rows.repartitionByRange("band", "key", "next", "doc_id").sortWithinPartitions("band", "key", "next", "doc_id")
                    .select("band", "key", "doc_id").mapInArrow(neighbours, "a long, b long, part long, key long"), "neighbours")
    ends = found.where("part >= 0")
    across = ends.where("b = -1").select("a", "part", "key").join(ends.where("a = -1").select("b", "part", "key"), ["part", "key"])
    return found.where("part < 0").select("a", "b").unionByName(across.select("a", "b")).where("a <> b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def likely_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Candidates whose registers agree often enough to reach the threshold."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (2, 3))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(
                pa.array((one == two).mean(axis=1) >= LEAST_ESTIMATE))

    held = signed.select("doc_id", "registers")
    return (pairs.join(held.select(F.col("doc_id").alias("a"), F.col("registers").alias("one")), "a")
            .join(held.select(F.col("doc_id").alias("b"), F.col("registers").alias("two")), "b")
            .select("a", "b", "one", "two").mapInArrow(agree, "a long, b long"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs whose whole texts reach ``similarity``: shared runs of words, with repeats, over all runs."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [words.text_buffers(batch.column(i)) for i in (2, 3)]
            reach = []
            for lo, hi in words.row_slices(sides[0][1] + sides[1][1]):
                found = [word_runs(buf[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]) for buf, at in sides]
                (row_a, run_a, n_a), (row_b, run_b, n_b) = (counted(*x) for x in found)
                row, run, n = (np.concatenate(x) for x in ((row_a, row_b), (run_a, run_b), (n_a, n_b)))
                order = np.lexsort((run, row))
                row, run, n = row[order], run[order], n[order]
                both = np.flatnonzero((row[1:] == row[:-1]) & (run[1:] == run[:-1]))
                shared = np.bincount(row[both], weights=np.minimum(n[both], n[both + 1]), minlength=hi - lo)
                total = np.bincount(row, weights=n, minlength=hi - lo)
                reach.append((total > 0) & (shared >= similarity * (total - shared) - 1e-9))
            if reach:
                yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(np.concatenate(reach)))

    pairs = written(pairs, "likely")
    needed = ids_for_join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    texts = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .join(needed, "doc_id", "left_semi"), "texts")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("two")), "b")
            .select("a", "b", "one", "two").mapInArrow(verify, "a long, b long"))


def shared_items(one: np.ndarray, size: np.ndarray, two: np.ndarray, size_2: np.ndarray) -> np.ndarray:
    """How many items each set of ``one`` shares with each of ``two``; the sets stand one after another."""
    common = np.intersect1d(one, two)
    shared = np.zeros((len(size), len(size_2)))
    sides = []
    for items, n in ((one, size), (two, size_2)):
        held = np.flatnonzero(np.isin(items, common))
        column = np.searchsorted(common, items[held])
        order = np.argsort(column, kind="stable")
        sides.append((np.repeat(np.arange(len(n)), n)[held][order], column[order], len(n)))
    for lo in range(0, len(common), COLUMNS):
        dense = []
        for row, column, n in sides:
            a, b = np.searchsorted(column, (lo, lo + COLUMNS))
            part = np.zeros((n, min(COLUMNS, len(common) - lo)), np.float32)
            part[row[a:b], column[a:b] - lo] = 1
            dense.append(part)
        shared += dense[0] @ dense[1].T
    return shared


def run_sets(docs: DataFrame) -> DataFrame:
    """The runs of words of each document as 64-bit items, a repeated run as several: doc_id, items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(1))
            for lo, hi in words.row_slices(offsets):
                at = offsets[lo:hi + 1]
                row, runs, count = counted(*word_runs(buf[at[0]:at[-1]], at - at[0]))
                again = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                items = words.mix(np.repeat(runs, count) + again.astype(np.uint64) * _salt(3))
                ends = np.cumsum(np.bincount(np.repeat(row, count), minlength=hi - lo))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([x.tobytes() for x in np.split(items, ends[:-1])], pa.binary())],
                    names=["doc_id", "items"])

    return docs.mapInArrow(run, "doc_id long, items binary")


def links_in_crowded_bands(signed: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """All links that ``links`` and the pairs within shared bands give, as spanning links: a, b."""
    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    rows = (signed.select("doc_id", F.posexplode("bands").alias("band", "key")).join(groups, "doc_id", "left")
            .select("band", "key", F.coalesce("component", "doc_id").alias("component"), "doc_id"))
    key = ["band", "key"]
    crowded = written(rows.groupBy(*key).agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
                      .where((F.col("n") > COMPARED) & (F.col("low") < F.col("high"))).select(*key), "crowded")
    if crowded.isEmpty():
        return links
    members = written(rows.join(crowded, key, "left_semi"), "members")
    needed = ids_for_join(members.select("doc_id").distinct(), "crowded_ids")
    sets = written(run_sets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                            .join(needed, "doc_id", "left_semi")), "items")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            band, hashed, component, doc = (batch.column(i).to_numpy() for i in range(4))
            items = batch.column(4).to_pylist()
            size = np.array([len(x) // 8 for x in items])
            offsets = np.append(0, np.cumsum(size * 8))
            starts = np.flatnonzero(np.append(True, (np.diff(band) != 0) | (hashed[1:] != hashed[:-1])))
            for lo, hi in zip(starts, np.append(starts[1:], len(batch))):
                for a, b in words.row_slices(offsets[lo:hi + 1], BLOCK_BYTES):
                    for at in range(lo + a, lo + b, BLOCK):
                        end = min(at + BLOCK, lo + b)
                        yield pa.RecordBatch.from_pydict({
                            "band": pa.array([band[at]], pa.int32()), "key": [int(hashed[at])], "block": [int(doc[at])],
                            "low": [int(component[at])], "high": [int(component[end - 1])], "ids": [component[at:end].tobytes()],
                            "size": [size[at:end].astype(np.int64).tobytes()], "items": [b"".join(items[at:end])]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, size, ids_2, size_2 = (np.frombuffer(batch.column(k)[i].as_py(), np.int64) for k in (0, 1, 3, 4))
                one, two = (np.frombuffer(batch.column(k)[i].as_py(), np.uint64) for k in (2, 5))
                shared = shared_items(one, size, two, size_2)
                a, b = spanning_links(ids, ids_2, (shared > 0) & (shared >= SIMILARITY * (size[:, None] + size_2 - shared) - 1e-9))
                apart = a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[apart]), pa.array(b[apart])], names=["a", "b"])

    order = [*key, "component", "doc_id"]
    blocks = written(members.join(sets, "doc_id").select(*order, "items").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        block, "band int, key long, block long, low long, high long, ids binary, size binary, items binary"), "blocks")
    heads = blocks.select(*key, "block", "low", "high")
    pairs = (heads.join(heads.select(*key, *[F.col(c).alias(f"{c}_2") for c in ("block", "low", "high")]), key)
             .where("block <= block_2 and least(low, low_2) < greatest(high, high_2)").select(*key, "block", "block_2"))
    held = ["ids", "size", "items"]
    side = blocks.select(*key, "block", *held)
    between = (pairs.join(side, [*key, "block"]).join(side.select(*key, *[F.col(c).alias(f"{c}_2") for c in ("block", *held)]), [*key, "block_2"])
               .select(*held, *[f"{c}_2" for c in held]).mapInArrow(compare, "a long, b long"))
    return links.unionByName(written(between.distinct(), "between"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per input row: doc_id, group_id (the smallest doc_id of the
    group) and kept (doc_id = group_id).  Documents whose runs of words are all
    the same are grouped before any comparison.  A text without words, or null,
    is like no other.  Rows that repeat a doc_id are one document.  Rows with a
    null doc_id are kept, each as its own group.  Other columns are ignored.
    """
    signed = written(sign(docs), "signatures")
    first = written(signed.groupBy("n_runs", "bag_a", "bag_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "bags")
    equal = signed.join(first.where("n > 1"), ["n_runs", "bag_a", "bag_b"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    single = written(signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "distinct")
    links = written(similar_pairs(likely_pairs(candidate_pairs(single), single), docs), "similar")
    links = links_in_crowded_bands(single, links, docs)
    groups = connected_components(links.unionByName(equal)).withColumnRenamed("id", "doc_id")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(groups, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents of the corpus."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
