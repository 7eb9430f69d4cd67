"""Reversible removal of lines that many documents repeat.

An exact table holds one reference per line and document, and another the
number of documents of every line.  Sharded cuckoo filters hold the lines that
are repeated often enough to go; unlike Bloom filters they can forget a line
again.  A document's lines are screened by the filters, and only the few that
pass meet the exact counts.  Adding documents adds references, deleting them
takes references away, and lines that fall below the limit come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm import words
from machinewatch.llm.storage import written

MIN_CHARS = 40
MIN_DOCS = 5
KEYS_PER_SHARD = 1 << 18
SCREEN_BYTES = 64 << 20  # the filters are sent to every executor only up to this size
SLOTS = 4

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_REFERENCES = "doc_id long, text_hash long, line int, first boolean, key_a long, key_b long"


@dataclass
class LineIndex:
    """Written tables: references per line and document, counts per line, one filter per shard."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots
        self.mask = len(slots) - 1

    @staticmethod
    def sized(n_keys: int) -> CuckooFilter:
        return CuckooFilter(np.zeros((1 << max(2, (n_keys * 10 // 7 // SLOTS).bit_length()), SLOTS), np.uint16))

    def places(self, key_a: np.ndarray, key_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (key_b & 0xFFFF | 1).astype(np.int64), (key_a >> 8 & self.mask).astype(np.int64)

    def other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mark * 0x5BD1 & self.mask)

    def add(self, key_a: np.ndarray, key_b: np.ndarray) -> bool:
        """Add keys, moving earlier fingerprints to their other bucket at need; False if there is no room."""
        mark, bucket = self.places(key_a, key_b)
        rng = np.random.default_rng(len(mark))
        for _ in range(500):
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = np.cumsum(self.slots[bucket] == 0, axis=1)
            fits = free[:, -1] > rank
            slot = (free == (rank + 1)[:, None]).argmax(axis=1)
            self.slots[bucket[fits], slot[fits]] = mark[fits]
            mark, bucket, rank = mark[~fits], bucket[~fits], rank[~fits]
            if not len(mark):
                return True
            swap = np.flatnonzero(np.diff(bucket, prepend=-1))
            victim = rng.integers(0, SLOTS, len(swap))
            held = self.slots[bucket[swap], victim].astype(np.int64)
            self.slots[bucket[swap], victim] = mark[swap]
            mark[swap] = held
            bucket = self.other(mark, bucket)
        return False

    def remove(self, key_a: np.ndarray, key_b: np.ndarray) -> None:
        """Take one fingerprint of each key away; the keys must have been added."""
        mark, bucket = self.places(key_a, key_b)
        for m, b, o in zip(mark, bucket, self.other(mark, bucket)):
            at = b if (self.slots[b] == m).any() else o
            self.slots[at, (self.slots[at] == m).argmax()] = 0

    def holds(self, key_a: np.ndarray, key_b: np.ndarray) -> np.ndarray:
        mark, bucket = self.places(key_a, key_b)
        return (self.slots[bucket] == mark[:, None]).any(axis=1) | (self.slots[self.other(mark, bucket)] == mark[:, None]).any(axis=1)


def line_keys(buf: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """Row, line number and 128-bit key of each line of at least ``min_chars`` characters.

    A key is the line without white space around it, with A-Z in lower case.
    """
    if not len(buf):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(buf == 10) + 1]))
    starts = starts[starts < len(buf)]  # an empty last line has no key
    row = np.searchsorted(offsets[1:], starts, "right")
    number = np.arange(len(row)) - np.searchsorted(row, row)
    breaks = np.append(np.flatnonzero(buf == 10), len(buf))
    ends = np.minimum(breaks[np.minimum(np.searchsorted(breaks, starts), len(breaks) - 1)], offsets[row + 1])
    solid = np.append(np.flatnonzero(~_SPACE[buf]), len(buf))
    first = solid[np.searchsorted(solid, starts)]
    last = solid[np.searchsorted(solid, ends) - 1] + 1
    characters = np.concatenate([[0], np.cumsum((buf & 0xC0) != 0x80, dtype=np.int64)])
    long_ = (first < ends) & (last > first)
    long_[long_] = characters[last[long_]] - characters[first[long_]] >= min_chars
    first, last, lower = first[long_], last[long_], _LOWER[buf]
    return (row[long_], number[long_], words.span_hashes(lower, first, last).astype(np.int64),
            words.span_hashes(lower, first, last, words.SECOND_PRIME).astype(np.int64))


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per long line: its document, place and key, and whether it is the document's first such line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(2))
            for lo, hi in words.row_slices(offsets):
                at = offsets[lo:hi + 1]
                row, line, key_a, key_b = line_keys(buf[at[0]:at[-1]], at - at[0], min_chars)
                first = np.zeros(len(row), bool)
                order = np.lexsort((line, key_b, key_a, row))
                first[order] = np.diff(row[order], prepend=-1).astype(bool) | np.diff(key_a[order], prepend=0).astype(bool) \
                    | np.diff(key_b[order], prepend=0).astype(bool)
                taken = pa.array(row + lo)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(line.astype(np.int32)),
                     pa.array(first), pa.array(key_a), pa.array(key_b)],
                    names=["doc_id", "text_hash", "line", "first", "key_a", "key_b"])

    return docs.select(F.col("doc_id").cast("long"), _text_hash(), F.col("text").cast("string")).mapInArrow(read, _REFERENCES)


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash")


def _shard(n_shards: int) -> Column:
    return F.pmod(F.col("key_b"), F.lit(n_shards)).cast("int").alias("shard")


def _count(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key_a", "key_b").agg(F.sum(F.col("first").cast("long")).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _filters(counts: DataFrame, min_docs: int) -> tuple[DataFrame, int]:
    often = counts.where(F.col("n_docs") >= min_docs).select("key_a", "key_b")
    n_shards = max(1, -(-often.count() // KEYS_PER_SHARD))

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        a, b, size = keys["key_a"].to_numpy(), keys["key_b"].to_numpy(), len(keys)
        while not (held := CuckooFilter.sized(size)).add(a, b):
            size *= 2
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "mask": [held.mask], "slots": [held.slots.tobytes()]})

    built = often.select("*", _shard(n_shards)).groupBy("shard").applyInPandas(build, "shard int, mask long, slots binary")
    return written(built, "filters"), n_shards


def index_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
    """Index the lines of a first set of documents."""
    refs = written(references(docs, min_chars), "references")
    counts = written(_count(refs), "counts")
    return LineIndex(refs, counts, *_filters(counts, min_docs))


def _changed(index: LineIndex, refs: DataFrame, counts: DataFrame, min_docs: int) -> LineIndex:
    """The new index; filters forget lines that fell below the limit and learn those that reached it."""
    old = index.counts.where(F.col("n_docs") >= min_docs).select("key_a", "key_b", F.lit(-1).alias("step"))
    new = counts.where(F.col("n_docs") >= min_docs).select("key_a", "key_b", F.lit(1).alias("step"))
    steps = (old.unionByName(new).groupBy("key_a", "key_b").agg(F.sum("step").alias("step")).where("step <> 0")
             .select("*", _shard(index.n_shards)))

    def update(filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        if filters.empty:
            held = CuckooFilter.sized(len(changes))
        else:
            held = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], np.uint16).reshape(-1, SLOTS).copy())
        gone, come = changes[changes["step"] < 0], changes[changes["step"] > 0]
        held.remove(gone["key_a"].to_numpy(), gone["key_b"].to_numpy())
        full = not held.add(come["key_a"].to_numpy(), come["key_b"].to_numpy())
        shard = (filters if changes.empty else changes)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "mask": [-1 if full else held.mask], "slots": [held.slots.tobytes()]})

    filters = written(index.filters.groupBy("shard").cogroup(steps.groupBy("shard"))
                      .applyInPandas(update, "shard int, mask long, slots binary"), "filters")
    if filters.where("mask < 0").isEmpty():
        return LineIndex(refs, counts, filters, index.n_shards)
    return LineIndex(refs, counts, *_filters(counts, min_docs))


def add_documents(index: LineIndex, docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index with more documents, whose doc_ids it does not hold yet."""
    refs = written(references(docs, min_chars), "references")
    counts = written(index.counts.unionByName(_count(refs)).groupBy("key_a", "key_b")
                     .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")), "counts")
    return _changed(index, index.references.unionByName(refs), counts, min_docs)


def remove_documents(index: LineIndex, doc_ids: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index as if the documents of column doc_id had never been added."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    keys = written(gone.select("key_a", "key_b").distinct(), "touched")
    refs = written(index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"), "references")
    recounted = _count(refs.join(keys, ["key_a", "key_b"], "left_semi"))
    counts = written(index.counts.join(keys, ["key_a", "key_b"], "left_anti").unionByName(recounted), "counts")
    return _changed(index, refs, counts, min_docs)


def _screened(refs: DataFrame, index: LineIndex) -> DataFrame:
    """References whose line a filter holds; false positives stay for the exact counts."""
    size = index.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
    if size > SCREEN_BYTES:
        return refs
    mark = F.col("key_b").bitwiseAND(0xFFFF).bitwiseOR(1)
    bucket = F.shiftright("key_a", 8).bitwiseAND(F.col("mask"))
    other = bucket.bitwiseXOR((mark * 0x5BD1).bitwiseAND(F.col("mask")))
    bytes_ = F.unhex(F.concat(F.lpad(F.hex(mark.bitwiseAND(255)), 2, "0"), F.lpad(F.hex(F.shiftright(mark, 8)), 2, "0")))
    slot = lambda b, i: F.substring(F.col("slots"), (b * 2 * SLOTS + 2 * i + 1).cast("int"), F.lit(2))
    tests = [slot(b, i) == F.col("_mark") for b in (F.col("_one"), F.col("_two")) for i in range(SLOTS)]
    hit = tests[0]
    for test in tests[1:]:
        hit = hit | test
    return (refs.select("*", _shard(index.n_shards)).join(F.broadcast(index.filters), "shard")
            .withColumns({"_mark": bytes_, "_one": bucket, "_two": other}).where(hit).select(*refs.columns))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS) -> DataFrame:
    """The indexed documents without their repeated lines.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    stays only in the one with the largest doc_id.  Returns doc_id, n_lines
    (before), n_dropped and text.  A null text is one empty line.  Each row is a
    document: repeated rows count and are cleaned alike, and rows with a null
    doc_id count but lose nothing.  Other columns are ignored.
    """
    often = index.counts.where(F.col("n_docs") >= min_docs).select("key_a", "key_b", "last_doc")
    drops = (_screened(index.references, index).join(often, ["key_a", "key_b"]).where("doc_id < last_doc")
             .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("dropped")))
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(F.array_sort(left), lambda i: F.get("lines", i)), "\n")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), _text_hash())
    return (texts.join(drops, ["doc_id", "text_hash"], "left").withColumn("lines", lines)
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text")))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more documents repeat, as counts and a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs, index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
