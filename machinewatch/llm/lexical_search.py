"""Ranked lexical search from the documents' side.

The items are the queries, and there are far fewer of them than documents.
So the index is built over the items' terms and sent to every task, and the
documents stream through it: each one's term counts meet the postings of the
items, and every task keeps a bounded heap of the best documents per item.
The heaps of all tasks are merged at the end.  No document text is shuffled.

Items whose texts together exceed ``BLOCK_CHARS`` are searched block by
block, so the index that a task holds is bounded whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machinewatch.llm import words
from machinewatch.llm.storage import written

BLOCK_CHARS = 4_000_000
_CELLS = 1 << 21
_RANKS = "item_number int, doc_id long, score long"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z


@dataclass
class ItemIndex:
    """Postings of the items' terms: for term t the items ``item[first[t]:first[t + 1]]`` and their counts."""

    table: words.HashTable
    check: np.ndarray
    first: np.ndarray
    item: np.ndarray
    count: np.ndarray
    n_items: int


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of the texts, their row offsets, and start, end and row of every term."""
    buf, offsets = words.text_buffers(column)
    starts, ends = words.word_spans(buf, offsets)
    return _FOLD[buf], offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = words.span_hashes(buf, starts, ends)
    found[found == 0] = 1
    return found


def _pair_counts(rows: np.ndarray, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of row and value, and how often each occurs."""
    pairs, counts = np.unique(rows.astype(np.int64) * width + values, return_counts=True)
    return pairs // width, pairs % width, counts


def index_items(texts: list[str | None]) -> ItemIndex:
    """The inverted index of some items."""
    buf, _, starts, ends, items = _terms(pa.array(texts, pa.string()))
    hashes, at, term = np.unique(_hashes(buf, starts, ends), return_index=True, return_inverse=True)
    table = words.HashTable(max(10, (2 * len(hashes)).bit_length()))
    table.add(hashes, np.arange(len(hashes), dtype=np.int32))
    term, item, count = _pair_counts(term, items, max(1, len(texts)))
    return ItemIndex(table, words.span_hashes(buf, starts, ends, words.SECOND_PRIME)[at],
                     np.searchsorted(term, np.arange(len(hashes) + 1)), item, count, len(texts))


def _term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Each document's number of terms, and its counts of the items' terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(index.check)
        for batch in batches:
            _, offsets = words.text_buffers(batch.column(1))
            for lo, hi in words.row_slices(offsets):
                buf, _, starts, ends, rows = _terms(batch.column(1).slice(lo, hi - lo))
                found = index.table.find(_hashes(buf, starts, ends))
                hit = np.flatnonzero(found >= 0)
                same = words.span_hashes(buf, starts[hit], ends[hit], words.SECOND_PRIME) == index.check[found[hit]]
                hit = hit[same]
                row, term, count = _pair_counts(rows[hit], found[hit], max(1, width))
                at = np.searchsorted(row, np.arange(hi - lo + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.array(np.bincount(rows, minlength=hi - lo)),
                    words.binary_column(term.astype(np.uint32), at), words.binary_column(count.astype(np.uint32), at),
                ], names=["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms binary, counts binary")


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each of the items' terms occurs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column(0))[0], minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "df"])

    found = np.zeros(n_terms, np.int64)
    for term, df in counted.select("terms").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        found[term] = df
    return found


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of a binary column one after another, and the row of each."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint32, (at[-1] - at[0]) // 4, at[0]) if at[-1] > at[0] else np.zeros(0, np.uint32)
    return values.astype(np.int64), np.repeat(np.arange(len(column)), np.diff(at) // 4)


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best documents of every item, equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[keep], doc[keep], score[keep]


def _heaps(counted: DataFrame, index: ItemIndex, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """For every task, its best ``k`` documents per item."""
    postings = np.diff(index.first)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(index.n_items, np.int64)
        step = max(1, _CELLS // index.n_items)
        for whole in batches:
            for lo in range(0, len(whole), step):
                batch = whole.slice(lo, step)
                docs, n = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
                (term, row), (tf, _) = _joined(batch.column(2)), _joined(batch.column(3))
                m = 75 + 25 * n * n_docs // n_terms
                part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
                scores = np.zeros((len(batch), index.n_items), np.int64)
                for a in range(0, len(term), _CELLS // 8):
                    t = term[a:a + _CELLS // 8]
                    size = postings[t]
                    at = np.repeat(index.first[t] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    cell = np.repeat(row[a:a + len(t)] * index.n_items, size) + index.item[at]
                    np.add.at(scores.reshape(-1), cell, np.repeat(part[a:a + len(t)], size) * index.count[at])
                if len(batch) > k:
                    least = np.maximum(least, np.partition(scores, len(batch) - k, axis=0)[len(batch) - k])
                r, i = np.nonzero(scores >= least)
                heap = _best(*(np.concatenate(x) for x in zip(heap, (i, docs[r], scores[r, i]))), k)
                full = np.flatnonzero(np.bincount(heap[0], minlength=index.n_items) >= k)
                least[full] = np.maximum(least[full], heap[2][np.searchsorted(heap[0], full, "right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(heap[0].astype(np.int32)), pa.array(heap[1]), pa.array(heap[2])],
                                         names=["item_number", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(stream, _RANKS)


def _merged(heaps: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all heaps, first within groups of tasks, so that no task reads all heaps of an item."""
    order = [F.desc("score"), F.asc("doc_id")]
    some = heaps.withColumn("part", F.spark_partition_id() % 64)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_number", "part").orderBy(*order))).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item_number").orderBy(*order))).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` documents that fit each item best: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters outside ASCII, with only
    A-Z folded.  The score is a BM25 in whole numbers, so it is the same on
    every machine; it is above 0 in every row, and equal scores rank by
    ascending doc_id.  A null text has no terms, and a document without a
    doc_id counts in the statistics but is not ranked.  Items that repeat one
    another in id and text are searched once; equal ids with different texts
    are ranked apart.  No documents or no items give no rows, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    items = written(items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).distinct(), "items")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    results = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        if not block:
            continue
        index = index_items([r.text for r in block])
        counted = written(_term_counts(docs, index), "term_counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_terms:
            continue
        df = _document_frequencies(counted, len(index.check))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        ranks = written(_merged(_heaps(counted, index, weights, n_docs, n_terms, k), k), "ranks")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)],
                                      T.StructType([T.StructField("item_number", T.IntegerType()), items.schema["item_id"]]))
        results.append(ranks.join(F.broadcast(names), "item_number").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    return reduce(DataFrame.unionByName, results)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, among all documents."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


RANKS_SQL = """
WITH folded AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT item_id, term, count(*) AS times FROM (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM benchmark) GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM folded GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM folded WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT AS w
  FROM (SELECT term, count(*) AS df FROM counts GROUP BY term), totals),
scores AS (
  SELECT item_id, doc_id,
         sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
