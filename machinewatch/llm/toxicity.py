"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Few documents are labelled, and a missing label says nothing.  So the
classifiers see two sets: confirmed toxic texts, and unlabelled ones, of which
an estimated share (the class prior) is toxic as well.  Their risk estimator
subtracts that share from the loss of the unlabelled set.  Where the
difference would fall below zero, which a true risk cannot, the step is
reversed, as the model has begun to memorise (non-negative positive-unlabelled
learning).

Several linear classifiers are trained, each in its own task and on its own
sample, and their average judges every document by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machinewatch.llm import words
from machinewatch.llm.storage import written

SAMPLE = 4_000
MEMBERS = 4
FEATURES = 1_000
STEPS = 400
_STEMS = (4, 5, 6, 7)
_SLICE = 1 << 20
_TAGS = np.random.default_rng(11).integers(1, 1 << 62, 16, dtype=np.uint64)


@dataclass
class Classifier:
    """Weights by feature key (ascending), and the weight of every text."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, and rows and keys of the features present, for slices of a text column.

    Features are a text's words, the beginnings of its words (4 to 7 bytes), and
    the beginnings that two or more of its different words share.  ``wanted``,
    ascending keys, leaves out all others early.
    """
    column = pc.utf8_lower(column.cast(pa.large_string()))
    _, offsets = words.text_buffers(column)
    table = None
    if wanted is not None and len(wanted):
        table = words.HashTable(max(12, (4 * len(wanted)).bit_length()))
        table.add(wanted, np.arange(len(wanted), dtype=np.int32))
    for lo, hi in words.row_slices(offsets, _SLICE):
        buf, at = words.text_buffers(column.slice(lo, hi - lo))
        starts, ends = words.word_spans(buf, at)
        rows = np.searchsorted(at, starts, "right") - 1
        word = words.span_hashes(buf, starts, ends)
        head = np.lib.stride_tricks.sliding_window_view(np.concatenate([buf, np.zeros(8, np.uint8)]), 8)[starts]
        head = np.ascontiguousarray(head).view("<u8")[:, 0]
        found_rows, found_keys = [], []
        for length, tag in zip((0, *_STEMS), _TAGS):
            long = ends - starts > length
            key = words.mix(head[long] & np.uint64((1 << 8 * length) - 1) ^ tag) if length else word | np.uint64(1)
            key[key == 0] = 1
            row, of = rows[long], word[long]
            levels = [key] if not length else [key, words.mix(key ^ _TAGS[-1])]
            for level, keys in enumerate(levels):
                hit = np.arange(len(keys)) if wanted is None else np.flatnonzero(table.find(keys) >= 0) if table else []
                if level:  # one key for every further word with this beginning
                    order = hit[np.lexsort((of[hit], keys[hit], row[hit]))] if len(hit) else np.zeros(0, np.int64)
                    same = (keys[order][1:] == keys[order][:-1]) & (row[order][1:] == row[order][:-1])
                    hit = order[1:][same & (of[order][1:] != of[order][:-1])]
                found_rows.append(row[hit])
                found_keys.append(keys[hit])
        row, key = np.concatenate(found_rows), np.concatenate(found_keys)
        order = np.lexsort((key, row))
        row, key = row[order], key[order]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
        yield lo, hi, row[first], key[first]


def _softplus_slope(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, decay: float = 2e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of the two sets under the logistic loss."""
    w = np.zeros(toxic.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    sets = [np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (toxic, unlabelled)]
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        on_toxic, on_rest = (x @ w for x in sets)
        as_toxic = -prior * (_softplus_slope(-on_toxic) @ sets[0]) / len(toxic)
        as_clean = _softplus_slope(on_rest) @ sets[1] / len(unlabelled) - prior * (_softplus_slope(on_toxic) @ sets[0]) / len(toxic)
        clean_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_toxic).mean()
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _telling(rows: list[np.ndarray], keys: list[np.ndarray], toxic: np.ndarray, limit: int) -> np.ndarray:
    """The features whose share of toxic texts exceeds that of unlabelled texts most clearly."""
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    found, of = np.unique(keys, return_inverse=True)
    p = np.bincount(of, weights=toxic[rows], minlength=len(found))
    u = np.bincount(of, minlength=len(found)) - p
    n_p, n_u = toxic.sum(), (~toxic).sum()
    share = (p + u + 1) / (n_p + n_u + 2)
    clear = (p / n_p - u / n_u) / np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    clear[p < 2] = 0
    return np.sort(found[np.argsort(-clear, kind="stable")[:limit]][: int((clear > 4).sum())])


def _train(group: pd.DataFrame, prior: float, limit: int) -> tuple[np.ndarray, np.ndarray, float]:
    toxic = group["toxic"].to_numpy(bool)
    texts = pa.array(group["text"], pa.large_string())
    parts = [(lo + row, key) for lo, _, row, key in _features(texts)]
    keys = _telling([r for r, _ in parts], [k for _, k in parts], toxic, limit)
    x = np.zeros((len(group), len(keys)), np.float32)
    for row, key in parts:
        column = np.searchsorted(keys, key)
        hit = np.flatnonzero(column < len(keys))
        hit = hit[keys[column[hit]] == key[hit]]
        x[row[hit], column[hit]] = 1
    weights, bias = fit(x[toxic], x[~toxic], prior)
    return keys, weights, bias


def learn(docs: DataFrame, toxic: DataFrame, prior: float, sample: int = SAMPLE, members: int = MEMBERS, limit: int = FEATURES) -> Classifier:
    """The average of ``members`` classifiers.

    ``toxic`` holds the doc_ids of the confirmed toxic documents; all others
    count as unlabelled.  Each member learns from up to about ``sample``
    documents of either kind, chosen by a hash of doc_id of its own, so its task
    holds no more, whatever the number of documents.  They are drawn by doc_id
    alone, and only the texts of those drawn are read.  Without documents of
    both kinds nothing is learnt, and every text scores the prior.
    """
    known = toxic.select("doc_id").distinct().withColumn("toxic", F.lit(True))
    ids = written(docs.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id", "left")
                  .select("doc_id", F.coalesce("toxic", F.lit(False)).alias("toxic")), "examples")
    sizes = {r.toxic: r["count"] for r in ids.groupBy("toxic").count().collect()}
    prior = min(max(prior, 1e-4), 0.9)
    empty = Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if len(sizes) < 2:
        return empty
    share = F.when(F.col("toxic"), sample / sizes[True]).otherwise(sample / sizes[False])
    members_of = F.filter(F.sequence(F.lit(0), F.lit(members - 1)),
                          lambda m: F.pmod(F.xxhash64("doc_id", m), F.lit(1 << 52)) / float(1 << 52) < share)
    drawn = written(ids.withColumn("members", members_of).where("size(members) > 0"), "drawn")
    groups = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select(
        "text", "toxic", F.explode("members").alias("member"))

    def train(group: pd.DataFrame) -> pd.DataFrame:
        if group["toxic"].nunique() < 2:
            return pd.DataFrame({"keys": [], "weights": [], "bias": []})
        keys, weights, bias = _train(group, prior, limit)
        return pd.DataFrame({"keys": [keys.view(np.int64)], "weights": [weights], "bias": [bias]})

    trained = groups.groupBy("member").applyInPandas(train, "keys array<long>, weights array<double>, bias double").collect()
    if not trained:
        return empty
    keys, at = np.unique(np.concatenate([np.array(t["keys"], np.int64) for t in trained]).view(np.uint64), return_inverse=True)
    weights = np.bincount(at, weights=np.concatenate([t["weights"] for t in trained]), minlength=len(keys)) / len(trained)
    return Classifier(keys, weights, float(np.mean([t["bias"] for t in trained])))


def score(docs: DataFrame, classifier: Classifier, carry: list[str] | None = None) -> DataFrame:
    """Add to each document the probability that it is toxic (score), and whether it reaches one half (predicted).

    A null or empty text scores like one without any telling word.  ``carry``
    names the columns to return besides (all by default); earlier columns score
    and predicted are replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("score", "predicted")]
    schema = T.StructType([docs.schema[c] for c in carry]).add("score", "double").add("predicted", "integer")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.full(len(batch), classifier.bias)
            for lo, hi, row, key in _features(batch.column(0), classifier.keys):
                margin[lo:hi] += np.bincount(row, weights=classifier.weights[np.searchsorted(classifier.keys, key)], minlength=hi - lo)
            found = _softplus_slope(margin)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                             names=[*carry, "score", "predicted"])

    return docs.select(F.col("text").cast("string").alias("_text"), *[F.col(c) for c in carry]).mapInArrow(judge, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training to test the classifiers."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them.

    The prior is the toxic share of the labelled documents in that part.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    learnt = learn(docs.where("not held_out"), labels.where("toxic = 1"), prior)
    return score(docs, learnt, carry=["doc_id", "held_out"])
