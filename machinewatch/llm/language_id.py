"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  A trigram is the product of its
letters' vectors, each rotated by its place; a text is the sum of its
trigrams, and a language the sum of its texts.  A document gets the language
whose profile has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machinewatch.llm import words

DIMENSIONS = 1024
DOCS_PER_LANGUAGE = 15_000
UNKNOWN = "und"
_SLICE = 1 << 19
_ROWS, _TRIGRAMS = 1024, 4096  # of one matrix product


@dataclass
class Profiles:
    """Unit profile vectors, one row per language."""

    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    letters = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            letters[code] = ord(letter.lower()[0])
    return letters


def letter_signs(letters: np.ndarray) -> np.ndarray:
    """The vector of signs of each letter, the same on every machine."""
    numbers = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(words.mix(numbers + np.uint64(1)).astype("<u8").view(np.uint8), axis=1)
    return 2 * bits.astype(np.int8) - 1


def text_vectors(buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigram vectors of the rows' whole texts, of length 1, or 0 for a text without letters.

    Counts of trigrams are multiplied with the trigrams' vectors block by
    block, so memory does not depend on how short or how different the texts are.
    """
    n = len(offsets) - 1
    points = np.frombuffer(buf.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((buf & 0xC0) != 0x80)])[offsets]
    letters = np.insert(_lower_letters()[points], starts[:-1], 0)  # a gap before every text
    rows = np.repeat(np.arange(n), np.diff(starts) + 1)
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    keep[:1] = True
    letters, rows = np.append(letters[keep], 0), rows[keep]
    seen = np.bincount(letters) > 0
    present = np.flatnonzero(seen)
    k = len(present)
    dense = (np.cumsum(seen) - 1)[letters]
    grams = (dense[:-2] * k + dense[1:-1]) * k + dense[2:]
    real = letters[1:-1] != 0
    grams, rows = grams[real], rows[1:][real]
    if k**3 <= 1 << 22:
        seen = np.bincount(grams, minlength=k**3) > 0
        codes, column = np.flatnonzero(seen), (np.cumsum(seen) - 1)[grams]
    else:
        codes, column = np.unique(grams, return_inverse=True)
    signs = letter_signs(present)
    first, second = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)
    vectors = np.zeros((n, DIMENSIONS), np.float32)
    for c in range(0, len(codes), _TRIGRAMS):
        some = codes[c:c + _TRIGRAMS]
        bound = (first[some // k**2] * second[some // k % k] * signs[some % k]).astype(np.float32)
        inside = (column >= c) & (column < c + _TRIGRAMS) if len(codes) > _TRIGRAMS else slice(None)
        of, at = rows[inside], column[inside] - c
        cuts = np.searchsorted(of, np.arange(0, n + _ROWS, _ROWS))
        for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            height = min(_ROWS, n - i * _ROWS)
            counts = np.bincount((of[lo:hi] - i * _ROWS) * len(some) + at[lo:hi], minlength=height * len(some))
            vectors[i * _ROWS:i * _ROWS + height] += counts.reshape(height, -1).astype(np.float32) @ bound
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.where(length > 0, length, 1)
    return vectors


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with a bounded number of bytes and of rows."""
    for lo, hi in words.row_slices(offsets, _SLICE):
        for a in range(lo, hi, 8 * _ROWS):
            yield a, min(hi, a + 8 * _ROWS)


def learn_profiles(docs: DataFrame, max_docs: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages in column lang, from the whole texts of labelled rows.

    Learns from all labelled rows of a language, or from about ``max_docs`` of
    them chosen by a hash of doc_id, so rare languages keep theirs.  Every text
    counts alike, whatever its length.  Rows with a null lang or text teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = [(r.lang, max_docs / r["count"]) for r in labelled.groupBy("lang").count().collect()]
    if any(share < 1 for _, share in shares):
        share = F.create_map(*[F.lit(x) for pair in shares for x in pair])[F.col("lang")]
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52) < share)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(0))
            names = np.array(batch.column(1).to_pylist(), object)
            for lo, hi in _slices(offsets):
                at = offsets[lo:hi + 1]
                vectors = text_vectors(buf[at[0]:at[-1]], at - at[0])
                for name in set(names[lo:hi]):
                    sums[name] = sums.get(name, 0) + vectors[names[lo:hi] == name].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    parts = labelled.select("text", "lang").mapInArrow(bundle, "lang string, vector array<double>")
    totals = (parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("v")).orderBy("lang").collect())
    vectors = np.array([[x.v for x in r.v] for r in totals], np.float32).reshape(len(totals), DIMENSIONS)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r.lang for r in totals], vectors / np.where(length > 0, length, 1))


def identify(docs: DataFrame, profiles: Profiles, carry: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score to each document, judged by its whole text alone.

    ``score`` is the cosine with the best profile, at least 0.  A text that is
    null or has no letter, or an empty set of profiles, gives ``und`` and 0; on
    a tie the language first in the alphabet wins.  ``carry`` names the columns
    to return besides (all by default); earlier columns lang_pred and score are
    replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]
    schema = T.StructType([docs.schema[c] for c in carry])
    schema = schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN], object)
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(0))
            found, scores = [], []
            for lo, hi in _slices(offsets):
                at = offsets[lo:hi + 1]
                vectors = text_vectors(buf[at[0]:at[-1]], at - at[0])
                known = vectors.any(axis=1) & (len(profiles.languages) > 0)
                cosine = vectors @ profiles.vectors.T if profiles.languages else np.zeros((hi - lo, 1))
                found.append(np.where(known, cosine.argmax(axis=1), len(names) - 1))
                scores.append(np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0))
            found, scores = (np.concatenate(x) if x else np.zeros(0, int) for x in (found, scores))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names[found], pa.string()), pa.array(scores.astype(np.float64))],
                names=[*carry, "lang_pred", "score"])

    text = F.col("text").cast("string").alias("_text")
    return docs.select(text, *[F.col(c) for c in carry]).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to test the profiles."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learnt from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    return identify(docs, learn_profiles(docs.where("not held_out")), carry=["doc_id", "held_out"])
