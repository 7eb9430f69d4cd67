"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A file holds segments of whole documents in ascending doc_id order.  The ids
of a segment lie in one array of the narrowest fitting width.  Boundaries and
document ids are Elias-Fano coded: each takes about two bits more than its low
part, and sampled select positions return any one of them without unpacking
the rest.  Segments are rows of Parquet files, so Spark's commit protocol
leaves only whole files when an executor is lost, and any Parquet reader on
any store can open them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from machinewatch.llm import words
from machinewatch.session import new_run_path

END_ID = 2
SAMPLE = 256

_SEGMENTS = ("part int, first_token long, n_docs int, n_tokens long, width int, "
             "first_doc_id long, doc_ids binary, bounds binary, ids binary")
_DOCUMENTS = "doc_id long, part int, start long, ids binary"


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, n_samples = np.frombuffer(data, np.uint32, 3).tolist()
        at = 12 + 4 * n_samples
        self.samples = np.frombuffer(data, np.uint32, n_samples, 12)
        n_low = -(-self.n * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, n_low, at)
        self.high = np.frombuffer(data, np.uint8, -1, at + n_low)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        samples = ones[::SAMPLE].astype(np.uint32)
        head = np.array([n, low_bits, len(samples)], np.uint32)
        return b"".join([head.tobytes(), samples.tobytes(), np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                         np.packbits(high, bitorder="little").tobytes()])

    def select(self, i: int) -> int:
        """The value at place ``i``, read from its sampled neighbourhood alone."""
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = place // 8
        bits = int(self.high[byte]) >> (place % 8) << (place % 8)
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8 + 1].tobytes(), "little")
        return (one - i) << self.low_bits | window >> (first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (ones - np.arange(self.n) << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode each document's whole text, close it with ``end_id`` and write the token files.

    A null or empty text holds the end id alone.  Repeated doc_ids are stored
    one after another, ordered by text; rows with a null doc_id come first.
    Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = words.batch_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(1))
            nulls = batch.column(0).null_count
            for a, b in ((0, nulls), (nulls, len(batch))):
                for lo, hi in words.row_slices(offsets[a:b + 1]) if b > a else ():
                    at = offsets[a + lo:a + hi + 1]
                    ids, ends = words.with_end_ids(*encoder.encode(buf[at[0]:at[-1]], at - at[0]), end_id)
                    width = 2 if ids.max() < 1 << 16 else 4
                    own = None if b == nulls else batch.column(0).slice(a + lo, hi - lo).to_numpy()
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "first_token": first, "n_docs": hi - lo, "n_tokens": len(ids), "width": width,
                        "first_doc_id": None if own is None else int(own[0]),
                        "doc_ids": None if own is None else EliasFano.encode(own - own[0]),
                        "bounds": EliasFano.encode(ends), "ids": ids.astype(f"<u{width}").tobytes()}], schema=schema)
                    first += len(ids)

    schema = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("n_docs", pa.int32()), ("n_tokens", pa.int64()),
                        ("width", pa.int32()), ("first_doc_id", pa.int64()), ("doc_ids", pa.binary()),
                        ("bounds", pa.binary()), ("ids", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _SEGMENTS).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder of token files.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids as
    little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                bounds = EliasFano(row["bounds"]).values()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                own = pa.nulls(row["n_docs"], pa.int64()) if row["doc_ids"] is None \
                    else pa.array(EliasFano(row["doc_ids"]).values() + row["first_doc_id"])
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(np.full(row["n_docs"], row["part"], np.int32)),
                     pa.array(bounds[:-1] + row["first_token"]), words.binary_column(ids, bounds)],
                    names=["doc_id", "part", "start", "ids"])

    segments = spark.read.schema(_SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per task that wrote
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (segments.mapInArrow(decode, _DOCUMENTS)
            .join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"),
                    F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids"))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and give each document's place and checksum."""
    path = new_run_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
