"""Exact duplicates behind a two-pass Bloom filter.

Most texts occur once.  The first pass sets two bits of a blocked Bloom
filter for every text digest and keeps only the bits set more than once.  The
second pass tests each digest: only possibly repeated ones are shuffled and
grouped, and all other rows pass straight through.  A false positive costs a
little traffic and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm.storage import written

BITS_PER_ROW = 16
BLOCK_BITS = 32768
MAX_BLOCKS = 8192  # 32 MB: the filter is sent to every executor


def _positions(digest: Column) -> Column:
    """The two bits of a digest within its filter block."""
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BLOCK_BITS)).cast("int") for i in (1, 2)])


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.shiftright(byte, 0).bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), position % 8 + 1)) != 0


def repeated_bits(digests: DataFrame, n_blocks: int) -> DataFrame:
    """The filter: per block, a bitmap of the bits that more than one row sets.

    Its size is at most ``MAX_BLOCKS`` times 4 KB.
    """
    bits = digests.select(F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).alias("block"),
                          F.explode(F.array_distinct(_positions(F.col("digest")))).alias("bit"))
    often = bits.groupBy("block", "bit").count().where("count > 1")
    return often.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when identical; null counts as empty.  Returns one row per
    input row: doc_id, keep_id (the largest doc_id of the group), group_size,
    kept, text_sha256.  Rows that repeat the kept doc_id with the same text are
    all marked kept; a null doc_id is kept only where its group has no other.
    Columns other than doc_id and text are ignored.
    """
    digests = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("digest")), "digests")
    n_blocks = min(MAX_BLOCKS, max(1, digests.count() * BITS_PER_ROW // BLOCK_BITS))
    tested = (digests.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
              .join(F.broadcast(repeated_bits(digests, n_blocks)), "block", "left")
              .withColumn("at", _positions(F.col("digest"))))
    maybe = F.coalesce(_is_set(F.col("bits"), F.col("at")[0]) & _is_set(F.col("bits"), F.col("at")[1]), F.lit(False))
    tested = written(tested.select("doc_id", "digest", maybe.alias("maybe")), "tested")
    groups = written(tested.where("maybe").groupBy("digest")
                     .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .where("group_size > 1"), "groups")
    grouped = tested.where("maybe").join(groups, "digest", "left")
    alone = tested.where("not maybe").withColumns({"keep_id": F.lit(None).cast("long"), "group_size": F.lit(None).cast("long")})
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return grouped.unionByName(alone).select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents of the corpus."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
