"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Documents without a
recognisable language go; of equal and of nearly equal texts one stays;
personal data is replaced by its kind; and what is left is packed into
sequences of 1,024 tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm import exact_dedup, language_id, near_dedup, packing, pii
from machinewatch.llm.storage import ROW, ids_for_join, numbered, with_plain_names, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; a missing lang gets the one found.

    Where no document has a lang there is nothing to learn languages from.  Then
    only texts that are null or have no letter go, and lang stays null.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(with_plain_names(docs, "text", "lang"), profiles)
    known = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score").toDF(*docs.columns)


def _keep_one(docs: DataFrame, find: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """Drop the rows that ``find`` marks as copies, each row being judged by its own text, whatever its doc_id."""
    rows = numbered(docs)
    found = find(rows.select(F.col(ROW).alias("doc_id"), "text"))
    copies = ids_for_join(found.where("not kept").select(F.col("doc_id").alias(ROW)), name)
    return rows.join(copies, ROW, "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep_one(docs, exact_dedup.exact_duplicates, "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _keep_one(docs, near_dedup.near_duplicates, "near_copies")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    return packing.pack_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
