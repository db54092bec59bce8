"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps; the last returns packed sequences.  ``run`` writes every stage's result
as Parquet below the session's checkpoint folder and reads it back for the next.

Every stage but the last keeps all columns, whatever their names, and rows that
repeat are judged alike.  Null texts count as empty ones.  Rows without an id
stay unless their quality is low.  Empty tables stay empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton.llm import factorisation, packing, personal_data, repeats, simhash
from peloton.llm.jobs import expect_long_texts, read, size_class, tokenizer_file
from peloton.session import shared_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, set to the length of the changed text; null for a null text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that the quality classifier gives a chance of 0.3 or more."""
    expect_long_texts(spark)
    machine = factorisation.fit_classifier(docs, read(spark, source_dir, "labels"), metadata=size_class())
    return factorisation.select_good(docs, machine, 0.3, metadata=size_class())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    expect_long_texts(spark)
    return simhash.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    expect_long_texts(spark)
    return _with_length(repeats.cut_repeats(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put placeholders in the place of addresses, numbers of people and credentials."""
    expect_long_texts(spark)
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs), to="_private")
    return _with_length(personal_data.redact(found, spans="_private").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024, one row per piece."""
    expect_long_texts(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read(spark, source_dir, "documents"), f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
