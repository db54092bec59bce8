"""Jobs over a folder of corpus tables.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``.  Each job takes ``(spark, source_dir)``, works on its whole
table and returns one row per document, query result or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton.llm import (alignment, byte_bpe, factorisation, neighbours, packing, personal_data, quality_rules, repeats,
                         sentencepiece_codec, simhash, token_counts, url_filters)
from peloton.llm.statistics import is_held_out

def expect_long_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Have Spark hand texts to Python in small batches, for the rest of the session.

    The usual 10,000 rows a batch take hundreds of megabytes where texts are
    long, and both the JVM and the Python workers keep much of that.  A smaller
    setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    if table == "documents":
        expect_long_texts(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and token count of every document, marking those over 4096 tokens."""
    return token_counts.token_counts(read(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def size_class() -> dict[str, Column]:
    """The power of two below the length of the text, as metadata for the classifier."""
    return {"size_class": F.floor(F.log2(F.length("text") + F.lit(1)))}


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score of every document, by a classifier fitted to those labelled and not held out."""
    docs = read(spark, source_dir, "documents")
    machine = factorisation.fit_classifier(docs, read(spark, source_dir, "labels"), metadata=size_class())
    return (factorisation.score(docs, machine, metadata=size_class())
            .select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def find_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    return neighbours.nearest(read(spark, source_dir, "embeddings"), "vec_id % 20 = 0")


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    found = repeats.remove_repeats(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


# Parts of the site family that are wanted or not, before the general rules.
SITE_RULES = [rule for place, verdict in (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block")) for rule in url_filters.subtree(place, verdict)]


def filter_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL alone; ``rule`` names the site rule that decided."""
    found = url_filters.filter_urls(read(spark, source_dir, "pages"), [*SITE_RULES, *url_filters.DEFAULT_RULES])
    general = F.col("rule").isin([rule.name for rule in url_filters.DEFAULT_RULES])
    return found.withColumn("general_rule", F.when(general, F.col("rule"))).withColumn(
        "rule", F.when(~general, F.col("rule")))


def encode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded, with proof that ids match the original library and decode to the text."""
    found = sentencepiece_codec.encode(read(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"), "parity", "round_trip")


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document and whether the fixed limits and the fitted rules keep it."""
    docs = read(spark, source_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.fit_rules(docs, read(spark, source_dir, "labels")))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses, numbers of people and credentials in every document; those with a check of their own are counted."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    base = found.withColumn("base", F.filter("spans", lambda s: s["base"]))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.CHECKED]
    return base.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
                       _listed("spans").alias("spans"))


def encode_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded by a multilingual byte-level BPE and decoded again, with digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.decode(byte_bpe.encode(read(spark, source_dir, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
                        .alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document overlap, and how common its links are in all documents."""
    found = alignment.align(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.score_links(found.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
