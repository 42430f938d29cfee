"""The operators of this package applied to whole tables of a folder.

Each job takes ``(spark, folder)`` and returns a DataFrame of ids and figures;
the operators themselves also give texts, token ids or files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm import (embedding_dedup, importance, license_scan, line_dedup, minhash_dedup, packing, quality,
                         sharding, source_mix, topk_search, url_filter)
from flowkit.operators.layout import durable_checkpoint
from flowkit.sources.tables import read_table


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 16


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate group."""
    return minhash_dedup.near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources, weighted 5, 2, 1 in turn."""
    return source_mix.mix_plan(read_table(spark, folder, "documents"))


def packed_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of at most 2048, with a checksum of each piece."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), default_tokenizer())
    listed = durable_checkpoint(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
                                .withColumn("piece", F.monotonically_increasing_id()))
    return packing.pack_pieces(listed, order=("piece",)).select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good prose, and whether to keep it."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model).select("doc_id", "source", "lang", "quality_score",
                                             (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near copies of the same label and their group."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice found in a document."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product of every hundredth vector, searched among all others."""
    return topk_search.top_k(read_table(spark, folder, "embeddings"), every=100)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(spark, folder, "pages"), "page_id", "url", URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document out of 16, its place there, and its shard if there were one more."""
    text = F.col("text")
    records = durable_checkpoint(read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return sharding.place_records(records, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def document_lines_once(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because an earlier one holds them, and a digest of what stays."""
    kept = line_dedup.without_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth part that is drawn."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
