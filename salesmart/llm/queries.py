"""The corpus operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bpe,
    centroids,
    decontaminate,
    license_scan,
    merge_replay,
    quality_trees,
    ring_shards,
    robust_rules,
    simhash,
    token_files,
    warc,
)

END_ID = 1
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again: counts and digests of both."""
    path = tokenizer("byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    both = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files in order of doc_id and read them back."""
    docs = _table(spark, folder, "documents")
    files = token_files.write_tokens(docs, tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_tokens(files, docs.schema["doc_id"].dataType).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice, with its licence family."""
    return license_scan.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that aren't held out."""
    scored = quality_trees.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is a twentieth of its words or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("passages")).alias("contaminated"), "passages.spans")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to web archives, give each record its own gzip member, and read all records back."""
    archives = warc.normalise(warc.write_archives(_table(spark, folder, "pages")))
    return warc.read_records(archives).select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to AS bigint)").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return ring_shards.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by plain limits and as an outlier among its language and source."""
    return robust_rules.judge(_table(spark, folder, "documents"))


def corpus_merge_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by replaying the merges of a rank file, and decode it: counts and digests of both."""
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    both = merge_replay.decode_with_ranks(merge_replay.encode_with_ranks(docs, path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, among sixteen found in three rounds."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"), k=16, rounds=3)
