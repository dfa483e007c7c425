"""From raw documents to token ids: drop poor, odd, repeated and contaminated texts, then encode the rest.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and ``folder`` holds the
tables ``labels`` and ``benchmark``, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import bpe, decontaminate, quality_trees, robust_rules, simhash
from salesmart.llm.queries import tokenizer
from salesmart.session import stage


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more."""
    return quality_trees.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_odd(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the plain limits and aren't outliers among their language and source."""
    return robust_rules.keep_typical(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_each(docs, words=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is in benchmark passages."""
    return decontaminate.keep_clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with token ids in place of their texts."""
    return bpe.encode_texts(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", drop_poor),
    ("quality_rules", drop_odd),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
