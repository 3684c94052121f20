"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes ``(spark, docs, source_dir)`` and returns a table. :func:`run`
writes it as Parquet to the shared folder and hands the written table to the next
stage, so a lost executor or a stopped run never repeats a finished stage's work.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import jaccard_join, packing, quality_model, quality_rules, secrets
from wardline.llm.common import read, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier, fitted on ``labels``, rejects."""
    return quality_model.keep_good(docs, read(spark, source_dir, "labels"))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.keep_one_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; all documents stay."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
