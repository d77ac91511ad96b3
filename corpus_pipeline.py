"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus
tables. Every stage except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
)
from ledgerspark.llm.language_profiles import LanguageProfiles
from ledgerspark.llm.queries import load_corpus_codec, table
from ledgerspark.llm.scratch import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or not in one of the corpus's labelled languages."""
    profiles = LanguageProfiles.fit(table(spark, sf_dir, "documents"))
    return language_id.drop_unidentified(docs, profiles)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``token_ids``. Null text has no tokens."""
    encoded_df = byte_bpe.encode(docs, load_corpus_codec(), verify=True)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the encoded corpus.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    It is deleted once the next stage completes.
    """
    scratch = Scratch()
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        scratch.release(previous_docs)
    return docs
