"""Predefined queries that run the corpus operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Vocabulary files are read
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    substring_dedup,
    token_counts,
    url_filter,
)
from ledgerspark.llm.documents import sanitize_text
from ledgerspark.llm.kneser_ney import KneserNeyModel
from ledgerspark.llm.language_profiles import LanguageProfiles
from ledgerspark.llm.web import strip_markup

COUNTING_VOCABULARY = "word_bpe_49k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_corpus_codec(tokenizer_dir: str | None = None) -> byte_bpe.BytePairCodec:
    """Load the multilingual BPE codec used to encode the corpus."""
    return byte_bpe.BytePairCodec.from_file(
        _get_vocabulary_path(tokenizer_dir, ENCODING_VOCABULARY)
    )


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the language of every document and page; each row has a ``doc_id`` or ``page_id``."""
    docs = table(spark, folder, "documents")
    pages = table(spark, folder, "pages")
    doc_key = F.expr("named_struct('doc_id', bigint(doc_id), 'page_id', bigint(NULL))")
    page_key = F.expr(
        "named_struct('doc_id', bigint(NULL), 'page_id', bigint(page_id))"
    )
    evidence = language_id.extract_document_evidence(docs, doc_key).unionByName(
        language_id.extract_page_evidence(pages, page_key)
    )
    predictions = language_id.identify(evidence, LanguageProfiles.fit(docs))
    return predictions.select("id.*", "language", "confidence", "accepted")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate document lines, removing those within a few edits of an earlier line."""
    return line_dedup.build_line_dedup_report(table(spark, folder, "documents"))


def copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_dedup.find_near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited, and which."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return decontamination.detect_contamination(docs, benchmark)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus.

    The rest is ``held_out``, based on a checksum of the id. Null ids are never held out.
    """
    docs = table(spark, folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = KneserNeyModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of 400+ bytes, and a hash of the rest.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words. Passages shorter
    than 400 bytes are counted but not removed.
    """
    docs = table(spark, folder, "documents")
    return substring_dedup.remove_duplicate_substrings(
        docs, report=substring_dedup.WordRepeatConfig()
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (n, span) -> n + span.stop - span.start) AS n_repeated_words",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed, segmenting names with the pages' vocabulary."""
    pages = table(spark, folder, "pages")
    corpus = pages.select(strip_markup(sanitize_text("html")).alias("text"))
    return url_filter.filter_urls(pages, corpus, URL_RULES)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counter = token_counts.TokenCounter.from_file(
        _get_vocabulary_path(tokenizer_dir, COUNTING_VOCABULARY)
    )
    counts = token_counts.count_tokens(table(spark, folder, "documents"), counter)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def encoding_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    round_trip_df = byte_bpe.round_trip(
        table(spark, folder, "documents"), load_corpus_codec(tokenizer_dir)
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
