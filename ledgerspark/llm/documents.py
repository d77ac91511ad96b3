"""Helpers to read, identify and filter documents with arbitrary extra columns."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch
from ledgerspark.operators.joins import LookupTable
from ledgerspark.runtime import get_shuffle_partitions

BROADCAST_KEYS = 200_000


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and sanitised ``text`` of each document."""
    return docs_df.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def digest(content: Column) -> Column:
    """Return the SHA-256 hash of a string or binary column, truncated to 16 bytes."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Return a document's hash key. Rows with the same id and text share a key."""
    return digest(F.concat_ws(":", sanitize_text("doc_id"), sanitize_text()))


def skew_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join to a ``lookup_df`` of any size, spreading hot keys of ``facts_df`` across tasks.

    ``facts_df`` is sampled to detect hot keys, so it should be cheap to read twice.
    """
    return LookupTable(lookup_df, keys, max_rows=sys.maxsize).attach(facts_df, how)


def replicate_rows(rows: DataFrame, count: str, index_col: str) -> DataFrame:
    """Replicate each row ``count`` times, numbering the copies from 0 in ``index_col``.

    ``count`` must evaluate to a positive number. Rows are exploded in two stages with a shuffle in
    between, so the copies of a row are spread across tasks in chunks of about ``sqrt(count)``.
    """
    stride = f"int(ceil(sqrt({count})))"
    chunk_indices = f"sequence(_lowest, least(_lowest + {stride}, {count}) - 1)"
    return (
        rows.selectExpr("*", f"explode(sequence(0, {count} - 1, {stride})) AS _lowest")
        # Set the partition count explicitly, or AQE would coalesce these few rows into one task.
        .repartition(
            get_shuffle_partitions(rows.sparkSession), *rows.columns, "_lowest"
        ).selectExpr(*rows.columns, f"explode({chunk_indices}) AS {index_col}")
    )


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns in a ``row`` struct to avoid name clashes."""
    return docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))


def exclude_by_keys(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose :func:`row_key` is not in ``keys``, preserving all columns."""
    return _filter_by_keys(docs_df, keys, "anti")


def only(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose :func:`row_key` is in ``keys``, preserving all columns."""
    return _filter_by_keys(docs_df, keys, "semi")


def _filter_by_keys(docs_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter by row key, broadcasting up to ``BROADCAST_KEYS`` keys to avoid shuffling the text."""
    distinct_keys_df, key_count = Scratch().measure(
        keys.select("key").distinct(), "keys"
    )
    if key_count <= BROADCAST_KEYS:
        return (
            with_row_key(docs_df)
            .join(F.broadcast(distinct_keys_df), "key", how)
            .select("row.*")
        )
    return skew_join(with_row_key(docs_df), distinct_keys_df, ["key"], how).select(
        "row.*"
    )
