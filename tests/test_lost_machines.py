"""Tests that jobs return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

from pathlib import Path

from ledgerspark.queries import analysis, loading, marts, models
from tests.support import assert_same_rows, losing_machines

# Covers a write with row counts, salted joins, chunked running totals and an iterative algorithm.
QUERIES = (
    loading.load_balances,
    marts.backfill_marts,
    analysis.account_statement,
    models.trace_unknown_funds,
)


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_books, no_broadcasts
):
    data_dir = str(Path(sample_books).with_name("sf0.001"))
    with losing_machines(spark):
        recovered_results = [query(spark, data_dir).collect() for query in QUERIES]
    for query, rows in zip(QUERIES, recovered_results, strict=True):
        assert rows, query.__name__
        assert_same_rows(rows, query(spark, data_dir).collect())
