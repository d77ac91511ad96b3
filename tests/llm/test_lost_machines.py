"""Test that operators return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ledgerspark.llm import queries
from tests.support import assert_same_rows, losing_machines

QUERIES = (
    corpus_pipeline.run,
    queries.copy_classes,
    queries.document_perplexities,
    queries.url_verdicts,
    queries.repeated_substrings,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_corpus, query):
    with losing_machines(spark):
        recovered_rows = query(spark, sample_corpus).collect()
    assert recovered_rows
    assert_same_rows(recovered_rows, query(spark, sample_corpus).collect())
