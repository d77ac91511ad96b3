"""Shared fixtures providing input directories and sample data for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerspark.llm.queries import table
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_corpus(sample_books) -> str:
    return str(Path(sample_books).with_name("sf0.001"))


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sample_texts(spark, sample_corpus) -> dict[int, str]:
    return dict(
        table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    )
