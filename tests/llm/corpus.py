"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["the", "ing", "wh", "er", "an", "sh", "ed", "ly", "of", "at"],
    "de": ["sch", "ung", "ein", "ü", "tz", "keit", "ge", "ber", "ß", "ich"],
    "fr": ["eau", "é", "oi", "que", "ment", "aux", "è", "le", "ç", "ou"],
}

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "id",
        "tag",
        "pos",
        "line",
        "lines",
        "first",
        "count",
        "score",
        "n_tokens",
    ),
    *(
        "class_id",
        "keep",
        "language",
        "host",
        "spans",
        "_salt",
        "_ways",
        "a.b",
        "with space",
    ),
)


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, language: str = "en") -> str:
    return " ".join(words(rng, word_count, language))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long text, unusual characters, and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (None, generate_text(rng, 30)),
        (None, None),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, generate_text(rng, 20)),
        (-(2**63), "x" * 30_000),
        (2**63 - 1, generate_text(rng, 40_000)),
        (
            5,
            "İstanbul ΟΔΟΣ e\u0301 😀👍🏽 中文\u00a0text\x00with\x1cNUL it's <|endoftext|>1234\u0558.",
        ),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows plus the ``CLASHING_NAMES`` columns and a map."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    extra_columns.append(F.expr("map('a', 1) AS metadata"))
    return (
        spark.createDataFrame(table)
        .coalesce(num_partitions)
        .select("*", *extra_columns)
    )


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))
