"""Test line deduplication and banded edit distance against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import line_dedup
from ledgerspark.llm.edit_distance import banded_levenshtein, parity_sketch
from ledgerspark.llm.line_dedup import LineDedupConfig
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)

ALPHABET = "abé 😀"


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), *rng.choices(range(len(line) + 1), k=6)])
        deletions, insertions = rng.choice([(1, 0), (0, 1), (1, 1)])
        line = line[:pos] + rng.choice(ALPHABET) * insertions + line[pos + deletions :]
    return line


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatch = next(
        (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    steps = ((1, 1), (1, 0), (0, 1))
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in steps
    )


def get_max_edits(a: str, b: str, config: LineDedupConfig) -> int:
    return (
        min(len(a), len(b), config.near_length) * config.max_edits // config.near_length
    )


def brute_force_dedup(texts: list[str], config: LineDedupConfig) -> list[tuple]:
    seen, report = set(), []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = []
        duplicate_counts = Counter()
        for line in lines:
            candidates = (
                s for s in seen if min(len(s), len(line)) >= config.min_length
            )
            if len(line) >= config.min_length and line in seen:
                duplicate_counts["exact"] += 1
            elif any(
                is_within_edit_distance(line, other, get_max_edits(line, other, config))
                for other in candidates
            ):
                duplicate_counts["near"] += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        report.append(
            (
                doc_id,
                len(lines),
                duplicate_counts["exact"],
                duplicate_counts["near"],
                "\n".join(retained_lines),
            )
        )
    return report


@pytest.mark.parametrize("band", [0, 1, 3, 30])
def test_banded_distance_matches_spark_levenshtein(spark, band):
    rng = random.Random(band)
    originals = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 3, 9, 150])))
        for _ in range(1500)
    ]
    variants = [
        apply_random_edits(rng, original, rng.randrange(2 * band + 3))
        for original in originals
    ]
    a, b = F.col("a"), F.col("b")
    pairs_df = spark.createDataFrame(pa.table({"a": originals, "b": variants}))
    hamming_distance = F.bit_count(parity_sketch(a, 2).bitwiseXOR(parity_sketch(b, 2)))
    distances = pairs_df.select(
        banded_levenshtein(a, b, band), F.levenshtein(a, b), hamming_distance
    ).collect()
    assert all(banded == min(exact, band + 1) for banded, exact, _ in distances)
    assert all((hamming or 0) <= 4 * exact for _, exact, hamming in distances)


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupConfig(),
        LineDedupConfig(max_edits=2, min_length=1, near_length=6, tile_lines=4),
        LineDedupConfig(template_lines=1),
    ],
    ids=["defaults", "tiled", "indexed anew"],
)
def test_line_dedup_matches_brute_force(spark, rules):
    rng = random.Random(2)
    base_lines = [
        generate_text(rng, 60)[:size]
        for size in [*range(0, 70), 79, 80, 127, 128, 129, 256]
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(5))
        for base in base_lines
        for _ in range(5)
    ]
    lines += [
        apply_random_edits(rng, base_lines[-1], rng.randrange(5)) for _ in range(60)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    expected = brute_force_dedup(texts, rules)
    assert sum(row[3] for row in expected) > 100
    assert (
        sorted(
            line_dedup.build_line_dedup_report(
                make_numbered_documents_df(spark, texts), rules
            ).collect()
        )
        == expected
    )


def test_short_lines_have_lower_edit_threshold(spark):
    pairs = [
        ("Read more", "Read mode", 0),
        ("Contact us", "Contact Us", 1),
        ("Opening hours", "Opening tour", 0),
        ("Share this story", "Share this story!!", 1),
        ("Back to the top", "Back to the top.", 1),
        ("Print the whole page", "Print the whole book", 0),
        ("Sign to leave a comment.", "Sign in to leave a comment.", 1),
        ("All rights reserved by its maker", "All rights reserved by it maker", 1),
    ]
    report_df = line_dedup.build_line_dedup_report(
        make_numbered_documents_df(spark, (f"{a}\n{b}" for a, b, _ in pairs))
    )
    assert [row.n_near for row in sorted(report_df.collect())] == [
        n_near for *_, n_near in pairs
    ]


def test_deduplicates_footers_differing_only_by_counter(spark):
    rng = random.Random(3)
    footer = "You are visitor {:03} of this made-up site, welcome"
    texts = [f"{generate_text(rng, 20)}\n{footer.format(n)}" for n in range(1000)]
    report_df = line_dedup.build_line_dedup_report(
        make_numbered_documents_df(spark, texts), LineDedupConfig(tile_lines=200)
    )
    assert report_df.selectExpr("sum(n_exact)", "sum(n_near)").first() == (0, 999)


def test_drops_only_fully_duplicated_documents_and_preserves_schema(spark):
    shared_line = "a line that is long enough to be compared"
    unique_line = "a line of its very own"
    rows = [
        *make_edge_case_rows(),
        (10, shared_line),
        (11, f"{shared_line}!\nOk."),
        (None, f"{shared_line}\n\n{unique_line}"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = line_dedup.drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [*make_edge_case_rows(), (10, shared_line), (None, f"\n{unique_line}")]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_rejects_config_that_produces_empty_segments():
    with pytest.raises(ValueError):
        LineDedupConfig(max_edits=20)
