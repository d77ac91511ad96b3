"""Test that injected benchmark items are detected and scores match a reference Smith-Waterman."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import decontamination
from ledgerspark.llm.decontamination import (
    MatchConfig,
    SeedIndex,
    normalize_words,
    smith_waterman,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows


def compute_alignment_score(text, item) -> int:
    best, prev_row = 0, [0] * (len(text) + 1)
    for item_word in item:
        row = [0]
        for i, text_word in enumerate(text):
            diagonal = prev_row[i] + (2 if item_word == text_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[-1] - 1))
        best, prev_row = max(best, *row), row
    return best


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_vectorized_smith_waterman_matches_reference():
    rng = np.random.default_rng(10)
    text, items = rng.integers(4, size=(2, 400))
    text_starts, item_starts = rng.integers(360, size=(2, 300))
    sizes = rng.integers(1, 40, (2, 300))
    scores = smith_waterman(text, text_starts, sizes[0], items, item_starts, sizes[1])
    windows = zip(text_starts, item_starts, *sizes, strict=True)
    assert scores.tolist() == [
        compute_alignment_score(text[a : a + m], items[b : b + n])
        for a, b, m, n in windows
    ]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(block_bytes=3000)], ids=["one", "many"]
)
def test_flags_edited_copies_but_not_clean_documents(spark, matching):
    rng = random.Random(11)
    items = [words(rng, rng.randrange(20, 60)) for _ in range(30)]
    perturbations = [
        lambda item: item,
        lambda item: item[4:19],
        lambda item: ["other" if i % 5 == 4 else word for i, word in enumerate(item)],
        lambda item: [word for i, word in enumerate(item) if i % 6 != 5],
        lambda item: [*item[:9], *words(rng, 6), *item[9:]],
    ]
    contaminated = [
        [
            *words(rng, 40 * (n % 3)),
            *perturbations[n % 5](item),
            *words(rng, 40 * (n % 2)),
        ]
        for n, item in enumerate(items)
    ]
    clean = [generate_text(rng, 300) for _ in range(100)]
    clean += [" ".join(part) for part in (items[0][:6], items[0][6:12], items[1][::-1])]
    texts = [",\n".join(doc).upper() for doc in contaminated] + clean
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    result = collect_sorted_rows(
        decontamination.detect_contamination(
            make_numbered_documents_df(spark, texts), benchmark, matching
        )
    )
    scores = [
        compute_alignment_score(doc, item)
        for doc, item in zip(contaminated, items, strict=True)
    ]
    assert result[:30] == [
        (n, True, 1, n, s, s / (2 * len(items[n]))) for n, s in enumerate(scores)
    ]
    assert result[30:] == [
        (n, False, 0, None, None, None) for n in range(30, len(texts))
    ]


def test_detects_item_present_in_most_documents(spark):
    rng = random.Random(12)
    item = generate_text(rng, 25)
    texts = [f"{generate_text(rng, 3)} {item}" for _ in range(500)] + [
        generate_text(rng, 30)
    ]
    clean_docs = decontamination.drop_contaminated(
        make_numbered_documents_df(spark, texts), make_benchmark_df(spark, [(1, item)])
    )
    assert [row.doc_id for row in clean_docs.collect()] == [500]


@pytest.mark.parametrize("block_bytes", [8 << 20, 40_000], ids=["one", "many"])
def test_shared_passage_matches_every_item_containing_it(spark, block_bytes):
    rng = random.Random(17)
    context = generate_text(rng, 200)
    items = [
        (n, f"{context} {' '.join(f'q{n}w{i}' for i in range(10))}") for n in range(60)
    ]
    docs = make_numbered_documents_df(spark, [context, generate_text(rng, 200)])
    config = MatchConfig(block_bytes=block_bytes)
    result = collect_sorted_rows(
        decontamination.detect_contamination(
            docs, make_benchmark_df(spark, items), config
        )
    )
    assert result == [(0, True, 60, 0, 400, 200 / 210), (1, False, 0, None, None, None)]


def test_detects_every_long_ngram_of_common_words():
    item = [f"w{i}" for i in range(100)]
    tokens = normalize_words(pa.array([" ".join(item)]))
    word_probs = np.random.default_rng(18).uniform(0.01, 0.02, len(item))
    hashes = tokens.hashes()[tokens.codes]
    index = SeedIndex(pa.array([1]), hashes, tokens.offsets, word_probs, MatchConfig())
    texts = [" ".join(item[i : i + 13]) for i in range(88)]
    matches = pa.concat_batches(
        index.match(pa.record_batch({"key": range(88), "text": texts}))
    )
    assert matches["key"].to_pylist() == list(range(88))


def test_detects_copies_with_unicode_or_no_whitespace(spark):
    rng = random.Random(16)
    spaced = words(rng, 20)
    unspaced = "一列火车从甲地开往乙地需要几个小时"
    texts = [
        *(space.join(spaced) for space in "\u00a0\u2009\u2028\u3000"),
        f"题目：{unspaced}？答案",
        unspaced.replace("火车", "汽车"),
        "他每天坐火车上班，路上需要半个小时。",
    ]
    benchmark = make_benchmark_df(spark, [(1, " ".join(spaced)), (2, unspaced)])
    result = decontamination.detect_contamination(
        make_numbered_documents_df(spark, texts), benchmark
    ).orderBy("doc_id")
    assert [row.item_id for row in result.collect()] == [1, 1, 1, 1, 2, 2, None]


def test_seed_shared_by_many_items_and_texts_uses_bounded_memory():
    items = normalize_words(
        pa.array([f"what is the a{n} b{n} c{n}" for n in range(1000)])
    )
    hashes = items.hashes()[items.codes]
    word_probs = np.full(len(hashes), 1e-4)
    index = SeedIndex(
        pa.array(range(1000)), hashes, items.offsets, word_probs, MatchConfig()
    )
    texts = [f"{'what is the ' * 3}a{n} b{n} c{n}" for n in range(1000)]
    tracemalloc.start()
    matches = pa.concat_batches(
        index.match(pa.record_batch({"key": range(1000), "text": texts}))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        matches["key"].to_pylist()
        == matches["item_id"].to_pylist()
        == list(range(1000))
    )
    assert peak < 100 << 20


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    suffix = " ".join(rows[-2][1].split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "the"),
        (None, rows[5][1]),
        (5, suffix),
        (4, suffix),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    contaminated = (
        decontamination.detect_contamination(docs, benchmark)
        .filter("contaminated")
        .collect()
    )
    assert sorted(row[:4] for row in contaminated) == [
        *[(4, True, 1, None)] * 2,
        (2**63 - 1, True, 1, 4),
    ]
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        {*rows} - {rows[5], rows[-2]}
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_docs = decontamination.drop_contaminated(
        make_documents_df(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    )
    assert clean_docs.count() == len(make_edge_case_rows())
