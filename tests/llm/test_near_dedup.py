"""Test near-duplicate clusters against all-pairs weighted Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import documents as document_filters
from ledgerspark.llm import near_dedup, queries
from ledgerspark.llm.documents import replicate_rows
from ledgerspark.llm.tasks import flatten_list_array
from ledgerspark.llm.weighted_shingles import SimilarityConfig, weighted_minhash
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    words,
)


def brute_force_clusters(texts: list[str]) -> list[int]:
    """Return each text's cluster ID, defined as the smallest index in its cluster."""
    shingles = {}
    for text in texts:
        tokens = text.lower().split()
        shingles[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in shingles.values() for shingle in counts)
    n = 1 + len(shingles)
    idf = {
        shingle: 1 + math.log(n / (1 + freq), n) for shingle, freq in doc_freqs.items()
    }
    weights = [
        {s: count * idf[s] for s, count in shingles[text].items()} for text in texts
    ]
    totals, cluster_ids = [sum(doc_weights.values()) for doc_weights in weights], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8 - 1e-12:
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def assert_clusters_match(actual: list, texts: list[str]) -> None:
    cluster_ids = brute_force_clusters(texts)
    sizes = Counter(cluster_ids)
    assert sorted(actual) == [
        (n, cluster_id, sizes[cluster_id], n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize("size", [3, 60, 1500])
def test_minhash_match_rate_estimates_weighted_jaccard(size):
    rng, errors = np.random.default_rng(size), []
    for _ in range(60):
        shingles = rng.integers(2**64, size=size, dtype=np.uint64)
        weights_a = rng.uniform(1, 12, size)
        weights_b = rng.uniform(1, 20, size)
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        matches = weighted_minhash(shingles, weights_a, 125) == weighted_minhash(
            shingles, weights_b, 125
        )
        errors.append(matches.mean() - similarity)
    assert abs(np.mean(errors)) < 0.02


@pytest.mark.parametrize("tile_shingles", [500_000, 1500], ids=["whole", "tiled"])
def test_clusters_of_direct_and_chained_edits_match_brute_force(spark, tile_shingles):
    rng, texts = random.Random(9), []
    for size, parent_idx in [
        (60, 0),
        (110, 0),
        (150, None),
        (90, None),
        (80, -1),
        (300, -1),
    ]:
        variants = [words(rng, size)]
        for _ in range(35):
            edited = list(
                rng.choice(variants) if parent_idx is None else variants[parent_idx]
            )
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(size)] = generate_text(rng, 1)
            variants.append(edited)
        texts += [" ".join(variant) for variant in variants]
    texts += [generate_text(rng, 50) for _ in range(20)] + [
        "Two words",
        "two\nWORDS",
        "two",
        "ha " * 50,
    ]
    rng.shuffle(texts)
    clusters_df = near_dedup.find_near_duplicates(
        make_numbered_documents_df(spark, texts),
        SimilarityConfig(tile_shingles=tile_shingles),
    )
    assert_clusters_match(clusters_df.collect(), texts)


def test_near_duplicates_spanning_a_third_of_corpus_form_one_cluster(spark):
    rng = random.Random(18)
    original = words(rng, 100)
    variants = [
        [*original[: n % 100], str(n), *original[n % 100 + 1 :]] for n in range(999)
    ]
    texts = [
        *map(" ".join, [original, *variants]),
        *(generate_text(rng, 100) for _ in range(2000)),
    ]
    representatives = (
        near_dedup.find_near_duplicates(make_numbered_documents_df(spark, texts))
        .filter("keep")
        .collect()
    )
    assert Counter(row.class_size for row in representatives) == {1000: 1, 1: 2000}


def test_query_matches_brute_force_on_sample_corpus(spark, sample_corpus):
    docs = queries.table(spark, sample_corpus, "documents").orderBy("doc_id").collect()
    assert_clusters_match(
        queries.copy_classes(spark, sample_corpus).collect(), [d.text for d in docs]
    )


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(document_filters, "BROADCAST_KEYS", -1)
    rows = make_edge_case_rows()
    docs_df = make_documents_df(
        spark, [*rows, (None, rows[-1][1]), (6, rows[-2][1] + " and more")]
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {*rows, (6, rows[-2][1] + " and more")} - {
        (2, ""),
        (None, None),
        rows[-2],
    }
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_replicate_rows_creates_all_replicas_across_partitions(spark):
    replica_counts = [1, 2, 3, 4, 5, 17, 10_000]
    df = spark.range(1).select(F.explode(F.lit(replica_counts)).alias("width"))
    replicas = (
        replicate_rows(df, "width", "x")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in replicas) == [
        (n, x) for n in replica_counts for x in range(n)
    ]
    assert max(Counter(row.task for row in replicas).values()) < 5000


def make_tile(shingles: list[np.ndarray], weights: list[np.ndarray]) -> pa.Table:
    """Build a tile of texts that share an LSH band, each in its own connected component."""
    nodes = np.arange(len(shingles))
    totals = [doc_weights.sum() for doc_weights in weights]
    return pa.table(
        {"node": nodes, "label": nodes, "total": totals, "shared": totals}
        | dict.fromkeys(("pivot", "asks", "answers"), nodes >= 0)
        | {"bands": [[0]] * len(nodes), "shingles": shingles, "weights": weights}
    )


def test_prunes_pairwise_comparisons_just_below_similarity_threshold(monkeypatch):
    rng = np.random.default_rng(4)
    comparisons = []
    original_overlaps = near_dedup._overlaps
    shingle_sets = [np.sort(rng.choice(300, 225, replace=False)) for _ in range(200)]
    shingle_sets.append(shingle_sets[17][5:])

    def overlaps_spy(*args):
        comparisons.extend(args[-1])
        return original_overlaps(*args)

    monkeypatch.setattr(near_dedup, "_overlaps", overlaps_spy)
    tile = make_tile(
        shingle_sets, [np.ones(len(shingles)) for shingles in shingle_sets]
    )
    edges = near_dedup._compare_tile(tile, SimilarityConfig().overlap_share).to_pylist()
    assert [(edge["source"], edge["target"]) for edge in edges] == [(17, 200)]
    assert len(comparisons) < len(shingle_sets)


@pytest.mark.parametrize("cells", [1, 400, 2_000_000])
def test_overlaps_do_not_exceed_upper_bounds(monkeypatch, cells):
    monkeypatch.setattr(near_dedup, "_MATRIX_CELLS", cells)
    rng = np.random.default_rng(cells)
    nodes = np.arange(40)
    shingle_sets = [np.unique(rng.geometric(0.05, rng.integers(1, 80))) for _ in nodes]
    tile = make_tile(
        shingle_sets, [rng.uniform(1, 6, len(shingles)) for shingles in shingle_sets]
    )
    flat_arrays = (
        *flatten_list_array(tile["shingles"]),
        flatten_list_array(tile["weights"])[1],
    )
    for node, bounds in zip(
        nodes, near_dedup._overlap_bounds(*flat_arrays, nodes), strict=True
    ):
        other_nodes = np.delete(nodes, node)
        assert (
            near_dedup._overlaps(*flat_arrays, node, other_nodes) <= bounds[other_nodes]
        ).all()
