"""Test forest-based approximate nearest neighbour search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.neighbours import SearchConfig, measure_recall, nearest_neighbours


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    conflicting_columns = {
        name: ["extra"] * len(ids) for name in ("score", "rank", "shard", "tag")
    }
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, **conflicting_columns})
    )


def validate_and_compute_recall(results: list, matrix: np.ndarray) -> float:
    rankings, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(results):
        rankings[query_id].append((-score, vec_id))
        assert rank == len(rankings[query_id]) and vec_id != query_id
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
    assert list(rankings) == list(range(0, len(matrix), 20))
    for query_id, ranking in rankings.items():
        assert len(ranking) == 20 and ranking == sorted(set(ranking))
        nearest = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        hits += len(
            {vec_id for _, vec_id in ranking} & set(nearest[nearest != query_id][:20])
        )
    return hits / (20 * len(rankings))


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "clusters", "a third equal"]
)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(16)
    matrix = rng.standard_normal((6000, 32))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(6000, 1))
    elif shape == "clusters":
        matrix += 3 * rng.standard_normal((30, 32))[rng.integers(30, size=6000)]
    elif shape == "a third equal":
        matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, enumerate(matrix))
    config = SearchConfig(shard_values=150_000, block_values=10_000)
    results = nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, config
    ).collect()
    assert validate_and_compute_recall(results, matrix) >= 0.9


def test_query_recall_on_sample_corpus(spark, sample_corpus):
    embeddings_df = queries.table(spark, sample_corpus, "embeddings")
    matrix = np.array(
        [row.embedding for row in embeddings_df.orderBy("vec_id").collect()]
    )
    recall = validate_and_compute_recall(
        queries.similar_embeddings(spark, sample_corpus).collect(), matrix
    )
    assert recall >= 0.9
    assert measure_recall(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df
    ) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (9, [1, 1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [-np.inf, 1]]
    embeddings_df = make_embeddings_df(
        spark,
        [*valid_rows, (None, [9, 9]), *((20, vector) for vector in invalid_vectors)],
    )
    results = nearest_neighbours(
        embeddings_df.filter("vec_id IN (0, 9, 20)"), embeddings_df
    ).collect()
    assert sorted(results) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
