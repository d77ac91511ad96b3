"""Distributed approximate nearest neighbour search by inner product.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each task builds
a :class:`ProjectionForest` over one shard and searches it for one block; the per-shard results are
then merged. A task first checks a sample of its queries against brute force, to calibrate how many
leaves it must visit to reach the target recall.

Both DataFrames have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or if
its vector is null, zero, or has a null or non-finite component. Rows are deduplicated on both
columns. Vectors of different dimensions are never compared, and rows with a query's id are excluded
from its neighbours. A query id with several vectors gets a separate ranking for each.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.projection_forest import ProjectionForest
from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.tasks import flatten_list_array, ship_package

_SearchFn = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "tag": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Index, recall and partitioning settings for a top-``k`` neighbour search.

    Each shard has ``n_trees`` trees with up to ``leaf_size`` vectors per leaf. The number of leaves
    to visit is calibrated on ``trial_queries`` queries to reach ``recall`` within the shard. A
    shard holds about ``shard_values`` values, including its trees, and a block ``block_values``.
    """

    k: int = 20
    recall: float = 0.95
    n_trees: int = 32
    leaf_size: int = 64
    trial_queries: int = 48
    shard_values: int = 4_000_000
    block_values: int = 100_000


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate ``k`` nearest vectors, or all if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties go to the smaller ``vec_id``.
    """

    def build_forest_index(shard: np.ndarray, block: np.ndarray) -> _SearchFn:
        forest = ProjectionForest(shard, config.n_trees, config.leaf_size)
        # Pad the calibration sample with shard vectors if the block has too few queries.
        sample = np.vstack([block, shard[: config.trial_queries]])[
            : config.trial_queries
        ]
        n_leaves = forest.leaves_for_recall(sample, config.k + 1, config.recall)
        return lambda query, k: forest.search(query, k, n_leaves)

    return _search(queries, vectors, config, build_forest_index)


def measure_recall(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> float:
    """Return the recall of the approximate search against brute-force ground truth."""

    def build_flat_index(shard: np.ndarray, _: np.ndarray) -> _SearchFn:
        def search(query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
            scores = np.einsum("ij,j->i", shard, query)
            top_k = np.argsort(-scores, kind="stable")[:k]
            return top_k, scores[top_k]

        return search

    join_keys = ["query_id", "vec_id"]
    retrieved = (
        nearest_neighbours(queries, vectors, config)
        .selectExpr(*join_keys, "1 AS hit")
        .distinct()
    )
    ground_truth = _search(queries, vectors, config, build_flat_index).join(
        retrieved, join_keys, "left"
    )
    return ground_truth.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig,
    build_index: Callable[[np.ndarray, np.ndarray], _SearchFn],
) -> DataFrame:
    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _RESULT_SCHEMA.empty_table()
        block = block.sort_by("tag")
        shard = shard.sort_by("tag").sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        query_vectors = _to_embedding_matrix(block)
        search = build_index(_to_embedding_matrix(shard), query_vectors)
        result_ids, result_scores = [], []
        for query_id, query in zip(
            block["vec_id"].to_numpy(), query_vectors, strict=True
        ):
            n_self_matches = np.searchsorted(ids, query_id, "right") - np.searchsorted(
                ids, query_id
            )
            rows, scores = search(query, config.k + n_self_matches)
            top_k = np.flatnonzero(ids[rows] != query_id)[: config.k]
            result_ids.append(ids[rows[top_k]])
            result_scores.append(scores[top_k])
        query_indices = np.repeat(
            np.arange(block.num_rows), [len(matches) for matches in result_ids]
        )
        query_columns = block.select(["vec_id", "tag"]).take(query_indices).columns
        return pa.table(
            [*query_columns, *map(np.concatenate, (result_ids, result_scores))],
            schema=_RESULT_SCHEMA,
        )

    ship_package(vectors.sparkSession)
    blocks, n_blocks = _assign_partitions(queries, "block", config.block_values, config)
    shards, n_shards = _assign_partitions(vectors, "shard", config.shard_values, config)
    tile_keys = ["dimensions", "block", "shard"]
    blocks = blocks.selectExpr("*", f"explode(sequence(0L, {n_shards - 1})) AS shard")
    shards = shards.selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE coalescing them.
    blocks, shards = (
        df.repartition(2 * n_blocks * n_shards, *tile_keys).groupBy(*tile_keys)
        for df in (blocks, shards)
    )
    rank_window = Window.partitionBy("query_id", "tag").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        blocks.cogroup(shards)
        .applyInArrow(search_tile, "query_id long, tag long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= config.k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, target_size: int, config: SearchConfig
) -> tuple[DataFrame, int]:
    """Return valid rows in partitions of about ``target_size`` values, and the partition count."""
    valid_df = (
        df.selectExpr("CAST(vec_id AS long)", "CAST(embedding AS array<double>)")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
        .distinct()
        .selectExpr(
            "*", "size(embedding) AS dimensions", "xxhash64(vec_id, embedding) AS tag"
        )
    )
    stored_df, total_size = Scratch().measure(
        valid_df, f"{partition_col}s", f"sum(dimensions + {config.n_trees})"
    )
    n_partitions = math.ceil((total_size or 1) / target_size)
    return (
        stored_df.selectExpr("*", f"pmod(tag, {n_partitions}) AS {partition_col}"),
        n_partitions,
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_array(table["embedding"])[1].reshape(table.num_rows, -1)
