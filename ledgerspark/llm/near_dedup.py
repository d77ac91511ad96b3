"""Cluster exact and near-duplicate documents using weighted MinHash LSH.

Texts that share an LSH band form a bucket. Two texts in a bucket are joined by an edge if their
exact weighted Jaccard similarity meets the threshold, and each connected component is a cluster.
The pairs in a bucket are never materialized:

1. Each member is compared with the bucket's leader, the text with the lowest unique weight share.
2. A member not yet connected to the leader is then compared with the other members, skipping those
   it is already connected to and those whose weights cannot meet the threshold.

A group of duplicates therefore costs about one comparison per text, without losing connectivity.
Comparisons run in tiles of bounded size, regardless of bucket size. When a group's similarities
fall just below the threshold, one matrix product prunes nearly all the pairs in a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import (
    digest,
    replicate_rows,
    with_row_key,
    only,
    row_key,
    skew_join,
    sanitize_text,
    exclude_by_keys,
)
from ledgerspark.llm.scratch import Scratch, store
from ledgerspark.llm.tasks import flatten_list_array, sizes_to_offsets, concat_ranges
from ledgerspark.llm.weighted_shingles import SimilarityConfig, sketch_texts
from ledgerspark.operators.graphs import connected_components

_LEAST_COLUMN = 50
_FEW_PIVOTS = 8
_MATRIX_CELLS = 2_000_000
_ROUNDING = 1e-9
_TILE = ("leader", "y", "x")
_LINKS = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "originality": pa.float64()}
)
_LINK_COLUMNS = "source long, target long, originality double"


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``, ``class_size``) and ``keep`` flag.

    Exactly one row per cluster is kept: one with the smallest id, which is also the cluster id.
    Null ids sort last. Null and empty texts are duplicates of each other; any other text without
    words only matches identical text.
    """
    return _cluster_documents(docs, config).select(
        "doc_id", "class_id", "class_size", "keep"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row :func:`find_near_duplicates` keeps for each cluster, with all its columns."""
    with Scratch() as scratch:
        duplicates, n_identical = scratch.measure(
            _cluster_documents(docs, config).filter("NOT keep"),
            "copies",
            "count_if(key = kept_key)",
        )
        deduplicated = exclude_by_keys(docs, duplicates)
        if not n_identical:
            return deduplicated
        # Excluding by key also drops a kept row with a duplicate's id and text, so restore one.
        identical_rows = with_row_key(only(docs, duplicates.filter("key = kept_key")))
    return deduplicated.union(identical_rows.dropDuplicates(["key"]).select("row.*"))


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    keyed_docs = store(
        docs.select(
            F.col("doc_id").cast("long"),
            row_key().alias("key"),
            digest(sanitize_text()).alias("content"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "documents",
    )
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key", "row")).alias(
        "first"
    )
    texts = docs.select(
        digest(sanitize_text()).alias("key"), sanitize_text().alias("text")
    )
    with Scratch() as scratch:
        nodes = sketch_texts(texts.dropDuplicates(["key"]), config, scratch)
        components = connected_components(
            _build_duplicate_edges(nodes, config, scratch)
        )
        content_components = nodes.join(components, "node").selectExpr(
            "key AS content", "component"
        )
        contents = scratch.store(
            keyed_docs.groupBy("content")
            .agg(first_row, F.count("*").alias("copies"))
            .join(content_components, "content", "left")
            .withColumn(
                "class", F.expr("coalesce(binary(string(component)), content)")
            ),
            "contents",
        )
        clusters = contents.groupBy("class").agg(
            F.min("first").alias("kept"), F.sum("copies").alias("class_size")
        )
        assignments = skew_join(
            contents.select("content", "class"), clusters, ["class"]
        )
        assignments = store(assignments.drop("class"), "classes")
    return skew_join(keyed_docs, assignments, ["content"]).selectExpr(
        "doc_id",
        "key",
        "kept.doc_id AS class_id",
        "class_size",
        "row = kept.row AS keep",
        "kept.key AS kept_key",
    )


def _build_duplicate_edges(
    nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build enough verified edges to connect every pair of near duplicates that share a band."""
    members = scratch.store(_assign_bucket_leaders(nodes, config), "bucket-members")
    leader_edges = _verify_candidates(
        members.selectExpr("*", "node = leader AS pivot", "node AS label"),
        nodes,
        config,
        scratch,
    )
    # Nodes with the same label are known to be connected.
    labels = leader_edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("min_by(source, struct(originality, source)) AS label")
    )
    candidates = members.filter("hopeful AND node != leader")
    candidates = skew_join(
        candidates, labels.toDF("leader", "leading"), ["leader"], "left"
    )
    candidates, n_pivots = scratch.measure(
        candidates.join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .withColumn("pivot", F.expr("label != coalesce(leading, leader)")),
        "unsettled-members",
        "count_if(pivot)",
    )
    if not n_pivots:
        return leader_edges
    return leader_edges.union(_verify_candidates(candidates, nodes, config, scratch))


def _assign_bucket_leaders(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and distinct ``leader`` of its buckets.

    ``hopeful`` flags nodes with enough shared weight to possibly match another non-leader member.
    """
    entries = nodes.selectExpr(
        "node",
        "total",
        "shared",
        "size + size(bands) AS size",
        "explode(bands) AS bucket",
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("min_by(node, struct(1 - shared / total, node)) AS leader"),
        F.count("*").alias("members"),
        F.min("total").alias("lightest"),
    )
    is_candidate = (
        f"members > 2 AND shared >= {config.overlap_share!r}D * (total + lightest)"
    )
    return (
        skew_join(entries, buckets.filter("members > 1"), ["bucket"])
        .groupBy("leader", "node", "size")
        .agg(F.bool_or(F.expr(is_candidate)).alias("hopeful"))
    )


def _verify_candidates(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Compare each ``pivot`` with the members that share its leader but not its ``label``.

    Each group is partitioned into a grid of tiles, with pivots assigned to rows and members to
    columns. When there are few pivots, replicating them is cheap, so columns are narrower than
    memory requires. Row length grows with group size, so pivot replication is spread across tasks.
    """
    width_by_size = f"sum(size) / {config.tile_shingles}"
    width_by_count = f"count(*) / greatest(count_if(pivot), {_LEAST_COLUMN})"
    grids = members.groupBy("leader").agg(
        F.expr(
            f"int(ceil(sum(if(pivot, size, 0)) / {config.tile_shingles})) AS height"
        ),
        F.expr(f"int(ceil(greatest({width_by_size}, {width_by_count}))) AS width"),
    )
    tile_exprs = (
        "pmod(hash(node, 0), height) AS own_y",
        "pmod(hash(node), width) AS own_x",
    )
    assigned = (
        skew_join(members, grids.filter("height > 0"), ["leader"])
        .selectExpr("leader", "node", "label", "pivot", "height", "width", *tile_exprs)
        .join(nodes.drop("key", "size"), "node")
    )
    column_replicas = assigned.selectExpr(
        "*", "own_x AS x", "explode(sequence(0, height - 1)) AS y"
    )
    row_replicas = replicate_rows(
        assigned.filter("pivot AND width > 1"), "width", "x"
    ).filter("x != own_x")
    tiles = (
        column_replicas.unionByName(row_replicas.selectExpr("*", "own_y AS y"))
        .selectExpr("*", "y = own_y AS asks", "x = own_x AS answers")
        .groupBy(*_TILE)
    )
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, config.overlap_share), _LINK_COLUMNS
    )
    return scratch.store(edges, "links")


def _compare_tile(tile: pa.Table, overlap_share: float) -> pa.Table:
    """Return edges from the tile's pivots, skipping most between already connected nodes."""
    node_ids, total_weight, shared_weight, is_pivot, is_source, is_target, labels = (
        tile[name].to_numpy().copy()
        for name in ("node", "total", "shared", "pivot", "asks", "answers", "label")
    )
    bands = flatten_list_array(tile["bands"])[1].reshape(len(node_ids), -1)
    shingle_arrays = (
        *flatten_list_array(tile["shingles"]),
        flatten_list_array(tile["weights"])[1],
    )
    compute_overlaps = partial(_overlaps, *shingle_arrays)
    pivots = np.flatnonzero(is_pivot & is_source)
    if len(pivots) > _FEW_PIVOTS:
        bounds = _overlap_bounds(*shingle_arrays, pivots)
    else:
        bounds = (np.minimum(shared_weight[pivot], shared_weight) for pivot in pivots)
    edges = []
    for pivot, upper_bound in zip(pivots, bounds, strict=True):
        min_overlap = overlap_share * (total_weight[pivot] + total_weight)
        # Compare each pair of pivots only once, with the smaller node id as the source.
        is_eligible = is_target & ~(is_pivot & (node_ids <= node_ids[pivot]))
        candidates = np.flatnonzero(is_eligible & (upper_bound >= min_overlap))
        candidates = candidates[(bands[candidates] == bands[pivot]).any(axis=1)]
        batch_size = 4
        while len(candidates := candidates[labels[candidates] != labels[pivot]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            matches = batch[compute_overlaps(pivot, batch) >= min_overlap[batch]]
            labels[np.isin(labels, labels[matches])] = labels[pivot]
            edges += [
                (
                    node_ids[pivot],
                    target,
                    1 - shared_weight[pivot] / total_weight[pivot],
                )
                for target in node_ids[matches]
            ]
            batch_size *= 4
    return pa.Table.from_struct_array(pa.array(edges, pa.struct(_LINKS)))


def _overlap_bounds(
    edges: np.ndarray, shingles: np.ndarray, weights: np.ndarray, pivots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each pivot, an upper bound on its :func:`_overlaps` with every text.

    The minimum of two weights is at most their geometric mean, so a matrix product bounds the most
    frequent shingles. The remaining repeated shingles add at most their weight in either text.
    """
    n_texts = len(edges) - 1
    block_size = max(_MATRIX_CELLS // n_texts, 1)
    text_indices = np.repeat(np.arange(n_texts), np.diff(edges))
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    ranks = np.argsort(np.argsort(-counts))[codes]
    n_repeated = np.count_nonzero(counts > 1)
    sqrt_weights = np.zeros((n_texts, min(block_size, n_repeated)))
    is_frequent = ranks < sqrt_weights.shape[1]
    sqrt_weights[text_indices[is_frequent], ranks[is_frequent]] = np.sqrt(
        weights[is_frequent]
    )
    residual = np.bincount(
        text_indices, weights * (~is_frequent & (ranks < n_repeated)), n_texts
    )
    for start in range(0, len(pivots), block_size):
        block = pivots[start : start + block_size]
        yield from (
            sqrt_weights[block] @ sqrt_weights.T
            + np.minimum(residual[block, None], residual)
        ) * (1 + _ROUNDING)


def _overlaps(
    edges: np.ndarray,
    shingles: np.ndarray,
    weights: np.ndarray,
    own: int,
    others: np.ndarray,
) -> np.ndarray:
    """Sum the minimum weights of the shingles that text ``own`` shares with each of ``others``."""
    shingles = shingles.view(np.uint64)
    own_slice = slice(edges[own], edges[own + 1])
    sizes = edges[others + 1] - edges[others]
    other_indices = concat_ranges(edges[others], sizes)
    positions = np.searchsorted(shingles[own_slice][:-1], shingles[other_indices])
    is_shared = shingles[own_slice][positions] == shingles[other_indices]
    min_weights = (
        np.minimum(weights[own_slice][positions], weights[other_indices]) * is_shared
    )
    return np.add.reduceat(min_weights, sizes_to_offsets(sizes)[:-1])
