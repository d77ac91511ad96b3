"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Each iteration is a join and an aggregation. Its result is materialized in shared scratch space,
which truncates the lineage and limits the cost of a lost executor to one iteration. A node's edges
are never collected into a single task.
"""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable, IterativeJoin
from ledgerspark.runtime import materialize, materialize_measured, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node ID) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks the nodes
    in a new pseudo-random order and merges every node into its lowest-ranked neighbour, including
    itself. This removes a constant fraction of the nodes, so even a long chain converges in a
    logarithmic number of iterations.
    """
    non_loop_count_expr = "count_if(source != target)"
    active_edges, edge_count = materialize_measured(
        _to_undirected(edges), "links", non_loop_count_expr
    )
    nodes = active_edges.selectExpr("explode(array(source, target)) AS node").distinct()
    merge_maps: list[LookupTable] = []
    while edge_count:
        active_edges = active_edges.filter("source != target")
        merge_map = LookupTable.stored(
            _select_merge_targets(active_edges, seed=len(merge_maps)), ["label"]
        )
        contracted = _relabel(
            _relabel(active_edges, "source", merge_map, active_edges),
            "target",
            merge_map,
            active_edges,
        )
        remaining = _to_undirected(contracted.filter("source != target"))
        active_edges, edge_count = materialize_measured(
            remaining, "links", non_loop_count_expr
        )
        merge_maps.append(merge_map)

    labelled = nodes.selectExpr("node", "node AS root")
    for merge_map in merge_maps:
        labelled = _relabel(labelled, "root", merge_map, labelled)
    labelled, node_count = materialize_measured(labelled, "roots", "count(*)")
    components = aggregate_by(
        labelled, ["root"], "min(node) AS component", "count(*) AS size"
    )
    return (
        LookupTable.bounded(components, ["root"], node_count)
        .attach(labelled)
        .drop("root")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.selectExpr(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return f"xxhash64({node_col}, {seed})"

    candidates = edges.selectExpr(
        "explode(array(source, target)) AS label",
        f"if({rank_expr('source')} < {rank_expr('target')}, source, target) AS choice",
    )
    return aggregate_by(
        candidates, ["label"], f"min_by(choice, {rank_expr('choice')}) AS merged"
    )


def _relabel(
    df: DataFrame, column: str, merge_map: LookupTable, materialized_df: DataFrame
) -> DataFrame:
    label = f"{column} AS label"
    joined = merge_map.attach(
        df.selectExpr("*", label), "left", keys_like=materialized_df.selectExpr(label)
    )
    return joined.selectExpr(
        *(f"coalesce(merged, {c}) AS {c}" if c == column else c for c in df.columns)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after a fixed number of ``iterations``.

    Parallel edges all count, and self-loops are ignored. The score of dangling nodes is distributed
    evenly over all nodes. Like the teleport term, that contribution is the same for every node, so
    both are tracked as one scalar: the amount needed to make the scores sum to 1.
    """
    weights = materialize(
        aggregate_by(
            edges, ["source", "target"], "count_if(source != target) AS weight"
        ),
        "weights",
    )
    endpoints = weights.selectExpr(
        "stack(2, source, weight, target, 0L) AS (source, weight)"
    )
    nodes, node_count = materialize_measured(
        aggregate_by(endpoints, ["source"], "sum(weight) AS outgoing"),
        "nodes",
        "count(*)",
    )
    transitions = (
        LookupTable(nodes, ["source"], node_count)
        .attach(weights.filter("weight > 0"))
        .selectExpr(
            "source", "target", f"{literal(damping)} * weight / outgoing AS share"
        )
    )
    # Add zero-weight self-loops so that nodes with no incoming edges stay in the result.
    transitions = materialize(
        transitions.union(nodes.selectExpr("source", "source", "0D")), "shares"
    )

    def compute_scores(received: DataFrame, total: float | None) -> DataFrame:
        base_score = (1 - (total or 0)) / max(node_count, 1)
        return received.selectExpr(
            "source", f"received + {literal(base_score)} AS score"
        )

    ranks = compute_scores(nodes.selectExpr("source", "0 AS received"), 0)
    with IterativeJoin(transitions, ["source"]) as graph:
        for _ in range(iterations):
            contribs = graph.join(ranks, node_count)
            received = aggregate_by(
                contribs, ["target AS source"], "sum(score * share) AS received"
            )
            ranks = compute_scores(
                *materialize_measured(received, "ranks", "sum(received)")
            )
    return ranks.withColumnRenamed("source", "node")


def earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the nodes reachable from ``origins`` by time-respecting paths (non-decreasing dates).

    ``edges`` must have an ``on_date`` column and ``origins`` a unique ``node`` column. Each
    reachable non-origin node is returned with its ``first_reached`` date and ``min_hops``, which
    may come from different paths. After iteration *k*, every node has its earliest arrival within
    *k* hops. Each iteration writes only improved arrivals, which form the next frontier, and the
    outputs of all iterations are merged once at the end.
    """
    spark = edges.sparkSession
    arrivals_dir = scratch_path(edges.sparkSession, "arrivals")
    new_arrivals = origins.selectExpr(
        "node", f"{literal(date.min)} AS arrival", "0 AS hops"
    )
    reader = spark.read.schema(new_arrivals.schema).option("recursiveFileLookup", True)
    with IterativeJoin(edges, ["source"]) as graph:
        for hops in count():
            observation = Observation()
            new_arrivals.observe(observation, F.count("*").alias("rows")).write.parquet(
                f"{arrivals_dir}/{hops}"
            )
            all_arrivals = reader.parquet(arrivals_dir)
            if not observation.get["rows"]:
                break
            frontier = reader.parquet(f"{arrivals_dir}/{hops}").selectExpr(
                "node AS source", "arrival"
            )
            next_edges = graph.join(frontier, observation.get["rows"]).filter(
                "on_date >= arrival"
            )
            # Force a sort-merge join, or Spark would broadcast all arrivals through the driver on
            # every iteration.
            new_arrivals = (
                aggregate_by(next_edges, ["target"], "min(on_date) AS on_date")
                .join(
                    all_arrivals.hint("merge"),
                    F.expr("node = target AND arrival <= on_date"),
                    "anti",
                )
                .selectExpr(
                    "target AS node", "on_date AS arrival", f"{hops + 1} AS hops"
                )
            )
    reached = all_arrivals.filter("hops > 0")
    return aggregate_by(
        reached, ["node"], "min(arrival) AS first_reached", "min(hops) AS min_hops"
    )
