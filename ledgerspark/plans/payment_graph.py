"""Payment graph analysis, where each posting is an edge from the debited to the credited account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.operators import graphs
from ledgerspark.runtime import materialize

_EDGE_COLUMNS = ("debet_account_rk AS source", "credit_account_rk AS target")


def find_connected_components(postings: DataFrame) -> DataFrame:
    """Assign each account to a connected component, identified by its smallest account key."""
    return graphs.connected_components(postings.selectExpr(*_EDGE_COLUMNS)).selectExpr(
        "node AS account_rk", "component AS cluster_id", "size AS cluster_size"
    )


def compute_flow_rank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank in the payment graph. The scores sum to 1."""
    ranks = graphs.page_rank(postings.selectExpr(*_EDGE_COLUMNS), iterations)
    return ranks.withColumnRenamed("node", "account_rk")


def unknown_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find accounts reachable by funds from unknown accounts, with earliest arrival and hop count."""
    payments = postings.filter(
        "debet_amount > 0 AND debet_account_rk != credit_account_rk"
    )
    transfers = materialize(
        payments.selectExpr(*_EDGE_COLUMNS, "oper_date AS on_date").distinct(),
        "transfers",
    )
    nodes = transfers.selectExpr("explode(array(source, target)) AS node").distinct()
    known_nodes = accounts.selectExpr("account_rk AS node").distinct()
    unknown_nodes = nodes.join(known_nodes.hint("merge"), "node", "anti")
    return graphs.earliest_arrivals(transfers, unknown_nodes).withColumnRenamed(
        "node", "account_rk"
    )
