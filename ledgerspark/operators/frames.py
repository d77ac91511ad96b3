"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schema import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` with SQL expression strings, as in ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not re-evaluate columns.

    The optimizer inlines a column's expression into every filter it pushes down, which multiplies
    the cost of parsing. It does not push such filters through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognizes as empty."""
    null_cols = (
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.range(1).selectExpr(*null_cols).limit(0)
