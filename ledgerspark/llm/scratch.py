"""Materialize intermediate tables in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerspark.runtime import scratch_path
from ledgerspark.sources.files import FileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep tables with large rows splittable and limit reader memory usage.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.compression.codec.zstd.level": "1",
    "compression": "zstd",
}


class Scratch:
    """Context manager that tracks an operator step's temporary tables and deletes them on exit."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(table for table, _ in self._made))

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        return self._read(_write(df, label), like=df)

    def store_apart(
        self, df: DataFrame, label: str, partition_col: str, values: Sequence[str]
    ) -> list[DataFrame]:
        """Materialize ``df`` partitioned by ``partition_col`` and return one table per value."""
        path = _write(df, label, partition_col)
        existing = FileSystem(df.sparkSession, path).names(path)
        like = df.drop(partition_col)
        partition_dirs = (f"{partition_col}={value}" for value in values)
        return [
            self._read(f"{path}/{d}", like) if d in existing else like.limit(0)
            for d in partition_dirs
        ]

    def _read(self, path: str, like: DataFrame) -> DataFrame:
        table = like.sparkSession.read.schema(like.schema).parquet(path)
        self._made.append((table, path))
        return table

    def measure(
        self, df: DataFrame, label: str, agg_expr: str = "count(*)"
    ) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also compute the SQL aggregate ``agg_expr`` in the same pass."""
        observation = Observation()
        table = self.store(
            df.observe(observation, F.expr(f"{agg_expr} AS measure")), label
        )
        return table, observation.get["measure"]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables if they were stored in this scratch space."""
        for table, path in self._made:
            if table in tables:
                FileSystem(table.sparkSession, path).remove_scratch(path)
        self._made = [
            (table, path) for table, path in self._made if table not in tables
        ]


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and keep it for the lifetime of the application."""
    return Scratch().store(df, label)


def _write(df: DataFrame, label: str, *partition_by: str) -> str:
    """Write ``df`` to a new directory and have Spark clean up the now unneeded shuffle files."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return path
