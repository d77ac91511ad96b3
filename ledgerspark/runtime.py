"""Spark session utilities for shared scratch space, lineage truncation and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerspark.errors import LedgerError

COMPRESSION = "zstd"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory (``spark.checkpoint.dir``).

    The directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise LedgerError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _create_local_scratch_dir()
    return f"{base_dir.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerspark-")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, label: str, measure: str
) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute the SQL aggregate ``measure`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.expr(f"{measure} AS measure")), label
    )
    return materialized, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs do not leave cores idle.

    Returns results in input order. Waits for all actions before raising the first error, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
