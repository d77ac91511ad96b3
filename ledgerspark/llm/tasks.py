"""Utilities for running Python in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.runtime import scratch_path
from ledgerspark.sources.files import FileSystem

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, which need not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = scratch_path(spark, package_dir.name) + ".zip"
    FileSystem(spark, path).write_bytes(path, archive.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of about ``BATCH_BYTES`` of ``text``, or one oversized row."""
    return map_partitions(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds about ``limit`` bytes of ``text``, or one oversized row."""
    for batch in batches:
        for start, stop in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling at most ``limit`` excluding its last item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always true."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose rows are the ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric list column's offsets and values; the inverse of :func:`to_list_array`."""
    sizes = pc.list_value_length(column).to_numpy()
    return sizes_to_offsets(sizes), pc.list_flatten(column).to_numpy()


class BoundedCache(dict):
    """A memoization cache for ``compute``, cleared whenever its total weight exceeds ``capacity``.

    An entry's weight is ``weigher(key)``. A cache hit costs a single dictionary lookup.
    """

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int,
        weigher: Callable[[Any], int],
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._weight = weigher
        self._load = 0

    def __missing__(self, key: Hashable) -> Any:
        if self._load > self._capacity:
            self.clear()
            self._load = 0
        self._load += self._weight(key)
        value = self[key] = self._compute(key)
        return value
