"""Lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

A table has one file per key shard. The leading bits of a key select a bucket in the sorted array,
which stores only the key suffixes. Rows are dictionary-encoded, since most keys share a few
distinct rows. Workers on the same machine share the mapped pages and load them on demand.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ledgerspark.llm.tasks import to_list_array, sizes_to_offsets
from ledgerspark.llm.words import hash_rows, factorize_hashes
from ledgerspark.runtime import scratch_path
from ledgerspark.sources.files import FileSystem

_KEYS_PER_BUCKET = 16
_MAX_MAPPED_FILES = 30_000


def partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that sort the keys by shard, and each non-empty shard with its slice."""
    # NumPy division by a constant is much faster than modulo.
    divisor = np.uint64(n_shards)
    shards = (keys - keys // divisor * divisor).astype(np.min_scalar_type(n_shards))
    bounds = pairwise(sizes_to_offsets(np.bincount(shards)).tolist())
    slices = [
        (shard, slice(start, end))
        for shard, (start, end) in enumerate(bounds)
        if start < end
    ]
    return np.argsort(shards, kind="stable"), slices


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative values to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def serialize_shard(
    keys: np.ndarray, columns: Sequence[np.ndarray], key_bits: int
) -> bytes:
    """Serialize a shard's sorted, distinct ``keys`` and their ``columns`` to Arrow IPC bytes.

    With ``key_bits=64``, keys are stored losslessly. With 32, lookups have a false positive rate
    of about 1 in 300 million, regardless of table size.
    """
    bucket_bits = max((len(keys) // _KEYS_PER_BUCKET).bit_length(), 1)
    bucket_ids, suffixes = _split_keys(keys, bucket_bits, key_bits)
    first_indices, codes = factorize_hashes(hash_rows(columns))
    distinct_rows = np.array(
        [column.take(first_indices) for column in columns], np.int64
    ).T
    arrays = {
        "buckets": narrowed(
            sizes_to_offsets(np.bincount(bucket_ids, minlength=1 << bucket_bits))
        ),
        "rests": suffixes,
        "codes": narrowed(codes),
        "rows": narrowed(distinct_rows.ravel()),
    }
    batch = pa.record_batch(
        {name: to_list_array([0, len(a)], a) for name, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class HashArrays:
    """Handle to a stored table of ``n_columns`` counts per key, small enough for task closures.

    If ``folder`` is ``mounted`` on the workers, they memory-map its files directly. Otherwise
    Spark distributes the files to every executor, including replacements for lost executors.
    """

    folder: str
    mounted: bool
    n_shards: int
    n_columns: int

    @classmethod
    def publish(cls, shards: DataFrame, n_shards: int, n_columns: int) -> HashArrays:
        """Write each ``shard``'s ``content`` to a separate file in the shared folder."""
        spark = shards.sparkSession
        folder = scratch_path(spark, "hash-arrays")
        contents = shards.selectExpr("shard", "string(content)")
        contents.write.partitionBy("shard").text(folder, compression="none")
        uri = FileSystem(spark, folder).uri(folder)
        if uri.scheme == "file":
            return cls(uri.path, True, n_shards, n_columns)
        spark.sparkContext.addFile(uri.geturl(), recursive=True)
        return cls(Path(uri.path).name, False, n_shards, n_columns)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row in a :func:`narrowed` dtype, or zeros if the key is missing."""
        folder = self.folder if self.mounted else SparkFiles.get(self.folder)
        sort_indices, shard_slices = partition_by_shard(keys, self.n_shards)
        row_chunks = [np.zeros((1, self.n_columns), np.uint8)]
        n_rows = 1
        row_indices = np.zeros(len(keys), np.int32)
        for shard, shard_slice in shard_slices:
            if arrays := _mmap_shard(f"{folder}/shard={shard}"):
                bucket_offsets, suffixes, codes, rows = arrays
                key_indices = sort_indices[shard_slice]
                positions, hits = _search_buckets(
                    bucket_offsets, suffixes, keys.take(key_indices)
                )
                row_chunks.append(
                    rows.reshape(-1, self.n_columns).take(codes.take(positions), axis=0)
                )
                row_indices[key_indices.take(hits)] = np.arange(
                    n_rows, n_rows + len(hits)
                )
                n_rows += len(hits)
        return np.concatenate(row_chunks).take(row_indices, axis=0)


def _search_buckets(
    bucket_offsets: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search each key's bucket; return the hits' table positions and indices in ``keys``."""
    bucket_ids, targets = _split_keys(
        keys, len(bucket_offsets).bit_length() - 1, 8 * suffixes.itemsize
    )
    first = bucket_offsets.take(bucket_ids).astype(np.int64)
    last = bucket_offsets[1:].take(bucket_ids).astype(np.int64) - 1
    low = first.copy()
    for power in reversed(range(int((last - first).max()).bit_length())):
        step = 1 << power
        low += (suffixes.take(np.minimum(low + step, last)) <= targets) * step
    low = np.minimum(low, last)
    hits = np.flatnonzero((low >= first) & (suffixes.take(low) == targets))
    return low.take(hits), hits


def _split_keys(
    keys: np.ndarray, bucket_bits: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = keys << np.uint64(bucket_bits) >> np.uint64(64 - key_bits)
    return (keys >> np.uint64(64 - bucket_bits)).view(np.int64), suffixes.astype(
        f"u{key_bits // 8}"
    )


@lru_cache(_MAX_MAPPED_FILES)
def _mmap_shard(folder: str) -> tuple[np.ndarray, ...]:
    """Memory-map the shard in ``folder`` and return its arrays, or ``()`` for an empty shard."""
    if not Path(folder).parent.is_dir():
        raise FileNotFoundError(f"{folder} is not shared with this executor")
    for path in Path(folder).glob("part-*"):
        with pa.memory_map(str(path)) as file:
            batch = pa.ipc.open_stream(file).read_next_batch()
        return tuple(column.values.to_numpy() for column in batch.columns)
    return ()
