"""Count all n-grams in a corpus, with the adjusted counts needed for Kneser-Ney smoothing.

Words are counted in one shuffle, followed by one per n-gram order, highest first. Tasks aggregate
map-side and partition by the hash of the whole n-gram, so frequent words or contexts do not cause
skew. Each shard writes its sorted array, and emits suffix continuation counts and context follower
counts for the next lower order.

Records are shuffled in compressed blocks. Word ids are assigned roughly by frequency, which keeps a
block's high bytes nearly constant. In memory, each field is an array of the smallest dtype needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from ledgerspark.llm.hash_arrays import (
    HashArrays,
    partition_by_shard,
    narrowed,
    serialize_shard,
)
from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.tasks import (
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from ledgerspark.llm.words import hash_rows, hash_words, factorize_hashes, sort_hashes
from ledgerspark.operators.frames import union_all
from ledgerspark.runtime import get_shuffle_partitions

# Token ids; 0 is reserved for out-of-vocabulary tokens.
BEGIN, FIRST_WORD = 1, 2

# N-gram row layout: its adjusted count; then, as a context, the sum of its followers' adjusted
# counts and the number of followers with a count of 1, 2, and 3 or more.
COUNT, TOTAL, FOLLOWERS = 0, 1, slice(2, 5)
N_COLUMNS = 5

# Blocks for a lower order are shuffled in waves, so only one wave at a time is duplicated on disk.
_WAVES = ("wave0", "wave1")
_END_HASH = xxhash.xxh3_64_intdigest(b"")
_BLOCK_SCHEMA = "shard int, content binary"
_OUTPUT_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        shard=pa.int32(),
        content=pa.binary(),
        tally=pa.list_(pa.int64()),
    )
)

_Blocks = Iterator[tuple[int, bytes]]
_Records = list[np.ndarray]


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: ASCII-lowercased words, with an end token after each text.

    ``codes`` index the ``hashes`` of the distinct tokens. Each text is left-padded with code -1.
    ``places`` holds the positions of non-padding tokens, and ``sizes`` the token count per text.
    """

    hashes: np.ndarray
    codes: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, padding: int) -> Tokens:
        """Tokenize a column of texts."""
        word_hashes, sizes = hash_words(pc.ascii_lower(texts))
        first_indices, word_codes = factorize_hashes(word_hashes)
        offsets = sizes_to_offsets(padding + sizes + 1)
        codes = np.full(offsets[-1], -1)
        codes[concat_ranges(offsets[:-1] + padding, sizes)] = word_codes
        codes[offsets[1:] - 1] = len(first_indices)
        hashes = np.append(word_hashes.take(first_indices), np.uint64(_END_HASH))
        return cls(hashes, codes, np.flatnonzero(codes >= 0), sizes + 1)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table of the ``size`` distinct tokens in a corpus of ``n_tokens`` tokens."""

    table: HashArrays
    size: int
    n_tokens: int

    def describe(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id and corpus count for each code; padding maps to ``BEGIN``."""
        rows = self.table.lookup(tokens.hashes).astype(np.int64)
        token_ids, counts = np.vstack([rows, [BEGIN, 0]]).T
        return narrowed(token_ids), counts


@dataclass(frozen=True)
class NgramOrder:
    """Counts for the n-grams of a single order.

    ``total`` is the sum of their adjusted counts, and ``histogram`` holds the number of n-grams
    with an adjusted count of 1, 2, 3, 4, and 5 or more.
    """

    table: HashArrays
    total: int
    histogram: tuple[int, ...]


def count_words(texts: DataFrame) -> Vocabulary:
    """Count the tokens in the ``text`` column and assign each an id."""
    n_shards = get_shuffle_partitions(texts.sparkSession)

    def map_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"], padding=0)
        counts = np.bincount(tokens.codes)
        used_codes = np.flatnonzero(counts)
        records = [tokens.hashes[used_codes], narrowed(counts[used_codes])]
        return _to_record_batch(
            _serialize_blocks(tokens.hashes[used_codes], records, n_shards)
        )

    def reduce_counts(
        shard: int, records: _Records
    ) -> tuple[bytes, list[int], _Blocks]:
        hashes, (counts,) = _sum_by_key(records[0].astype(np.uint64), records[1:], 0)
        counts = counts.astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        columns = [FIRST_WORD + ranks * n_shards + shard, counts]
        return (
            serialize_shard(hashes, columns, key_bits=64),
            [len(counts), counts.sum()],
            iter(()),
        )

    with Scratch() as scratch:
        files, *_ = _reduce(
            [map_text_batches(texts, map_batch, _BLOCK_SCHEMA)],
            n_shards,
            1,
            reduce_counts,
            scratch,
        )
        return Vocabulary(
            HashArrays.publish(files, n_shards, n_columns=2), *_sum_tallies(files, 2)
        )


def count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, tokens_per_shard: int
) -> list[NgramOrder]:
    """Count n-grams of lengths 1 to ``order``, with one shard per ``tokens_per_shard`` tokens."""
    n_shards = max(
        math.ceil(vocabulary.n_tokens / tokens_per_shard), vocabulary.table.n_shards
    )

    def map_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"], padding=order - 1)
        token_ids = vocabulary.describe(tokens)[0][tokens.codes]
        ngrams = [token_ids[tokens.places - lag] for lag in reversed(range(order))]
        records = [*ngrams, np.ones(len(tokens.places), np.uint8)]
        return _to_record_batch(
            _serialize_blocks(*_sum_by_key(hash_rows(ngrams), records, order), n_shards)
        )

    orders, waves = [], [[map_text_batches(texts, map_batch, _BLOCK_SCHEMA)]]
    with Scratch() as scratch:
        for n in range(order, 0, -1):
            reducer = partial(_reduce_shard, n, n_shards)
            outputs = [
                _reduce(wave, n_shards, len(waves), reducer, scratch) for wave in waves
            ]
            files, *waves = zip(*outputs, strict=True)
            table = HashArrays.publish(
                union_all(files), n_shards, N_COLUMNS if n < order else 1
            )
            total, *histogram = _sum_tallies(union_all(files), 6)
            orders.insert(0, NgramOrder(table, total, tuple(histogram)))
            scratch.release(*files)
    return orders


def _reduce_shard(
    n: int, n_shards: int, _shard: int, records: _Records
) -> tuple[bytes, list[int], _Blocks]:
    """Aggregate one shard of ``n``-grams into its file, count statistics and lower-order blocks."""
    keys, records = _sum_by_key(hash_rows(records[:n]), records, n)
    shard_bytes = serialize_shard(keys, records[n:], key_bits=32)
    is_observed = records[n] > 0
    *ngrams, counts = (field[is_observed] for field in records[: n + 1])
    unpadded_counts = (counts[ngrams[1] != BEGIN] if n > 1 else counts).astype(np.int64)
    stats = [
        unpadded_counts.sum(),
        *np.bincount(np.minimum(unpadded_counts, 5), minlength=6)[1:],
    ]
    return (
        shard_bytes,
        stats,
        _emit_lower_order_counts(ngrams, counts, n_shards) if n > 1 else iter(()),
    )


def _emit_lower_order_counts(
    ngrams: _Records, counts: np.ndarray, n_shards: int
) -> _Blocks:
    """Yield the counts that distinct n-grams contribute to their suffixes and contexts.

    A suffix's continuation count is the number of distinct words preceding it. Nothing precedes the
    start of a text, so a shorter n-gram padded to this order passes its count on to its suffix and
    contributes to no context.
    """
    lower_order = len(ngrams) - 1
    is_padded = ngrams[1] == BEGIN
    suffix_records = [*ngrams[1:], np.where(is_padded, counts, 1)]
    keys, records = _sum_by_key(hash_rows(ngrams[1:]), suffix_records, lower_order)
    records += [np.zeros(len(keys), np.uint8)] * (N_COLUMNS - 1)
    yield from _serialize_blocks(keys, records, n_shards)
    *contexts, counts = (field[~is_padded] for field in [*ngrams[:-1], counts])
    context_records = [*contexts, counts, counts == 1, counts == 2, counts > 2]
    keys, records = _sum_by_key(hash_rows(contexts), context_records, lower_order)
    records.insert(lower_order + COUNT, np.zeros(len(keys), np.uint8))
    yield from _serialize_blocks(keys, records, n_shards)


def _reduce(
    blocks: Sequence[DataFrame],
    n_shards: int,
    n_waves: int,
    reducer: Callable[[int, _Records], tuple[bytes, list[int], _Blocks]],
    scratch: Scratch,
) -> list[DataFrame]:
    """Run ``reducer`` on one wave of blocks, with one task per shard, then release the blocks.

    Returns the table of shard files, followed by one table of new blocks per wave.
    """

    def reduce_group(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        deserialized = (_deserialize_block(block.as_py()) for block in group["content"])
        records = [np.concatenate(chunks) for chunks in zip(*deserialized, strict=True)]
        shard_bytes, stats, output_blocks = reducer(shard, records)
        rows = [("files", shard, shard_bytes, stats)]
        rows += [
            (_WAVES[target % len(_WAVES)], target, block, None)
            for target, block in output_blocks
        ]
        return pa.Table.from_struct_array(pa.array(rows, _OUTPUT_TYPE))

    keyed_blocks = union_all(blocks).selectExpr(
        "shard", "content", f"int(shard DIV {n_waves}) AS task"
    )
    tasks = keyed_blocks.repartitionById(math.ceil(n_shards / n_waves), "task").groupBy(
        "task"
    )
    output = tasks.applyInArrow(
        reduce_group, f"kind string, {_BLOCK_SCHEMA}, tally array<long>"
    )
    tables = scratch.store_apart(output, "ngrams", "kind", ["files", *_WAVES])
    scratch.release(*blocks)
    return tables


def _sum_tallies(files: DataFrame, size: int) -> Sequence[int]:
    return files.selectExpr(
        *(f"coalesce(sum(tally[{n}]), 0)" for n in range(size))
    ).first()


def _sum_by_key(
    keys: np.ndarray, records: _Records, n_key_fields: int
) -> tuple[np.ndarray, _Records]:
    """Sort and group records by key, summing all but the first ``n_key_fields`` fields."""
    keys, order = sort_hashes(keys)
    starts = run_starts(keys)
    first_indices = order.take(starts)
    offsets = np.append(starts, len(keys))
    key_fields = [field.take(first_indices) for field in records[:n_key_fields]]
    sums = (
        np.diff(sizes_to_offsets(field.take(order)).take(offsets))
        for field in records[n_key_fields:]
    )
    return keys.take(starts), [*key_fields, *map(narrowed, sums)]


def _serialize_blocks(keys: np.ndarray, records: _Records, n_shards: int) -> _Blocks:
    """Yield one block per shard: a header of field byte widths, then compressed byte planes."""
    order, partitions = partition_by_shard(keys, n_shards)
    widths = [(int(field.max(initial=0)).bit_length() + 7) // 8 for field in records]
    planes = []
    for field, width in zip(records, widths, strict=True):
        if width:
            reordered = field.take(order)
            planes += [
                (reordered >> 8 * byte).astype(np.uint8) for byte in range(width)
            ]
    compressor = zstandard.ZstdCompressor(level=1)
    for shard, partition in partitions:
        stream = compressor.compressobj()
        chunks = [bytes([len(widths), *widths])]
        for plane in planes:
            chunks += stream.compress(plane[partition]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        yield shard, b"".join([*chunks, stream.flush()])


def _deserialize_block(block: bytes) -> _Records:
    widths = block[1 : 1 + block[0]]
    frame = block[1 + block[0] :]
    content = zstandard.ZstdDecompressor().decompressobj().decompress(frame)
    planes = iter(np.frombuffer(content, np.uint8).reshape(sum(widths), -1))
    n_records = len(content) // sum(widths)
    records = [
        np.zeros(n_records, np.min_scalar_type(256**width - 1)) for width in widths
    ]
    for field, width in zip(records, widths, strict=True):
        for byte in range(width):
            field.view(np.uint8)[byte :: field.itemsize] = next(planes)
    return records


def _to_record_batch(blocks: _Blocks) -> pa.RecordBatch:
    shards, contents = zip(*blocks, strict=True)
    return pa.record_batch(
        {"shard": pa.array(shards, pa.int32()), "content": pa.array(contents)}
    )
