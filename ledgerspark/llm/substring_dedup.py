"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

The corpus is split into shards, and a suffix array finds the duplicate windows within each shard.
Merging shards pairwise would be quadratic, so each window is assigned an *anchor* (a minimizer):
the minimum hash of its fixed-length substrings. Consecutive windows with the same anchor form a
*passage*. Equal windows have equal anchors, so only passages whose anchor occurs in multiple
shards need further processing:

* Identical passages are duplicates in full, and only one representative is processed.
* Distinct passages with the same anchor are shuffled to the same bucket. There they are
  suffix-sorted in shard order, and the shards are merged by binary search.
* If an anchor's passages overflow a bucket, they are searched recursively with longer anchors.

The same algorithm finds duplicate word sequences, using texts encoded as one hash per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import count, pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import digest, skew_join
from ledgerspark.llm.scratch import Scratch, store
from ledgerspark.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    find_duplicate_windows,
    window_starts,
)
from ledgerspark.llm.tasks import (
    Batches,
    map_partitions,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts,
    slices_by_size,
)
from ledgerspark.llm.words import GOLDEN_RATIO_64, hash_words
from ledgerspark.operators.frames import union_all

# A run: the windows of the text ``key`` whose start positions are in ``[start, stop)``.
_RUN_SCHEMA = "key binary, start int, stop int"
_RUN_FIELDS = ["key", "start", "stop"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum ``length`` in bytes of the duplicates to remove, plus shard and bucket sizes.

    The sizes do not affect the result. A task needs about 200 bytes of memory per shard byte.
    """

    length: int = 400
    shard_bytes: int = 1 << 18
    bucket_bytes: int = 1 << 20

    # Bytes per symbol. Lengths and positions are measured in symbols.
    width: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if self.length < 1 or 2 * self.shard_bytes + self.length > MAX_SHARD_BYTES:
            raise ValueError(
                f"a window and two shards must take 1 to {MAX_SHARD_BYTES} bytes"
            )

    @property
    def shard_symbols(self) -> int:
        """The number of symbols per shard."""
        return -(-self.shard_bytes // self.width)

    def anchor_lengths(self) -> list[int]:
        """Return increasing anchor lengths, from half the window length towards the full length."""
        return sorted(
            {self.length - (self.length >> shift) for shift in range(1, 24, 2)}
        )


@dataclass(frozen=True)
class WordRepeatConfig(SubstringDedupConfig):
    """Minimum ``length`` in words of the duplicates to report, regardless of their byte length.

    Words are split on ASCII whitespace and compared by their 64-bit hashes.
    """

    length: int = 51

    width: ClassVar[int] = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
    report: WordRepeatConfig | None = None,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those in the same or a duplicate
    row. For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based
    ``start``, exclusive ``stop``) and the remaining bytes as ``kept``, which may end mid-character.
    Texts are processed as raw bytes, and null is treated as empty.

    Passing ``report`` adds ``word_spans``: the maximal spans, in input word offsets, covered by
    duplicate sequences of ``report.length`` words. It does not affect what is removed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), digest(text).alias("key"), text.alias("text")
    )
    texts = keyed_docs.drop("doc_id")
    spans = _find_duplicate_spans(texts, repeats)
    report_exprs = []
    if report:
        spans = spans.join(_find_duplicate_word_spans(texts, report), "key", "full")
        report_exprs = ["coalesce(word_spans, array()) AS word_spans"]
    kept_segments_expr = (
        "zip_with(array(0) || spans.stop, spans.start || array(length(text)),"
        " (start, stop) -> string(substring(text, start + 1, stop - start)))"
    )
    return (
        skew_join(keyed_docs, spans, ["key"], "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "spans",
            f"binary(concat_ws('', {kept_segments_expr})) AS kept",
            *report_exprs,
        )
    )


def _find_duplicate_spans(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Return the maximal ``spans`` covered by duplicate windows, for each ``key`` that has any."""
    with Scratch() as scratch:
        runs = _find_duplicate_runs(texts, repeats, repeats.anchor_lengths(), scratch)
        runs_by_key = runs.groupBy("key").agg(
            F.collect_set(F.struct("start", "stop")).alias("runs")
        )
        schema = "key binary, spans array<struct<start: int, stop: int>>"
        return store(
            map_partitions(
                runs_by_key, partial(_merge_runs_into_spans, repeats.length), schema
            ),
            "spans",
        )


def _find_duplicate_word_spans(
    texts: DataFrame, repeats: WordRepeatConfig
) -> DataFrame:
    with Scratch() as scratch:
        encoded = scratch.store(
            map_text_batches(texts, _encode_word_hashes, "key binary, text binary"),
            "words",
        )
        return _find_duplicate_spans(encoded, repeats).toDF("key", "word_spans")


def _encode_word_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, sizes = hash_words(batch["text"])
    encoded = [
        hashes[start:stop].tobytes()
        for start, stop in pairwise(sizes_to_offsets(sizes).tolist())
    ]
    return pa.record_batch(
        {"key": batch["key"], "text": pa.array(encoded, pa.binary())}
    )


def _find_duplicate_runs(
    texts: DataFrame,
    repeats: SubstringDedupConfig,
    anchor_lengths: Sequence[int],
    scratch: Scratch,
) -> DataFrame:
    """Return possibly overlapping runs that cover all duplicate windows in the keyed texts."""
    scan = partial(_scan_shards, repeats, anchor_lengths[0])
    schema = f"{_RUN_SCHEMA}, shard long, anchor long, passage binary"
    scanned = scratch.store(map_partitions(texts, scan, schema), "shards")
    intra_shard_runs = scratch.store(
        scanned.filter("anchor IS NULL").select(*_RUN_FIELDS), "shard-repeats"
    )
    occurrences = scratch.store(
        _filter_cross_shard_passages(scanned, scratch), "shared-passages"
    )
    scratch.release(scanned)
    passage_runs = _find_cross_shard_runs(
        occurrences, texts, repeats, anchor_lengths[1:], scratch
    )
    occurrence_runs = skew_join(
        occurrences, passage_runs.toDF("passage", "low", "high"), ["passage"]
    )
    return intra_shard_runs.union(
        occurrence_runs.selectExpr("key", "start + low", "start + high")
    )


def _filter_cross_shard_passages(scanned: DataFrame, scratch: Scratch) -> DataFrame:
    passages = scanned.filter("anchor IS NOT NULL")
    anchor_stats = passages.groupBy("anchor").agg(
        F.expr("min(shard) != max(shard) AS several")
    )
    anchors = scratch.store(anchor_stats.filter("several").select("anchor"), "anchors")
    return skew_join(passages, anchors, ["anchor"], "semi")


def _find_cross_shard_runs(
    occurrences: DataFrame,
    texts: DataFrame,
    repeats: SubstringDedupConfig,
    remaining_anchor_lengths: Sequence[int],
    scratch: Scratch,
) -> DataFrame:
    """Return the runs of duplicate windows in each distinct passage, keyed by passage."""
    distinct_passages = scratch.store(
        occurrences.groupBy("anchor", "passage")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("shard", *_RUN_FIELDS)).alias("first"),
        )
        .selectExpr("anchor", "passage", "copies", "first.*")
        .selectExpr(
            "*", f"(stop - start + {repeats.length - 1}) * {repeats.width} AS size"
        ),
        "distinct-passages",
    )
    is_skewed = (F.sum("size") > repeats.bucket_bytes) & F.lit(
        bool(remaining_anchor_lengths)
    )
    anchor_stats = distinct_passages.groupBy("anchor").agg(
        F.count("*").alias("n"), is_skewed.alias("crowded")
    )
    passage_struct = F.struct("passage", "anchor", "shard", "crowded", "start", "size")
    passages_by_key = (
        skew_join(distinct_passages, anchor_stats.filter("n > 1"), ["anchor"])
        .groupBy("key")
        .agg(F.collect_list(passage_struct).alias("wanted"))
    )
    extract_expr = (
        "transform(wanted, w -> struct(w.passage AS key, w.anchor AS anchor, w.shard AS shard,"
        f" w.crowded AS crowded, substring(text, w.start * {repeats.width} + 1, w.size) AS text))"
    )
    candidates = (
        texts.dropDuplicates(["key"])
        .join(passages_by_key, "key")
        .selectExpr(f"inline({extract_expr})")
    )
    candidates, n_skewed = scratch.measure(
        candidates, "rival-passages", "count_if(crowded)"
    )
    buckets = (
        candidates.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    bucket_runs = map_partitions(buckets, partial(_merge_buckets, repeats), _RUN_SCHEMA)
    runs = [
        distinct_passages.filter("copies > 1")
        .selectExpr("passage", "0", "stop - start")
        .toDF(*_RUN_FIELDS),
        scratch.store(bucket_runs, "merged-repeats"),
    ]
    if n_skewed:
        skewed_passages = candidates.filter("crowded").select("key", "text")
        runs.append(
            _find_duplicate_runs(
                skewed_passages, repeats, remaining_anchor_lengths, scratch
            )
        )
    return union_all(runs)


class _TextChunks:
    """Concatenated chunks of keyed texts; ``offsets`` locates each chunk in its source text."""

    def __init__(
        self, keys: pa.Array, offsets: np.ndarray, contents: Sequence[bytes], width: int
    ) -> None:
        self._keys, self._offsets = keys, offsets
        self.content = b"".join(contents)
        self.data = np.frombuffer(self.content, f"u{width}")
        self.sizes = np.fromiter(map(len, contents), np.int64) // width

    def runs(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Map ranges of ``data``, each within a single chunk, to runs in the source texts."""
        boundaries = sizes_to_offsets(self.sizes)
        chunk_idx = np.searchsorted(boundaries, starts, "right") - 1
        shift = self._offsets[chunk_idx] - boundaries[chunk_idx]
        start, stop = (
            (positions + shift).astype(np.int32) for positions in (starts, stops)
        )
        return {"key": self._keys.take(chunk_idx), "start": start, "stop": stop}

    def stretches(
        self, mask: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of true runs in ``mask``, split on chunk or value changes."""
        is_start = run_start_mask(mask) | run_start_mask(values)
        is_start[sizes_to_offsets(self.sizes)[:-1]] = True
        boundaries = np.append(np.flatnonzero(is_start), len(is_start))
        is_selected = mask[boundaries[:-1]]
        return boundaries[:-1][is_selected], boundaries[1:][is_selected]

    def repeated_runs(
        self, repeats: SubstringDedupConfig
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return the runs of windows that occur more than once in these chunks."""
        is_duplicate = find_duplicate_windows(
            self.data, self.sizes, repeats.length, repeats.shard_symbols
        )
        return self.runs(*self.stretches(is_duplicate, is_duplicate))


def _scan_shards(
    repeats: SubstringDedupConfig, anchor_length: int, batches: Batches
) -> Batches:
    """For each shard, yield its internal duplicate runs (null anchor), then all its passages."""
    shard_ids = count(TaskContext.get().partitionId() << 32)
    step = repeats.shard_symbols
    overlap = repeats.length - 1
    width = repeats.width
    for batch in batches:
        window_counts = pc.binary_length(batch["text"]).to_numpy() // width - overlap
        chunk_starts = [
            (row, pos)
            for row, stop in enumerate(window_counts)
            for pos in range(0, stop, step)
        ]
        rows, offsets = np.array(chunk_starts, np.int64).reshape(-1, 2).T
        contents = [
            batch["text"][row].as_buffer()[pos * width : (pos + step + overlap) * width]
            for row, pos in chunk_starts
        ]
        for start, stop in slices_by_size(
            np.fromiter(map(len, contents), np.int64), repeats.shard_bytes
        ):
            keys = batch["key"].take(rows[start:stop])
            shard = _TextChunks(keys, offsets[start:stop], contents[start:stop], width)
            runs = shard.repeated_runs(repeats)
            null_longs, null_bytes = (
                pa.nulls(len(runs["key"]), t) for t in (pa.int64(), pa.binary())
            )
            yield pa.record_batch(
                runs | dict(shard=null_longs, anchor=null_longs, passage=null_bytes)
            )
            yield _passages(shard, next(shard_ids), repeats.length, anchor_length)


def _passages(
    shard: _TextChunks, shard_id: int, length: int, anchor_length: int
) -> pa.RecordBatch:
    anchors = _compute_anchors(shard.data, length, anchor_length)
    starts, stops = shard.stretches(window_starts(shard.sizes, length), anchors)
    # Periodic text has a constant anchor. Split it to bound the number of distinct passages.
    n_splits = -((starts - stops) // length)
    starts = np.repeat(starts, n_splits) + length * concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    stops = np.minimum(starts + length, np.repeat(stops, n_splits))
    width = shard.data.itemsize
    bounds = zip(
        (starts * width).tolist(), ((stops + length - 1) * width).tolist(), strict=True
    )
    digests = [
        xxhash.xxh3_128_digest(shard.content[start:stop]) for start, stop in bounds
    ]
    passage_columns = {
        "shard": np.full(len(starts), shard_id),
        "anchor": anchors[starts],
        "passage": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(shard.runs(starts, stops) | passage_columns)


def _compute_anchors(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return each window's minimum polynomial hash over substrings of ``anchor_length`` symbols."""
    padded = np.append(data, np.zeros(length - 1, data.dtype)).astype(np.int64)
    powers, inverses = _hash_base_powers(1 << len(padded).bit_length())
    prefix_sums = sizes_to_offsets(padded * powers[: len(padded)])
    min_hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    min_hashes *= inverses[: len(min_hashes)]
    covered = 1
    while step := min(covered, len(min_hashes) - len(data)):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


@cache
def _hash_base_powers(size: int) -> tuple[np.ndarray, ...]:
    """Return powers of the hash base and its inverse mod 2**64; each pair's product is the base."""
    powers, inverses = (
        np.cumprod(np.full(size + 1, base, np.uint64)).view(np.int64)
        for base in (GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    )
    return powers[1:], inverses[:-1]


def _merge_buckets(repeats: SubstringDedupConfig, batches: Batches) -> Batches:
    """Bucket anchor-sorted passages without splitting an anchor, and yield the duplicate runs."""

    def find_bucket_runs(bucket: pa.RecordBatch) -> pa.RecordBatch:
        bucket = bucket.sort_by("shard")
        contents = bucket["text"].to_pylist()
        chunks = _TextChunks(
            bucket["key"], np.zeros(len(bucket), int), contents, repeats.width
        )
        return pa.record_batch(chunks.repeated_runs(repeats))

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = run_starts(rows["anchor"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), anchor_starts
        )
        boundaries = np.append(anchor_starts, len(rows))
        bucket_ranges = slices_by_size(sizes, repeats.bucket_bytes)
        buckets = [
            rows[boundaries[start] : boundaries[stop]] for start, stop in bucket_ranges
        ]
        yield from map(find_bucket_runs, buckets[:-1])
        pending = buckets[-1:]
    yield from map(find_bucket_runs, pending)


def _merge_runs_into_spans(length: int, batches: Batches) -> Batches:
    """Merge each text's window runs into the maximal symbol spans that they cover."""

    def merge_intervals(runs: list[dict[str, int]]) -> list[tuple[int, int]]:
        spans: list[tuple[int, int]] = []
        for start, stop in sorted(
            (run["start"], run["stop"] + length - 1) for run in runs
        ):
            if spans and start <= spans[-1][1]:
                start, prev_stop = spans.pop()
                stop = max(stop, prev_stop)
            spans.append((start, stop))
        return spans

    for batch in batches:
        spans = pa.array(
            [merge_intervals(runs.as_py()) for runs in batch["runs"]], _SPANS_TYPE
        )
        yield pa.record_batch({"key": batch["key"], "spans": spans})
