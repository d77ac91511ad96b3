"""Detection of benchmark contamination in training documents, including edited or reworded items.

Each item is indexed by its rare word n-grams, called seeds. Passages containing a seed are aligned
with the item using word-level Smith-Waterman. Words are lowercased and stripped of non-alphanumeric
characters before comparison. Any whitespace is a word boundary, and each Chinese character counts
as a separate word.

An n-gram is rare if it has a low probability under the corpus's unigram frequencies. Unlike
counting the n-gram itself, this still detects items that have leaked many times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import (
    row_key,
    skew_join,
    sanitize_text,
    texts,
    exclude_by_keys,
)
from ledgerspark.llm.scratch import store
from ledgerspark.llm.tasks import (
    Batches,
    map_partitions,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts,
    slices_by_size,
    split_text_batches,
)
from ledgerspark.llm.words import Words, hash_ngrams, split_words
from ledgerspark.operators.frames import union_all

MATCH, MISMATCH, GAP = 2, -1, -1

_WORD_BREAKS = r"(\p{Han})|[^\PZ ]"
_FILTER_BITS = 22
_HIT_BATCH_SIZE = 1 << 18
_ALIGNMENT_BATCH_SIZE = 1 << 19
_MATCH_SCHEMA = "key binary, item_id long, score int, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting alignments as matches.

    A seed is an n-gram of ``seed_words`` words with a probability of at most ``seed_chance``,
    regardless of how many items share it. An item's ``min_seeds`` rarest n-grams are always seeds,
    as is the rarest n-gram in each window of the item that is long enough to count as a match.

    An alignment is a match if its ``similarity`` (the fraction of the item's maximum score)
    reaches ``min_similarity``, or if it scores at least as high as ``long_run`` verbatim words. It
    must also score at least as high as ``short_run`` verbatim words, or match the entire item.
    Items shorter than ``seed_words`` words are indistinguishable from chance overlap and never
    match. The benchmark is broadcast in blocks of about ``block_bytes``, each requiring two scans
    of the corpus.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    min_seeds: int = 8
    min_similarity: float = 0.5
    long_run: int = 13
    short_run: int = 7
    block_bytes: int = 8 << 20


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per row of ``docs_df``, with its ``doc_id`` and a ``contaminated`` flag.

    ``n_items`` counts the distinct items matched. ``item_id``, the alignment ``score`` and
    ``similarity`` describe the best match, and are null for clean documents, including those with
    null or empty text. Items are deduplicated by text, keeping the smallest id.
    """
    best_match = F.max(
        F.struct("similarity", "score", F.bitwise_not("item_id"), "item_id")
    )
    matches_df = (
        _find_matches(docs_df, benchmark_df, config)
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    doc_keys_df = docs_df.select(F.col("doc_id").cast("long"), row_key().alias("key"))
    return skew_join(doc_keys_df, matches_df, ["key"], "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.score",
        "best.similarity",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_by_keys(docs_df, _find_matches(docs_df, benchmark_df, config))


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    by_text = benchmark_df.groupBy(sanitize_text().alias("text"))
    items_df = store(
        by_text.agg(F.min(F.col("item_id").cast("long")).alias("item_id")), "items"
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    block_dfs = (
        items_df.filter(f"pmod(xxhash64(text), {n_blocks}) = {i}")
        for i in range(n_blocks)
    )
    return union_all(
        [
            _find_block_matches(docs_df, block_df.toArrow(), config)
            for block_df in block_dfs
        ]
    )


def _find_block_matches(
    docs_df: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    words = normalize_words(items["text"].combine_chunks())
    vocabulary, codes = np.unique(words.hashes()[words.codes], return_inverse=True)
    word_probs = _estimate_word_probabilities(docs_df, vocabulary)[codes]
    item_ids = items["item_id"].combine_chunks()
    index = SeedIndex(item_ids, vocabulary[codes], words.offsets, word_probs, config)
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index)

    def match_partition(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            yield from broadcast_index.value.match(batch)

    keyed_texts_df = docs_df.select(
        row_key().alias("key"), sanitize_text().alias("text")
    )
    try:
        return store(
            map_partitions(keyed_texts_df, match_partition, _MATCH_SCHEMA), "leaks"
        )
    finally:
        broadcast_index.unpersist()


def normalize_words(column: pa.Array) -> Words:
    """Split texts into lowercase words, removing non-alphanumeric characters."""
    words = split_words(pc.replace_substring_regex(column, _WORD_BREAKS, r" \1 "))
    alphanumeric = pc.replace_substring_regex(words.distinct, r"[^\pL\pN]+", "")
    return words.respelled(pc.utf8_lower(alphanumeric))


def _estimate_word_probabilities(
    docs_df: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Return the smoothed corpus unigram probability of each word hash in ``vocabulary``."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(pa.array(vocabulary))
    oov_index = len(vocabulary)

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(oov_index + 1, np.int64)
        for batch in split_text_batches(batches):
            words = normalize_words(batch["text"])
            vocab_indices = (
                pc.index_in(words.hashes(), broadcast_vocab.value)
                .fill_null(oov_index)
                .to_numpy()
            )
            counts += np.bincount(vocab_indices[words.codes], minlength=oov_index + 1)
        seen_indices = np.flatnonzero(counts)
        yield pa.record_batch({"word": seen_indices, "count": counts[seen_indices]})

    partial_counts_df = map_partitions(
        texts(docs_df).select("text"), count_words, "word long, count long"
    )
    totals = (
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.ones(oov_index + 1)
    counts[totals["word"].to_numpy()] += totals["count"].to_numpy()
    # Small corpora give unreliable frequencies. Pad the denominator so not every word looks common.
    return counts[:oov_index] / (counts.sum() + 10_000)


class SeedIndex:
    """Sorted index of seed hashes for a block of benchmark items, stored as word hashes."""

    def __init__(
        self,
        item_ids: pa.Array,
        words: np.ndarray,
        offsets: np.ndarray,
        word_probs: np.ndarray,
        config: MatchConfig,
    ) -> None:
        self._item_ids = item_ids
        self._words = words
        self._matching = config
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        ngram_counts = np.maximum(self._sizes - config.seed_words + 1, 0)
        item_idx = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        positions = concat_ranges(self._starts, ngram_counts)
        ngram_offsets = positions - self._starts[item_idx]
        ngrams = hash_ngrams(words, config.seed_words)[positions]
        ngram_probs = np.prod(
            [word_probs[positions + i] for i in range(config.seed_words)], axis=0
        )
        min_match_words = np.clip(
            config.min_similarity * self._sizes, config.short_run, config.long_run
        )
        self._needed = np.minimum(min_match_words, self._sizes)
        window_sizes = np.maximum(
            np.ceil(self._needed).astype(int) - config.seed_words + 1, 1
        )[item_idx]
        window_starts = np.flatnonzero(
            ngram_offsets + window_sizes <= ngram_counts[item_idx]
        )
        is_seed = ngram_probs <= config.seed_chance
        is_seed[
            np.lexsort((ngram_probs, item_idx))[ngram_offsets < config.min_seeds]
        ] = True
        is_seed[
            _argmin_per_slice(ngram_probs, window_starts, window_sizes[window_starts])
        ] = True
        seed_idx = np.flatnonzero(is_seed)[np.argsort(ngrams[is_seed], kind="stable")]
        # Keep a seed's first and last occurrence per item; their passages cover those in between.
        is_first = run_start_mask(ngrams[seed_idx]) | run_start_mask(item_idx[seed_idx])
        seed_idx = seed_idx[is_first | np.roll(is_first, -1)]
        self._seeds = ngrams[seed_idx]
        self._seed_items = item_idx[seed_idx]
        self._seed_offsets = ngram_offsets[seed_idx]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def match(self, batch: pa.RecordBatch) -> Batches:
        """Yield batches with the best alignment for each matching document ``key`` and item."""
        words = normalize_words(batch["text"])
        hashes = words.hashes()[words.codes]
        for positions, seed_idx in self._hits(hashes):
            yield self._copies(
                batch["key"],
                hashes,
                *self._passages(positions, seed_idx, words.offsets),
            )

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and seed indices of seed hits, in chunks that never split an item.

        Templated items can share a seed that occurs in many documents, so hits are counted and
        chunked before they are materialised.
        """
        ngrams = hash_ngrams(hashes, self._matching.seed_words)
        positions = np.flatnonzero(self._filter[ngrams >> np.uint64(64 - _FILTER_BITS)])
        positions = positions[np.argsort(ngrams[positions])]
        candidates, starts, counts = np.unique(
            ngrams[positions], return_index=True, return_counts=True
        )
        seed_starts = np.searchsorted(self._seeds, candidates)
        n_seeds = np.searchsorted(self._seeds, candidates, "right") - seed_starts
        seed_idx = concat_ranges(seed_starts, n_seeds)
        ngram_idx = np.repeat(np.arange(len(candidates)), n_seeds)
        item_order = np.argsort(self._seed_items[seed_idx])
        seed_idx = seed_idx[item_order]
        starts = starts[ngram_idx[item_order]]
        counts = counts[ngram_idx[item_order]]
        item_bounds = np.append(run_starts(self._seed_items[seed_idx]), len(seed_idx))
        for low, high in slices_by_size(
            np.diff(sizes_to_offsets(counts)[item_bounds]), _HIT_BATCH_SIZE
        ):
            chunk = slice(item_bounds[low], item_bounds[high])
            yield positions[concat_ranges(starts[chunk], counts[chunk])], np.repeat(
                seed_idx[chunk], counts[chunk]
            )

    def _copies(
        self,
        keys: pa.Array,
        hashes: np.ndarray,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> pa.RecordBatch:
        """Align passages and keep each document-item pair's best score if it qualifies as a match."""
        scores = np.zeros(len(doc_idx), np.int64)
        for low, high in slices_by_size(stop - start, _ALIGNMENT_BATCH_SIZE):
            passages = hashes, start[low:high], (stop - start)[low:high]
            items = (
                self._words,
                self._starts[item_idx[low:high]],
                self._sizes[item_idx[low:high]],
            )
            scores[low:high] = smith_waterman(*passages, *items)
        pair_starts = run_starts(item_idx * len(keys) + doc_idx)
        doc_idx = doc_idx[pair_starts]
        item_idx = item_idx[pair_starts]
        scores = np.maximum.reduceat(scores, pair_starts)
        candidates = {
            "key": keys.take(doc_idx),
            "item_id": self._item_ids.take(item_idx),
            "score": scores.astype(np.int32),
            "similarity": scores / (MATCH * self._sizes[item_idx]),
        }
        return pa.record_batch(candidates).filter(
            pa.array(scores >= MATCH * self._needed[item_idx])
        )

    def _passages(
        self, positions: np.ndarray, seed_idx: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, item index, start and stop of the passages around seed hits.

        Each passage allows for a match twice as long as the item. Overlapping passages are merged,
        and the result is sorted by item and document.
        """
        item_idx = self._seed_items[seed_idx]
        seed_offsets = self._seed_offsets[seed_idx]
        doc_idx = np.searchsorted(offsets, positions, "right") - 1
        start = np.maximum(positions - 2 * seed_offsets, offsets[doc_idx])
        stop = np.minimum(
            positions + 2 * (self._sizes[item_idx] - seed_offsets), offsets[doc_idx + 1]
        )
        order = np.lexsort((start, item_idx))
        doc_idx = doc_idx[order]
        item_idx = item_idx[order]
        start = start[order]
        stop = stop[order]
        item_shift = item_idx * offsets[-1]
        prev_max_stop = np.maximum.accumulate(np.append(0, item_shift + stop))[:-1]
        group_starts = np.flatnonzero(item_shift + start >= prev_max_stop)
        return (
            doc_idx[group_starts],
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(stop, group_starts),
        )


def _argmin_per_slice(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the index in ``values`` of each slice's minimum."""
    min_idx = starts
    for step in range(1, sizes.max(initial=0)):
        candidate_idx = starts + np.minimum(step, sizes - 1)
        min_idx = np.where(
            values[candidate_idx] < values[min_idx], candidate_idx, min_idx
        )
    return min_idx


def smith_waterman(
    text: np.ndarray,
    text_starts: np.ndarray,
    text_sizes: np.ndarray,
    items: np.ndarray,
    item_starts: np.ndarray,
    item_sizes: np.ndarray,
) -> np.ndarray:
    """Return the best local alignment score for each pair of ``text`` and ``items`` slices.

    The scoring matrices are concatenated horizontally, longest item first, each with a leading
    column of zeros, and are filled together one row at a time. Horizontal gaps are computed with
    a cumulative maximum.
    """
    order = np.argsort(-item_sizes, kind="stable")
    widths = text_sizes[order] + 1
    heights = item_sizes[order]
    offsets = sizes_to_offsets(widths)
    column_words = text[concat_ranges(text_starts[order] - 1, widths)]
    column_item_starts = np.repeat(item_starts[order], widths)
    # The linear term applies the gap penalty; the per-matrix term resets the cumulative maximum.
    bias = np.repeat(np.arange(len(order)) << 32, widths) - GAP * np.arange(offsets[-1])
    row = np.zeros(offsets[-1], np.int64)
    best_scores = np.zeros(offsets[-1], np.int64)
    for row_idx in range(heights.max(initial=0)):
        n_active = np.count_nonzero(heights > row_idx)
        end = offsets[n_active]
        is_match = column_words[:end] == items[column_item_starts[:end] + row_idx]
        row = np.maximum(
            np.roll(row[:end], 1) + np.where(is_match, MATCH, MISMATCH), row[:end] + GAP
        )
        row[offsets[:n_active]] = 0
        row = np.maximum.accumulate(np.maximum(row, 0) + bias[:end]) - bias[:end]
        np.maximum(best_scores[:end], row, out=best_scores[:end])
    return np.maximum.reduceat(best_scores, offsets[:-1])[np.argsort(order)]
