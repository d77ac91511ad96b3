"""TF-IDF weighted word shingles and weighted MinHash signatures for near-duplicate detection.

A shingle's weight is its term frequency times ``1 + ln((1 + N) / (1 + df)) / ln(1 + N)``, where
``df`` is its document frequency among the ``N`` distinct texts. The divisor keeps the IDF factor
between 1 and 2 for any corpus size. Without it, a very large cluster of near-duplicates would
down-weight the shingles its members share and go undetected.

Document frequencies are exact. Each batch of texts requests the frequencies of its distinct
shingles in hash order. The responses contain only counts, in that same order, so neither the
shingles nor the text IDs are shuffled a second time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.tasks import (
    Batches,
    flatten_list_array,
    to_list_array,
    map_partitions,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts,
)
from ledgerspark.llm.words import hash_ngrams, hash_rows, argsort_hashes, split_words

_TEXT_BYTES_PER_PARTITION = 8 << 20
_DRAW_BITS = 12
_SAMPLING_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingles is at least
    ``threshold``. A shingle is ``shingle_words`` lowercased, whitespace-delimited words, or all the
    words of a shorter text. Texts become a candidate pair if they match in any of ``bands`` LSH
    bands of ``band_samples`` samples each. The defaults miss 1 in 20,000 pairs at the threshold and
    1 in 2 million at 0.85. Each task compares two tiles of about ``tile_shingles`` shingles; the
    tile size does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    tile_shingles: int = 500_000

    @property
    def overlap_share(self) -> float:
        """Minimum overlap of two near-duplicates, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold) - _ROUNDING_TOLERANCE


def sketch_texts(
    texts: DataFrame, likeness: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build a sketch for each of the distinct, keyed ``texts`` that could have a near-duplicate.

    Texts with too much weight in shingles unique to them are pruned. Each output row contains the
    text's ``key``, a ``node`` ID, its ``total`` weight, the weight ``shared`` with any other text,
    the sorted shared ``shingles`` with their ``weights`` and count (``size``), and the hashes of
    its LSH ``bands``.
    """
    packed = map_text_batches(
        texts, _pack_batch, "keys array<binary>, texts array<string>, size long"
    )
    batches, (n_texts, total_bytes) = scratch.measure(
        packed.withColumn("batch", F.monotonically_increasing_id()),
        "text-batches",
        "array(coalesce(sum(size(keys)), 0), coalesce(sum(size), 1))",
    )
    emit_requests = partial(
        _emit_frequency_requests,
        likeness,
        math.ceil(total_bytes / _TEXT_BYTES_PER_PARTITION),
    )
    schema = "batch long, part int, shingles array<long>, counts array<int>"
    responses = scratch.store(
        map_partitions(batches.select("batch", "texts"), emit_requests, schema)
        .groupBy("part")
        .applyInArrow(
            _aggregate_frequency_requests, "batch long, part int, frequencies binary"
        ),
        "frequencies",
    )
    sorted_freqs = F.expr(
        "sort_array(collect_list(struct(part, frequencies))).frequencies"
    )
    joined = batches.join(
        responses.groupBy("batch").agg(sorted_freqs.alias("frequencies")), "batch"
    )
    sketches = map_partitions(
        joined.select("keys", "texts", "frequencies"),
        partial(_sketch_batches, likeness, n_texts),
        "key binary, total double, shared double,"
        " shingles array<long>, weights array<double>, bands array<long>",
    )
    node_columns = {"node": F.monotonically_increasing_id(), "size": F.size("shingles")}
    nodes = scratch.store(sketches.withColumns(node_columns), "sketches")
    scratch.release(batches, responses)
    return nodes


def _pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, texts = (
        to_list_array([0, batch.num_rows], batch[name]) for name in ("key", "text")
    )
    return pa.record_batch({"keys": keys, "texts": texts, "size": [batch.nbytes]})


def _build_inverted_index(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of shingle hash, text index and term frequency, sorted by shingle and text."""
    words = split_words(texts)
    words = words.respelled(pc.utf8_lower(words.distinct))
    offsets = sizes_to_offsets(words.sizes + n - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = words.hashes()[words.codes]
    sizes = np.maximum(words.sizes - n + 1, np.sign(words.sizes))
    shingles = hash_ngrams(padded, n)[concat_ranges(offsets[:-1], sizes)]
    order = argsort_hashes(shingles)
    shingles = shingles[order]
    text_ids = np.repeat(np.arange(len(sizes), dtype="i4"), sizes)[order]
    starts = np.flatnonzero(run_start_mask(shingles) | run_start_mask(text_ids))
    return shingles[starts], text_ids[starts], np.diff(starts, append=len(order))


def _emit_frequency_requests(
    likeness: SimilarityConfig, n_parts: int, batches: Batches
) -> Batches:
    """Yield each batch's distinct shingles and local document frequencies, split by hash range."""
    for batch in batches:
        for batch_id, texts in zip(batch["batch"], batch["texts"], strict=True):
            shingles, _, _ = _build_inverted_index(texts.values, likeness.shingle_words)
            starts = run_starts(shingles)
            distinct = shingles[starts]
            counts = np.diff(starts, append=len(shingles))
            partition_ids = (distinct >> np.uint64(32)) * np.uint64(
                n_parts
            ) >> np.uint64(32)
            offsets = np.append(run_starts(partition_ids), len(partition_ids))
            yield pa.record_batch(
                {
                    "batch": pa.repeat(batch_id, len(offsets) - 1),
                    "part": partition_ids[offsets[:-1]].astype(np.int32),
                    "shingles": to_list_array(offsets, distinct.view(np.int64)),
                    "counts": to_list_array(offsets, counts.astype(np.int32)),
                }
            )


def _aggregate_frequency_requests(requests: pa.Table) -> pa.Table:
    """Sum the document frequencies in one hash range, preserving each request's shingle order."""
    (offsets, shingles), (_, counts) = flatten_list_array(
        requests["shingles"]
    ), flatten_list_array(requests["counts"])
    # Hashes in the same range share their high bits, so sort by the low bytes instead.
    order = argsort_hashes(shingles.view(np.uint64).byteswap())
    starts = run_starts(shingles[order])
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    doc_freqs = np.zeros(len(order), np.int64)
    doc_freqs[order] = np.repeat(totals, np.diff(starts, append=len(order)))
    compressed = [
        zstandard.compress(chunk, 1) for chunk in np.split(doc_freqs, offsets[1:-1])
    ]
    return requests.select(["batch", "part"]).append_column(
        "frequencies", pa.array(compressed)
    )


def _sketch_batches(
    likeness: SimilarityConfig, n_texts: int, batches: Batches
) -> Batches:
    for batch in batches:
        for keys, texts, responses in zip(*batch.columns, strict=True):
            shingles, text_ids, term_freqs = _build_inverted_index(
                texts.values, likeness.shingle_words
            )
            doc_freqs = np.frombuffer(
                b"".join(map(zstandard.decompress, responses.as_py())), "i8"
            )
            doc_freqs = doc_freqs[np.cumsum(run_start_mask(shingles)) - 1]
            weights = term_freqs * (2 - np.log1p(doc_freqs) / np.log1p(n_texts))
            yield _build_sketches(
                keys.values, shingles, text_ids, weights, doc_freqs > 1, likeness
            )


def _build_sketches(
    keys: pa.Array,
    shingles: np.ndarray,
    text_ids: np.ndarray,
    weights: np.ndarray,
    is_shared: np.ndarray,
    likeness: SimilarityConfig,
) -> pa.RecordBatch:
    total, shared = (
        np.bincount(text_ids, w, len(keys)) for w in (weights, weights * is_shared)
    )
    is_candidate = (shared > 0) & (shared >= likeness.overlap_share * (total + shared))
    candidate_idx = np.flatnonzero(is_candidate[text_ids])
    candidate_idx = candidate_idx[np.argsort(text_ids[candidate_idx], kind="stable")]
    offsets = np.append(run_starts(text_ids[candidate_idx]), len(candidate_idx))
    n_samples = likeness.bands * likeness.band_samples
    idx_by_text = np.split(candidate_idx, offsets[1:])[:-1]
    signatures = [
        weighted_minhash(shingles[idx], weights[idx], n_samples) for idx in idx_by_text
    ]
    bands = np.array(signatures, np.uint64).reshape(-1, likeness.band_samples)
    band_hashes = hash_rows([np.arange(len(bands)) % likeness.bands, *bands.T])
    shared_idx = candidate_idx[is_shared[candidate_idx]]
    shared_offsets = sizes_to_offsets(is_shared[candidate_idx])[offsets]
    return pa.record_batch(
        {
            "key": keys.filter(is_candidate),
            "total": total[is_candidate].astype(float),
            "shared": shared[is_candidate].astype(float),
            "shingles": to_list_array(
                shared_offsets, shingles[shared_idx].view(np.int64)
            ),
            "weights": to_list_array(shared_offsets, weights[shared_idx]),
            "bands": to_list_array(
                np.arange(len(offsets)) * likeness.bands, band_hashes.view(np.int64)
            ),
        }
    )


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``n_samples`` hashes.

    Uses improved consistent weighted sampling (Ioffe, 2010): the probability that two texts match
    on a sample equals their weighted Jaccard similarity. Three bit fields of each shingle's hash
    index the precomputed tables of random draws.
    """
    gammas, log_gammas, uniforms = _build_random_tables(n_samples)
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(shingles), _SAMPLING_BATCH_SIZE):
        chunk = slice(start, start + _SAMPLING_BATCH_SIZE)
        r_idx, c_idx, beta_idx = (
            shingles[chunk].view(np.int64) >> field * _DRAW_BITS & (1 << _DRAW_BITS) - 1
            for field in range(3)
        )
        r = gammas[r_idx]
        log_c = log_gammas[c_idx]
        beta = uniforms[beta_idx]
        t = np.floor(np.log(weights[chunk]).astype(np.float32)[:, None] / r + beta)
        log_a = log_c - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        is_new_min = log_a[min_idx, sample_idx] < min_log_a
        min_log_a[is_new_min] = log_a[min_idx, sample_idx][is_new_min]
        signature[is_new_min] = hash_rows(
            [shingles[chunk][min_idx], t[min_idx, sample_idx].astype(np.int64)]
        )[is_new_min]
    return signature


@cache
def _build_random_tables(n_samples: int) -> tuple[np.ndarray, ...]:
    """Build Gamma(2, 1), log-Gamma(2, 1) and Uniform(0, 1) tables, identical on every machine."""
    shape = 5, 1 << _DRAW_BITS, n_samples
    uniform = (
        (hash_rows([np.arange(math.prod(shape))]) >> np.uint64(12)) + 0.5
    ) / 2**52
    a, b, c, d, e = uniform.reshape(shape)
    return tuple(
        t.astype(np.float32) for t in (-np.log(a * b), np.log(-np.log(c * d)), e)
    )
