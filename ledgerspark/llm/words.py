"""Vectorized tokenization of text batches and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerspark.llm.tasks import sizes_to_offsets, run_start_mask

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Small enough for a batch of hashes to stay in the CPU cache between mixing steps.
_ROW_BATCH_SIZE = 12_000

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    The words of text *i* are ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Return a copy with ``distinct`` replaced by ``vocabulary``, dropping empty words."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary,
            self.codes[is_nonempty],
            sizes_to_offsets(is_nonempty)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (U+0009 to U+000D and U+0020)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.respelled(words.distinct)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text.

    Tokenizes like :func:`split_words`, but without copying out individual words. The hashes are
    not compatible with :meth:`Words.hashes`.
    """
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buffer = b" ".join([b"", *text_bytes, b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    )
    return _hash_strings(buffer, starts, lengths), np.diff(offsets)


def _hash_strings(
    buffer: bytes, starts: np.ndarray, lengths: np.ndarray, max_blocks: int = 6
) -> np.ndarray:
    """Hash strings in up to ``max_blocks`` vectorized 8-byte blocks, then each remaining suffix."""
    if not max_blocks:
        bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return np.array(
            [xxhash.xxh3_64_intdigest(buffer[a:b]) for a, b in bounds], np.uint64
        )
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    tails = lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    tails[long_idx] = _hash_strings(
        buffer, starts[long_idx] + 8, lengths[long_idx] - 8, max_blocks - 1
    )
    return hash_rows(
        [tails, blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row of a set of equal-length integer columns."""
    columns = list(columns)
    hashes = np.zeros(columns[0].shape, np.uint64)
    for start in range(0, len(hashes), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        for column in columns:
            hashes[chunk] = mix64(
                hashes[chunk]
                + GOLDEN_RATIO_64
                + column[chunk].astype(np.uint64, copy=False)
            )
    return hashes


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive integers."""
    n_windows = max(len(values) - n + 1, 0)
    return hash_rows(values[shift : shift + n_windows] for shift in range(n))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their stable argsort.

    NumPy's sort is several times faster than argsort, so the indices are packed into the low bits
    of the hashes. If the overwritten bits affect the order, a second sort corrects the nearly
    sorted result.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, order
    fixup_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes.take(fixup_order), order.take(fixup_order)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the hashes."""
    return sort_hashes(hashes)[1]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, and codes mapping every hash to that array."""
    sorted_hashes, order = sort_hashes(hashes)
    is_first = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), codes
