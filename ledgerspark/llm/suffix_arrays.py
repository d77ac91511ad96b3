"""Duplicate window detection for text of bounded size, using NumPy suffix arrays.

Positions and lengths are measured in *symbols*: bytes, or wider integers that each encode a word.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerspark.llm.tasks import sizes_to_offsets, run_start_mask, slices_by_size
from ledgerspark.llm.words import factorize_hashes

MAX_SHARD_BYTES = (1 << 21) - 1

_LANE_STEPS = 32
_PROBE_BATCH_SIZE = 1 << 12


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first sorted by as many symbols as fit in a machine word. A suffix's rank is the
    start position of its tie group. Each pass re-sorts only the groups that are still tied, by the
    ranks ``depth`` symbols ahead, which doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError("two ranks and a position must fit in 63 bits")
    bits = size.bit_length()
    keys, depth = _pack_leading_symbols(data, 63 - bits)
    suffix_array = np.zeros(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    suffixes = slots = np.arange(size)
    while len(slots):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & ((1 << bits) - 1)
        is_group_start = run_start_mask(keys >> bits)
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << bits | rank.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def _pack_leading_symbols(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into ``bits`` bits; return keys and symbols per key."""
    symbol_codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    bits_per_symbol = max(int(symbol_codes[-1]).bit_length(), 1)
    depth, n_packed = bits // bits_per_symbol, 1
    keys = np.append(symbol_codes.take(data), np.zeros(depth, np.int64))
    while n_packed < depth:
        step = min(n_packed, depth - n_packed)
        keys = keys[:-step] << (bits_per_symbol * step) | keys[step:]
        n_packed += step
    return keys[: len(data)], depth


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, capped at ``limit``.

    Following Kasai et al. (2001), the LCP drops by at most one between consecutive text positions,
    so comparison resumes from there. The text is split into lanes that advance in lockstep.
    """
    size = len(data)
    padded = np.append(data, np.zeros(_LANE_STEPS + 2 * limit + 24, data.dtype))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=padded.strides).copy()
    lanes = np.arange(0, size, _LANE_STEPS)
    predecessors = np.full(len(lanes) * _LANE_STEPS, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros((_LANE_STEPS, len(lanes)), np.int32)
    match_len = np.zeros(len(lanes), np.int64)
    windows = sliding_window_view(padded, limit)
    for step, prev_pos in enumerate(
        predecessors.reshape(-1, _LANE_STEPS).T.astype(np.int64, order="C")
    ):
        pos = lanes + step
        diff_bits = words.take(pos + match_len) ^ words.take(prev_pos + match_len)
        match_len += np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) // (
            8 * data.itemsize
        )
        active = np.flatnonzero((diff_bits == 0) & (match_len < limit))
        mismatches = (
            windows[pos[active] + match_len[active]]
            != windows[prev_pos[active] + match_len[active]]
        )
        mismatches[:, -1] = True
        match_len[active] += mismatches.argmax(axis=1)
        lcp[step] = match_len = np.minimum(
            np.minimum(match_len, limit), size - np.maximum(pos, prev_pos)
        )
        match_len = np.maximum(match_len - 1, 0)
    return lcp.T.ravel().take(suffix_array)


def window_starts(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions in concatenated chunks where ``length`` symbols fit in a chunk."""
    window_counts = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def find_duplicate_windows(
    data: np.ndarray, sizes: np.ndarray, length: int, shard_size: int
) -> np.ndarray:
    """Return a mask of the start positions of duplicate windows of ``length`` symbols in ``data``.

    ``data`` consists of chunks of the given ``sizes``, and windows never cross a chunk boundary.
    Within a shard of chunks, equal windows are adjacent in the suffix array. Each shard's distinct
    windows are then merged by binary search into the sorted windows of the preceding shards.
    """
    is_window = window_starts(sizes, length)
    offsets = sizes_to_offsets(sizes)
    is_duplicate = np.zeros(len(data), bool)
    merged = np.zeros(0, np.int64)
    for first, last in slices_by_size(sizes, shard_size):
        start = offsets[first]
        shard = _rank_encode_symbols(data[offsets[first] : offsets[last]])
        suffix_array = build_suffix_array(shard)
        group_ids = np.cumsum(
            build_lcp_array(shard, suffix_array, length) < length, dtype=np.int32
        )
        valid_idx = np.flatnonzero(is_window[start:].take(suffix_array))
        windows = suffix_array.take(valid_idx) + start
        is_group_start = run_start_mask(group_ids.take(valid_idx))
        is_duplicate[
            windows[~(is_group_start & np.append(is_group_start[1:], True))]
        ] = True
        merged = _merge(data, length, merged, windows[is_group_start], is_duplicate)
    return is_duplicate


def _rank_encode_symbols(data: np.ndarray) -> np.ndarray:
    """Encode unsigned 64-bit symbols as order-preserving ranks; return bytes unchanged."""
    return data if data.itemsize == 1 else factorize_hashes(data)[1]


def _merge(
    data: np.ndarray,
    length: int,
    merged: np.ndarray,
    incoming: np.ndarray,
    is_duplicate: np.ndarray,
) -> np.ndarray:
    """Merge two sorted arrays of distinct windows, setting ``is_duplicate`` for those in both."""
    if not len(merged) or not len(incoming):
        return np.append(merged, incoming)
    windows = sliding_window_view(data, length)
    big_endian = data.astype(data.dtype.newbyteorder(">"), copy=False)
    strings = np.ndarray(
        len(windows), f"S{windows[0].nbytes}", big_endian, strides=(data.itemsize,)
    )
    sorter = np.pad(merged, (0, len(strings) - len(merged)), "edge")
    insert_idx = np.zeros(len(incoming), np.int64)
    found = np.zeros(len(incoming), bool)
    for start in range(0, len(incoming), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        insert_idx[batch] = np.searchsorted(
            strings, strings[incoming[batch]], sorter=sorter
        )
        candidates = merged.take(insert_idx[batch], mode="clip")
        found[batch] = (windows[candidates] == windows[incoming[batch]]).all(axis=1)
    is_duplicate[incoming[found]] = is_duplicate[merged[insert_idx[found]]] = True
    return np.insert(
        merged, np.minimum(insert_idx[~found], len(merged)), incoming[~found]
    )
