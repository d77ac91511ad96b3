"""Bounded edit distance as a native Spark expression, without Python UDFs.

Strings are encoded as UTF-32 to allow constant-time access to any character.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BAND = 30


def encode_utf32(text: Column) -> Column:
    """Encode a string as UTF-32, with four bytes per character."""
    return F.encode(text, "UTF-32")


def utf32_length(chars: Column) -> Column:
    """Return the number of characters in a string encoded by :func:`encode_utf32`."""
    return F.shiftright(F.octet_length(chars), 2)


def utf32_substring(chars: Column, start: Column, length: Column | int) -> Column:
    """Return ``length`` characters of an :func:`encode_utf32` string from zero-based ``start``."""
    return chars.substr(start * 4 + 1, F.lit(length * 4))


def banded_levenshtein(left: Column, right: Column, band: int) -> Column:
    """Return the character-level Levenshtein distance between two strings, capped at ``band + 1``.

    The common prefix and suffix are skipped. The rest is compared using the bit-parallel recurrence
    of Myers (1999) on the diagonal band of Hyyrö (2003), with one 64-bit word per matrix column.
    """
    if not 0 <= band <= MAX_BAND:
        raise ValueError(f"the band must be from 0 to {MAX_BAND}")

    def compute_distance(a: Column, b: Column) -> Column:
        min_length = F.least(utf32_length(a), utf32_length(b))

        def scan_after_prefix(prefix_length: Column) -> Column:
            suffix_length = _longest_match_length(
                min_length - prefix_length,
                lambda offset, size: utf32_substring(
                    a, utf32_length(a) - offset - size, size
                )
                == utf32_substring(b, utf32_length(b) - offset - size, size),
            )
            return let(
                utf32_length(b) - suffix_length,
                lambda stop: _scan(a, b, prefix_length, stop, band),
            )

        prefix_length = _longest_match_length(
            min_length,
            lambda offset, size: utf32_substring(a, offset, size)
            == utf32_substring(b, offset, size),
        )
        within_band = F.abs(utf32_length(a) - utf32_length(b)) <= band
        return F.least(
            F.when(within_band, let(prefix_length, scan_after_prefix)), F.lit(band + 1)
        )

    return let(
        encode_utf32(left),
        lambda a: let(encode_utf32(right), lambda b: compute_distance(a, b)),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _longest_match_length(
    limit: Column, matches_at: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the greatest length, up to ``limit``, over which two strings match."""

    def extend_match(matched: Column, exponent: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            (step <= limit - matched) & matches_at(matched, step), matched + step
        ).otherwise(matched)

    return F.aggregate(
        F.sequence(F.log2(limit + 1).cast("int"), F.lit(0)), F.lit(0), extend_match
    )


def _scan(a: Column, b: Column, start: Column, stop: Column, band: int) -> Column:
    """Run the banded bit-parallel recurrence over ``b[start:stop]``.

    In column *j*, bit *t* corresponds to row *j - band + t* of ``a``. The state fields ``up`` and
    ``down`` are the positive and negative vertical delta vectors (VP and VN), and ``cost`` tracks
    the distance along the diagonal that ends in the last cell.
    """
    length_diff = utf32_length(a) - utf32_length(b)
    band_mask = F.lit((1 << 2 * band + 1) - 1).cast("long")
    upper_band_mask = F.lit((1 << band) - 1).cast("long")

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(band_mask)

    def advance_column(state: Column, column_idx: Column) -> Column:
        vertical_pos = state["up"]
        vertical_neg = state["down"]
        cost = state["cost"]

        def build_match_mask(char: Column) -> Column:
            bits = (
                F.when(
                    utf32_substring(a, column_idx + (bit - band), 1) == char, 1 << bit
                ).otherwise(0)
                for bit in range(2 * band + 1)
            )
            return reduce(Column.bitwiseOR, bits).cast("long")

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            shifted_diagonal = F.shiftright(diagonal_zero, 1)
            zero_cost_bit = F.bit_get(diagonal_zero, length_diff + band)
            return _make_state(
                diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    bitwise_nor(shifted_diagonal, horizontal_pos)
                ),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                cost + 1 - zero_cost_bit,
            )

        diagonal_zero = let(
            let(utf32_substring(b, column_idx, 1), build_match_mask),
            compute_diagonal_zero,
        )
        return F.when(cost > band, state).otherwise(
            let(diagonal_zero, compute_next_state)
        )

    column_indices = F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array()
    )
    initial_state = _make_state(
        band_mask.bitwiseXOR(upper_band_mask), upper_band_mask, F.abs(length_diff)
    )
    return F.aggregate(column_indices, initial_state, advance_column)["cost"]


def _make_state(vertical_pos: Column, vertical_neg: Column, cost: Column) -> Column:
    return F.struct(
        vertical_pos.alias("up"), vertical_neg.alias("down"), cost.alias("cost")
    )


def parity_sketch(text: Column, ngram_size: int) -> Column:
    """Return a 64-bit sketch in which each character n-gram flips one bit.

    The result is null for text shorter than ``ngram_size``. An edit removes and adds at most
    ``ngram_size`` n-grams each, so it changes at most ``2 * ngram_size`` bits.
    """

    def build_sketch(chars: Column) -> Column:
        def flip_bit(bits: Column, start: Column) -> Column:
            ngram_hash = F.hash(utf32_substring(chars, start, ngram_size))
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), ngram_hash)
            )

        starts = F.when(
            utf32_length(chars) >= ngram_size,
            F.sequence(F.lit(0), utf32_length(chars) - ngram_size),
        )
        return F.aggregate(starts, F.lit(0).cast("long"), flip_bit)

    return let(encode_utf32(text), build_sketch)
