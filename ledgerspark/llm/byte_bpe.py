"""Linear-time byte-level BPE encoding and decoding of documents.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that encoding the pair on its own yields the same two tokens (Berglund and
van der Merwe, 2023). The encoder therefore never applies merges to the text. An Aho-Corasick
automaton finds the longest token at each position, and the encoder backtracks to shorter tokens
until all pairs are compatible. Bytes are represented as Latin-1 characters because the automaton
operates on strings.
"""

from __future__ import annotations

import base64
import struct
import sys
from collections.abc import Mapping
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from ledgerspark.llm.documents import texts
from ledgerspark.llm.tasks import (
    BoundedCache,
    to_list_array,
    map_partitions,
    map_text_batches,
    sizes_to_offsets,
)

# Pre-tokenisation pattern: splits into contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_CHARS = 6_000_000
_MAX_CACHED_PAIRS = 600_000
_LONG_TEXT_THRESHOLD = 1 << 20
_NONE = -1


class BytePairCodec:
    """Tiktoken-compatible codec that encodes each ``pattern`` match, using ``ranks`` as token ids.

    Every single byte must have a rank, and every other token must be a merge of two tokens that
    are single bytes or have a lower rank. Special tokens are not supported.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._pattern = regex.compile(_with_tiktoken_classes(pattern), regex.V1)
        self._spellings: list[str | None] = [None] * (max(self._ranks.values()) + 1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._shorter = [_NONE] * len(self._spellings)
        for token, rank in self._ranks.items():
            self._spellings[rank] = token
        for rank, token in enumerate(self._spellings):
            if token is not None and len(token) > 1:
                self._derive(token, rank)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a local ``.tiktoken`` file with one base64 token and its rank per line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def _derive(self, token: str, rank: int) -> None:
        """Record a token's longest proper prefix in the vocabulary and its merge pair."""
        ranks = self._ranks
        splits = [
            split for split in range(len(token) - 1, 0, -1) if token[:split] in ranks
        ]
        self._shorter[rank] = ranks[token[: splits[0]]]
        for split in splits:
            parts = token[:split], token[split:]
            if all(len(part) == 1 or ranks.get(part) in self._parts for part in parts):
                left, right = (ranks[part] for part in parts)
                if self._stay_apart(left, right, until=rank):
                    self._parts[rank] = left, right
                    return
        raise ValueError(
            f"token {rank} is not the merge of two tokens that rank before it"
        )

    def _stay_apart(self, left: int, right: int, until: int = sys.maxsize) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the two tokens' boundary.

        The tokens' merges are undone in reverse order. A pair spanning the boundary would have
        merged if its rank is lower than that of the merge that consumed either side. Ties go to
        the leftmost pair.
        """
        id_to_token = self._spellings
        merge_pairs = self._parts
        while self._ranks.get(id_to_token[left] + id_to_token[right], until) >= until:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                until, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                until, right = right + 1, merge_pairs[right][0]
            else:
                return True
        return False

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token, (rank, len(token) - 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> BoundedCache:
        return BoundedCache(
            lambda pair: self._stay_apart(*pair), _MAX_CACHED_PAIRS, lambda _: 1
        )

    @cached_property
    def _encoded(self) -> BoundedCache:
        return BoundedCache(self._encode_piece, _MAX_CACHED_CHARS, len)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        token_bytes = [token and token.encode("latin-1") for token in self._spellings]
        return pa.array(token_bytes, pa.binary())

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        longest_match = [_NONE] * len(latin1_piece)
        for last_index, (token_id, last_offset) in self._automaton.iter(latin1_piece):
            longest_match[last_index - last_offset] = token_id
        id_to_token = self._spellings
        longest_prefix = self._shorter
        compatible = self._compatible
        token_ids: list[int] = []
        # Each prefix has a unique encoding, so a position that failed once is never retried.
        failed_positions: set[int] = set()
        position, token_id = 0, longest_match[0]
        while True:
            end = position + len(id_to_token[token_id])
            if end not in failed_positions and (
                not token_ids or compatible[token_ids[-1], token_id]
            ):
                token_ids.append(token_id)
                if end == len(latin1_piece):
                    return struct.pack(f"<{len(token_ids)}I", *token_ids)
                position, token_id = end, longest_match[end]
            else:
                while longest_prefix[token_id] == _NONE:
                    failed_positions.add(position)
                    token_id = token_ids.pop()
                    position -= len(id_to_token[token_id])
                token_id = longest_prefix[token_id]

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        if len(text) < _LONG_TEXT_THRESHOLD and not self._pattern.groups:
            pieces = self._pattern.findall(text, concurrent=False)
        else:
            pieces = (match[0] for match in self._pattern.finditer(text))
        return b"".join(map(self._encoded.__getitem__, filter(None, pieces)))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if it is null or has an unknown id."""
        offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        flat_ids = pc.list_flatten(token_ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._token_bytes.take(pc.if_else(in_range, flat_ids, None))
        return pc.if_else(
            token_ids.is_valid(),
            pc.binary_join(to_list_array(offsets, tokens), b""),
            None,
        )


def encode(docs_df: DataFrame, codec: BytePairCodec, verify: bool = False) -> DataFrame:
    """Tokenise each document in full and return its ``doc_id`` and ``token_ids``.

    Null or empty text yields an empty array. With ``verify``, the ids are also decoded and the job
    fails if the result differs from the input text.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = _unpack_token_ids(
            [broadcast_codec.value.encode(text) for text in batch["text"].to_pylist()]
        )
        if verify and broadcast_codec.value.decode(token_ids) != batch["text"].cast(
            pa.binary()
        ):
            raise ValueError(
                "the ids decode to other text: the split pattern skips some of it"
            )
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return map_text_batches(
        texts(docs_df), encode_batch, "doc_id long, token_ids array<int>"
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` and return its ``doc_id`` and ``decoded`` bytes.

    ``decoded`` is null if ``token_ids`` is null or contains a null or unknown id.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = broadcast_codec.value.decode(batch["token_ids"])
        return pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS long)", "CAST(token_ids AS array<long>)"
    )
    return map_partitions(
        token_ids_df,
        lambda batches: map(decode_batch, batches),
        "doc_id long, decoded binary",
    )


def round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode each document in a single pass to verify a tokenised corpus.

    Return ``doc_id``, ``packed_ids`` (little-endian unsigned 32-bit integers, the format training
    data loaders read) and the ``decoded`` bytes.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed_ids = [
            broadcast_codec.value.encode(text) for text in batch["text"].to_pylist()
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "packed_ids": pa.array(packed_ids, pa.binary()),
                "decoded": broadcast_codec.value.decode(_unpack_token_ids(packed_ids)),
            }
        )

    return map_text_batches(
        texts(docs_df),
        round_trip_batch,
        "doc_id long, packed_ids binary, decoded binary",
    )


def _unpack_token_ids(packed_ids: list[bytes]) -> pa.ListArray:
    sizes = np.array([len(ids) // 4 for ids in packed_ids], np.int64)
    return to_list_array(
        sizes_to_offsets(sizes), np.frombuffer(b"".join(packed_ids), "<i4")
    )


def _with_tiktoken_classes(pattern: str) -> str:
    """Restrict the letter and number classes in ``pattern`` to match the installed tiktoken."""
    for name in (r"\p{L}", r"\p{N}"):
        if name in pattern and (newer_ranges := _get_newer_unicode_ranges(name)):
            # The leading range short-circuits the check for common characters in one comparison.
            pattern = pattern.replace(
                name, f"[{name}--[[{newer_ranges[0]}-\U0010ffff]&&[{newer_ranges}]]]"
            )
    return pattern


@cache
def _get_newer_unicode_ranges(name: str) -> str:
    """Return the ranges of a ``regex`` character class missing from tiktoken's Unicode version."""
    class_chars = "".join(
        regex.findall(name, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    newer_codes = set(
        map(
            ord,
            set(class_chars) - set(probe.decode(probe.encode_ordinary(class_chars))),
        )
    )
    range_starts = sorted(code for code in newer_codes if code - 1 not in newer_codes)
    range_ends = sorted(code for code in newer_codes if code + 1 not in newer_codes)
    return "".join(
        f"{chr(start)}-{chr(end)}"
        for start, end in zip(range_starts, range_ends, strict=True)
    )
