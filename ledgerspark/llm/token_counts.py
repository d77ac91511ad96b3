"""Document token counting that skips BPE encoding for most words.

A string in a BPE vocabulary does not always encode as one token, since the merge rules may split
it differently. Every vocabulary string is therefore encoded once, before any document is read, and
those that yield a single token are stored in a set. A pre-token in that set counts as one token;
only the rest go through BPE merging.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from ledgerspark.llm.documents import texts
from ledgerspark.llm.tasks import BoundedCache, map_text_batches, sizes_to_offsets
from ledgerspark.llm.words import split_words

_MAX_CACHED_CHARS = 10_000_000


class TokenCounter:
    """Counts the tokens a BPE ``tokenizer`` would produce, without BOS/EOS, truncation or padding.

    A special token inside a text counts as one token, matching the tokenizers library's default.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = tokenizer.model
        if not isinstance(model, models.BPE) or model.dropout:
            raise ValueError(
                "only a BPE model without dropout always encodes a word alike"
            )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            t.normalized or t.single_word or t.lstrip or t.rstrip for t in added_tokens
        ):
            raise ValueError(
                "added tokens must match literally, whatever stands around them"
            )
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._model = model
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.whole_tokens = self._prove_whole(tokenizer)
        self._by_word = self._drops_white_space() and not re.search(
            r"\s", "".join(special_tokens)
        )

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Create a counter from a local ``.json`` file in the tokenizers library's format."""
        return cls(Tokenizer.from_file(path))

    def _prove_whole(self, tokenizer: Tokenizer) -> frozenset[str]:
        """Return the vocabulary strings that encode to a single token as standalone pre-tokens."""
        suffix = self._model.end_of_word_suffix or ""
        vocab = {entry.removesuffix(suffix) for entry in tokenizer.get_vocab(False)}
        return frozenset(
            entry for entry in vocab if len(self._model.tokenize(entry)) == 1
        )

    def _drops_white_space(self) -> bool:
        """Check if whitespace only separates pre-tokens, so words can be counted independently."""
        words = ["a", "1", ".", "é"]
        expected = [pre_token for word in words for pre_token in self._pre_tokens(word)]
        separators = [*" \t\n\v\f\r", "  "]
        return all(
            self._pre_tokens(sep + sep.join(words) + sep) == expected
            for sep in separators
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        segments = self._special.split(text)
        total = len(segments) - 1
        for segment in filter(None, segments):
            for pre_token in self._pre_tokens(segment):
                total += (
                    1
                    if pre_token in self.whole_tokens
                    else len(self._model.tokenize(pre_token))
                )
        return total

    @cached_property
    def _word_counts(self) -> BoundedCache:
        return BoundedCache(self.count, _MAX_CACHED_CHARS, len)

    def count_all(self, column: pa.Array) -> np.ndarray:
        """Return the token count of each text, reusing cached per-word counts where valid."""
        if not self._by_word:
            return np.fromiter(map(self.count, column.to_pylist()), np.int64)
        words = split_words(column)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._word_counts.__getitem__, distinct_words), np.int64
        )
        return np.diff(sizes_to_offsets(counts[words.codes])[words.offsets])


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    Both counts are zero for null or empty text. There is no shuffle, and duplicate rows are kept.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = pa.array(broadcast_counter.value.count_all(batch["text"]))
        return batch.drop_columns("text").append_column("n_tokens", counts)

    docs_with_size = texts(docs).selectExpr(
        "*", "CAST(octet_length(text) AS long) AS n_bytes"
    )
    return map_text_batches(
        docs_with_size, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
