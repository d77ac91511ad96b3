"""Document scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
The model stores every training n-gram, without pruning or sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspark.llm.documents import texts
from ledgerspark.llm.ngram_counts import (
    COUNT,
    FOLLOWERS,
    TOTAL,
    NgramOrder,
    Tokens,
    Vocabulary,
    count_ngrams,
    count_words,
)
from ledgerspark.llm.tasks import map_text_batches, sizes_to_offsets
from ledgerspark.llm.words import hash_ngrams

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram model backed by arrays in the shared folder, with ``orders`` from unigrams up."""

    vocabulary: Vocabulary
    orders: Sequence[NgramOrder]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, shard_tokens: int = 1_000_000
    ) -> KneserNeyModel:
        """Fit a model on every row of ``docs``; a null or empty text adds only its end token.

        A task needs about ``250 * shard_tokens`` bytes. Increase ``shard_tokens`` as memory
        allows: fewer shards mean larger blocks and lookup batches.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        training_texts = texts(docs).select("text")
        vocabulary = count_words(training_texts)
        return cls(
            vocabulary, count_ngrams(training_texts, vocabulary, order, shard_tokens)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row, without a shuffle.

        Returns ``doc_id``, ``n_tokens``, the in-vocabulary token count (``n_known``), the log10
        probability of the text under an add-one unigram model (``base_score``) and under this
        model (``score``), and its ``perplexity``. Out-of-vocabulary tokens map to a single unknown
        token. If the training set was empty, that token has probability 1 and both scores are 0.
        """
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scored = map_text_batches(texts(docs), self._score_batch, schema)
        return scored.selectExpr("*", "power(10, -score / n_tokens) AS perplexity")

    def _score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"], padding=len(self.orders) - 1)
        token_ids, counts = self.vocabulary.describe(tokens)
        codes = tokens.codes[tokens.places]
        doc_offsets = sizes_to_offsets(tokens.sizes)[:-1]
        base_log_probs = np.log10(
            (counts + 1) / (self.vocabulary.n_tokens + self.vocabulary.size + 1)
        )
        probs = self._chances(token_ids, tokens.codes)[tokens.places]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.sizes,
                "n_known": np.add.reduceat(np.sign(counts)[codes], doc_offsets),
                "base_score": np.add.reduceat(base_log_probs[codes], doc_offsets),
                "score": np.add.reduceat(np.log10(probs), doc_offsets),
            }
        )

    def _chances(self, token_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute each token's conditional probability, interpolating from unigrams up.

        The context of an n-gram is the (n-1)-gram that ends one token earlier.
        """
        unigrams = self.orders[0]
        n1, n2, *n3_plus = unigrams.histogram
        empty_context = np.array([[0, unigrams.total, n1, n2, sum(n3_plus)]])
        rows = unigrams.table.lookup(hash_ngrams(token_ids, 1))
        uniform = np.full(len(rows), 1 / (self.vocabulary.size + 1))
        probs = _interpolate_probabilities(
            unigrams, rows[:, COUNT], empty_context, uniform
        )[codes]
        rows = rows.take(codes, axis=0)
        sequence = token_ids[codes]
        for n, order in enumerate(self.orders[1:], start=2):
            contexts = rows[:-1]
            rows = order.table.lookup(hash_ngrams(sequence, n))
            probs[n - 1 :] = _interpolate_probabilities(
                order, rows[:, COUNT], contexts, probs[n - 1 :]
            )
        return probs


def estimate_discounts(histogram: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from a count-of-counts histogram.

    Falls back to fixed discounts if the corpus is too small or atypical to give valid estimates.
    """
    if not all(histogram[:4]):
        return FALLBACK_DISCOUNTS
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    estimates = tuple(
        k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _interpolate_probabilities(
    order: NgramOrder,
    counts: np.ndarray,
    contexts: np.ndarray,
    backoff_probs: np.ndarray,
) -> np.ndarray:
    """Discount the counts and redistribute each context's discounted mass by ``backoff_probs``."""
    discounts = np.array([0, *estimate_discounts(order.histogram)])
    counts = counts.astype(np.int64)
    mass = (
        counts
        - discounts.take(counts, mode="clip")
        + contexts[:, FOLLOWERS] @ discounts[1:] * backoff_probs
    )
    totals = contexts[:, TOTAL]
    return np.where(totals > 0, mass / np.maximum(totals, 1), backoff_probs)
