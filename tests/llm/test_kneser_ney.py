"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerspark.llm import queries
from ledgerspark.llm.hash_arrays import HashArrays, serialize_shard
from ledgerspark.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from ledgerspark.llm.ngram_counts import Tokens
from ledgerspark.llm.words import argsort_hashes
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import settings


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        ngram_counts = Counter(
            tuple(tokens[start:stop])
            for tokens in (["begin", *tokenize(text)] for text in texts)
            for stop in range(2, len(tokens) + 1)
            for start in range(max(stop - order, 0), stop)
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(Counter)
        histograms = defaultdict(Counter)
        for ngram, count in ngram_counts.items():
            adjusted = (
                count
                if len(ngram) == order or ngram[0] == "begin"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted
            histograms[len(ngram) - 1][adjusted] += 1
        self.taken = {
            n: [0, *estimate_discounts([h[1], h[2], h[3], h[4]])]
            for n, h in histograms.items()
        }
        self.masses = {
            context: (
                counts.total(),
                sum(self.taken[len(context)][min(c, 3)] for c in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    def chance(self, context: tuple, token) -> float:
        backoff_prob = (
            self.chance(context[1:], token) if context else 1 / (len(self.words) + 1)
        )
        if context not in self.masses:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context][token],
            self.masses[context],
        )
        return (
            count
            - self.taken[len(context)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def row(self, text: str | None) -> tuple:
        tokens = tokenize(text)
        history = ["begin", *tokens]
        score = sum(
            math.log10(
                self.chance(tuple(history[max(pos - self.order + 1, 0) : pos]), token)
            )
            for pos, token in enumerate(tokens, start=1)
        )
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(
            math.log10((self.words[token] + 1) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in self.words for token in tokens),
            base_score,
            score,
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 90, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(6)
    train_rows = [
        *make_edge_case_rows(),
        *((n, generate_text(rng, n % 9).title()) for n in range(10, 400)),
    ]
    eval_rows = [
        *train_rows,
        *((n, generate_text(rng, 30)) for n in range(400, 420)),
        (0, "unseen WORDS É"),
    ]
    model = KneserNeyModel.fit(
        make_documents_df(spark, train_rows), order, shard_tokens=9000
    )
    actual = sorted(
        tuple(row)[1:5]
        for row in model.score(make_documents_df(spark, eval_rows)).collect()
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    expected = [reference.row(text) for _, text in eval_rows]
    assert np.sort(actual, axis=0) == pytest.approx(np.sort(expected, axis=0), rel=1e-9)


def test_reference_model_probabilities_sum_to_one():
    rng = random.Random(7)
    reference = ReferenceModel([generate_text(rng, 40) for _ in range(200)], 3)
    for context in [
        ("begin",),
        (b"the",),
        (b"never", b"seen"),
        *list(reference.followers)[:20],
    ]:
        total = sum(
            reference.chance(context, token) for token in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_empty_training_set_gives_zero_scores(spark):
    model = KneserNeyModel.fit(make_documents_df(spark, []))
    assert model.score(make_numbered_documents_df(spark, ["two words"])).first() == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_perplexity_query_fits_on_training_split_and_beats_unigram_baseline(
    spark, sample_corpus, sample_texts
):
    texts = sample_texts
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    actual = queries.document_perplexities(spark, sample_corpus).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.words.total(),
        )
        metrics = row.n_tokens, row.n_known, row.base_score, row.score
        assert metrics == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("key_bits", [32, 64])
def test_hash_arrays_lookup_returns_stored_values(spark, key_bits):
    rng = np.random.default_rng(8)
    keys = np.unique(
        np.append(rng.integers(2**64, size=9000, dtype="u8"), np.uint64(0))
    )
    rows = rng.integers(1, [3, 2**40], size=(len(keys), 2))
    is_stored = (keys % 3 == 0) & (np.arange(len(keys)) % 2 == 0)
    files = [(0, serialize_shard(keys[is_stored], rows[is_stored].T, key_bits))]
    table = HashArrays.publish(
        spark.createDataFrame(files, "shard int, content binary"), 3, 2
    )
    assert (table.lookup(keys) == rows * is_stored[:, None]).all()


def test_model_is_fetched_from_remote_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.models.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    texts = ["a b c", "a b d"]
    remote_conf = {"spark.checkpoint.dir": "viewfs://models/shared"}
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, remote_conf):
            model = KneserNeyModel.fit(
                make_numbered_documents_df(spark, texts), order=2
            )
    assert not model.vocabulary.table.mounted
    score = model.score(make_numbered_documents_df(spark, texts)).first().score
    assert score == pytest.approx(ReferenceModel(texts, 2).row(texts[0])[3])


def test_hashing_is_vectorized_for_typical_words():
    column = pa.array([" ".join(f"word{n}" for n in range(5000))])
    with mock.patch(
        "xxhash.xxh3_64_intdigest", wraps=xxhash.xxh3_64_intdigest
    ) as scalar_hash_spy:
        tokens = Tokens.of(column, padding=2)
    assert len(set(tokens.hashes)) == 5001
    assert scalar_hash_spy.call_count == 0


def test_token_hashes_are_unique_and_position_independent():
    # Synthetic words that differ by a single byte or only in length.
    words = [
        f"{'a' * pos}{char}{'a' * n}"
        for pos in range(70)
        for n in (0, 9)
        for char in "aB\0é\x1c"
    ]
    hashes = {}
    for separator in " \t\n\v\f\r":
        texts = [
            "left out",
            separator.join(words),
            "",
            separator,
            *words,
            separator * 3 + words[-1],
        ]
        tokens = Tokens.of(pa.array(texts)[1:], padding=2)
        expected = [tokenize(text) for text in texts[1:]]
        assert tokens.sizes.tolist() == list(map(len, expected))
        actual_hashes = tokens.hashes[tokens.codes[tokens.places]].tolist()
        for token, token_hash in zip(
            (t for text in expected for t in text), actual_hashes, strict=True
        ):
            assert hashes.setdefault(token, token_hash) == token_hash
    assert len(set(hashes.values())) == len(hashes)


def test_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(9).integers(50, size=1000, dtype="u8")
    assert (argsort_hashes(hashes) == np.argsort(hashes, kind="stable")).all()


def test_lookup_of_small_counts_has_low_peak_memory(spark):
    keys = np.unique(
        np.random.default_rng(10).integers(2**64, size=200_000, dtype="u8")
    )
    shards = [keys[keys % 16 == shard] for shard in range(16)]
    files = [
        (n, serialize_shard(k, np.ones((5, len(k)), int), 32))
        for n, k in enumerate(shards)
    ]
    table = HashArrays.publish(
        spark.createDataFrame(files, "shard int, content binary"), 16, 5
    )
    tracemalloc.start()
    try:
        rows = table.lookup(keys)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (rows == 1).all()
    assert peak_bytes < 40 * len(keys)


@pytest.mark.parametrize("count", [255, 65_535])
def test_counts_at_dtype_limit_do_not_overflow(spark, count):
    texts = ["a " * count, "b " * (count + 2), "b b b", "", "c"]
    model = KneserNeyModel.fit(make_numbered_documents_df(spark, texts))
    reference = ReferenceModel(texts, 3)
    for row in model.score(make_numbered_documents_df(spark, texts)).collect():
        assert tuple(row)[1:5] == pytest.approx(
            reference.row(texts[row.doc_id]), rel=1e-9
        )
