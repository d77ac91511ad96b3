"""Per-language text likelihoods from a naive Bayes model over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import sanitize_text
from ledgerspark.llm.tasks import Batches, map_partitions, split_text_batches
from ledgerspark.llm.words import Words, split_words

MAX_LANGUAGES = 256

# Each letter appears in six n-grams, which naive Bayes would treat as independent evidence.
_OVERLAP = 6
_SMOOTHING = 0.01
_CODE_BITS = 21
_MAX_NGRAM_LENGTH = 3
# Cap on a single word's log odds, so that a key or an address cannot outweigh a sentence.
_WORD_ODDS = 2.0


@dataclass(frozen=True)
class LanguageScores:
    """Language scores for each text in a batch.

    A text's ``likelihoods`` sum to 1, and ``familiar`` is the fraction of its n-grams in the
    vocabulary. ``learnt_odds`` is the log-likelihood ratio of its words under any mixture of the
    known languages versus the background model.
    """

    likelihoods: np.ndarray
    familiar: np.ndarray
    learnt_odds: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities (``log_chances``) of the sorted ``grams`` in each of the ``languages``.

    ``log_background`` holds their log probabilities if the same letters were drawn independently,
    which models gibberish and all languages not seen in training.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    log_chances: np.ndarray
    log_background: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = 2000,
        max_weights: int = 2_000_000,
    ) -> LanguageProfiles:
        """Fit profiles on the ``text`` and ``lang`` columns, skipping unlabelled rows.

        Uses a hash sample of about ``examples_per_language`` full texts per language, or all of
        them if there are fewer. Keeps the most frequent n-grams, within the ``max_weights`` limit.
        """
        examples = docs.select(
            sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
        )
        examples = examples.filter("lang != ''")
        doc_counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = tuple(sorted(doc_counts))
        if not languages:
            return cls((), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
        lang_index = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
            "int"
        )
        doc_count = F.lit([doc_counts[language] for language in languages])[lang_index]
        sample = examples.filter(
            F.pmod(F.xxhash64("text"), doc_count) < examples_per_language
        )
        partial_counts = map_partitions(
            sample.withColumn("lang", lang_index),
            _count_ngrams,
            "lang int, gram long, count double",
        )
        columns = [str(i) for i in range(len(languages))]
        table = (
            partial_counts.groupBy("gram")
            .agg(
                *(
                    F.expr(f"sum(if(lang = {column}, count, 0))").alias(column)
                    for column in columns
                )
            )
            .orderBy(F.array_max(F.array(*columns)).desc(), "gram")
            .limit(max_weights // len(languages))
            .toArrow()
            .sort_by("gram")
        )
        counts = np.array([table[column].to_numpy() for column in columns])
        freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ngrams = table["gram"].to_numpy()
        pooled_freqs = freqs.mean(axis=0)
        probs = (1 - _SMOOTHING) * freqs + _SMOOTHING * pooled_freqs
        background = _background_probabilities(ngrams, pooled_freqs)
        return cls(
            languages, ngrams, np.log(probs) / _OVERLAP, np.log(background) / _OVERLAP
        )

    def assess(self, texts: pa.Array) -> LanguageScores:
        """Score full texts. Those without letters get uniform likelihoods and zero coverage."""
        words = split_words(texts)
        ngrams, word_ids = _extract_char_ngrams(words)
        vocab_ids = pc.index_in(ngrams, pa.array(self.grams)).fill_null(-1).to_numpy()
        matched_word_ids, vocab_ids = (
            word_ids[vocab_ids >= 0],
            vocab_ids[vocab_ids >= 0],
        )
        text_ids = words.owners()

        def sum_by_word(ngram_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                matched_word_ids, ngram_values[vocab_ids], len(words.distinct)
            )

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, word_values[words.codes], len(texts))

        scores = np.zeros((len(texts), len(self.languages)))
        best_scores = np.full(len(words.distinct), -np.inf)
        for lang_index, word_scores in enumerate(map(sum_by_word, self.log_chances)):
            scores[:, lang_index] = sum_by_text(word_scores)
            best_scores = np.maximum(best_scores, word_scores)
        likelihoods = np.exp(
            scores - scores.max(axis=1, keepdims=True, initial=-np.inf)
        )
        n_total, n_known = (
            np.bincount(ids, minlength=len(best_scores))
            for ids in (word_ids, matched_word_ids)
        )
        # In a known language, an out-of-vocabulary n-gram gets _SMOOTHING times its background probability.
        oov_log_odds = (n_total - n_known) * np.log(_SMOOTHING) / _OVERLAP
        log_odds = best_scores + oov_log_odds - sum_by_word(self.log_background)
        return LanguageScores(
            likelihoods=likelihoods / likelihoods.sum(axis=1, keepdims=True),
            familiar=sum_by_text(n_known) / np.maximum(sum_by_text(n_total), 1),
            learnt_odds=sum_by_text(log_odds.clip(-_WORD_ODDS, _WORD_ODDS)),
        )


def _background_probabilities(ngrams: np.ndarray, freqs: np.ndarray) -> np.ndarray:
    """Compute n-gram probabilities from ``freqs``, assuming that characters are independent."""
    code_points = (
        ngrams[:, None] >> _CODE_BITS * np.arange(_MAX_NGRAM_LENGTH)
        & (1 << _CODE_BITS) - 1
    )
    mask = code_points > 0
    char_freqs = np.bincount(code_points.ravel(), (freqs[:, None] * mask).ravel())
    return (
        np.prod(char_freqs[code_points] / char_freqs.sum(), axis=1, where=mask)
        / _MAX_NGRAM_LENGTH
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            ngrams, word_ids = _extract_char_ngrams(words)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            counts = np.bincount(inverse, word_counts[word_ids]).astype(float)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "count": counts,
                }
            )


def _extract_char_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return 1- to 3-grams of letters and word boundaries, and each one's distinct-word index."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"[^\pL\pM]+", " ")
    )
    padded = " ".join(["", *normalized.to_numpy(zero_copy_only=False), " "])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
    word_ids = np.repeat(
        np.arange(len(normalized)), pc.utf8_length(normalized).to_numpy() + 1
    )
    prev_chars = code_points[:-2]
    chars = code_points[1:-1]
    next_chars = code_points[2:]
    is_letter = chars != ord(" ")
    bigram_mask = is_letter | (prev_chars != ord(" "))
    bigrams = prev_chars << _CODE_BITS | chars
    ngrams = (
        chars[is_letter],
        bigrams[bigram_mask],
        (bigrams << _CODE_BITS | next_chars)[is_letter],
    )
    return np.concatenate(ngrams), np.concatenate(
        [word_ids[is_letter], word_ids[bigram_mask], word_ids[is_letter]]
    )
