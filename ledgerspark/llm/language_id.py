"""Bayesian language identification from text and source metadata.

The posterior is proportional to:

    P(text | language) * P(declared | language) * P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and
TLD towards the corpus prior, which a country-code TLD biases to its language. Each level is
estimated from the text likelihoods of its rows, excluding the child level, so no row is counted
twice or contributes to its own prior. Markup reliability is also estimated from the corpus. The
text likelihood dominates for long texts; the other evidence decides short and ambiguous ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import row_key, skew_join, sanitize_text, exclude_by_keys
from ledgerspark.llm.language_profiles import LanguageScores, LanguageProfiles
from ledgerspark.llm.scratch import Scratch, store
from ledgerspark.llm.tasks import to_list_array, map_text_batches
from ledgerspark.llm.web import extract_declared_language, extract_host, strip_markup

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly in one language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_USER_OR_PORT_PATTERN = r"^[^@]*@|\.?(:\d*)?\z"
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]*(\.(ac|co|com|edu|gov|net|org)(?=\.[^.]{2}\z))?(\.[^.]*)?\z"
)
_SUFFIX_PATTERN = r"\.([^.]*)\z"


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and rejection thresholds for language identification.

    Each level's parent prior counts as ``prior_weight`` rows. ``markup_trust`` and
    ``suffix_trust`` are the prior probabilities that the markup and the country-code TLD indicate
    the correct language. A text is rejected unless the fraction of its character n-grams in the
    vocabulary reaches ``min_familiar`` and one language's posterior reaches ``min_confidence``.
    It is also rejected if it is more likely to be in a language not seen in training, which has
    prior probability ``foreign_prior``.
    """

    prior_weight: float = 10.0
    markup_trust: float = 0.8
    suffix_trust: float = 0.8
    min_familiar: float = 0.5
    min_confidence: float = 0.5
    foreign_prior: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.foreign_prior < 1:
            raise ValueError("foreign_prior must lie between 0 and 1")

    def readable(self, scores: LanguageScores) -> np.ndarray:
        """Return a mask of texts in a known language; only these contribute to host priors."""
        has_coverage = (scores.familiar > 0) & (scores.familiar >= self.min_familiar)
        min_log_odds = math.log(self.foreign_prior / (1 - self.foreign_prior))
        return has_coverage & (scores.learnt_odds >= min_log_odds)


def extract_page_evidence(pages: DataFrame, id_col: Column) -> DataFrame:
    """Build the input to :func:`identify` from web pages with ``url`` and ``html`` columns."""
    return pages.select(
        id_col.alias("id"),
        strip_markup(sanitize_text("html")).alias("text"),
        extract_host(sanitize_text("url")).alias("host"),
        extract_declared_language(sanitize_text("html")).alias("declared"),
    )


def extract_document_evidence(docs: DataFrame, id_col: Column) -> DataFrame:
    """Build the input to :func:`identify` with no markup and ``source``, if any, as the host."""
    host = sanitize_text("source") if "source" in docs.columns else F.lit("")
    return docs.select(
        id_col.alias("id"),
        sanitize_text().alias("text"),
        host.alias("host"),
        F.lit("").alias("declared"),
    )


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Drop the documents that :func:`identify` rejects, preserving all columns."""
    predictions = identify(extract_document_evidence(docs, row_key()), profiles, config)
    return exclude_by_keys(
        docs, predictions.filter("NOT accepted").selectExpr("id AS key")
    )


def identify(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``id``, predicted ``language``, ``confidence`` and ``accepted`` flag.

    ``evidence`` has an ``id`` of any type, a ``text``, a ``host`` and a ``declared`` language.
    Null strings are treated as empty, rows without a host form one group, and a declared language
    missing from the profiles is ignored. Rejected rows get the language ``und``, as do texts
    without letters, and all texts if the profiles are empty. Ties are broken by language name.

    Gibberish and unknown languages are rejected if the text is long enough to detect them.
    ``confidence`` is relative to the known languages only, and a closely related language may be
    misclassified as one of them, so train the profiles on every language to be distinguished.
    """
    if not profiles.languages:
        rejected_exprs = (
            f"'{UNDETERMINED}' AS language",
            "0D AS confidence",
            "false AS accepted",
        )
        return evidence.selectExpr("id", *rejected_exprs)
    scored = store(_score_evidence(evidence, profiles, config), "language-evidence")
    languages = F.lit(list(profiles.languages))
    corpus_votes, markup_accuracy = _compute_corpus_stats(
        scored, profiles.languages, config
    )
    host_priors = _compute_host_priors(scored, corpus_votes, profiles.languages, config)
    prior = _smooth_votes(F.col("host_votes"), F.col("votes"), F.col("prior"), config)
    markup_likelihoods = _claim_likelihoods(
        F.col("declared"), markup_accuracy, profiles.languages
    )
    best_position = F.array_position("joint", F.array_max("joint")).cast("int")
    return (
        skew_join(scored, host_priors, ["host"])
        .withColumn(
            "joint",
            _multiply_arrays(
                _multiply_arrays(F.col("likelihoods"), markup_likelihoods), prior
            ),
        )
        .withColumn("confidence", F.array_max("joint") / _array_sum(F.col("joint")))
        .withColumn(
            "accepted", F.expr(f"readable AND confidence >= {config.min_confidence}")
        )
        .withColumn(
            "language",
            F.when(F.col("accepted"), F.element_at(languages, best_position)),
        )
        .fillna({"language": UNDETERMINED})
        .select("id", "language", "confidence", "accepted")
    )


def _score_evidence(
    evidence: DataFrame, profiles: LanguageProfiles, config: FusionConfig
) -> DataFrame:
    """Replace ``text`` with ``likelihoods``, which also serve as ``votes`` for ``readable`` rows."""
    broadcast_profiles = evidence.sparkSession.sparkContext.broadcast(profiles)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = broadcast_profiles.value.assess(batch["text"])
        offsets = np.arange(batch.num_rows + 1) * scores.likelihoods.shape[1]
        return (
            batch.drop_columns("text")
            .append_column(
                "likelihoods", to_list_array(offsets, scores.likelihoods.ravel())
            )
            .append_column("readable", pa.array(config.readable(scores)))
        )

    sanitized = evidence.select(
        "id", *(sanitize_text(c).alias(c) for c in ("host", "declared", "text"))
    )
    base_schema = f"id {dict(sanitized.dtypes)['id']}, host string, declared string"
    scored = map_text_batches(
        sanitized,
        score_batch,
        f"{base_schema}, likelihoods array<double>, readable boolean",
    )
    return scored.withColumns(
        {
            "host": F.regexp_replace("host", _USER_OR_PORT_PATTERN, ""),
            "votes": F.expr("transform(likelihoods, share -> if(readable, share, 0))"),
        }
    )


def _compute_corpus_stats(
    scored: DataFrame, languages: tuple[str, ...], config: FusionConfig
) -> tuple[Column, float]:
    """Return total votes and the smoothed agreement rate between declared languages and texts."""
    declared_vote = F.map_from_arrays(F.lit(list(languages)), F.col("votes"))[
        F.col("declared")
    ]
    agreement = F.when(F.col("readable"), declared_vote)
    votes, agreement_sum, n_declared = scored.agg(
        _sum_arrays_elementwise("votes", len(languages)),
        F.sum(agreement),
        F.count(agreement),
    ).first()
    weight = config.prior_weight
    return F.lit(votes), ((agreement_sum or 0) + weight * config.markup_trust) / (
        n_declared + weight
    )


def _compute_host_priors(
    scored: DataFrame,
    corpus_votes: Column,
    languages: tuple[str, ...],
    config: FusionConfig,
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``prior`` estimated from other hosts."""
    n_languages = len(languages)
    tld_map_args = [
        F.lit(value)
        for language, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes
        for value in (suffix, language)
    ]
    tld_likelihoods = _claim_likelihoods(
        F.create_map(*tld_map_args)[F.col("suffix")], config.suffix_trust, languages
    )
    corpus_prior = _smooth_votes(
        corpus_votes, F.col("suffix_votes"), F.lit([1.0] * n_languages), config
    )
    with Scratch() as scratch:
        hosts = scratch.store(
            scored.groupBy("host")
            .agg(_sum_arrays_elementwise("votes", n_languages).alias("host_votes"))
            .withColumn("domain", F.regexp_extract("host", _DOMAIN_PATTERN, 0))
            .withColumn("suffix", F.regexp_extract("host", _SUFFIX_PATTERN, 1)),
            "hosts",
        )
        by_domain = hosts.groupBy("domain", "suffix")
        domains = scratch.store(
            by_domain.agg(
                _sum_arrays_elementwise("host_votes", n_languages).alias("domain_votes")
            ),
            "domains",
        )
        priors = (
            domains.groupBy("suffix")
            .agg(
                _sum_arrays_elementwise("domain_votes", n_languages).alias(
                    "suffix_votes"
                )
            )
            .withColumn("prior", _multiply_arrays(corpus_prior, tld_likelihoods))
        )
        for children, parent_key, child_key in (
            (domains, "suffix", "domain"),
            (hosts, "domain", "host"),
        ):
            votes = F.col(f"{child_key}_votes")
            prior = _smooth_votes(
                F.col(f"{parent_key}_votes"), votes, F.col("prior"), config
            )
            priors = skew_join(children, priors, [parent_key]).select(
                child_key, votes, prior.alias("prior")
            )
        return store(priors, "host-priors")


def _smooth_votes(
    votes: Column, own_votes: Column, parent_prior: Column, config: FusionConfig
) -> Column:
    """Return Dirichlet counts: leave-one-out votes plus the prior scaled to ``prior_weight``."""
    other_votes = F.zip_with(
        votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    pseudocounts = F.aggregate(
        parent_prior,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(
            parent_prior, lambda x: config.prior_weight * x / total
        ),
    )
    return F.zip_with(
        other_votes, pseudocounts, lambda observed, pseudocount: observed + pseudocount
    )


def _claim_likelihoods(
    hint: Column, accuracy: float, languages: tuple[str, ...]
) -> Column:
    """Return P(hint | language) for each language, given the ``accuracy`` of the hint's source."""
    mismatch_prob = (1 - accuracy) / max(len(languages) - 1, 1)
    return F.transform(
        F.lit(list(languages)),
        lambda language: F.when(language == hint, accuracy).otherwise(mismatch_prob),
    )


def _sum_arrays_elementwise(column: str, size: int) -> Column:
    return F.array(*(F.expr(f"coalesce(sum({column}[{i}]), 0D)") for i in range(size)))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
