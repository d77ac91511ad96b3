"""Test language identification accuracy on held-out data and the effect of each evidence type."""

from __future__ import annotations

import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import language_id, queries
from ledgerspark.llm.language_profiles import LanguageProfiles
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)

# A word that is equally frequent in all three synthetic languages.
SHARED_WORD = "pv"
# Syllables of a fourth synthetic language that shares its alphabet with the other three.
UNSEEN_SYLLABLES = ["ka", "lo", "mi", "ru", "do", "zi", "fu", "co", "by", "wo"]


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rng = random.Random(13)
    rows = [
        {
            "lang": language,
            "text": f"{generate_text(rng, 200, language)[:600]} {SHARED_WORD}",
        }
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows += [{"lang": None, "text": "unlabelled"}, {"lang": "en", "text": None}]
    return LanguageProfiles.fit(spark.createDataFrame(pa.Table.from_pylist(rows)), 30)


def test_identifies_language_of_held_out_documents(spark, sample_books):
    docs_df = queries.table(spark, sample_books, "documents")
    profiles = LanguageProfiles.fit(
        docs_df.filter("doc_id % 2 = 0"), examples_per_language=50
    )
    evidence_df = language_id.extract_document_evidence(
        docs_df.filter("doc_id % 2 = 1"), F.col("lang")
    )
    predictions = language_id.identify(evidence_df, profiles)
    assert predictions.selectExpr("avg(int(id = language))").first()[0] >= 0.99


def test_context_determines_language_only_for_ambiguous_text(spark, profiles):
    rng = random.Random(14)
    ambiguous_html = f"<p>{SHARED_WORD}</p>"
    script = f"<script>var t='</p>{generate_text(rng, 99, 'fr')}'</script><!-- {generate_text(rng, 99, 'fr')} -->"
    cases = {
        "nothing": ("http://alone.info/", ambiguous_html, "und"),
        "markup": (
            "http://other.info/",
            f'<HTML class=x LANG="fr-CA">{ambiguous_html}',
            "fr",
        ),
        "unknown markup": (
            "http://third.info/",
            f'<html lang="tlh">{ambiguous_html}',
            "und",
        ),
        "country": ("http://user@new.AT:8080/", ambiguous_html, "de"),
        "host": ("http://fr.wiki.org/", ambiguous_html, "fr"),
        "sibling host": ("http://de.wiki.org/", ambiguous_html, "de"),
        "domain": ("http://new.de-site.com/", ambiguous_html, "de"),
        "clear text": (
            "http://de.wiki.org/",
            f"<html lang=de>{script}{generate_text(rng, 30)}",
            "en",
        ),
        "other script": ("http://de.wiki.org/", "<p>совсем другой язык</p>", "und"),
        "no letters": ("http://de.wiki.org/", "<p>123 &amp; !!!</p>", "und"),
        "no page": (None, None, "und"),
    }
    rows = [
        {"case": case, "url": url, "html": html}
        for case, (url, html, _) in cases.items()
    ]
    rows += [
        {
            "case": None,
            "url": f"https://{host}/",
            "html": generate_text(rng, 30, language),
        }
        for language in SYLLABLES
        for host in [f"{language}.wiki.org", f"www.{language}-site.com"] * 30
    ]
    pages_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    predictions = language_id.identify(
        language_id.extract_page_evidence(pages_df, F.col("case")), profiles
    )
    predictions = {row.id: row.language for row in predictions.collect() if row.id}
    assert predictions == {case: language for case, (_, _, language) in cases.items()}


def test_drops_unseen_languages_and_keeps_mixed_or_short_texts(spark, profiles):
    rng = random.Random(15)

    def generate_gibberish(syllables, num_words: int, max_syllables: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(2, max_syllables)))
            for _ in range(num_words)
        )

    valid_texts = [
        generate_text(rng, 60),
        generate_text(rng, 2, "de"),
        f"{generate_text(rng, 30, 'de')} {generate_text(rng, 25, 'fr')}",
        f"{generate_text(rng, 40)} {generate_gibberish(UNSEEN_SYLLABLES, 8, 4)}",
        f"{generate_text(rng, 12)} {''.join(rng.choices(string.ascii_letters, k=60))}",
    ]
    foreign_texts = [
        generate_gibberish(UNSEEN_SYLLABLES, 30, 4),
        generate_gibberish(string.ascii_lowercase, 30, 9),
    ]
    odds_only_config = language_id.FusionConfig(min_familiar=0)
    filtered_df = language_id.drop_unidentified(
        make_numbered_documents_df(spark, valid_texts + foreign_texts),
        profiles,
        odds_only_config,
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(valid_texts)


def test_rejects_language_excluded_from_training(spark, sample_books):
    docs_df = queries.table(spark, sample_books, "documents")
    profiles = LanguageProfiles.fit(docs_df.filter("lang != 'de'"))
    predictions = language_id.identify(
        language_id.extract_document_evidence(docs_df, F.col("lang")), profiles
    )
    acceptance_rates = dict(
        predictions.groupBy("id").agg(F.expr("avg(int(accepted))")).collect()
    )
    assert acceptance_rates.pop("de") <= 0.1
    assert min(acceptance_rates.values()) >= 0.99


@pytest.mark.parametrize("prior", [0, 1])
def test_rejects_foreign_prior_of_zero_or_one(prior):
    with pytest.raises(ValueError, match="foreign_prior"):
        language_id.FusionConfig(foreign_prior=prior)


def test_drops_edge_case_rows_with_unidentified_language(spark, profiles):
    rows = make_edge_case_rows()[:-1]
    docs_df = make_documents_df(spark, rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    filtered_df = language_id.drop_unidentified(docs_df, profiles)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        [rows[3], *rows[5:8], rows[9]]
    )


@pytest.mark.parametrize(
    "labelled", ["NULL AS lang, 'the' AS text", "'en' AS lang, '' AS text"]
)
def test_empty_profiles_reject_all_texts(spark, labelled):
    profiles = LanguageProfiles.fit(spark.sql(f"SELECT {labelled}"))
    assert language_id.drop_unidentified(
        make_documents_df(spark, [(1, "the")]), profiles
    ).isEmpty()
