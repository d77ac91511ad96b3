"""Test URL filter rules, word segmentation and scoring. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from ledgerspark.llm.queries import URL_RULES
from ledgerspark.llm.url_filter import SEED_WORDS, filter_urls, segment
from tests.llm.corpus import make_documents_df, make_numbered_documents_df

TEXT = (
    "best bonus free city news library garden roads downloads essex the of org www "
    * 50
)


def run_url_filter(spark, urls: list[str | None], rules: dict[str, str]) -> list:
    pages_df = make_numbered_documents_df(spark, urls).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )
    return sorted(
        filter_urls(
            pages_df, make_numbered_documents_df(spark, [TEXT, None]), rules
        ).collect()
    )


def test_segment_returns_maximum_likelihood_split():
    rng = random.Random(15)
    counts = {
        "".join(rng.choices("ab", k=n % 4 + 1)): rng.randint(1, 99) for n in range(12)
    }

    def log_likelihood(words: list[str]) -> float:
        return sum(
            math.log(counts.get(word, 26 ** -len(word)) / 1000) for word in words
        )

    for _ in range(100):
        text = "".join(rng.choices("aabbc", k=rng.randint(1, 9)))
        boundary_sets = (
            c for n in range(len(text)) for c in combinations(range(1, len(text)), n)
        )
        splits = (
            [text[a:b] for a, b in pairwise([0, *boundaries, len(text)])]
            for boundaries in boundary_sets
        )
        actual = segment(text, counts, 1000)
        assert "".join(actual) == text
        assert log_likelihood(actual) == pytest.approx(max(map(log_likelihood, splits)))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "news" * 5000
    cases = {
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "x://A.WWW.Example.COM/en/?": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#x": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://example.com?a=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://É.net/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", "block"),
        "://net/es/": ("net", "/es/", "net/es/", "block"),
        f"http://x.org{long_path}": ("x.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = run_url_filter(spark, [*cases, *cases], URL_RULES)
    assert [row[1:5] for row in results] == [*cases.values()] * 2


def test_blocks_words_cooccurring_with_seeds_and_ignores_substring_matches(spark):
    urls = [
        f"http://{prefix}{seed}bonus.org/"
        for prefix in ("best", "free")
        for seed in SEED_WORDS
    ]
    urls += [
        f"http://city{suffix}.org/{n}"
        for suffix in ("news", "library", "garden")
        for n in range(40)
    ]
    urls += [
        "http://freebonus.org/",
        "http://essexroads.org/downloads",
        "http://bestgarden.org/",
    ]
    results = run_url_filter(spark, urls, {})
    assert [(row.words, row.verdict) for row in (results[2], *results[-3:-1])] == [
        ("best casino bonus org", "block"),
        ("free bonus org", "block"),
        ("essex roads org downloads", "allow"),
    ]
    assert Counter(row.verdict for row in results[:-3]) == dict(
        block=2 * len(SEED_WORDS), allow=120
    )

    examples_by_label = {True: [], False: []}
    for row in results:
        examples_by_label[not set(SEED_WORDS).isdisjoint(row.words.split())].append(
            row.words
        )
    positive_counts, negative_counts = (
        Counter(" ".join(examples_by_label[label]).split()) for label in (True, False)
    )
    smoothing = 1 / (positive_counts.total() + negative_counts.total() + 2)
    for row in results:
        odds = (len(examples_by_label[True]) + 1) / (len(examples_by_label[False]) + 1)
        for word in row.words.split():
            odds *= positive_counts[word] / (positive_counts.total() + 1) + smoothing
            odds /= negative_counts[word] / (negative_counts.total() + 1) + smoothing
        assert row.log_odds == pytest.approx(math.log(odds))


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError):
        filter_urls(
            make_documents_df(spark, []),
            make_documents_df(spark, []),
            {"com/": "maybe"},
        )
