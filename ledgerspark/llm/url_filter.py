"""URL filtering with explicit allow/block rules and a word-based classifier.

URLs often concatenate words, as in ``bestcasinobonus.org``. Each run of letters in a host or path
is therefore segmented into its most likely words with the Viterbi algorithm, using word counts
from a text corpus. A multinomial naive Bayes model then scores the words. It is trained on all
URLs, labelling those that contain a seed word as bad, so it also learns co-occurring words.

The word counts and the model are DataFrames applied by joins, so neither has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import digest, skew_join, sanitize_text
from ledgerspark.llm.scratch import Scratch, store
from ledgerspark.llm.tasks import Batches, map_partitions
from ledgerspark.llm.web import extract_host, extract_path

# Words that indicate gambling, adult, drug-selling, advertising and spam sites.
SEED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

MAX_WORD_LENGTH = 24

_LETTERS_PATTERN = r"\p{L}+"
_SEED_SHARE = 1e-6
_UNKNOWN_LETTER_LOG_PROB = math.log(1 / 26)


def filter_urls(
    pages: DataFrame,
    corpus: DataFrame,
    rules: Mapping[str, str],
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each ``url`` in ``pages``, segmenting it using word counts from ``corpus.text``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains, and the longest match takes precedence. If no rule
    matches, the ``verdict`` is ``block`` when the ``log_odds`` of the URL's ``words`` are positive.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_odds`` and ``words`` for
    each input row. A URL that is null or lacks ``://`` has an empty host and path. A URL without
    letters has no words and null log odds, and is allowed unless a rule blocks it.
    """
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(
            f"a rule can only allow or block, not {sorted(invalid_verdicts)}"
        )
    url = F.col("url").cast("string")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    parsed = parsed.withColumn("address", digest(F.concat("host", "path")))
    with Scratch() as scratch:
        runs = scratch.store(
            parsed.select("address", "host", "path")
            .distinct()
            .select(
                "address",
                F.posexplode(_extract_letter_runs(F.concat("host", "path"))).alias(
                    "nth", "run"
                ),
            ),
            "address-runs",
        )
        segmented = _segment_runs(
            runs.select("run").distinct(), corpus, seed_words, scratch
        )
        url_words = (
            skew_join(runs, segmented, ["run"])
            .groupBy("address")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(nth, words))).words) AS words"
                )
            )
        )
        scored = store(
            _score_urls(scratch.store(url_words, "address-words"), seed_words),
            "address-odds",
        )
    model_verdict = F.expr("if(log_odds > 0, 'block', 'allow')")
    return (
        skew_join(parsed, scored, ["address"], "left")
        .withColumn("fit", _match_longest_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", model_verdict).alias("verdict"),
            "log_odds",
            F.concat_ws(" ", "words").alias("words"),
        )
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, breaking ties by longest host."""
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        match_expr = match_expr.when(
            host_matches & F.col("path").startswith(slash + path), result
        )
    return match_expr


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.make_valid_utf8(text)), F.lit(_LETTERS_PATTERN), 0
    )


def _segment_runs(
    runs: DataFrame, corpus: DataFrame, seed_words: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Segment each ``run`` into ``words``, using the counts of its in-vocabulary substrings."""
    counts = (
        corpus.select(F.explode(_extract_letter_runs(sanitize_text())).alias("word"))
        .groupBy("word")
        .count()
    )
    counts, total = scratch.measure(
        counts, "word-counts", "coalesce(sum(count), 0) + 1"
    )
    # Give seed words a pseudocount so they are recognized even if absent from the corpus.
    seed_counts = runs.sparkSession.range(1).select(
        F.explode(_string_array_literal(seed_words)),
        F.lit(math.ceil(total * _SEED_SHARE)),
    )
    runs = scratch.store(
        runs.withColumn("run_key", digest(F.col("run"))), "distinct-runs"
    )
    suffixes = F.regexp_extract_all(
        "run", F.lit(f"(?=(\\p{{L}}{{1,{MAX_WORD_LENGTH}}}))."), 1
    )
    substrings = (
        runs.select("run_key", F.explode(suffixes).alias("tail"))
        .selectExpr("run_key", "tail", "explode(sequence(1, length(tail))) AS size")
        .selectExpr("run_key", "left(tail, size) AS word")
    )
    counts_by_run = (
        skew_join(substrings, counts.union(seed_counts), ["word"])
        .groupBy("run_key")
        .agg(F.sort_array(F.collect_set(F.struct("word", "count"))).alias("known"))
    )

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = [
                segment(
                    row["run"],
                    {k["word"]: k["count"] for k in row["known"] or ()},
                    total,
                )
                for row in batch.to_pylist()
            ]
            column = pa.array(words, pa.list_(pa.string()))
            yield pa.record_batch({"run": batch["run"], "words": column})

    runs_with_counts = runs.join(counts_by_run, "run_key", "left").select(
        "run", "known"
    )
    return map_partitions(
        runs_with_counts, segment_batches, "run string, words array<string>"
    )


def segment(run: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the Viterbi segmentation of ``run``, using unigram probabilities ``count / total``.

    An out-of-vocabulary word gets the probability of a word seen once, times a uniform probability
    for each letter. Ties are broken by the longest last word.
    """
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(run) + 1):
        scores = {}
        for start in range(max(end - MAX_WORD_LENGTH, 0), end):
            count = counts.get(run[start:end])
            log_weight = (
                math.log(count) if count else (end - start) * _UNKNOWN_LETTER_LOG_PROB
            )
            scores[start] = best_scores[start] + log_weight - math.log(total)
        backpointers.append(max(scores, key=scores.get))
        best_scores.append(scores[backpointers[end]])
    words, end = [], len(run)
    while end:
        words.append(run[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _score_urls(url_words: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    """Return each ``address`` with its ``words`` and the naive Bayes ``log_odds`` that it is bad.

    Words are deduplicated per URL so that a single URL cannot dominate its class. Each per-class
    count is smoothed by that class's share of all words: adding the same pseudocount to both would
    make every rare word look like evidence for the minority class.
    """
    labelled = url_words.withColumns(
        {
            "bad": F.arrays_overlap("words", _string_array_literal(seed_words)),
            "words": F.array_distinct("words"),
        }
    )
    n_bad, n_good, n_bad_words, n_good_words = labelled.selectExpr(
        "count_if(bad) + 1",
        "count_if(NOT bad) + 1",
        "coalesce(sum(if(bad, size(words), 0)), 0) + 1",
        "coalesce(sum(if(bad, 0, size(words))), 0) + 1",
    ).first()
    smoothing = 1 / (n_bad_words + n_good_words)
    bad_likelihood = F.count_if(F.col("bad")) / n_bad_words + smoothing
    good_likelihood = F.count_if(~F.col("bad")) / n_good_words + smoothing
    tokens = labelled.select("address", "bad", F.explode("words").alias("word"))
    weights = tokens.groupBy("word").agg(
        F.log(bad_likelihood / good_likelihood).alias("weight")
    )
    log_odds = (
        skew_join(tokens, weights, ["word"])
        .groupBy("address")
        .agg((F.sum("weight") + math.log(n_bad / n_good)).alias("log_odds"))
    )
    return url_words.join(log_odds, "address")


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
