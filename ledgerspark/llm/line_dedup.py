"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, 2011). A line
allowed k edits is indexed by k + 1 disjoint segments, so at least one must stay intact. Each line
probes the index with the few substrings where such a segment could appear, and candidates are
verified by edit distance. Templated lines would all collide on their shared segments, so they are
reindexed by their rarest short segments. Everything uses the DataFrame API and runs in the JVM.

Lines are ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by position.
A line is dropped if *any* earlier line matches it, so a semi join stops at the first match and
never materializes pairs. Rows with the same id and text count as one document and get the same
result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import skew_join, sanitize_text
from ledgerspark.llm.edit_distance import (
    banded_levenshtein,
    let,
    parity_sketch,
    utf32_substring,
    utf32_length,
    encode_utf32,
)
from ledgerspark.llm.scratch import Scratch, store

_DOCUMENT_KEY = ["id", "tag"]
_LINE_KEY = [*_DOCUMENT_KEY, "pos"]
_SKETCH_NGRAM_SIZES = (1, 2)
_SKETCH_THRESHOLD = 8
_SHORT_SEGMENT_LENGTH = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines end at LF; lengths and edits are in characters.

    Lines shorter than ``min_length`` often match by chance and are always kept. The full
    ``max_edits`` threshold applies to lines of at least ``near_length``; below that, it is scaled
    by the shorter line's length and rounded down. The other two settings only affect performance:
    a segment shared by more than ``template_lines`` lines is replaced by rarer ones, and each task
    joins at most about ``tile_lines`` probe lines of a segment to as many indexed lines.
    """

    max_edits: int = 3
    min_length: int = 10
    near_length: int = 24
    template_lines: int = 20_000
    tile_lines: int = 1000

    def __post_init__(self) -> None:
        if self.near_length < max(self.min_length, 2 * (self.max_edits + 1)):
            raise ValueError(
                "near_length must reach min_length and two characters a segment"
            )

    def short_lengths(self) -> dict[int, range]:
        """Map each nonzero edit threshold below ``max_edits`` to the line lengths it applies to."""

        def min_length_for(edits: int) -> int:
            return max(
                math.ceil(edits * self.near_length / self.max_edits), self.min_length
            )

        return {
            edits: range(min_length_for(edits), min_length_for(edits + 1))
            for edits in range(1, self.max_edits)
        }


def build_line_dedup_report(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, duplicate counts and deduplicated ``text``.

    ``n_exact`` counts exact duplicates of earlier lines, and ``n_near`` counts the remaining near
    duplicates. A null text counts as one empty line and is returned as an empty string.
    """
    return _deduplicate_lines(docs, config).selectExpr(
        "CAST(row.doc_id AS long) AS doc_id", "n_lines", "n_exact", "n_near", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from the documents, preserving all columns.

    A document with no duplicates is unchanged, even if its text is null. A document that loses
    all but its short lines is dropped.
    """
    deduped = _deduplicate_lines(docs, config).filter(
        "n_exact + n_near = 0 OR n_first > 0"
    )
    text = F.expr("if(n_exact + n_near = 0, row.text, text)")
    return deduped.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _deduplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("doc_id", F.col("text").cast("string")).alias("tag"),
        F.struct("*").alias("row"),
    )
    classified = _classify_lines(keyed_docs.select(*_DOCUMENT_KEY, "row.text"), config)
    short_positions = F.transform(
        "lines", lambda line, pos: F.when(_is_short(line, config), pos)
    )
    return (
        skew_join(keyed_docs, classified, _DOCUMENT_KEY, "left")
        .withColumns(
            {"lines": _split_lines("row.text"), "first": F.coalesce("first", F.array())}
        )
        .withColumns(
            {
                "short": F.array_compact(short_positions),
                "n_near": F.coalesce("n_near", F.lit(0)),
            }
        )
        .selectExpr(
            "row",
            "size(lines) AS n_lines",
            "size(first) AS n_first",
            "size(lines) - size(short) - size(first) - n_near AS n_exact",
            "n_near",
            r"array_join(transform(sort_array(short || first), pos -> lines[pos]), '\n') AS text",
        )
    )


def _split_lines(text_col: str) -> Column:
    return F.split(sanitize_text(text_col), "\n")


def _is_short(line: Column, config: LineDedupConfig) -> Column:
    """Check if a line is below ``min_length``; the byte check avoids most character counting."""
    return (F.octet_length(line) < 4 * config.min_length) & (
        F.length(line) < config.min_length
    )


def _classify_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each document's non-duplicate line positions (``first``) and ``n_near`` count."""
    with Scratch() as scratch:
        distinct_lines = scratch.store(_distinct_lines(docs, config), "distinct-lines")
        candidates, max_bucket_size = _find_candidates(
            distinct_lines, docs, config, scratch
        )
        if max_bucket_size > config.template_lines:
            templated = candidates.filter(
                f"array_max(buckets.n_indexed) > {config.template_lines}"
            )
            reindexed = scratch.store(
                _index_by_rarest_segments(templated, config), "templated-lines"
            )
            small_buckets = f"filter(buckets, bucket -> bucket.n_indexed <= {config.template_lines})"
            candidates = candidates.withColumn("buckets", F.expr(small_buckets)).union(
                _find_candidates(reindexed, docs, config, scratch)[0]
            )
        near_duplicates = _find_near_duplicates(candidates, config).withColumnRenamed(
            "pos", "near"
        )
        by_document = (
            distinct_lines.select(*_LINE_KEY)
            .unionByName(near_duplicates, allowMissingColumns=True)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.collect_list("pos").alias("distinct"),
                F.collect_set("near").alias("near"),
            )
        )
        first_positions = F.array_except("distinct", "near").alias("first")
        return store(
            by_document.select(
                *_DOCUMENT_KEY, first_positions, F.size("near").alias("n_near")
            ),
            "lines",
        )


def _distinct_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each distinct line's first position, surrogate key (``number``) and ``signatures``."""
    lines = docs.select(
        *_DOCUMENT_KEY, F.posexplode_outer(_split_lines("text")).alias("pos", "line")
    )
    return (
        _with_signatures(lines.filter(~_is_short(F.col("line"), config)), config)
        .select(
            F.xxhash64("line").alias("hash64"),
            F.hash("line").alias("hash32"),
            F.struct(*_LINE_KEY, "signatures").alias("seen"),
        )
        .groupBy("hash64", "hash32")
        .agg(F.min("seen").alias("seen"))
        .select(F.monotonically_increasing_id().alias("number"), "seen.*")
    )


def _with_signatures(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Add ``signatures``: hashes of a line's indexed segments, then of its other probe substrings.

    Segments are anchored at both ends of a line. At least one intact segment has no more edits
    than segments between it and its anchor, which bounds how far it can shift. Segment width
    depends on line length, so a line also probes with the widths of slightly shorter and longer
    lines. Short lines have fewer segments and are probed for by all lines close enough in length.
    """
    edits = config.max_edits
    chars = F.col("chars")
    size = F.col("size")

    def hash_segments(width: Column, edits: int = edits) -> Column:
        def segment_start(segment: int) -> Column:
            return (
                segment * width
                if 2 * segment <= edits
                else size - (edits + 1 - segment) * width
            )

        substrings = (
            (segment, utf32_substring(chars, segment_start(segment) + shift, width))
            for shift in sorted(range(-edits, edits + 1), key=abs)
            for segment in range(abs(shift), edits + 1 - abs(shift))
        )
        return F.array(
            *(
                F.xxhash64(F.lit(edits << 8 | segment), substring)
                for segment, substring in substrings
            )
        )

    def empty_unless(condition: Column, signatures: Column) -> Column:
        return F.when(condition, signatures).otherwise(F.array())

    short_index_hashes, short_probe_hashes = [], []
    for short_edits, lengths in config.short_lengths().items():
        short_hashes = hash_segments(
            F.lit(lengths.start // (short_edits + 1)), short_edits
        )
        in_index_range = size.between(lengths.start, lengths.stop - 1)
        in_probe_range = size.between(
            lengths.start - short_edits + 1, lengths.stop - 1 + short_edits
        )
        short_index_hashes.append(empty_unless(in_index_range, short_hashes))
        short_probe_hashes.append(
            empty_unless(in_probe_range & ~in_index_range, short_hashes)
        )

    # Unrolled because a higher-order function over an array of widths would prevent codegen.
    neighbor_sizes = {
        "shorter": F.greatest(size - edits, F.lit(config.near_length)),
        "longer": size + edits,
    }
    own_width = F.col("own")
    neighbor_hashes = (
        empty_unless(w != own_width, hash_segments(w))
        for w in map(F.col, neighbor_sizes)
    )
    full_hashes = empty_unless(
        size > config.near_length - edits,
        F.concat(hash_segments(own_width), *neighbor_hashes),
    )
    sizes = {"own": F.greatest(size, F.lit(config.near_length)), **neighbor_sizes}
    return (
        lines.withColumn("chars", encode_utf32(F.col("line")))
        .withColumn("size", utf32_length(chars))
        .withColumns({name: _segment_width(n, edits) for name, n in sizes.items()})
        .withColumn(
            "signatures",
            F.concat(*short_index_hashes, full_hashes, *short_probe_hashes),
        )
    )


def _segment_width(size: Column, edits: int) -> Column:
    """Split a line evenly, truncating the width to 3 significant bits so similar lengths share it."""
    width = (size / (edits + 1)).cast("int")
    dropped_bits = F.greatest(F.length(F.bin(width)) - 3, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", width, dropped_bits), dropped_bits
    )


def _index_by_rarest_segments(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Reindex lines by their rarest short segments, with the schema of :func:`_distinct_lines`.

    Any ``max_edits + 1`` disjoint segments suffice, provided each is probed at every possible shift.
    """
    edits, chars = config.max_edits, F.col("chars")
    short_widths = (
        lengths.start // (short_edits + 1)
        for short_edits, lengths in config.short_lengths().items()
    )
    width = min(_SHORT_SEGMENT_LENGTH, config.near_length // (edits + 1), *short_widths)

    def hash_segments(shift: int) -> Column:
        max_start = F.greatest(utf32_length(chars) - width - shift, F.lit(0))
        starts = F.sequence(F.lit(0), max_start, F.lit(width))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                start, utf32_substring(chars, start + shift, width)
            ),
        )

    lines = lines.select(*_LINE_KEY, encode_utf32(F.col("line")).alias("chars"))
    segments = lines.select(*_LINE_KEY, F.explode(hash_segments(0)).alias("bucket"))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    rarest_segments = (
        skew_join(segments, segments.groupBy("bucket").count(), ["bucket"])
        .groupBy(*_LINE_KEY)
        .agg(F.slice(by_rarity, 1, edits + 1).alias("rarest"))
    )
    probes = F.concat(*map(hash_segments, range(-edits, edits + 1)))
    return lines.join(rarest_segments, _LINE_KEY).select(
        F.monotonically_increasing_id().alias("number"),
        *_LINE_KEY,
        F.array_union("rarest", probes).alias("signatures"),
    )


def _find_candidates(
    signatures: DataFrame, docs: DataFrame, config: LineDedupConfig, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the lines with signature collisions and the maximum indexed line count per bucket."""
    candidates = _with_texts(
        scratch.store(
            _find_signature_collisions(signatures, config, scratch), "meetings"
        ),
        docs,
    )
    return scratch.measure(
        candidates, "candidates", "coalesce(max(array_max(buckets.n_indexed)), 0)"
    )


def _find_signature_collisions(
    signatures: DataFrame, config: LineDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the keys of lines that collide in the index, with the ``buckets`` they collide in."""
    entries = signatures.selectExpr(
        "number", "posexplode(signatures) AS (nth, bucket)"
    ).selectExpr("number", "bucket", f"nth <= {config.max_edits} AS indexed")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("n_probing"), F.count_if("indexed").alias("n_indexed"))
        .filter("n_probing > 1 AND n_indexed > 0")
    )
    membership = F.struct("bucket", "indexed", "n_probing", "n_indexed")
    return (
        skew_join(entries, scratch.store(buckets, "line-buckets"), ["bucket"])
        .groupBy("number")
        .agg(F.collect_list(membership).alias("buckets"))
        .join(signatures.select("number", *_LINE_KEY), "number")
        .drop("number")
    )


def _with_texts(collisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each line's text, adding sketches only where a bucket is large enough to justify them."""
    in_large_bucket = F.array_max("buckets.n_probing") >= _SKETCH_THRESHOLD
    sketches = {
        f"sketch{ngram_size}": F.when(
            in_large_bucket, parity_sketch(F.col("line"), ngram_size)
        )
        for ngram_size in _SKETCH_NGRAM_SIZES
    }

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["pos"]])
        )

    collisions_by_doc = collisions.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("collect_list(struct(pos, buckets)) wanted")
    )
    return (
        docs.dropDuplicates(_DOCUMENT_KEY)
        .join(collisions_by_doc, _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, F.inline(let(_split_lines("text"), attach_line_text)))
        .withColumns({"size": F.length("line"), **sketches})
    )


def _find_near_duplicates(candidates: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the keys of near duplicates of earlier lines, once per tile with a match.

    Large buckets are salted into a grid of tiles. Each probe line is replicated across one row and
    each indexed line across one column, so every pair lands in exactly one tile.
    """

    def assign_salt(count_col: str) -> Column:
        return F.pmod(
            F.xxhash64(*_LINE_KEY), F.ceil(F.col(count_col) / config.tile_lines)
        )

    def explode_salts(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / config.tile_lines) - 1)
        )

    line_threshold = F.expr(
        f"least(size, {config.near_length}) * {config.max_edits} DIV {config.near_length}"
    )
    pair_threshold = "least(late.edits, early.edits)"
    entries = candidates.select(
        "*", line_threshold.alias("edits"), F.inline("buckets")
    ).drop("buckets")
    probes = entries.withColumn("y", assign_salt("n_probing"))
    probes = probes.withColumn("x", explode_salts("n_indexed"))
    indexed = entries.filter("indexed").withColumn("x", assign_salt("n_indexed"))
    indexed = indexed.withColumn("y", explode_salts("n_probing"))
    prefilters = [
        "late.bucket = early.bucket AND late.x = early.x AND late.y = early.y",
        f"abs(late.size - early.size) <= {pair_threshold}",
        *(
            f"coalesce(bit_count(late.sketch{ngram_size} ^ early.sketch{ngram_size}), 0)"
            f" <= {2 * ngram_size} * {pair_threshold}"
            for ngram_size in _SKETCH_NGRAM_SIZES
        ),
        "(early.id, early.tag, early.pos) < (late.id, late.tag, late.pos)",
    ]
    distance = banded_levenshtein(
        F.col("late.line"), F.col("early.line"), config.max_edits
    )
    join_condition = F.expr(" AND ".join(prefilters)) & (
        distance <= F.expr(pair_threshold)
    )
    return (
        probes.alias("late")
        .join(indexed.alias("early"), join_condition, "semi")
        .select(*_LINE_KEY)
    )
