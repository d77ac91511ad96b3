"""Test the pipeline end to end and the output schema of each built-in query on empty tables."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerspark.llm import byte_bpe, queries
from ledgerspark.llm.scratch import Scratch
from tests.llm.corpus import make_edge_case_rows, generate_text

EXPECTED_SCHEMAS = {
    queries.languages: "doc_id bigint, page_id bigint, language string, confidence double,"
    " accepted boolean",
    queries.repeated_lines: "doc_id bigint, n_lines int, n_exact int, n_near int, text string",
    queries.copy_classes: "doc_id bigint, class_id bigint, class_size bigint, keep boolean",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, n_items bigint,"
    " item_id bigint, score int, similarity double",
    queries.similar_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint,"
    " over_limit boolean",
    queries.document_perplexities: "doc_id bigint, held_out boolean, n_tokens bigint,"
    " n_known bigint, train_tokens bigint, base_score double, score double, perplexity double",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string,"
    " verdict string, log_odds double, words string",
    queries.repeated_substrings: "doc_id bigint, n_bytes bigint, n_removed bigint,"
    " n_spans bigint, kept_sha256 string, n_repeated_words bigint",
    queries.encoding_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string,"
    " decoded_sha256 string",
    corpus_pipeline.run: "doc_id bigint, n_tokens bigint, token_ids array<int>",
}


@pytest.fixture(scope="module")
def empty_corpus(sample_corpus, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "pages", "benchmark", "embeddings"):
        schema = pq.read_schema(f"{sample_corpus}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(17)
    text_a, text_b, footer, benchmark_text = (
        generate_text(rng, size) for size in (200, 200, 10, 30)
    )
    rows = [
        (10, f"{text_a}\n{footer}"),
        (11, f"{text_b}\n{footer}!"),
        (12, "12345 !!!"),
        (13, f"{text_a} with some more words"),
        (14, f"{generate_text(rng, 50)} {benchmark_text}"),
        (15, text_b),
        *make_edge_case_rows()[:7],
    ]
    docs = [
        {"doc_id": i, "text": t, "lang": "en", "source": "s", "n_chars": 0}
        for i, t in rows
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded = byte_bpe.decode(encoded_df, queries.load_corpus_codec()).collect()
    expected = [
        rows[0],
        (11, text_b),
        make_edge_case_rows()[3],
        make_edge_case_rows()[5],
    ]
    assert sorted(((i, text.decode()) for i, text in decoded), key=str) == sorted(
        expected, key=str
    )


def test_scratch_tables_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with Scratch() as scratch:
        df, count = scratch.measure(spark.range(5), "numbers")
        part_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert count == 5 and part_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not part_file.parent.exists()
