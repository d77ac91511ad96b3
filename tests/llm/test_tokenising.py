"""Test encodings and token counts against tiktoken and Hugging Face tokenizers."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerspark.llm import byte_bpe, queries
from ledgerspark.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from ledgerspark.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import make_edge_case_rows, make_documents_df

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = (
    *(
        "a",
        "aa",
        "ing",
        "The",
        " ",
        "  ",
        "\n",
        "\r\n",
        "'s",
        "'LL",
        ".",
        "=",
        "-",
        "1",
        "²",
        "é",
    ),
    *(
        "e\u0301",
        "\u0301",
        "ΑΣ",
        "İ",
        "\x1c",
        "\x85",
        "\xa0",
        "\x00",
        "中文",
        "😀",
        "\u0558",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "\U00011de0"),
)


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    lines = (tokenizer_dir / queries.ENCODING_VOCABULARY).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def codec(ranks) -> BytePairCodec:
    return BytePairCodec(ranks)


def test_encodings_match_tiktoken(codec, ranks):
    reference = make_tiktoken_encoding(ranks)
    for text in [*generate_random_texts(3000), "ab " * 400_000]:
        assert codec.encode(text) == pack_token_ids(reference.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_reproduces_any_merge_order(seed):
    rng = random.Random(seed)
    ranks = dict(SINGLE_BYTE_RANKS)
    for _ in range(40):
        reference = make_tiktoken_encoding(ranks)
        ids = reference.encode_ordinary("".join(rng.choices("aab", k=200)))
        pos = rng.randrange(len(ids) - 1)
        ranks[reference.decode_bytes(ids[pos : pos + 2])] = len(ranks)
    codec = BytePairCodec(ranks)
    reference = make_tiktoken_encoding(ranks)
    for _ in range(300):
        text = "".join(rng.choices("aab", k=rng.randrange(40)))
        assert codec.encode(text) == pack_token_ids(reference.encode_ordinary(text))


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"abc": 256}])
def test_rejects_vocabulary_not_derivable_from_byte_merges(ranks):
    with pytest.raises(ValueError):
        BytePairCodec(ranks)


def test_edge_case_rows_round_trip(spark, codec, ranks):
    rows = make_edge_case_rows()
    reference = make_tiktoken_encoding(ranks)
    encoded_df = byte_bpe.encode(make_documents_df(spark, rows), codec, verify=True)
    assert Counter((i, tuple(ids)) for i, ids in encoded_df.collect()) == Counter(
        (i, tuple(reference.encode_ordinary(text or ""))) for i, text in rows
    )
    decoded = byte_bpe.decode(encoded_df, codec).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (i, (t or "").encode()) for i, t in rows
    )


def test_invalid_token_ids_decode_to_null(spark, codec):
    values_sql = "(1, NULL), (2, array(-1)), (3, array(64, 999999)), (4, array(NULL)), (5, array())"
    encoded_df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(doc_id, token_ids)")
    decoded = dict(byte_bpe.decode(encoded_df, codec).collect())
    assert decoded == {1: None, 2: None, 3: None, 4: None, 5: b""}


def test_invalid_utf8_bytes_become_replacement_characters(spark, codec):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        byte_bpe.round_trip(malformed_df, codec).first().decoded == "a\ufffdb".encode()
    )


def test_encoding_digests_match_reference(spark, sample_corpus, sample_texts, ranks):
    reference = make_tiktoken_encoding(ranks)
    actual = queries.encoding_digests(spark, sample_corpus).collect()
    assert len(actual) == len(sample_texts)
    for doc_id, n_tokens, ids_sha256, decoded_sha256 in actual:
        ids = reference.encode_ordinary(sample_texts[doc_id])
        assert (n_tokens, ids_sha256) == (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
        )
        assert (
            decoded_sha256 == hashlib.sha256(sample_texts[doc_id].encode()).hexdigest()
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, tokenizer_dir, name):
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    rows = [*make_edge_case_rows(), *enumerate(generate_random_texts(2000), start=100)]
    actual = count_tokens(
        make_documents_df(spark, rows), TokenCounter(reference)
    ).collect()
    texts = [(i, text or "") for i, text in rows]
    assert Counter(map(tuple, actual)) == Counter(
        (i, len(t.encode()), len(reference.encode(t, add_special_tokens=False)))
        for i, t in texts
    )


def test_whole_token_fast_path_excludes_tokens_unreachable_by_merges():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counter = TokenCounter(tokenizer)
    assert counter.whole_tokens == set(vocabulary) - {"abc"}
    assert counter.count_all(pa.array(["abc", "ab bc", ""])).tolist() == [2, 2, 0]


def test_over_limit_is_set_only_above_context_length(spark, tmp_path):
    rows = [(1, "a " * 2048), (2, "a " * 2049)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_token_counts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [(1, 4096, 2048, False), (2, 4098, 2049, True)]
