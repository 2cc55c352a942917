"""Test that the SentencePiece model built from BPE ranks matches tiktoken and round-trips text."""

import hashlib
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from featurefuse.errors import DataError
from featurefuse.llm import bpe, chunks, queries, recipe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXT_STRATEGY


def make_tiktoken_encoder(ranks, pattern=chunks.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_texts(codec, texts):
    return [list(ids) for ids in codec.encode([text.encode() for text in texts])]


@pytest.fixture(scope="module")
def ranks_path():
    return recipe.vocabulary_path(recipe.RANK_FILE)


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return bpe.parse_ranks(Path(ranks_path).read_bytes())


def test_encoding_matches_tiktoken_for_arbitrary_text(ranks, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED", 50)
    codec = bpe.BpeCodec(ranks)
    reference_encode = make_tiktoken_encoder(ranks)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
    def assert_matches_tiktoken(texts):
        assert encode_texts(codec, texts) == [reference_encode(text) for text in texts]

    assert_matches_tiktoken()
    edge_cases = [
        "<|endoftext|> <unk>",
        "a" * 5000,
        " " * 3000 + "x",
        "▁⁇",
        *map(chr, range(0x3000)),
    ]
    assert encode_texts(codec, edge_cases) == [
        reference_encode(text) for text in edge_cases
    ]


def test_character_classes_match_tiktoken_for_all_code_points(ranks):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s ".join(chars[start : start + 4096]) + "'s"
        for start in range(0, len(chars), 4096)
    ]
    assert encode_texts(bpe.BpeCodec(ranks), texts) == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_handles_custom_pattern_sparse_ranks_and_token_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"xyz": 900,
        b"ab": 500,
        b"bc": 400,
    }
    texts, pattern = ["xyz xyzz abc abab"], r"\S+|\s"
    assert encode_texts(bpe.BpeCodec(ranks, pattern), texts) == [
        make_tiktoken_encoder(ranks, pattern)(texts[0])
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(DataError, match="256 bytes"):
        bpe.parse_ranks(b"YQ== 0\n")


def test_edge_case_rows_round_trip(odd_documents, no_documents, ranks, ranks_path):
    result_df = bpe.decode_ids(bpe.encode_texts(odd_documents, ranks_path), ranks_path)
    encode = make_tiktoken_encoder(ranks)
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    expected = [(doc_id, encode(text), text.encode(), "mine") for doc_id, text in texts]
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "decoded", "_computed"), expected
    )
    assert bpe.encode_texts(no_documents, ranks_path).isEmpty()


def test_unknown_ids_decode_to_null(table, ranks, ranks_path):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        None,
        [],
        [None],
        [-1],
        [0, len(ranks)],
    ]
    decoded_df = bpe.decode_ids(
        table("n int, token_ids array<int>", [*enumerate(token_id_lists)]), ranks_path
    )
    assert_rows_equal(
        decoded_df.select("n", "decoded"),
        enumerate([b"a\xff", b"", b"", None, None, None]),
    )


def test_round_trip_query_hashes_token_ids_and_text(spark, data_dir, ranks):
    def build_expected_row(doc_id, text):
        ids = encode(text)
        hash_inputs = ",".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    encode = make_tiktoken_encoder(ranks)
    rows = collect_rows(recipe.read_documents(spark, data_dir).select("doc_id", "text"))
    assert_rows_equal(
        queries.bpe_round_trip(spark, data_dir),
        [build_expected_row(*row) for row in rows],
    )
