"""Token offsets match the tokenizers library, and each token is counted in at most one section."""

import random
import re

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurefuse.llm import queries, recipe
from featurefuse.llm.token_counts import (
    count_field_tokens,
    count_tokens,
    split_sections,
)
from featurefuse.llm.tokenizer import TextTokenizer
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXT_STRATEGY

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<end: long, start: long>>"
)
COUNT_COLUMNS = ["doc_id", "n_tokens", "section_tokens", "n_crossing", "n_unassigned"]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def reference_token_counts(tokenizer, text, sections, rule="largest"):
    spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
    counts = [0] * len(sections)
    n_crossing = 0
    n_unassigned = 0
    for token_start, token_end in spans:
        overlaps = [
            min(token_end, end) - max(token_start, start) for start, end in sections
        ]
        matches = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        n_crossing = n_crossing + (len(matches) > 1)
        n_unassigned = n_unassigned + (not matches)
        if matches:
            largest = max(matches, key=overlaps.__getitem__)
            counts[
                {"first": matches[0], "last": matches[-1], "largest": largest}[rule]
            ] += 1
    return len(spans), counts, n_crossing, n_unassigned


def get_sentence_spans(text):
    ends = [match.end() for match in re.finditer(r"[.!?]\s+|\n+", text or "", re.ASCII)]
    boundaries = sorted({0, *ends, len(text or "")})
    return list(zip(boundaries, boundaries[1:]))


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_ids_and_spans_match_reference_tokenizer(name):
    reference = Tokenizer.from_file(recipe.vocabulary_path(name))
    tokenizer = TextTokenizer(reference.to_str())

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        strategies.lists(
            EDGE_CASE_TEXT_STRATEGY | strategies.just("an <|endoftext|>end"), max_size=5
        )
    )
    def check(texts):
        raw = [text.encode() for text in texts]
        expected = [reference.encode(text, add_special_tokens=False) for text in texts]
        assert [list(ids) for ids in tokenizer.ids(raw)] == [e.ids for e in expected]
        assert [list(zip(*spans)) for spans in tokenizer.spans(raw)] == [
            e.offsets for e in expected
        ]

    check()


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
def test_counts_unordered_sections_with_gaps_and_overlaps(
    table, library, tokenizer_path, rule
):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(200):
        text = "".join(
            rng.choices([" international", " a", "😀", "é", "\n\n"], k=rng.randrange(9))
        )
        sections = [
            (rng.randrange(-5, 50), rng.randrange(50)) for _ in range(rng.randrange(5))
        ]
        rows.append((doc_id, text, [(end, start) for start, end in sections]))
        expected.append(
            (doc_id, *reference_token_counts(library, text, sections, rule))
        )
    counts_df = count_tokens(
        table(SECTIONED_SCHEMA, rows), tokenizer_path, F.col("parts"), rule
    )
    assert_rows_equal(counts_df.select(COUNT_COLUMNS), expected)
    assert sum(row[3] for row in expected) > 50


def test_null_sections_get_no_tokens(table, tokenizer_path):
    rows = [(1, "one two", None), (2, "one two", [None, (7, None), (3, 0)])]
    counts_df = count_tokens(
        table(SECTIONED_SCHEMA, rows), tokenizer_path, F.col("parts")
    )
    assert_rows_equal(
        counts_df.select(COUNT_COLUMNS), [(1, 2, [], 0, 2), (2, 2, [0, 0, 1], 0, 1)]
    )


def test_fields_are_concatenated_before_tokenizing(table, tokenizer_path):
    pages_df = table(
        "doc_id long, title string, text string", [(1, "inter", "national news")]
    )
    unseparated_df = count_field_tokens(
        pages_df, tokenizer_path, ["title", "text"], separator=""
    )
    assert_rows_equal(unseparated_df.select(COUNT_COLUMNS), [(1, 2, [0, 2], 1, 0)])
    separated_df = count_field_tokens(pages_df, tokenizer_path, ["title", "text"])
    assert_rows_equal(separated_df.select(COUNT_COLUMNS), [(1, 4, [1, 2], 0, 1)])


def test_counts_edge_case_rows_and_empty_input(
    odd_documents, no_documents, library, tokenizer_path
):
    counts_df = count_tokens(odd_documents, tokenizer_path, split_sections())
    expected = [
        (k, *reference_token_counts(library, text, get_sentence_spans(text)))
        for k, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(counts_df.select(COUNT_COLUMNS), expected)
    empty_df = count_tokens(no_documents, tokenizer_path, split_sections())
    assert empty_df.isEmpty()


def test_sentence_token_counts_query_matches_reference(spark, tiny_dir, library):
    texts = collect_rows(
        recipe.read_documents(spark, tiny_dir).select("doc_id", "text")
    )
    expected = [
        (k, *reference_token_counts(library, text, get_sentence_spans(text)))
        for k, text in texts
    ]
    assert_rows_equal(
        queries.sentence_token_counts(spark, tiny_dir).select(COUNT_COLUMNS), expected
    )


def test_handles_null_fields_and_duplicate_rows(table, tokenizer_path):
    schema = "title string, body string, n_tokens string, _computed string"
    rows = [(None, "one two", "a", "mine")] * 2 + [(None, None, "b", "mine")]
    for input_rows, expected in (
        (rows, [(3, [0, 2], "mine")] * 2 + [(1, [0, 0], "mine")]),
        ([], []),
    ):
        counts_df = count_field_tokens(
            table(schema, input_rows), tokenizer_path, ["title", "body"]
        )
        assert_rows_equal(
            counts_df.select("n_tokens", "section_tokens", "_computed"), expected
        )
