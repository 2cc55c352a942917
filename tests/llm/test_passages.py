"""Tests for sparse suffix array passage deduplication against a sliding-window reference."""

import random
from collections import Counter

import pytest

from featurefuse.llm.passages import find_minimizers, remove_repeated_passages
from featurefuse.llm.words import hash_words
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, random_words


def brute_force_deduplicate_passages(texts, width):
    """Yield the remaining words, repeated word count and removed word count of each document."""
    tokenized = [text.split() for text in texts]
    windows = [
        [tuple(w[pos : pos + width]) for pos in range(len(w) - width + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for words, doc_windows in zip(tokenized, windows):
        repeated, removed = set(), set()
        for pos, window in enumerate(doc_windows):
            repeated.update(range(pos, pos + width) if counts[window] > 1 else ())
            removed.update(range(pos, pos + width) if window in seen else ())
            seen.add(window)
        yield [w for pos, w in enumerate(words) if pos not in removed], len(
            repeated
        ), len(removed)


def outcomes(result_df):
    rows = sorted(
        collect_rows(result_df.select("doc_id", "text", "n_repeated", "n_removed"))
    )
    return [(text.split(), *counts) for _, text, *counts in rows]


@pytest.mark.parametrize("bucket_rows", [16_384, 40])
def test_overlapping_excerpts_of_frequent_passage(documents, no_broadcast, bucket_rows):
    rng = random.Random(0)
    passage, texts = random_words(rng, 160), []
    for _ in range(200):
        start = rng.randrange(100)
        excerpt = passage[start : start + rng.randrange(35, 75)]
        prefix, suffix = (
            random_words(rng, rng.randrange(30), vocabulary=3) for _ in range(2)
        )
        texts.append(" ".join(prefix + excerpt + suffix))
    texts += [*texts[:20], "la " * 130, "one two " * 70]
    result_df = remove_repeated_passages(documents(texts), bucket_rows=bucket_rows)
    assert outcomes(result_df) == list(brute_force_deduplicate_passages(texts, 50))


@pytest.mark.parametrize("width", [1, 13])
def test_two_word_vocabulary_matches_brute_force(documents, width):
    rng = random.Random(width)
    texts = [
        " ".join(random_words(rng, rng.randrange(60), vocabulary=2)) for _ in range(60)
    ]
    result_df = remove_repeated_passages(documents(texts), width, bucket_rows=50)
    assert outcomes(result_df) == list(brute_force_deduplicate_passages(texts, width))


def test_spans_use_code_point_offsets_and_matching_ignores_whitespace(documents):
    texts = [
        "😀 one two three",
        "é one\ttwo\n three  end",
        "One two three",
        "two three",
    ]
    span = {"start": 2, "end": 16}
    expected = [
        (0, texts[0], 3, 0, [{"start": 2, "end": 15}], []),
        (1, "é end", 3, 3, [span], [span]),
        (2, texts[2], 0, 0, [], []),
        (3, texts[3], 0, 0, [], []),
    ]
    assert_rows_equal(remove_repeated_passages(documents(texts), min_words=3), expected)


def test_32_bit_hash_collision_is_not_a_match(documents):
    assert len(set(hash_words(b"w18676 w34583") % 2**32)) == 1
    prefix = " ".join(random_words(random.Random(2), 49))
    texts = [f"{prefix} w18676", f"{prefix} w34583"]
    assert outcomes(remove_repeated_passages(documents(texts))) == list(
        brute_force_deduplicate_passages(texts, 50)
    )


def test_removes_repeated_passage_at_end_of_long_text(documents):
    text = f"{LONG_TEXT} {' '.join(LONG_TEXT.split()[70_000:70_060])}"
    assert outcomes(remove_repeated_passages(documents([text]))) == [
        (LONG_TEXT.split(), 120, 60)
    ]


def test_minimizers_have_expected_density():
    word_hashes = hash_words(" ".join(random_words(random.Random(1), 90_000)).encode())
    assert find_minimizers(word_hashes, 50).shape[1] == pytest.approx(
        90_000 / 18, rel=0.05
    )


def test_edge_case_rows_are_deduplicated_by_id(odd_documents, no_documents):
    expected = [
        (doc_id, text, 0, 0, [], []) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert_rows_equal(remove_repeated_passages(odd_documents), expected)
    assert remove_repeated_passages(no_documents).isEmpty()
