"""Tests for MinHash deduplication against brute-force pairwise Jaccard similarity."""

import itertools
import random

import pytest

from featurefuse.llm import minhash, sketches
from featurefuse.llm.sketches import SimilarityConfig
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    reference_connected_components,
)


def brute_force_deduplicate(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.random()}"
    return words


@pytest.mark.parametrize(("width", "block_rows"), [(2, 512), (2, 16), (5, 16)])
def test_clusters_chains_and_shared_passages(
    documents, no_broadcast, width, block_rows
):
    rng = random.Random(width)
    original = random_words(rng, 200)
    passage = random_words(rng, 90)
    variants = [
        apply_random_edits(rng, original, rng.randrange(60 // width))
        for _ in range(120)
    ]
    near_dups = [apply_random_edits(rng, words, 1) for words in variants[::3]]
    chain = itertools.accumulate(
        range(25), lambda prev, _: apply_random_edits(rng, prev, 3), initial=original
    )
    overlapping = [passage + random_words(rng, rng.randrange(5, 60)) for _ in range(80)]
    short = [random_words(rng, rng.randrange(12), vocabulary=3) for _ in range(120)]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *near_dups,
            *chain,
            *overlapping,
            *short,
            *variants[:30],
        ]
    ]
    rng.shuffle(texts)
    expected = brute_force_deduplicate(dict(enumerate(texts)), width)
    assert 100 < sum(kept for *_, kept in expected) < 300
    assert_rows_equal(
        minhash.find_near_duplicates(
            documents(texts), SimilarityConfig(width), block_rows
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("template", "own"), [(100, 30), (120, 20)], ids=["0.62", "0.75"]
)
def test_templated_pages_scale_linearly_with_full_recall(
    documents, monkeypatch, template, own
):
    def counting_screen(df, *args, screen=minhash._screen):
        row_counts[-1] += df.count()
        return screen(df, *args)

    monkeypatch.setattr(minhash, "_screen", counting_screen)
    rng, row_counts = random.Random(own), []
    boilerplate = random_words(rng, template)
    pages = [boilerplate + random_words(rng, own) for _ in range(800)]
    pages[100:102] = apply_random_edits(rng, pages[0], 2), apply_random_edits(
        rng, pages[99], 3
    )
    for n_pages in (200, 800):
        texts = [" ".join(words) for words in pages[:n_pages]]
        row_counts.append(0)
        result_df = minhash.find_near_duplicates(
            documents(texts), SimilarityConfig(2), block_rows=16
        )
        assert_rows_equal(result_df, brute_force_deduplicate(dict(enumerate(texts)), 2))
    assert row_counts[1] <= 5 * row_counts[0]


def test_mostly_boilerplate_page_connects_all_pages(documents):
    rng = random.Random(0)
    boilerplate = random_words(rng, 120)
    texts = [
        " ".join(boilerplate + random_words(rng, 9 if n == 70 else 20))
        for n in range(100)
    ]
    expected = brute_force_deduplicate(dict(enumerate(texts)), 2)
    assert sum(kept for *_, kept in expected) == 1
    assert_rows_equal(
        minhash.find_near_duplicates(
            documents(texts), SimilarityConfig(2), block_rows=16
        ),
        expected,
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(documents):
    long_doc = random_words(random.Random(0), 501)
    texts = [" ".join(words) for words in (long_doc, long_doc[:401], long_doc[101:])]
    texts += ["a b c d e f", "A\x0bB\tc  d\ne", "Été", "été", "x\xa0y", "x y"]
    result_df = minhash.find_near_duplicates(documents(texts), SimilarityConfig(2))
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        enumerate([0, 0, 2, 3, 3, 5, 6, 7, 8]),
    )


def test_candidates_exclude_texts_that_only_share_a_passage():
    rng = random.Random(3)
    config = SimilarityConfig(2)
    passage = random_words(rng, 200)
    body = random_words(rng, 400)
    texts = [
        passage + body,
        passage + random_words(rng, 400),
        passage + apply_random_edits(rng, body, 20),
    ]
    shingle_sets = [config.shingles(" ".join(words).encode()) for words in texts]
    block_columns = [True] * 3, [True] * 3, range(3)
    signatures = [shingles[: config.sketch_size] for shingles in shingle_sets]
    assert sketches.find_candidates(
        config, *block_columns, list(map(len, shingle_sets)), signatures
    ).tolist() == [0, 2]


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(threshold=0.2, sketch_size=16)


def test_edge_case_rows_are_deduplicated_by_id(odd_documents):
    assert_rows_equal(
        minhash.find_near_duplicates(odd_documents),
        brute_force_deduplicate(EDGE_CASE_TEXTS, 5),
    )
    deduplicated_df = minhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(k, "mine") for k in EDGE_CASE_TEXTS if k != 5],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert minhash.find_near_duplicates(no_documents).isEmpty()
