"""Tests for weighted source targets and balanced sampling that preserves inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurefuse.llm import mixing, queries, recipe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS


def make_corpus(table, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(pairs)
    ]
    return table("doc_id long, text string, source string", rows)


def collect_source_targets(plan_df):
    return dict(collect_rows(plan_df.select("source", "target").distinct()))


def run_sampling(sizes, inclusion_prob, seed):
    probs = np.full(len(sizes), inclusion_prob)
    rng = np.random.default_rng(seed)
    mixing.run_flight_phase(probs, sizes, rng)
    assert probs @ sizes == pytest.approx(inclusion_prob * sizes.sum())
    assert probs.sum() == pytest.approx(inclusion_prob * len(sizes))
    mixing.run_landing_phase(probs, sizes, rng)
    return probs


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(table):
    # With 600 words and weights 5, 2, 1 and 5, "Z" is capped first and its excess then caps "a".
    docs_df = make_corpus(
        table, {"a": [25, 25], "Z": [10], "é": [70, 70], None: [100, 100]}
    )
    plan_df = mixing.plan_mix(docs_df, (5, 2, 1), budget=1.5)
    assert collect_source_targets(plan_df) == pytest.approx(
        {"Z": 20, "a": 100, "é": 80, None: 400}
    )


def test_named_weights_exclude_unlisted_sources(table):
    docs_df = make_corpus(
        table, {"books": [10] * 10, "spam": [10] * 10, None: [10] * 20}
    )
    plan_df = mixing.plan_mix(docs_df, {"books": 3, None: 1}, max_repeats=4)
    assert collect_source_targets(plan_df) == {"books": 300, "spam": 0, None: 100}
    assert_rows_equal(
        mixing.apply_mix(docs_df, plan_df).groupBy("source").count(),
        [("books", 30), (None, 10)],
    )


def test_sampling_preserves_inclusion_probabilities_and_balances_totals():
    sizes = np.sort(np.random.default_rng(0).lognormal(5, 1, 70).round())[::-1]
    samples = np.array([run_sampling(sizes, 0.3, seed) for seed in range(400)])
    assert set(samples.ravel()) == {0, 1}
    assert np.abs(samples.mean(axis=0) - 0.3).max() < 4 * np.sqrt(
        0.3 * 0.7 / len(samples)
    )
    assert np.abs(samples.sum(axis=1) - 21).max() <= 1
    assert (samples @ sizes).std() < 0.1 * np.sqrt(0.3 * 0.7 * sizes @ sizes)


@pytest.mark.parametrize("size", [0.0, 7.0])
def test_equal_size_documents_are_sampled_at_exact_rate(size):
    assert run_sampling(np.full(1000, size), 0.25, seed=1).sum() == 250


def test_block_sampling_of_skewed_source_is_independent_of_partitioning(
    table, no_broadcast
):
    rng = np.random.default_rng(2)
    docs_df = make_corpus(
        table, {"hot": rng.integers(1, 99, 1500), "cold": rng.integers(1, 99, 900)}
    )
    plans = [
        mixing.plan_mix(df, (1,), 0.9, block_rows=200)
        for df in (docs_df, docs_df.coalesce(1))
    ]
    assert_rows_equal(plans[0], collect_rows(plans[1]))
    by_source = plans[0].groupBy("source", "target", "source_size")
    for _, target, size, taken, copies, n_rows in by_source.agg(
        F.sum("taken"), F.sum("copies"), F.count("*")
    ).collect():
        assert abs(taken - target) < 99
        assert abs(copies - n_rows * target / size) < 2


def test_edge_case_rows_are_deduplicated_by_id(odd_documents, no_documents):
    plan_df = mixing.plan_mix(odd_documents, (1,), budget=2)
    sizes = {
        doc_id: len((text or "").split()) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert_rows_equal(
        plan_df.select("doc_id", "size", "taken"),
        [(k, n, 2 * n) for k, n in sizes.items()],
    )
    mixed_df = mixing.apply_mix(odd_documents, plan_df)
    assert mixed_df.columns == odd_documents.columns
    assert Counter(collect_rows(mixed_df.select("doc_id", "copies"))) == {
        (k, "mine"): 2 for k in sizes
    }
    assert mixing.plan_mix(no_documents, (1,)).isEmpty()


def test_empty_texts_get_zero_target_and_copies(table):
    plan_df = mixing.plan_mix(make_corpus(table, {"a": [0, 0]}), (1,))
    assert_rows_equal(plan_df.select("target", "copies"), [(0.0, 0)] * 2)


def test_query_meets_targets_within_tolerance(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    sources = plan_df.groupBy("source", "target", "source_size").sum("taken").collect()
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row[2] for row in sources)
    )
    assert all(abs(taken - target) < 0.05 * target for _, target, _, taken in sources)
    assert plan_df.filter("taken > 2 * size OR target > 2 * source_size").isEmpty()


def test_query_sizes_and_targets_match_reference(spark, data_dir):
    docs = collect_rows(
        recipe.read_documents(spark, data_dir).select("doc_id", "text", "source")
    )
    doc_sizes = [(n, len(text.encode().split()), source) for n, text, source in docs]
    totals = Counter()
    for _, size, source in doc_sizes:
        totals[source] += size
    weights, targets = dict(zip(sorted(totals), [5, 2, 1] * len(totals))), {}
    for _ in totals:
        remaining = 1.5 * totals.total() - sum(
            2 * totals[s] for s in totals if s not in weights
        )
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        targets |= {s: min(share, 2 * totals[s]) for s, share in shares.items()}
        weights = {
            s: weights[s] for s, share in shares.items() if share <= 2 * totals[s]
        }
    plan_df = queries.source_mix(spark, data_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_rows_equal(
        plan_df,
        [(n, size, totals[source], targets[source]) for n, size, source in doc_sizes],
    )
