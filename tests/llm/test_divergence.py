"""Tests for transducer term ordinals and for source divergence against a pure Python reference."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from featurefuse.llm import divergence, terms, vocabulary
from featurefuse.llm.transducer import ABSENT, Transducer
from tests.comparison import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXT_STRATEGY

TEXTS_SCHEMA = "text string, lang string, source string"
SHORT_TERM_STRATEGY = strategies.lists(
    strategies.sampled_from(b"\x00ab\xff"), max_size=5
).map(bytes)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def extract_terms(text):
    return [
        term.encode().lower() for term in re.findall(terms.TERM_PATTERN, text or "")
    ]


def reference_divergence_audit(rows, top=200):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))

    def smoothed_freqs(counter, vocab):
        total = sum(counter[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counter[term] + 1) // total for term in vocab}

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= 3]
        overall = smoothed_freqs(sum(sources.values(), Counter()), vocab)
        by_source = {
            source: smoothed_freqs(counter, vocab)
            for source, counter in sources.items()
        }
        for source, p in by_source.items():
            pairs = [
                (
                    -sum((p[term] - q[term]) ** 2 // q[term] for term in vocab),
                    other.encode(),
                )
                for other, q in by_source.items()
                if other != source
            ]
            overrepresented = [
                (-((p[term] - q) ** 2 // q), term)
                for term, q in overall.items()
                if sources[source][term] and p[term] > q
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(overrepresented)[:top]),
            ):
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), -value, rank


@HYPOTHESIS_SETTINGS
@given(
    strategies.sets(SHORT_TERM_STRATEGY, min_size=1),
    strategies.lists(SHORT_TERM_STRATEGY),
)
def test_transducer_is_minimal_and_returns_ordinals(vocab, lookups):
    ordered = sorted(vocab)
    transducer = Transducer.from_bytes(Transducer.build(ordered).to_bytes())
    expected = [
        ordered.index(term) if term in vocab else ABSENT for term in lookups + ordered
    ]
    assert (
        transducer.ordinals(pa.array([b"cut off", *lookups, *ordered])[1:]).tolist()
        == expected
    )
    prefixes = {term[:length] for term in vocab for length in range(len(term) + 1)}
    suffix_sets = {
        frozenset(t[len(p) :] for t in vocab if t.startswith(p)) for p in prefixes
    }
    assert transducer.n_states == len(suffix_sets) + 1


@pytest.mark.parametrize("unordered", [[b"b", b"a"], [b"a", b"a"], [b"ab", b"a"]])
def test_transducer_rejects_unsorted_or_duplicate_terms(unordered):
    with pytest.raises(ValueError, match="ascend"):
        Transducer.build(unordered)


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        EDGE_CASE_TEXT_STRATEGY | strategies.text("@AZ[`az{\x7f\x80É"), max_size=4
    )
)
def test_split_terms_matches_regex(texts):
    result = terms.split_terms(pa.array([text.encode() for text in texts], pa.binary()))
    expected = [
        (row, term) for row, text in enumerate(texts) for term in extract_terms(text)
    ]
    assert (
        list(zip(result.owners, result.distinct.take(result.which).to_pylist()))
        == expected
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 0], ids=["at the texts", "at the shards"]
)
def test_sharded_divergence_matches_reference_with_skew(
    table, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(vocabulary, "_ROWS_PER_WALK", 20)
    rng = random.Random(0)
    stems = ["a", "B", "é", "É", "￮", "😀", "longbeginning"]
    words = [prefix + suffix for prefix in stems for suffix in ["", *stems]]
    sources = ["hot"] * 5 + [None, "", "é", "😀", "￮", "b", "c"]
    rows = [
        (
            rng.choice(" ,7_").join(rng.choices(words, k=rng.randrange(9))),
            lang,
            rng.choice(sources),
        )
        for lang in rng.choices(["en", "de", "", None], k=220)
    ]
    rows += [
        ("only once", "fr", "a"),
        (None, "fr", "b"),
        ("12", "en", "mute"),
        ("x", "it", "a"),
    ]
    audit_df = divergence.compute_source_divergence(
        table(TEXTS_SCHEMA, rows).repartition(5),
        top_terms=6,
        shard_terms=5,
        block_sources=3,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_rows_equal(audit_df, reference_divergence_audit(rows, top=6))


def test_scaled_frequency_avoids_long_overflow(table):
    counts = [
        (n, 3 * n + 1) for n in (1, 2**63 // 10**9 - 1, 2**63 // 10**9 + 1, 10**17)
    ]
    freqs_df = table("n long, mass long", counts).select(
        divergence.scaled_frequency(F.col("n"), F.col("mass"))
    )
    assert_rows_equal(freqs_df, [(1 + 10**9 * n // total,) for n, total in counts])


def test_divergence_counts_all_edge_case_rows(
    odd_documents, no_documents, no_broadcast
):
    conflicting_df = odd_documents.withColumns(
        dict.fromkeys(["term", "n", "rank", "p"], F.lit("mine"))
    )
    assert_rows_equal(
        divergence.compute_source_divergence(conflicting_df),
        reference_divergence_audit(row[1:4] for row in EDGE_CASE_ROWS),
    )
    assert divergence.compute_source_divergence(no_documents).isEmpty()
