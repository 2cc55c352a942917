"""Tests for PPM code lengths and the language identification based on them."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from featurefuse.llm import language, queries, recipe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS

LABELLED_SCHEMA = "lang string, text string"
SENTENCES = [
    ("en", "the weather is rather fine and the children are playing in the garden"),
    ("en", "they thought that this was the thing to do"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen im Garten"),
    ("ru", "погода хорошая и дети играют в саду"),
]


def reference_ppm_bits(training_texts, text, order):
    """Return the PPM code length of a text in bits, using escape method C with exclusion."""

    def iter_contexts(sample):
        padded = b"\xff" * order + sample.encode()
        for pos in range(order, len(padded)):
            yield [
                padded[pos - length : pos] for length in range(order, -1, -1)
            ], padded[pos]

    context_counts, bits = defaultdict(Counter), 0
    for contexts, byte in (
        step for sample in training_texts for step in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(table):
    return language.train_language_model(
        table(LABELLED_SCHEMA, [*SENTENCES, (None, "x"), ("fr", None)])
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(table, monkeypatch, order):
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 5)
    model = language.train_language_model(table(LABELLED_SCHEMA, SENTENCES), order)
    texts = ["the Kinder are fine", "", "t", "中文 и?", SENTENCES[2][1]]
    training = [
        [text for lang, text in SENTENCES if lang == name] for name in model.trees
    ]
    expected = [
        [reference_ppm_bits(samples, text, order) for samples in training]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths([text.encode() for text in texts]), expected
    )


def test_next_byte_probabilities_sum_to_one(model):
    assert list(model.trees) == ["de", "en", "ru"]
    for tree in model.trees.values():
        ngrams = (int.from_bytes(b" th") << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(1)


def test_adding_languages_does_not_change_existing_code_lengths(table, model):
    extra_rows = [(f"x{i}", f"word{i}") for i in range(200)]
    extended_model = language.train_language_model(
        table(LABELLED_SCHEMA, SENTENCES + extra_rows)
    )
    texts = [text.encode() for _, text in SENTENCES]
    assert len(extended_model.trees) == 203
    np.testing.assert_array_equal(
        extended_model.code_lengths(texts)[:, :3], model.code_lengths(texts)
    )


def test_downsamples_only_languages_over_row_limit(table, model):
    zh_rows = [("zh", chr(0x4E00 + i)) for i in range(1000)]
    sampled_model = language.train_language_model(
        table(LABELLED_SCHEMA, SENTENCES + zh_rows), rows_per_language=50
    )
    assert 100 < len(sampled_model.trees["zh"]) < 400
    assert all(
        len(sampled_model.trees[lang]) == len(tree)
        for lang, tree in model.trees.items()
    )


def test_prediction_uses_full_text(documents, model):
    texts = [
        "die Kinder " * 50 + "the children " * 500,
        "дети в саду",
        "im Garten ist es schön",
    ]
    predictions_df = language.identify_languages(
        documents([*texts, "12 + 3 …", "", None]), model
    )
    expected = [("en", 1.0), ("ru", 1.0), ("de", 1.0), *[("und", 0.0)] * 3]
    rows = [(doc_id, *prediction) for doc_id, prediction in enumerate(expected)]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", "score"), rows, tolerance=1e-6
    )


def test_ties_are_broken_alphabetically(table, documents):
    tied_model = language.train_language_model(
        table(LABELLED_SCHEMA, [("nb", "hei"), ("da", "hei")])
    )
    predictions_df = language.identify_languages(documents(["hei"]), tied_model)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("da", 0.5)])


def test_every_edge_case_row_gets_a_prediction(odd_documents, no_documents, model):
    trained_model = language.train_language_model(odd_documents)
    predictions_df = language.identify_languages(odd_documents, trained_model)
    expected = ["und"] * 3 + ["en"] * 6 + ["xx"]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        zip((r[0] for r in EDGE_CASE_ROWS), expected),
    )
    assert language.identify_languages(no_documents, model).isEmpty()
    undetermined_df = language.identify_languages(
        odd_documents, language.train_language_model(no_documents)
    )
    assert_rows_equal(
        undetermined_df.select("lang_pred", "score").distinct(), [("und", 0.0)]
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(
        collect_rows(recipe.read_documents(spark, data_dir).select("doc_id", "lang"))
    )
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_query_matches_reference_without_label_leakage(spark, table, tmp_path):
    words = [(lang, word) for lang, text in SENTENCES for word in text.split()]
    is_held_out = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(len(words))]
    rows = [
        (n, "xx" if is_held_out[n] else lang, word)
        for n, (lang, word) in enumerate(words)
    ]
    table(f"doc_id long, {LABELLED_SCHEMA}", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    training = {
        name: [row[2] for row in rows if row[1] == name] for name in ("de", "en", "ru")
    }
    expected = []
    for doc_id, _, word in rows:
        bits = {
            lang: reference_ppm_bits(samples, word, 3)
            for lang, samples in training.items()
        }
        best = min(bits, key=bits.get)
        expected.append(
            (doc_id, best, 1 / sum(2 ** (bits[best] - b) for b in bits.values()))
        )
    predictions_df = queries.predicted_languages(spark, str(tmp_path))
    assert_rows_equal(predictions_df.select("doc_id", "lang_pred", "score"), expected)
