"""End-to-end tests for the corpus pipeline and edge-case tests for each stage in isolation."""

import random
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featurefuse.llm import bpe, queries, recipe, stages
from featurefuse.runtime.scratch import materialize
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, random_words

ALL_IDS = [row[0] for row in EDGE_CASE_ROWS]


def test_pipeline_applies_every_stage_end_to_end(spark, table, tmp_path):
    clean_text, other_text = (
        " ".join(random_words(random.Random(seed), 300)) for seed in range(2)
    )
    # The email address is fake test data.
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} and more",
        "1234 !!",
        None,
        f"ann@example.org {other_text}",
    ]
    rows = [(doc_id, text, "en", "a", 0) for doc_id, text in enumerate(texts)]
    rows += [
        (n, f"short text {n}", None if n % 7 else "en", "b", 0) for n in range(100, 400)
    ]
    table(DOCUMENTS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = bpe.decode_ids(result_df, recipe.vocabulary_path(recipe.RANK_FILE))
    expected = [(0, clean_text.encode()), (5, f"<EMAIL> {other_text}".encode())]
    assert_rows_equal(
        decoded_df.filter("source = 'a'").select("doc_id", "decoded"), expected * 2
    )
    # The budget is 1.5 * 1501 words. Source a is capped at 1202, leaving 1049.5 for source b.
    assert result_df.filter("source = 'b'").count() in (349, 350)
    assert_rows_equal(
        result_df.select("lang", "round_trips").distinct(), [("en", True)]
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.quantized_vectors,
        queries.source_divergence,
        queries.toxicity_scores,
    ],
)
def test_results_are_unchanged_by_repeated_shuffle_output_loss(spark, tiny_dir, job):
    # Unregister map outputs, as the scheduler does when an executor is lost.
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    done = threading.Event()

    def simulate_executor_loss():
        while not done.wait(1):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    expected = collect_rows(job(spark, tiny_dir))
    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        result_df = materialize(job(spark, tiny_dir))
    finally:
        done.set()
        fault_injector.join()
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (stages.keep_identified_languages, ALL_IDS[3:]),
        (stages.drop_near_duplicates, [1, 2, 3, 4, 6, -7]),
        (stages.mask_pii, ALL_IDS),
        (stages.encode, ALL_IDS),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_documents, stage, ids):
    result_df = stage(spark, odd_documents, "")
    assert stage is stages.encode or result_df.schema == odd_documents.schema[:5]
    assert Counter(row[0] for row in collect_rows(result_df)) == Counter(ids)


def test_mixing_handles_edge_case_rows(spark, odd_documents):
    result_df = stages.mix_sources(spark, odd_documents, "")
    copies = Counter(row[0] for row in collect_rows(result_df))
    assert result_df.schema == odd_documents.schema[:5]
    assert set(copies) == set(ALL_IDS) - {None} and set(copies.values()) <= {1, 2}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, no_documents, stage):
    assert not collect_rows(stage(spark, no_documents, ""))


def test_language_filter_drops_ambiguous_texts_unless_no_labels_exist(spark, table):
    rows = [
        (1, "hei du", "nb", "a", 6),
        (2, "hei da", "da", "a", 6),
        (3, "zzz", None, "a", 3),
    ]
    docs_df = table(DOCUMENTS_SCHEMA, [*rows[:2] * 20, rows[2], (4, "?", None, "a", 1)])
    filtered_df = stages.keep_identified_languages(spark, docs_df, "")
    assert_rows_equal(filtered_df.distinct(), rows[:2])
    assert_rows_equal(
        stages.keep_identified_languages(spark, docs_df.filter("lang IS NULL"), ""),
        rows[2:],
    )


def test_language_filter_drops_texts_in_unseen_scripts(spark, table):
    texts = [
        ("en", "children are in the garden"),
        (None, "in the garden"),
        (None, "дети в саду"),
    ]
    docs_df = table(
        DOCUMENTS_SCHEMA,
        [(n, text, lang, "a", 0) for n, (lang, text) in enumerate(texts)],
    )
    filtered_df = stages.keep_identified_languages(spark, docs_df, "")
    assert_rows_equal(filtered_df.select("doc_id", "lang"), [(0, "en"), (1, "en")])


def test_language_filter_keeps_unlabelled_documents_in_known_languages(spark, data_dir):
    docs_df = recipe.read_documents(spark, data_dir)
    half_labelled_df = docs_df.withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
    )
    assert (
        stages.keep_identified_languages(spark, half_labelled_df, "").count()
        > 0.99 * docs_df.count()
    )
