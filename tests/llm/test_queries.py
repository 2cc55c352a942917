"""Tests for the corpus queries that have a SQL or pure Python reference implementation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurefuse.llm import queries, recipe
from tests.comparison import assert_matches_sql
from tests.llm.test_passages import brute_force_deduplicate_passages, outcomes

STATEMENTS = {
    queries.nearest_neighbors: queries.NEAREST_NEIGHBORS_SQL,
    queries.document_clusters: queries.DOCUMENT_CLUSTERS_SQL,
    queries.vector_clusters: queries.VECTOR_CLUSTERS_SQL,
    queries.source_divergence: queries.SOURCE_DIVERGENCE_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


def test_vector_clusters_match_sql_with_injected_duplicates(spark, data_dir, tmp_path):
    vectors_df = recipe.read_embeddings(spark, data_dir)
    copies_df = vectors_df.filter("vec_id % 20 = 0").withColumn(
        "step", F.explode(F.lit([0, 1, 2, 9]))
    )
    perturb_expr = "transform(embedding, x -> float(x + step / 50))"
    augmented_df = vectors_df.union(
        copies_df.selectExpr("vec_id + 10000 * (step + 1)", perturb_expr, "label")
    )
    pq.write_table(augmented_df.toArrow(), tmp_path / "embeddings.parquet")
    clusters_df = queries.vector_clusters(spark, str(tmp_path))
    assert_matches_sql(clusters_df, queries.VECTOR_CLUSTERS_SQL, str(tmp_path))
    assert (
        clusters_df.filter("NOT kept").count()
        >= 3 * copies_df.filter("step = 0").count()
    )


def test_repeated_passages_match_brute_force(spark, data_dir):
    texts = (
        recipe.read_documents(spark, data_dir)
        .orderBy("doc_id")
        .toArrow()["text"]
        .to_pylist()
    )
    assert outcomes(queries.repeated_passages(spark, data_dir)) == list(
        brute_force_deduplicate_passages(texts, 50)
    )
