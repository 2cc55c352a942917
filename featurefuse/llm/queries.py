"""Queries that run each corpus operator on a full table in a data directory, often returning hashes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.llm import (
    bpe,
    divergence,
    language,
    minhash,
    mixing,
    passages,
    pii,
    recipe,
    search,
    similar_vectors,
    token_counts,
    token_store,
    toxicity,
    vector_codes,
)
from featurefuse.llm.recipe import read_documents, read_embeddings, vocabulary_path
from featurefuse.llm.sketches import SimilarityConfig
from featurefuse.llm.vectors import quantize
from featurefuse.runtime.scratch import new_scratch_path


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts per base PII type, a hash of its base spans and all its spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(recognizer.kind).alias(f"n_{recognizer.kind}")
            for recognizer in pii.BASE_RECOGNIZERS
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix sized at 150% of the corpus."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        docs, recipe.SOURCE_WEIGHTS, recipe.WORD_BUDGET, recipe.MAX_REPEATS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by integer inner product for vectors whose id is divisible by 50."""
    vector = quantize(F.col("embedding"), scale=256).alias("vector")
    vectors = read_embeddings(spark, data_dir).select("vec_id", vector)
    return search.top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_NEIGHBORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    config = SimilarityConfig(shingle_words=2, threshold=0.8)
    return minhash.find_near_duplicates(read_documents(spark, data_dir), config)


DOCUMENT_CLUSTERS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) < 2 THEN words
        ELSE [two[1] || ' ' || two[2] FOR two IN list_zip(words, words[2:], true)] END) AS shingle
    FROM split
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both its token ids and the decoded bytes."""
    docs = read_documents(spark, data_dir)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode_texts(
        docs, vocabulary_path(recipe.RANK_FILE), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and a cosine similarity of at least 0.98."""
    vectors = read_embeddings(spark, data_dir)
    return similar_vectors.find_near_duplicate_vectors(
        vectors, threshold=0.98, within="label"
    )


VECTOR_CLUSTERS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and checksum each document's token ids."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = vocabulary_path(recipe.TOKENIZER_FILE)
    token_store.write_token_store(
        read_documents(spark, data_dir), store_path, tokenizer_path, recipe.EOS_TOKEN_ID
    )
    stored = token_store.read_token_store(spark, store_path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated passages of 50 or more words, and remove all but their first occurrence."""
    return passages.remove_repeated_passages(read_documents(spark, data_dir))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = vocabulary_path(recipe.TOKENIZER_FILE)
    counts = token_counts.count_tokens(
        docs, tokenizer_path, token_counts.split_sections()
    )
    return counts.select(
        "doc_id", "n_tokens", "n_crossing", "n_unassigned", "section_tokens"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def quantized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every vector to four bytes, and report quantization error per vector and per label."""
    vector = quantize(F.col("embedding"), scale=1024).alias("vector")
    vectors = read_embeddings(spark, data_dir).select("vec_id", vector, "label")
    codebooks = vector_codes.train_codebooks(vectors, parts=4, entries=256, rounds=4)
    encoded = vector_codes.encode_vectors(vectors, codebooks).drop("vector")
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return vector_codes.with_label_errors(encoded).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, rank other sources by divergence and the top 200 distinctive terms."""
    docs = read_documents(spark, data_dir)
    return divergence.compute_source_divergence(
        docs, min_documents=3, smoothing=1, top_terms=200
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc_id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY 1, 2 HAVING count(DISTINCT doc_id) >= 3
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, q, count(doc_id) AS n
    FROM sources JOIN lang_shares USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), gaps AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, 0 AS gap
    FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
    UNION ALL SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // b.p
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, sum(gap)::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(gap) DESC, item)::INT AS rank
FROM gaps GROUP BY lang, source, part, item
QUALIFY part = 'pair' OR rank <= 200
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, recipe.labels(spark, data_dir).filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json(F.struct("vote", "terms", "neighbours")).alias("evidence"),
    )
