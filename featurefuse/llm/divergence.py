"""Measure the divergence between the term distributions of a corpus's sources.

Within each language, every source has a smoothed relative frequency for each vocabulary term, in
parts per billion. Distributions are compared by Pearson's chi-square distance. All arithmetic is
on integers, so results do not depend on task completion order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefuse.llm import tiles
from featurefuse.llm.tables import (
    repartition_if_small,
    summary,
    text_bytes,
    sanitized_text,
    checkpoint_tables,
)
from featurefuse.llm.vocabulary import MAX_BROADCAST_BYTES, SHARD_TERMS, Vocabulary
from featurefuse.operators.joins import balanced_join
from featurefuse.runtime.scratch import Materializer, materialize

SCALE = 10**9
BLOCK_SOURCES = 32


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    shard_terms: int = SHARD_TERMS,
    block_sources: int = BLOCK_SOURCES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its most overrepresented terms.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its texts.
    A term with n occurrences out of N has the scaled frequency
    1 + floor(SCALE * (n + smoothing) / (N + smoothing * V)). Its chi-square contribution, for a
    source's frequency p and a reference frequency q, is floor((p - q)**2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In ``pair`` rows, the
    item is another source in the same language and the value is the sum of the contributions
    against it. In ``term`` rows, the items are the ``top_terms`` overrepresented terms with the
    largest contribution against the language as a whole. Ties are broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string, and long texts are not truncated.
    A source with no terms still gets ``pair`` rows, with value 0 if the vocabulary is empty. Every
    row counts as a document, including duplicates and rows without an id. Other columns are
    ignored, and empty input gives empty output. The last three arguments limit task memory and do
    not affect the result.
    """
    label_cols = [sanitized_text(name).alias(name) for name in ("lang", "source")]
    texts = repartition_if_small(docs.select(*label_cols, text_bytes().alias("text")))
    with checkpoint_tables(docs.sparkSession) as checkpoint:
        vocabulary = Vocabulary.build(texts, min_documents, checkpoint, shard_terms)
        counts = checkpoint(vocabulary.count(texts, checkpoint, max_broadcast_bytes))
        source_totals = _compute_source_totals(
            docs.select(*label_cols), counts, vocabulary, smoothing, checkpoint
        )
        source_totals = checkpoint(
            source_totals.withColumn(
                "blocks", F.ceil(F.col("n_sources") / block_sources)
            )
        )
        keyed_counts = counts.withColumn("group", F.struct("lang", "source"))
        freqs = balanced_join(
            keyed_counts, source_totals.drop("lang", "source"), "group"
        ).withColumn("p", scaled_frequency(F.col("n") + smoothing, F.col("mass")))
        unseen_freqs = source_totals.withColumn(
            "p", scaled_frequency(F.lit(smoothing), F.col("mass"))
        )
        pairs = _compute_pairwise_distances(freqs, unseen_freqs, vocabulary)
        top_ordinals = _top_overrepresented_terms(freqs, counts, smoothing, top_terms)
        resolved_terms = balanced_join(
            checkpoint(top_ordinals), vocabulary.terms.drop("lang"), "ordinal"
        )
        parts = [
            ranked.select(
                "lang", "source", F.lit(part).alias("part"), "item", "value", "rank"
            )
            for part, ranked in (
                ("pair", pairs),
                (
                    "term",
                    resolved_terms.withColumn("item", F.col("term").cast("string")),
                ),
            )
        ]
        return materialize(DataFrame.union(*parts), "divergence")


def scaled_frequency(count: Column, total: Column) -> Column:
    """Return 1 + floor(SCALE * count / total), using decimals if the product overflows a long."""
    total = F.greatest(total, F.lit(1))
    long_quotient, decimal_quotient = (
        F.call_function("div", count.cast(dtype) * SCALE, total)
        for dtype in ("long", "decimal(19,0)")
    )
    return 1 + F.when(count < 2**63 // SCALE, long_quotient).otherwise(decimal_quotient)


def _compute_source_totals(
    labels: DataFrame,
    counts: DataFrame,
    vocabulary: Vocabulary,
    smoothing: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Compute the smoothed term total of each source (``mass``) and its language (``lang_mass``)."""
    padded_counts = labels.withColumn("n", F.lit(0)).unionByName(counts.drop("ordinal"))
    source_counts = checkpoint(
        padded_counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    )
    shard_sizes = vocabulary.shards.select("lang", "size")
    by_lang = source_counts.unionByName(shard_sizes, allowMissingColumns=True).groupBy(
        "lang"
    )
    lang_totals = by_lang.agg(
        F.sum("n").alias("lang_n"),
        (smoothing * F.zeroifnull(F.sum("size"))).alias("added"),
        F.count("source").alias("n_sources"),
    )
    return balanced_join(source_counts, checkpoint(lang_totals), "lang").select(
        "lang",
        "source",
        F.struct("lang", "source").alias("group"),
        (F.col("n") + F.col("added")).alias("mass"),
        (F.col("lang_n") + F.col("added")).alias("lang_mass"),
        "n_sources",
    )


def _compute_pairwise_distances(
    freqs: DataFrame, unseen_freqs: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Sum chi-square contributions in tiles of one term shard and one pair of source blocks.

    All terms missing from a source have the same smoothed frequency, so it is emitted once per
    source and shard, in a row that carries the shard's ``size``.
    """
    shards = vocabulary.shards.select(
        "lang", vocabulary.shard_of("first").alias("shard"), "size"
    )
    common_cols = "lang", "source", "blocks", "p"
    unseen_rows = balanced_join(
        unseen_freqs.select(*common_cols), shards, "lang", "left"
    )
    term_rows = freqs.select(
        *common_cols, vocabulary.shard_of("ordinal").alias("shard"), "ordinal"
    )
    rows = term_rows.unionByName(unseen_rows, allowMissingColumns=True)
    n_blocks = F.col("blocks")
    tiled = tiles.replicate_to_tiles(
        rows,
        "shard",
        tiles.assign_block("source", n_blocks),
        tiles.all_block_ids(n_blocks),
    )
    flattened = tiled.select(
        "lang", "tile.*", "source", "left", "right", "ordinal", "size", "p"
    )
    partial_sums = flattened.groupBy("lang", "shard", "i", "j").applyInArrow(
        _sum_tile_distances, "lang string, source string, item string, value long"
    )
    distances = partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )
    return distances.withColumn("rank", _rank("item"))


def _sum_tile_distances(tile: pa.Table) -> pa.Table:
    is_term = tile["ordinal"].is_valid()
    sources = tile.filter(tile["ordinal"].is_null())
    term_rows = tile.filter(is_term)
    terms = term_rows["ordinal"].combine_chunks().dictionary_encode()
    # The last column represents all terms in the shard that no source in this tile contains.
    freqs = sources["p"].to_numpy()[:, None].repeat(len(terms.dictionary) + 1, axis=1)
    source_indices = pc.index_in(term_rows["source"], sources["source"]).to_numpy()
    freqs[source_indices, terms.indices.to_numpy()] = term_rows["p"].to_numpy()
    n_unseen = (sources["size"][0].as_py() or 0) - len(terms.dictionary)

    pair_mask = np.outer(sources["left"].to_numpy(), sources["right"].to_numpy())
    p_indices, q_indices = np.nonzero(
        (pair_mask | pair_mask.T) & ~np.eye(len(sources), dtype=bool)
    )
    contributions = (
        (freqs[i] - freqs[j]) ** 2 // freqs[j] for i, j in zip(p_indices, q_indices)
    )
    values = pa.array(
        [per_term[:-1].sum() + per_term[-1] * n_unseen for per_term in contributions],
        pa.int64(),
    )
    pairs = sources.select(["lang", "source"]).take(p_indices)
    items = sources["source"].take(q_indices)
    return pairs.append_column("item", items).append_column("value", values)


def _top_overrepresented_terms(
    freqs: DataFrame, counts: DataFrame, smoothing: int, top_n: int
) -> DataFrame:
    """Return the ordinals of each source's ``top_n`` overrepresented terms.

    Ordinals sort in term order, so term strings only need to be joined in after filtering.
    """
    term_totals = summary(counts, "ordinal", F.sum("n").alias("lang_n"))
    with_lang_freq = freqs.join(term_totals.hint("shuffle_hash"), "ordinal").withColumn(
        "q", scaled_frequency(F.col("lang_n") + smoothing, F.col("lang_mass"))
    )
    contributions = with_lang_freq.filter("p > q").select(
        "lang", "source", "ordinal", F.expr("(p - q) * (p - q) div q").alias("value")
    )
    return contributions.withColumn("rank", _rank("ordinal")).filter(
        F.col("rank") <= top_n
    )


def _rank(tiebreak_col: str) -> Column:
    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tiebreak_col)
    return F.row_number().over(window)
