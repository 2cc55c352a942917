"""Near-duplicate detection using bottom-k MinHash sketches with a single hash function.

1. Sketch every document and deduplicate documents with identical shingle sets.
2. Build an inverted index on the rarer sketch values to find overlapping documents.
3. Merge posting lists with the same smallest document id (the hub) into a candidate group, and
   partition each group into tiles.
4. Within each tile, use union sketches to filter out documents with no likely match. Only then
   join the texts and verify by exact Jaccard similarity. Each tile emits a spanning forest rather
   than all pairs.

In a large candidate group, documents are first compared within their block and with the hub. Only
those outside the largest component are then compared across blocks, so large clusters of near
duplicates take linear time without missing any pair. Pairs are also skipped when both documents
have too many unique shingles to match, which gives the same benefit for templated pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from featurefuse.llm import sketches
from featurefuse.llm.batches import map_groups, map_slices
from featurefuse.llm.components import connected_components
from featurefuse.llm.sketches import SimilarityConfig
from featurefuse.llm.tables import (
    deduplicate_by_key,
    join_by_id,
    repartition_if_small,
    summary,
    text_bytes,
    with_group_aggregates,
    checkpoint_tables,
)
from featurefuse.llm.tiles import all_block_ids, assign_block, replicate_to_tiles
from featurefuse.runtime.scratch import Materializer, materialize

BLOCK_ROWS = 512

# A document with more shingles than this counts as multiple rows when sizing blocks.
_SHINGLES_PER_ROW = 1024


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    produces a single shingle of all its words. Null or blank texts have no shingles and never
    match. Long texts are not truncated. Shingles are compared by their 64-bit hashes.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept``.

    Rows without an id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input gives empty output.
    """
    texts = deduplicate_by_key(docs).select("doc_id", text_bytes().alias("text"))
    with checkpoint_tables(docs.sparkSession) as checkpoint:
        doc_sketches = checkpoint(
            _compute_sketches(repartition_if_small(texts), similarity)
        )
        distinct = checkpoint(_drop_exact_duplicates(doc_sketches))
        postings = checkpoint(_build_inverted_index(distinct, similarity))
        members = checkpoint(_build_candidate_groups(postings, similarity, block_rows))
        roots = _cluster_candidates(
            members, distinct, texts, similarity, checkpoint
        ).toDF("doc_id", "root")
        roots_by_digest = distinct.join(roots, "doc_id", "left").select(
            "digest", F.coalesce("root", "doc_id").alias("root")
        )
        component_id = F.coalesce("root", "doc_id")
        result = doc_sketches.join(roots_by_digest, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "document-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each component, preserving all columns regardless of name.

    Rows without an id are dropped, the rest are deduplicated by id, and empty input gives empty
    output.
    """
    retained_ids = (
        find_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    )
    return join_by_id(deduplicate_by_key(docs), retained_ids, "left_semi")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(ids: pa.Array, text_array: pa.Array) -> list:
        shingle_sets = [similarity.shingles(text) for text in text_array.to_pylist()]
        return [
            ids,
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            [shingles[: similarity.sketch_size] for shingles in shingle_sets],
        ]

    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return map_slices(texts, sketch_batch, schema)


def _drop_exact_duplicates(doc_sketches: DataFrame) -> DataFrame:
    first_values = [F.first(name).alias(name) for name in ("n_shingles", "sketch")]
    by_digest = doc_sketches.filter("n_shingles > 0").groupBy("digest")
    return by_digest.agg(F.min("doc_id").alias("doc_id"), *first_values)


def _build_inverted_index(
    distinct: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each document by its sketch values, excluding the most frequent and unshared ones.

    This is prefix filtering: sketches with t values in common still share one after each drops its
    t - 1 most frequent. It keeps boilerplate from creating long posting lists without losing any
    pair that the similarity estimate would accept.
    """
    postings = distinct.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_postings = with_group_aggregates(
        postings, "value", F.count("*").alias("holders")
    ).filter("holders > 1")
    freq_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "value")
    )
    numerator, denominator = similarity.ratio
    # Small sets that need less overlap than a full sketch drop fewer values.
    prefix_filter = f"place >= {similarity.min_overlap} OR place * {denominator}L >= n_shingles * {numerator}"
    return (
        shared_postings.withColumn("place", freq_rank)
        .filter(prefix_filter)
        .select("value", "doc_id", "n_shingles")
    )


def _build_candidate_groups(
    postings: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return ``hub``, ``doc_id``, ``load`` (fraction of a block) and ``blocks`` (count per hub)."""
    # Most spurious posting lists contain two documents whose sizes alone rule out a match.
    sizes_compatible = similarity.reached(F.min("n_shingles"), F.max("n_shingles"))
    has_candidates = F.count("*") > F.when(sizes_compatible, 1).otherwise(2)
    with_hubs = with_group_aggregates(
        postings, "value", F.min("doc_id").alias("hub"), has_candidates.alias("useful")
    )
    load = F.greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(1)) / block_rows
    members = with_hubs.filter("useful").select(
        "hub", "doc_id", F.least(load, F.lit(0.5)).cast("decimal(8, 7)").alias("load")
    )
    return with_group_aggregates(
        members.distinct(), "hub", _count_blocks(F.lit(True)).alias("blocks")
    )


def _count_blocks(rows: Column) -> Column:
    return F.ceil(F.sum(F.when(rows, F.col("load")).otherwise(0))).cast("long")


def _cluster_candidates(
    members: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the component root of every document that is not itself a root."""
    large_groups = members.filter("blocks > 1")
    intra_block = checkpoint(
        _screen(_assign_intra_block_tiles(members), distinct, similarity)
    )
    # Also fetch the texts for the cross-block pass (with a null tile) to scan the corpus only once.
    required_docs = intra_block.unionByName(
        large_groups.select("doc_id").distinct(), allowMissingColumns=True
    )
    with_texts = checkpoint(join_by_id(texts, required_docs))
    edges = checkpoint(
        _verify_candidates(with_texts.filter("tile IS NOT NULL"), similarity)
    )
    roots = connected_components(edges, checkpoint)
    if large_groups.isEmpty():
        return roots
    large_group_texts = with_texts.filter("tile IS NULL").select("doc_id", "text")
    flagged = _mark_distinctive(large_groups, large_group_texts, similarity)
    cross_block = _screen(
        _assign_cross_block_tiles(flagged, roots, checkpoint), distinct, similarity
    )
    candidates = join_by_id(large_group_texts, cross_block)
    return connected_components(
        roots.union(checkpoint(_verify_candidates(candidates, similarity))), checkpoint
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare each block with itself, replicating the hub to every block."""
    n_blocks = F.col("blocks")
    is_hub = F.col("doc_id") == F.col("hub")
    block_ids = F.when(is_hub, all_block_ids(n_blocks)).otherwise(
        F.array(assign_block("doc_id", n_blocks))
    )
    with_blocks = members.withColumn("block", F.explode(block_ids)).withColumn(
        "group", F.col("doc_id")
    )
    return replicate_to_tiles(with_blocks, "hub", F.col("block"), F.array("block"))


def _mark_distinctive(
    large_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents that cannot match any other in ``texts``, and flag ``distinctive`` ones.

    Shingles unique to one document add to a pair's union but not its intersection. A document is
    distinctive if counting its unique shingles twice would put it below the similarity threshold,
    so two distinctive documents can never match.
    """

    def count_shingles(ids: pa.Array, text_array: pa.Array) -> list:
        shingle_sets = [similarity.shingles(text) for text in text_array.to_pylist()]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values, first_indices, _, doc_freqs = np.unique_all(
            np.concatenate(shingle_sets)
        )
        rows = np.arange(len(shingle_sets)).repeat(sizes)[first_indices]
        return [values, doc_freqs, ids.take(rows), sizes[rows]]

    partial_counts = map_slices(
        texts, count_shingles, "value long, holders long, doc_id long, n_shingles long"
    )
    shingle_counts = partial_counts.groupBy("value").agg(
        F.sum("holders").alias("holders"),
        *(F.min(c).alias(c) for c in ("doc_id", "n_shingles")),
    )
    unique_counts = (
        shingle_counts.filter("holders = 1").groupBy("doc_id", "n_shingles").count()
    )
    n_total = F.col("n_shingles")
    n_shared = F.col("n_shingles") - F.col("count")
    is_unmatchable, is_distinctive = (
        similarity.reached(n_shared, union_size).eqNullSafe(False)
        for union_size in (n_total, 2 * n_total - n_shared)
    )
    matchable = join_by_id(large_groups, unique_counts, "left").filter(~is_unmatchable)
    return matchable.select(*large_groups.columns, is_distinctive.alias("distinctive"))


def _assign_cross_block_tiles(
    large_groups: DataFrame, roots: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Assign tiles that cover the remaining document pairs in each candidate group.

    Pairs within the largest component (``inner``) are skipped, as are pairs of distinctive
    documents outside it (``rim``). All other documents fall under ``others``. Blocks are numbered
    in the order ``others``, ``inner``, ``rim``.
    """
    with_roots = large_groups.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    components = checkpoint(
        with_roots.withColumn("group", F.coalesce("root", "doc_id"))
    )
    main_component = F.max_by("group", F.struct("count", "group")).alias("main")
    with_main = components.join(
        summary(components.groupBy("hub", "group").count(), "hub", main_component),
        "hub",
    )
    outside_main = F.col("group") != F.col("main")
    is_distinctive = outside_main & F.col("distinctive")
    is_other = outside_main & ~F.col("distinctive")
    categories = {"others": is_other, "inner": ~outside_main, "rim": is_distinctive}
    with_block_counts = with_group_aggregates(
        with_main,
        "hub",
        *(_count_blocks(categories[name]).alias(name) for name in categories),
    )
    other_blocks, main_blocks, distinctive_blocks = map(F.col, categories)
    block_id = (
        F.when(is_other, assign_block("doc_id", other_blocks))
        .when(
            is_distinctive,
            other_blocks + main_blocks + assign_block("doc_id", distinctive_blocks),
        )
        .otherwise(other_blocks + assign_block("doc_id", main_blocks))
    )
    paired_block_ids = F.concat(
        _block_range(
            F.lit(0),
            F.when(outside_main, other_blocks + main_blocks).otherwise(other_blocks),
        ),
        _block_range(
            other_blocks + main_blocks,
            F.when(is_distinctive, 0).otherwise(distinctive_blocks),
        ),
    )
    return replicate_to_tiles(with_block_counts, "hub", block_id, paired_block_ids)


def _block_range(first: Column, count: Column) -> Column:
    return F.when(
        count > 0, F.sequence(first.cast("long"), first + count - 1)
    ).otherwise(F.array())


def _screen(
    seats: DataFrame, distinct: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter tile assignments (``seats``) to documents with a likely sketch match in that tile."""

    def filter_tile(tile: str, ids: tuple, *columns: tuple) -> Iterator[tuple]:
        left, right, groups, *_ = columns
        for row in sketches.find_candidates(similarity, *columns):
            yield tile, ids[row], left[row], right[row], groups[row]

    tile_key = F.concat_ws("/", "tile.hub", "tile.i", "tile.j").alias("tile")
    columns = ["doc_id", "left", "right", "group", "n_shingles", "sketch"]
    schema = "tile string, doc_id long, left boolean, right boolean, group long"
    # Tiles only compare sketch values for equality, so the low 31 bits are sufficient.
    truncated_sketch = F.transform(
        "sketch", lambda value: value.bitwiseAND(2**31 - 1).cast("int")
    )
    tiled_sketches = join_by_id(distinct.withColumn("sketch", truncated_sketch), seats)
    return map_groups(tiled_sketches.select(tile_key, *columns), filter_tile, schema)


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the candidates in each tile that match on exact Jaccard similarity."""
    return map_groups(
        candidates.select("tile", "left", "right", "group", "text"),
        lambda tile, *columns: sketches.verify_candidates(similarity, *columns),
        "node long, root long",
    )
