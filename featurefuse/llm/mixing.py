"""Mixes sources to target weights by balanced sampling with the cube method.

A source with a sampling rate of 1.3 contributes every document once, and a second time with
probability 0.3. The cube method (Deville and Tillé, 2004) randomly rounds those probabilities to 0
or 1, moving only in directions that preserve the expected word and document counts. Inclusion
probabilities are preserved, and the sample totals are off by about one short document.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.tables import (
    deduplicate_by_key,
    join_by_id,
    repartition_if_small,
    sanitized_text,
    checkpoint_tables,
)
from featurefuse.llm.words import WORD_PATTERN
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.ranking import with_index
from featurefuse.runtime.scratch import Materializer, materialize, materialize_small
from featurefuse.runtime.shipping import ship_package

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_ROWS = 4096
# Maximum documents a block leaves undecided, so that short ones can still offset the long ones.
MAX_UNDECIDED = 48
MAX_LANDING_STEPS = 16

_EPSILON = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``budget`` times the total word count is allocated to sources by weight. Each target is capped
    at ``max_repeats`` times its source's word count, and the excess is redistributed to the other
    sources. ``weights`` is either a mapping from source to weight (default 0) or a sequence that is
    cycled over the sources in code point order. Null is treated as a separate source and sorts last.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for null text), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words), one row per id. A source with no words contributes nothing.
    The sample depends on the rows and ``seed``, not on row order or partitioning. No task holds
    much more than ``block_rows`` documents at a time.

    Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and
    empty input returns no rows.
    """
    if block_rows < 2 * MAX_UNDECIDED:
        raise ValueError(f"block_rows must be at least {2 * MAX_UNDECIDED}")
    word_count = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct(F.col("source").cast("string").alias("source"))
    with checkpoint_tables(docs.sparkSession) as checkpoint:
        deduped = repartition_if_small(deduplicate_by_key(docs))
        doc_sizes = checkpoint(
            deduped.select("doc_id", stratum.alias("stratum"), word_count.alias("size"))
        )
        targets = _compute_word_targets(
            _assign_source_weights(doc_sizes, weights), budget, max_repeats
        )
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        expected_copies = balanced_join(doc_sizes, targets, "stratum").withColumn(
            "copies", sampling_rate
        )
        copies = F.col("copies").cast("int")
        plan = _sample_copies(expected_copies, seed, block_rows, checkpoint).select(
            "doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            copies,
            (copies * F.col("size")).alias("taken"),
        )
        return materialize(plan, "mix")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to ``copies`` in the plan.

    Rows with a null id are dropped, and rows are deduplicated by id. Any column names are
    supported, and empty input returns no rows.
    """
    rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    sampled = join_by_id(rows, plan.filter("copies > 0").select("doc_id", "copies"))
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Round all but at most ``MAX_UNDECIDED`` probabilities in place, preserving both totals.

    The totals are the expected word and document counts. The longest documents are processed first,
    while many others remain to offset them. The rest are updated in vectorized triples: the cross
    product of three sizes with (1, 1, 1) spans the null space of the two constraints. Each step
    rounds at least one probability to 0 or 1.
    """
    _step_longest_document(
        probs,
        sizes,
        rng,
        2,
        min(MAX_UNDECIDED, len(_undecided_indices(probs)) - MAX_UNDECIDED),
    )
    while len(undecided := _undecided_indices(probs)) > MAX_UNDECIDED:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - MAX_UNDECIDED)
        ].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_step(probs[triples], directions, rng)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Round the remaining probabilities to 0 or 1 in place.

    Once no direction preserves both totals, the document count constraint is dropped, followed by
    the word count constraint for the last document. If the word count error exceeds the median
    remaining document size, the landing is retried, keeping the best of ``MAX_LANDING_STEPS``
    attempts. This biases the probabilities only when a document is too long for the others to offset.
    """
    undecided = _undecided_indices(probs)
    initial_probs = probs[undecided]
    best_error = np.inf
    for _ in range(MAX_LANDING_STEPS if len(undecided) else 0):
        candidate = initial_probs.copy()
        for n_constraints in (2, 1, 0):
            _step_longest_document(
                candidate, sizes[undecided], rng, n_constraints, len(undecided)
            )
        if (error := abs((candidate - initial_probs) @ sizes[undecided])) < best_error:
            probs[undecided], best_error = candidate, error
        if best_error <= np.median(sizes[undecided]):
            return


def _step_longest_document(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    n_constraints: int,
    max_steps: int,
) -> None:
    """Take up to ``max_steps`` random steps, offsetting the longest movable document with the rest.

    The direction is that document's unit vector, projected onto the null space of the first
    ``n_constraints`` balancing constraints (word count, then document count).
    """
    constraints = np.column_stack([sizes, np.ones(len(sizes))])[:, :n_constraints]
    for _ in range(max_steps):
        undecided = _undecided_indices(probs)
        stddev = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        weighted = constraints[undecided] * stddev[:, None]
        pseudoinverse = np.linalg.pinv(weighted, rtol=1e-12)
        movable = np.flatnonzero(
            (weighted * pseudoinverse.T).sum(axis=1) < 1 - _EPSILON
        )
        if not len(movable):
            return
        longest = movable[sizes[undecided[movable]].argmax()]
        direction = stddev * (
            (np.arange(len(stddev)) == longest) - weighted @ pseudoinverse[:, longest]
        )
        probs[undecided] = _random_step(probs[None, undecided], direction[None], rng)[0]


def _random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row along or against its direction to a cube face, preserving its expected value."""
    with np.errstate(divide="ignore"):
        to_one = (1 - probs) / np.abs(directions)
        to_zero = probs / np.abs(directions)
    forward = np.where(directions > 0, to_one, to_zero).min(axis=1)
    backward = np.where(directions > 0, to_zero, to_one).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _EPSILON, updated.round(), updated
    )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    source_name = F.col("stratum.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        )
        return materialize_small(sources).withColumn(
            "weight", F.coalesce(*cases, F.lit(0.0))
        )
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_index(sources, [source_name.asc_nulls_last()], "rank")
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)])


def _compute_word_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget to sources by weight, using water-filling to respect their caps."""
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        updated = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            target = F.least(cap, words_per_weight * weight).alias("target")
            return sources.select("stratum", "source_size", target)
        words_per_weight = updated


def _sample_copies(
    expected_copies: DataFrame, seed: int, block_rows: int, checkpoint: Materializer
) -> DataFrame:
    """Round ``copies`` to integers, regrouping undecided rows into fewer blocks at each level."""
    ship_package(expected_copies.sparkSession)
    is_integer = F.col("copies") == F.floor("copies")
    levels = [expected_copies]
    for level in itertools.count():
        undecided = levels[-1].filter(~is_integer)
        n_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
        block_counts = materialize_small(undecided.groupBy("stratum").agg(n_blocks))
        if block_counts.isEmpty():
            break
        joined = balanced_join(undecided, block_counts, "stratum")
        block_id = F.pmod(
            F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.col("blocks")
        )
        levels.append(
            checkpoint(
                _run_flight_per_block(joined, block_id, [seed, level]).select(
                    *expected_copies.columns
                )
            )
        )
    return reduce(lambda acc, df: acc.union(df), levels).filter(is_integer)


def _run_flight_per_block(
    df: DataFrame, block_id: Column, entropy: list[int]
) -> DataFrame:
    def sample_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        rng = np.random.default_rng(
            [n % 2**64 for n in (*entropy, rows["doc_id"][0].as_py())]
        )
        probs, base_copies = np.modf(rows["copies"].to_numpy())
        sizes = rows["size"].to_numpy().astype(float)
        run_flight_phase(probs, sizes, rng)
        if rows["blocks"][0].as_py() == 1:
            run_landing_phase(probs, sizes, rng)
        return rows.drop_columns("copies").append_column(
            "copies", pa.array(base_copies + probs)
        )

    with_block_id = df.withColumn("block", block_id)
    return with_block_id.groupBy("stratum", "block").applyInArrow(
        sample_block, with_block_id.schema
    )
