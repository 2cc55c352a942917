"""Exact, reproducible stratified train/test splits that never sort a whole class in one task.

Each row gets a seeded hash (``_draw``), and the rows with the lowest hashes in each class form the
test set. Only the cutoff hash of each class has to be found, which is done by counting hashes in
progressively finer buckets. Each row is then assigned by comparing its hash with that cutoff.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurefuse.errors import DataError
from featurefuse.functions.columns import col_by_name, quote_identifier
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.ranking import with_index
from featurefuse.runtime.scratch import materialize, materialize_small
from featurefuse.runtime.sizing import get_shuffle_partitions
from featurefuse.sources.tables import write_table

# Default holdout fraction and hash seed.
TEST_FRACTION = 0.2
SEED = 42
SPLIT, TRAIN, TEST = "split", "train", "test"
CLASS_ROWS = "class_rows"
COPY = "_copy"
FOLD = "fold"

_HASH_BITS = 63
_BITS_PER_PASS = 12
_HASHES_PER_WINDOW = 50_000
_COPIES_PER_CHUNK = 50_000

_log = logging.getLogger(__name__)


class GroupedSplitResult(NamedTuple):
    """One row per group with its size and ``split``, and the input rows with their ``split``."""

    groups: DataFrame
    rows: DataFrame


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows of a split table."""
    return df.filter(F.col(SPLIT) == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the test rows of a split table."""
    return df.filter(F.col(SPLIT) == TEST)


def hash_split(df: DataFrame, label: str, group: str) -> DataFrame:
    """Hold out about 20% of the groups by hashing the group key, and drop unlabelled rows.

    The proportions are approximate, but assignments stay stable when other labels are added or
    removed. The group with the highest hash in each label always goes to the training set.
    """
    group_hash = (
        F.pmod(F.xxhash64(col_by_name(group), F.lit(SEED)), F.lit(2**32)) / 2**32
    )
    labelled_df = _filter_labelled(df, label)
    max_hashes = materialize_small(
        labelled_df.groupBy(col_by_name(label)).agg(F.max(group_hash).alias("_highest"))
    )
    split_expr = F.when(
        group_hash < F.least(F.lit(TEST_FRACTION), "_highest"), TEST
    ).otherwise(TRAIN)
    return (
        balanced_join(labelled_df, max_hashes, label, "left")
        .withColumn(SPLIT, split_expr)
        .drop("_highest")
    )


def count_rows_per_class(df: DataFrame, label: str) -> DataFrame:
    """Count the rows of each non-null label, as ``class_rows``."""
    return (
        _filter_labelled(df, label)
        .groupBy(col_by_name(label))
        .agg(F.count("*").alias(CLASS_ROWS))
    )


def single_row_labels(df: DataFrame, label: str) -> DataFrame:
    """Return the labels with only one row, which cannot appear in both train and test sets."""
    return (
        count_rows_per_class(df, label)
        .filter(F.col(CLASS_ROWS) == 1)
        .select(col_by_name(label))
    )


def stratified_split(
    df: DataFrame,
    label: str,
    unique_key: Sequence[str] | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    report: str | None = None,
) -> DataFrame:
    """Add ``class_rows`` and ``split`` to the labelled rows, and warn about single-row labels.

    Exactly ceil(n * test_share) rows are 'test', allocated across labels by the largest remainder
    method. Passing a ``unique_key`` avoids a shuffle. Without one, duplicate rows are numbered
    first so that each is assigned independently. If ``report`` is given, all single-row labels are
    written to that path.
    """
    if report:
        write_table(single_row_labels(df, label), report)
    if not unique_key:
        return stratified_split_without_key(df, label, test_share, seed).drop(COPY)
    hashed_df = _with_split_hash(_filter_labelled(df, label), unique_key, seed)
    return _assign_split(
        hashed_df, _find_hash_cutoffs(hashed_df, label, test_share), label
    )


def stratified_split_without_key(
    df: DataFrame, label: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split a table with no unique key, keeping the ``_copy`` index that identifies duplicates."""
    hashed_df = _index_and_hash_duplicates(_filter_labelled(df, label), seed)
    return _assign_split(
        hashed_df, _find_hash_cutoffs(hashed_df, label, test_share), label
    )


def grouped_split(
    df: DataFrame,
    label: str,
    group: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> GroupedSplitResult:
    """Split by group, keeping together rows such as a purchase's copies or a file's augmentations.

    ``test_share`` applies to groups, not rows. All rows of a group must have the same label.
    """
    labelled_df = _filter_labelled(df, label)
    group_sizes = labelled_df.groupBy(col_by_name(group), col_by_name(label)).agg(
        F.count("*").alias("n_rows")
    )
    groups_df = _with_split_hash(materialize(group_sizes, "groups"), [group], seed)
    cutoffs = _find_hash_cutoffs(groups_df, label, test_share).drop(CLASS_ROWS)
    hashed_df = _with_split_hash(labelled_df, [group], seed)
    return GroupedSplitResult(
        _assign_split(groups_df, cutoffs, label),
        _assign_split(hashed_df, cutoffs, label),
    )


def assign_folds(
    df: DataFrame, label: str, group: str, folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each group of labelled rows to a 0-based cross-validation ``fold``.

    Groups are sorted by label and hash, then assigned round-robin, so group counts differ by at
    most one between folds, both overall and per label.
    """
    labelled_df = _filter_labelled(df, label)
    groups_df = _with_split_hash(
        labelled_df.select(col_by_name(group), col_by_name(label)).distinct(),
        [group],
        seed,
    )
    indexed_df = with_index(
        groups_df, [col_by_name(label), "_draw", col_by_name(group)], FOLD
    )
    if not 2 <= folds <= (n_groups := indexed_df.count()):
        raise DataError(f"Cannot make {folds} folds of {n_groups} values of {group}")
    assignments = indexed_df.select(
        col_by_name(group), (F.col(FOLD) % folds).cast("int").alias(FOLD)
    )
    return balanced_join(labelled_df, assignments, group)


def _filter_labelled(df: DataFrame, label: str) -> DataFrame:
    return df.filter(F.isnotnull(col_by_name(label)))


def _index_and_hash_duplicates(df: DataFrame, seed: int) -> DataFrame:
    """Number duplicate rows from 1 as ``_copy``, add the split hash and materialize the result.

    Rows are shuffled once to count duplicates, then regenerated in bounded chunks. Any chunks
    after a row's first are derived from the materialized counts.
    """

    def expand_and_materialize(chunks: DataFrame) -> DataFrame:
        copy_indices = F.expr(
            f"sequence(_first, least(_copies, _first + {_COPIES_PER_CHUNK - 1}))"
        )
        exploded_df = chunks.withColumn(COPY, F.explode(copy_indices)).drop("_first")
        return materialize(
            _with_split_hash(exploded_df, exploded_df.drop("_copies").columns, seed),
            "draws",
        )

    duplicate_counts = df.groupBy(*map(col_by_name, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    hashed_df = expand_and_materialize(duplicate_counts.withColumn("_first", F.lit(1)))
    overflow_df = hashed_df.filter(
        f"_copies > {_COPIES_PER_CHUNK} AND {COPY} = 1"
    ).drop(COPY, "_draw")
    if not overflow_df.isEmpty():
        chunk_starts = F.expr(
            f"sequence({_COPIES_PER_CHUNK + 1}, _copies, {_COPIES_PER_CHUNK})"
        )
        chunks = overflow_df.withColumn("_first", F.explode(chunk_starts))
        n_partitions = get_shuffle_partitions(df.sparkSession)
        hashed_df = hashed_df.unionByName(
            expand_and_materialize(
                chunks.repartition(n_partitions, *map(col_by_name, chunks.columns))
            )
        )
    return hashed_df.drop("_copies")


def _with_split_hash(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in map(quote_identifier, key_cols)
    )
    return df.withColumn(
        "_draw", F.expr(f"shiftrightunsigned(xxhash64({seed}, {hash_args}), 1)")
    )


def _assign_split(hashed_df: DataFrame, cutoffs: DataFrame, label: str) -> DataFrame:
    split_expr = F.when(F.col("_draw") <= F.col("_cut"), TEST).otherwise(TRAIN)
    return (
        balanced_join(hashed_df, cutoffs, label, "left")
        .withColumn(SPLIT, split_expr)
        .drop("_draw", "_cut")
    )


def _find_hash_cutoffs(
    hashed_df: DataFrame, label: str, test_share: float
) -> DataFrame:
    """Find each label's highest test hash as ``_cut``, which is null if it has no test rows."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    hashes = hashed_df.select(col_by_name(label), "_draw")
    class_sizes = materialize_small(count_rows_per_class(hashes, label))
    totals = class_sizes.agg(
        F.sum(CLASS_ROWS), F.count_if(F.col(CLASS_ROWS) == 1), F.max(CLASS_ROWS)
    )
    n_rows, n_singletons, max_class_size = totals.first()
    if not n_rows:
        return class_sizes.withColumn("_cut", F.lit(None))
    if n_singletons:
        _log.warning(
            "%d labels have a single row and cannot be both learned and tested",
            n_singletons,
        )

    # Each pass resolves more bits of the cutoff, until few enough hashes remain for the final
    # pass to rank them individually.
    prefix_lengths = [0]
    while max_class_size >> prefix_lengths[-1] > _HASHES_PER_WINDOW:
        prefix_lengths.append(prefix_lengths[-1] + _BITS_PER_PASS)
    cutoffs = _allocate_test_quotas(class_sizes, label, n_rows, test_share).withColumn(
        "_cut", F.lit(0)
    )
    for known_bits, target_bits in pairwise([*prefix_lengths, _HASH_BITS]):
        cutoffs = materialize_small(
            _refine_hash_cutoffs(hashes, cutoffs, label, known_bits, target_bits)
        )
    return cutoffs.withColumn("_cut", F.expr("if(_wanted > 0, _cut, NULL)")).drop(
        "_wanted"
    )


def _allocate_test_quotas(
    class_sizes: DataFrame, label: str, n_rows: int, test_share: float
) -> DataFrame:
    """Compute each label's test row quota as ``_wanted``, using the largest remainder method."""
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    numerator = f"CAST({CLASS_ROWS} AS DECIMAL(19)) * {n_test}"
    base_quota = F.expr(f"{numerator} DIV {n_rows}")
    remainder = F.expr(f"{numerator} % {n_rows}")
    ranked_df = with_index(class_sizes, [remainder.desc(), col_by_name(label)], "_rank")
    n_unallocated = n_test - class_sizes.agg(F.sum(base_quota)).scalar()
    quota = base_quota + (F.col("_rank") < n_unallocated).cast("long")
    return ranked_df.select(col_by_name(label), CLASS_ROWS, quota.alias("_wanted"))


def _refine_hash_cutoffs(
    hashes: DataFrame, cutoffs: DataFrame, label: str, known_bits: int, target_bits: int
) -> DataFrame:
    """Extend each cutoff's prefix from ``known_bits`` to ``target_bits`` bits.

    ``_wanted`` is the number of test rows among the hashes that share the prefix found so far.
    """
    bucket = F.shiftright("_draw", _HASH_BITS - target_bits).alias("_cut")
    running_total = F.sum("_size").over(
        Window.partitionBy(col_by_name(label)).orderBy("_cut")
    )
    return (
        balanced_join(hashes, cutoffs, label)
        .filter(f"shiftright(_draw, {_HASH_BITS - known_bits}) = _cut")
        .groupBy(col_by_name(label), CLASS_ROWS, "_wanted", bucket)
        .agg(F.count("*").alias("_size"))
        .withColumn("_before", running_total - F.col("_size"))
        .filter("greatest(_wanted, 1) - _before BETWEEN 1 AND _size")
        .withColumn("_wanted", F.expr("_wanted - _before"))
        .drop("_before", "_size")
    )
