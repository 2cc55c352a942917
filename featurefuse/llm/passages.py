"""Deduplicates repeated passages using a word-level sparse suffix array.

Every window of ``min_words`` words selects one position, its minimizer: the start of the short
n-gram (the ``head``) with the smallest hash. Identical windows select the same offset, so only the
suffixes at these anchors, about one in eighteen, are kept. Suffixes are bucketed by head and sorted.
Common prefixes of adjacent suffixes give the right extent of matches, which are then extended left.
The result is equivalent to comparing all windows, with words compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from featurefuse.llm.batches import map_slices, with_arrow_columns
from featurefuse.llm.tables import (
    deduplicate_by_key,
    repartition_if_small,
    text_bytes,
    with_group_aggregates,
    checkpoint_tables,
)
from featurefuse.llm.words import (
    find_true_runs,
    hash_windows,
    hash_words,
    find_word_spans,
)
from featurefuse.runtime.scratch import Materializer, materialize

MIN_WORDS = 50
BUCKET_ROWS = 16_384

_WINDOWS_PER_BATCH = 32_768
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RANGE_SCHEMA = "doc_id long, start int, end int"
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "later": pa.bool_(),
        "window": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove all but the first occurrence of every passage of ``min_words`` or more words.

    A word is repeated if it lies in a window of that many words that also occurs elsewhere, in the
    same or another document. It is removed if such a window occurs earlier, by id and then position.
    Words are split on ASCII whitespace. Matching is case-sensitive and ignores whitespace changes.

    Returns one row per id: ``doc_id``, the remaining ``text``, the word counts ``n_repeated`` and
    ``n_removed``, and the spans ``repeated`` and ``removed`` as code point offsets into the original.
    Null, empty and short texts are unchanged, and long texts are searched without truncation.

    Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and
    empty input returns no rows.
    """
    deduped = deduplicate_by_key(docs).select("doc_id", F.col("text").cast("string"))
    with checkpoint_tables(docs.sparkSession) as checkpoint:
        texts = deduped.select("doc_id", text_bytes().alias("text"))
        ranges_by_doc = _find_repeated_ranges(
            texts, min_words, bucket_rows, checkpoint
        ).groupBy("doc_id")
        spans = F.collect_list(F.struct("start", "end", "later")).alias("matches")
        matches = materialize(ranges_by_doc.agg(spans), "passages")

    joined = deduped.join(matches, "doc_id", "left")
    inputs = [F.when(F.isnotnull("matches"), text_bytes()), F.col("matches")]
    schema = f"rest string, n_repeated long, n_removed long, repeated {_SPANS_TYPE}, removed {_SPANS_TYPE}"
    cleaned = with_arrow_columns(joined, inputs, _remove_spans_batch, schema)
    return cleaned.withColumn("text", F.coalesce("rest", "text")).drop(
        "matches", "rest"
    )


def find_minimizers(word_hashes: np.ndarray, min_words: int) -> np.ndarray:
    """Return the start, end, position and head hash of each minimizer, as the rows of one array.

    The word range from start to end covers all windows that select the position.
    """
    if len(word_hashes) < min_words:
        return np.empty((4, 0), np.int64)
    head_hashes = hash_windows(word_hashes, _prefix_length(min_words))
    windows = sliding_window_view(
        head_hashes, min_words - _prefix_length(min_words) + 1
    )
    batches = (
        windows[i : i + _WINDOWS_PER_BATCH]
        for i in range(0, len(windows), _WINDOWS_PER_BATCH)
    )
    selected = np.concatenate([batch.argmin(axis=1) for batch in batches]) + np.arange(
        len(windows)
    )
    run_bounds = np.flatnonzero(
        np.concatenate([[True], selected[1:] != selected[:-1], [True]])
    )
    positions = selected[run_bounds[:-1]]
    return np.array(
        [
            run_bounds[:-1],
            run_bounds[1:] - 1 + min_words,
            positions,
            head_hashes[positions],
        ]
    )


def _prefix_length(min_words: int) -> int:
    return max(1, min_words // 3)


def _find_repeated_ranges(
    texts: DataFrame, min_words: int, bucket_rows: int, checkpoint: Materializer
) -> DataFrame:
    """Return duplicated word ranges, with ``later`` set on those that have an earlier occurrence."""
    anchors = checkpoint(_extract_anchors(repartition_if_small(texts), min_words))
    with_head_stats = with_group_aggregates(
        anchors,
        "head",
        F.count("*").alias("holders"),
        (F.min("surroundings") == F.max("surroundings")).alias("alike"),
    )
    candidates = checkpoint(with_head_stats.filter("holders > 1").drop("surroundings"))
    # If all anchors of a head have the same context hash, they match in full: skip fetching words.
    exact_matches = _flag_later_occurrences(candidates.filter("alike"), "head")
    extended = checkpoint(
        _extend_anchors(candidates.filter("NOT alike"), texts, min_words, bucket_rows)
    )
    within_buckets = extended.filter(F.isnull("window")).drop("window")
    across_buckets = _flag_later_occurrences(
        extended.filter(F.isnotnull("window")), "window"
    )
    return exact_matches.unionByName(within_buckets).unionByName(across_buckets)


def _extract_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    def extract_batch(ids: pa.Array, contents: pa.Array) -> list:
        minimizers, context_hashes = [], []
        for word_hashes in map(hash_words, contents.to_pylist()):
            minimizers.append(find_minimizers(word_hashes, min_words))
            spans = zip(*minimizers[-1][:2].tolist())
            context_hashes += [
                xxh3_64_intdigest(word_hashes[start:end]) for start, end in spans
            ]
        doc_ids = ids.to_numpy().repeat([anchors.shape[1] for anchors in minimizers])
        return [
            doc_ids,
            *np.hstack(minimizers),
            np.array(context_hashes, np.uint64).view(np.int64),
        ]

    return map_slices(
        texts,
        extract_batch,
        f"{_RANGE_SCHEMA}, position int, head long, surroundings long",
    )


def _flag_later_occurrences(ranges: DataFrame, key_col: str) -> DataFrame:
    """Keep ranges with a duplicate ``key_col`` value, and flag all but the first as ``later``."""
    location = F.struct("doc_id", "start")
    with_stats = with_group_aggregates(
        ranges, key_col, F.min(location).alias("first"), F.count("*").alias("n")
    )
    is_later = (location != F.col("first")).alias("later")
    return with_stats.filter("n > 1").select("doc_id", "start", "end", is_later)


def _extend_anchors(
    anchors: DataFrame, texts: DataFrame, min_words: int, bucket_rows: int
) -> DataFrame:
    """Fetch the words around the anchors, and match them in buckets of bounded size.

    A skewed head with more than ``bucket_rows`` suffixes is salted across buckets. Each of them then
    also returns the first occurrence of every distinct ``window``, to be compared across buckets.
    """
    n_buckets = F.lit(max(1, math.ceil(anchors.count() / bucket_rows)))
    n_salts = F.ceil(F.col("holders") / bucket_rows)
    salt = F.pmod(F.xxhash64("doc_id", "position"), n_salts)
    bucket = F.pmod(F.pmod("head", n_buckets) + salt, n_buckets)
    request = F.struct("start", "end", "position", bucket, n_salts > 1)
    requests = anchors.groupBy("doc_id").agg(F.collect_list(request).alias("requests"))
    schema = f"{_RANGE_SCHEMA}, position int, bucket long, split boolean, words binary"
    suffixes = map_slices(texts.join(requests, "doc_id"), _fetch_words, schema)

    def match_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_match_bucket(rows, min_words), _MATCH_SCHEMA)

    return suffixes.groupBy("bucket").applyInArrow(
        match_group, f"{_RANGE_SCHEMA}, later boolean, window binary"
    )


def _fetch_words(ids: pa.Array, contents: pa.Array, requests: pa.ListArray) -> list:
    fields = requests.flatten().flatten()
    counts = requests.value_lengths().to_numpy()
    spans = zip(fields[0].to_numpy(), fields[1].to_numpy())
    fetched = []
    for text, count in zip(contents.to_pylist(), counts):
        word_hashes = hash_words(text)
        fetched += [word_hashes[slice(*next(spans))].tobytes() for _ in range(count)]
    return [ids.to_numpy().repeat(counts), *fields, fetched]


def _match_bucket(rows: pa.Table, min_words: int) -> Iterator[pa.RecordBatch]:
    rows = rows.sort_by([("doc_id", "ascending"), ("position", "ascending")])
    ids, starts, ends, positions, is_split = (
        rows[name].to_numpy()
        for name in ("doc_id", "start", "end", "position", "split")
    )
    anchor_col = min_words - _prefix_length(min_words)
    offsets = positions[:, None] + np.arange(-anchor_col, min_words, dtype=np.int32)
    in_range = (offsets >= starts[:, None]) & (offsets < ends[:, None])
    hash_matrix = np.zeros(in_range.shape, np.uint64)
    hash_matrix[in_range] = np.frombuffer(b"".join(rows["words"].to_numpy()), np.uint64)
    window_mask = in_range[:, : anchor_col + 1] & in_range[:, min_words - 1 :]
    repeated, later = _match_windows(hash_matrix, window_mask, min_words)

    # All windows of an anchor contain its head, so the matching ones form one contiguous range.
    for windows, is_later in ((repeated & ~later, False), (later, True)):
        row_idx = np.flatnonzero(windows.any(axis=1))
        first, last = windows[row_idx].argmax(axis=1), anchor_col - windows[
            row_idx, ::-1
        ].argmax(axis=1)
        ranges = [
            ids[row_idx],
            offsets[row_idx, first],
            offsets[row_idx, last] + min_words,
        ]
        yield pa.record_batch(
            [*ranges, [is_later] * len(row_idx), [None] * len(row_idx)],
            schema=_MATCH_SCHEMA,
        )
    row_idx, first = np.nonzero(window_mask & ~later & is_split[:, None])
    digests = [
        xxh3_128_digest(hash_matrix[row, col : col + min_words])
        for row, col in zip(row_idx, first)
    ]
    ranges = [
        ids[row_idx],
        offsets[row_idx, first],
        offsets[row_idx, first] + min_words,
    ]
    yield pa.record_batch(
        [*ranges, [False] * len(row_idx), digests], schema=_MATCH_SCHEMA
    )


def _match_windows(
    hash_matrix: np.ndarray, window_mask: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that also occur in any other row, and in an earlier row.

    Each row of ``hash_matrix`` holds the word hashes around one anchor, with its suffix in the last
    ``min_words`` columns. ``window_mask`` marks the start columns of windows that select the anchor.
    """
    anchor_col = hash_matrix.shape[1] - min_words
    suffixes = np.ascontiguousarray(hash_matrix[:, anchor_col:])
    suffix_array = suffixes.view(f"S{suffixes[0].nbytes}").ravel().argsort()
    equals_previous = suffixes[suffix_array[1:]] == suffixes[suffix_array[:-1]]
    lcp_array = np.append(
        0, np.logical_and.accumulate(equals_previous, axis=1).sum(axis=1)
    )

    repeated = np.zeros_like(window_mask)
    later = np.zeros_like(window_mask)
    right_class, left_class = np.zeros((2, len(hash_matrix)), np.int64)
    for col in range(anchor_col, -1, -1):
        # Extending one word to the left shortens the required common prefix on the right by one.
        right_class[suffix_array] = np.cumsum(
            lcp_array < min_words - (anchor_col - col)
        )
        word_ids = np.unique(hash_matrix[:, col], return_inverse=True)[1]
        left_class = np.unique(left_class << 32 | word_ids, return_inverse=True)[1]
        rows = np.flatnonzero(window_mask[:, col])
        classes = np.unique_all(right_class[rows] << 32 | left_class[rows])
        repeated[rows, col] = classes.counts[classes.inverse_indices] > 1
        later[rows, col] = classes.indices[classes.inverse_indices] != np.arange(
            len(rows)
        )
    return repeated, later


def _remove_spans_batch(contents: pa.Array, matches: pa.ListArray) -> list:
    fields = [
        field.to_numpy(zero_copy_only=False) for field in matches.flatten().flatten()
    ]
    bounds = np.cumsum(matches.value_lengths().fill_null(0).to_numpy())
    matches_by_doc = np.split(np.array(fields), bounds[:-1], axis=1)
    empty_result = (None, 0, 0, [], [])
    results = [
        empty_result if text is None else _remove_spans(text.decode(), *doc_matches)
        for text, doc_matches in zip(contents.to_pylist(), matches_by_doc)
    ]
    return list(zip(*results))


def _remove_spans(
    text: str, starts: np.ndarray, ends: np.ndarray, later: np.ndarray
) -> tuple:
    word_starts, word_ends = find_word_spans(text)

    def merge_ranges(selection: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        start_counts = np.bincount(starts[selection], minlength=len(word_starts) + 1)
        return find_true_runs(
            np.cumsum(
                start_counts - np.bincount(ends[selection], minlength=len(start_counts))
            )
            > 0
        )

    removed = merge_ranges(later > 0)
    # Remove each passage together with its trailing whitespace.
    cut_offsets = np.append(word_starts, len(text))[
        np.column_stack(removed).ravel()
    ].tolist()
    remaining_text = "".join(
        text[start:end]
        for start, end in zip([0, *cut_offsets[1::2]], [*cut_offsets[::2], None])
    )
    repeated_and_removed = merge_ranges(slice(None)), removed
    counts = [(last - first).sum() for first, last in repeated_and_removed]
    spans = [
        list(zip(word_starts[first], word_ends[last - 1]))
        for first, last in repeated_and_removed
    ]
    return remaining_text, *counts, *spans
