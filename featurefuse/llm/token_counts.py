"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing each part separately would change the tokens at the boundaries, and the counts would not
sum to the document total. Instead, token character spans are joined with the section intervals.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.arrays import let, prefix_scan
from featurefuse.llm.batches import with_arrow_columns
from featurefuse.llm.tables import repartition_if_small, text_bytes, sanitized_text
from featurefuse.llm.tokenizer import broadcast_tokenizer

AllocationRule = Literal["first", "last", "largest"]

SENTENCE_END_PATTERN = r"[.!?]\s++|\n++"

# A token that overlaps several sections is assigned to the one with the lowest sort key.
_RULE_PRIORITIES = {
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
    "largest": lambda section, overlap: -overlap,
}


def split_sections(end_pattern: str = SENTENCE_END_PATTERN) -> Column:
    """Return section intervals for ``text``, splitting after each match of ``end_pattern``."""
    segments = F.regexp_extract_all(
        sanitized_text(), F.lit(rf"(?s)(?=.).*?(?:{end_pattern}|\z)"), 0
    )
    return _consecutive_intervals(F.transform(segments, F.length), gap=0)


def count_field_tokens(
    df: DataFrame,
    tokenizer_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and count its tokens, with one section per field.

    Null fields are treated as empty. A token that lies entirely within a separator is unassigned.
    Returns one row per input row, including duplicates, so empty input produces empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    field_cols = [sanitized_text(name) for name in fields]
    sections = _consecutive_intervals(
        F.array(*map(F.length, field_cols)), gap=len(separator)
    )
    text_df = df.withColumns(
        {"section_tokens": sections, "text": F.concat_ws(separator, *field_cols)}
    )
    return count_tokens(text_df, tokenizer_path, F.col("section_tokens"), rule)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sections: Column,
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Add ``n_tokens``, ``section_tokens``, ``n_crossing`` and ``n_unassigned`` columns.

    ``sections`` is an array of structs, in any order, with ``start`` and exclusive ``end`` offsets
    in code points. A token that overlaps several sections counts as crossing and is assigned to one
    of them by ``rule``: the first listed, the last listed, or the one with the largest overlap
    (ties go to the first). A token that overlaps no section is unassigned, so ``n_tokens`` always
    equals ``n_unassigned`` plus the sum of ``section_tokens``.

    Sections are clipped to the text. A section that is null or has a null bound is empty, and a
    null array has no sections. A null or empty text has no tokens, and long texts are encoded
    without truncation or chunking.

    Returns one row per input row, including duplicates and rows with a null id, so empty input
    produces empty output. Existing columns are preserved unless an output column has the same name.
    """
    if rule not in _RULE_PRIORITIES:
        raise ValueError(f"rule must be one of {', '.join(_RULE_PRIORITIES)}")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(
        texts: pa.Array, text_lengths: pa.Array, section_lists: pa.ListArray
    ) -> list:
        # Offset the texts as if concatenated, so a single interval join covers the whole batch.
        lengths = text_lengths.to_numpy()
        n_sections = section_lists.value_lengths().fill_null(0).to_numpy()
        text_offsets = lengths.cumsum() - lengths
        spans = get_tokenizer().spans(texts.to_pylist())
        n_tokens = np.array([span.shape[1] for span in spans])
        token_spans = np.hstack(spans) + text_offsets.repeat(n_tokens)
        intervals = _to_interval_array(section_lists).clip(
            0, lengths.repeat(n_sections)
        )
        counts, sections_per_token = allocate_tokens(
            token_spans, intervals + text_offsets.repeat(n_sections), rule
        )
        token_offsets = np.append(0, n_tokens.cumsum())
        return [
            n_tokens,
            pa.ListArray.from_arrays(np.append(0, n_sections.cumsum()), counts),
            np.diff(np.flatnonzero(sections_per_token > 1).searchsorted(token_offsets)),
            np.diff(
                np.flatnonzero(sections_per_token == 0).searchsorted(token_offsets)
            ),
        ]

    # Spark cannot plan a UDF whose argument has nested lambdas; explode keeps them out of the call.
    sections_df = repartition_if_small(docs).withColumn(
        "section_tokens", F.explode(F.array(sections))
    )
    inputs = [text_bytes(), F.length(sanitized_text()), F.col("section_tokens")]
    schema = (
        "n_tokens long, section_tokens array<long>, n_crossing long, n_unassigned long"
    )
    return with_arrow_columns(sections_df, inputs, count_batch, schema)


def allocate_tokens(
    tokens: np.ndarray, sections: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the number of sections each token overlaps.

    ``tokens`` and ``sections`` are (2, n) arrays of start and end offsets. Tokens are in text
    order, so those overlapping a section form a contiguous range found with two binary searches.
    """
    first_token = tokens[1].searchsorted(sections[0], "right")
    n_overlapping = (tokens[0].searchsorted(sections[1]) - first_token) * (
        sections[1] > sections[0]
    )
    section_idx = np.arange(len(first_token)).repeat(n_overlapping)
    token_idx = (
        np.arange(len(section_idx))
        + (first_token + n_overlapping - n_overlapping.cumsum())[section_idx]
    )
    sections_per_token = np.bincount(token_idx, minlength=tokens.shape[1])

    is_crossing = sections_per_token[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlap_end = np.minimum(tokens[1, token_idx], sections[1, section_idx])
    overlap = overlap_end - np.maximum(tokens[0, token_idx], sections[0, section_idx])
    order = np.lexsort(
        (section_idx, _RULE_PRIORITIES[rule](section_idx, overlap), token_idx)
    )
    duplicates = order[1:][token_idx[order[1:]] == token_idx[order[:-1]]]
    return (
        n_overlapping
        - np.bincount(section_idx[duplicates], minlength=len(first_token)),
        sections_per_token,
    )


def _to_interval_array(section_lists: pa.ListArray) -> np.ndarray:
    sections = section_lists.flatten()
    fields = dict(zip((field.name for field in sections.type), sections.flatten()))
    bounds = np.array(
        [fields[name].to_numpy(zero_copy_only=False) for name in ("start", "end")]
    )
    return np.where(np.isnan(bounds).any(axis=0), 0, bounds).astype(np.int64)


def _consecutive_intervals(lengths: Column, gap: int) -> Column:
    """Build intervals of the given lengths, starting at 0 and separated by ``gap`` characters."""

    def build_intervals(sizes: Column) -> Column:
        return F.transform(
            prefix_scan(sizes, operator.add),
            lambda total, i: F.struct(
                (total + gap * i - sizes[i]).alias("start"),
                (total + gap * i).alias("end"),
            ),
        )

    return let(lengths, build_intervals)
