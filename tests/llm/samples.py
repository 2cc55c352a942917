"""Synthetic data and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from hypothesis import strategies

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = " ".join(f"word{number}" for number in range(150_000))
PLAIN_TEXT = "the same six words twice over"
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    (3, " \t\r\n", "en", "a", 4),
    (4, PLAIN_TEXT, "en", "b", 29),
    (4, PLAIN_TEXT, "en", "b", 29),
    (5, PLAIN_TEXT, None, None, 29),
    (6, "alpha", "en", "a", 5),
    (6, "omega omega", "en", "a", 11),
    (None, "a text without an id", "en", "a", 20),
    (-7, LONG_TEXT, "xx", "b", len(LONG_TEXT)),
]
# EDGE_CASE_ROWS as seen by operators keyed on doc_id: deduplicated by ID, with null IDs dropped.
EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\r\n",
    4: PLAIN_TEXT,
    5: PLAIN_TEXT,
    6: "alpha",
    -7: LONG_TEXT,
}
CONFLICTING_COLUMN_NAMES = (
    *(
        "spans",
        "score",
        "size",
        "target",
        "copies",
        "kept",
        "start",
        "count",
        "row",
        "digest",
    ),
    *(
        "n_tokens",
        "token_ids",
        "section_tokens",
        "lang_pred",
        "matches",
        "_computed",
        "odd.name`",
    ),
)

# Texts that stress tokenizer split patterns: whitespace variants, marks and mixed scripts.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [
            *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000\ufeff'.,-1\u0301éЖ中😀",
            "  ",
            "'s",
            "'ll",
            "the",
            "s",
        ]
    ),
    max_size=30,
).map("".join)


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
