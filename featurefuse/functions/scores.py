"""Expressions over a recognizer's class probabilities, stored as arrays of (label, p) structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurefuse.functions.columns import quote_identifier


def top_prediction(scores_col: str) -> Column:
    """Return the most probable entry, breaking ties by lowest label, or null if none is valid."""
    valid_scores = f"filter({quote_identifier(scores_col)}, s -> s.label IS NOT NULL AND nanvl(s.p, NULL) IS NOT NULL)"
    ranked_scores = f"transform({valid_scores}, s -> struct(-s.p AS rank, s.label AS label, s.p AS p))"
    return F.expr(f"array_min({ranked_scores})")


def label_probability(scores_col: str, label_col: str) -> Column:
    """Return the highest probability for the label in ``label_col``, or null if there is none."""
    label_scores = f"filter({quote_identifier(scores_col)}, s -> s.label = {quote_identifier(label_col)} AND NOT isnan(s.p))"
    return F.expr(f"array_max({label_scores}.p)")
