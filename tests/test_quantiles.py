"""Tests for exact and approximate quantiles, using NumPy as the reference."""

import numpy as np
import pytest

from featurefuse.operators import quantiles

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.75, 1)


def test_exact_quantiles_match_numpy_on_edge_case_distributions(table):
    rng, n = np.random.default_rng(0), 20_002
    columns = {
        "normal": rng.normal(size=n),
        "ids": 5e15 + rng.permutation(n),
        "hot": np.where(rng.random(n) < 0.4, 7.0, rng.normal(7, 1e-9, n)),
        "wide": rng.choice([-1, 1], n) * 10 ** rng.uniform(-20, 300, n),
        "gappy": np.where(rng.random(n) < 0.5, np.nan, rng.integers(0, 5, n)),
    }
    rows = np.column_stack(list(columns.values())).tolist()
    df = table(", ".join(f"{name} double" for name in columns), rows)
    for name, stats in quantiles.distributions(
        df, list(columns), PROBABILITIES
    ).items():
        values = columns[name][~np.isnan(columns[name])]
        assert stats.quantiles == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        )
        assert (stats.count, stats.missing) == (len(values), n - len(values))
        assert (stats.minimum, stats.maximum) == (values.min(), values.max())


def test_medians_of_short_and_empty_columns(table):
    inf = float("inf")
    rows = [
        (1, None, None, -inf),
        (2, None, 4.0, 1.0),
        (3, None, None, inf),
        (10, None, None, None),
    ]
    df = table("even bigint, empty double, `one.value` double, endless double", rows)
    assert list(quantiles.medians(df, df.columns).values()) == [2.5, None, 4.0, 1.0]
    assert quantiles.medians(df.filter("even < 0"), ["even"]) == {"even": None}


def test_approx_median_is_within_rank_tolerance(spark):
    medians = quantiles.medians(spark.range(200_000), ["id"], exact=False)
    assert medians["id"] == pytest.approx(1e5, abs=200)
