"""Imputation values and category encodings are fitted on the training rows only."""

from featurefuse.operators import encoding
from tests.comparison import assert_rows_equal

SCHEMA = "x double, blank double, colour string, nothing string"
TRAINING_ROWS = [
    (1.0, None, "red", None),
    (2.0, None, "blue", None),
    (None, None, None, None),
]
UNSEEN_ROWS = [
    (None, 5.0, None, "a"),
    (0.0, None, "green", None),
    (float("nan"), None, "red", None),
]


def collect_dense_vectors(preprocessor, df):
    return sorted(
        row.features.toArray().tolist() for row in preprocessor.vectors(df).collect()
    )


def test_imputes_missing_values_and_encodes_only_known_categories(
    spark, table, tmp_path, no_broadcast
):
    preprocessor = encoding.FeaturePreprocessor.fit(
        table(SCHEMA, TRAINING_ROWS), ["x", "blank"], ["colour", "nothing"]
    )
    assert_rows_equal(
        preprocessor.sparse(table(SCHEMA, UNSEEN_ROWS)).select(
            "size", "indices", "entries"
        ),
        [(3, [0, 1], [1.5, 1.0]), (3, [], []), (3, [0, 2], [1.5, 1.0])],
    )
    preprocessor.save(str(tmp_path))
    expected = [[1.5, 1.0, 0.0], [0.0, 0.0, 0.0], [1.5, 0.0, 1.0]]
    loaded = encoding.FeaturePreprocessor.load(spark, str(tmp_path))
    assert collect_dense_vectors(loaded, table(SCHEMA, UNSEEN_ROWS)) == sorted(expected)


def test_rare_categories_get_their_own_index(table):
    df = table("colour string", [("red",)] * 998 + [("blue",), ("green",)])
    preprocessor = encoding.FeaturePreprocessor.fit(df, [], ["colour"])
    assert collect_dense_vectors(preprocessor, df.distinct()) == [
        [0, 0, 1],
        [0, 1, 0],
        [1, 0, 0],
    ]


def test_handles_input_without_categorical_columns(table):
    df = table("x int", [(4,), (None,)])
    assert collect_dense_vectors(
        encoding.FeaturePreprocessor.fit(df, ["x"], []), df
    ) == [[4.0], [4.0]]


def test_imputes_missing_columns(table):
    preprocessor = encoding.FeaturePreprocessor.fit(
        table(SCHEMA, TRAINING_ROWS), ["x"], ["colour"]
    )
    assert collect_dense_vectors(preprocessor, table("other int", [(1,)])) == [
        [1.5, 1.0, 0.0]
    ]


def test_one_hot_encodes_null_and_unseen_values_as_zeros(table):
    encoded_df = encoding.one_hot_encode(
        table(SCHEMA, TRAINING_ROWS), table(SCHEMA, UNSEEN_ROWS), "colour"
    )
    assert_rows_equal(
        encoded_df.select("colour", "indicators"),
        [(None, [0, 0]), ("green", [0, 0]), ("red", [0, 1])],
    )


def test_mode_breaks_ties_by_lowest_value(table):
    assert encoding.modes(table(SCHEMA, TRAINING_ROWS), ["colour", "nothing"]) == {
        "colour": "blue"
    }
