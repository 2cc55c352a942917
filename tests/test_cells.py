"""The struct form of a sparse vector (`cells`) can replace it until MLlib needs a real vector."""

from pyspark.sql import functions as F

from featurefuse.models.forest import Forest, ForestSettings
from featurefuse.operators import encoding
from featurefuse.operators.encoding import FeaturePreprocessor
from featurefuse.operators.joins import balanced_join
from tests.comparison import assert_rows_equal, collect_rows

SCHEMA = "id int, label string, amount double, kind string"


def test_sparse_structs_match_vectors_in_sampling_training_and_scoring(spark, table):
    rows = [
        (n, "ab"[n % 7 > 3], n % 7 - 2.0 if n % 5 else None, "xyz"[n % 3])
        for n in range(90)
    ]
    train_df = table(SCHEMA, rows)
    test_df = table(SCHEMA, [*rows, (90, "a", -0.0, "unseen")])
    preprocessor = FeaturePreprocessor.fit(train_df, ["amount"], ["kind"])
    settings = ForestSettings(trees=3, max_depth=3, rows_per_class=20)

    def fit_and_score(encode):
        forest = Forest.fit(encode(train_df), preprocessor.size, settings)
        return forest.score(
            encode(test_df).withColumn("hash", F.xxhash64("features")), "label"
        )

    assert_rows_equal(
        fit_and_score(preprocessor.cells),
        collect_rows(fit_and_score(preprocessor.vectors)),
        tolerance=0,
    )
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_category_join_does_not_duplicate_input_columns(table, monkeypatch):
    df = table(SCHEMA, [(1, "a", None, None), (2, "b", 3.0, "x")])
    preprocessor = FeaturePreprocessor.fit(df, ["amount"], ["kind"])
    left_schemas = []

    def join_spy(left_df, *args):
        left_schemas.append(left_df.dtypes)
        return balanced_join(left_df, *args)

    monkeypatch.setattr(encoding, "balanced_join", join_spy)
    encoded_df = preprocessor.cells(df).select(*df.columns, "features.values")
    assert_rows_equal(
        encoded_df, [(1, "a", None, None, [3.0, 1.0]), (2, "b", 3.0, "x", [3.0, 1.0])]
    )
    assert left_schemas == [[*df.dtypes, ("_category", "string")]]
