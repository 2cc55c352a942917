"""Model input preparation: label encoding, class weights, imputation and one-hot encoding.

Label and category mappings are kept as DataFrames and applied with joins, so there is no limit on
column cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefuse.functions.columns import col_by_name, as_double, numeric_columns
from featurefuse.functions.text import clean_text
from featurefuse.operators import quantiles, roles
from featurefuse.operators.cleaning import fill_numeric_nulls
from featurefuse.operators.joins import balanced_join
from featurefuse.operators.profiling import summarize_frequencies, value_frequencies
from featurefuse.operators.ranking import with_index
from featurefuse.operators.splits import CLASS_ROWS, count_rows_per_class
from featurefuse.runtime import files
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.session import set_default_conf
from featurefuse.sources import tables

LABEL, LABEL_INDEX = "label", "label_index"

_VOCABULARY_SCHEMA = "column int, value string, n bigint, slot bigint"


def split_features_and_label(
    df: DataFrame, keep: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Split each row into a string label and arrays of numeric and categorical feature values."""
    target = roles.find_target_column(df.columns, target)
    numeric_cols = [name for name in numeric_columns(df) if name != target]
    categorical_exprs = [
        col_by_name(name).cast("string")
        for name in df.columns
        if name not in (target, *numeric_cols)
    ]
    return df.select(
        *map(col_by_name, keep),
        col_by_name(target).cast("string").alias(LABEL),
        F.array(*map(as_double, numeric_cols))
        .cast("array<double>")
        .alias("numeric_values"),
        F.array(*categorical_exprs).cast("array<string>").alias("categorical_values"),
    )


def with_product_label(df: DataFrame, target: str | None = None) -> DataFrame:
    """Drop rows with a null product and add the cleaned product name as ``label``."""
    target = roles.find_target_column(df.columns, target)
    return df.filter(col_by_name(target).isNotNull()).withColumn(
        LABEL, clean_text(target)
    )


def label_mapping(df: DataFrame) -> DataFrame:
    """Assign a zero-based index to each distinct label, in ascending order."""
    mapping_df = with_index(df.select(LABEL).dropna().distinct(), [LABEL], LABEL_INDEX)
    return mapping_df.withColumn(LABEL_INDEX, F.col(LABEL_INDEX).cast("int"))


def encode_labels(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Add ``label_index``, which is null for labels missing from the mapping."""
    return balanced_join(df, mapping_df, LABEL, "left")


def decode_labels(df: DataFrame, mapping_df: DataFrame, name: str) -> DataFrame:
    """Map each ``label_index`` back to its label, added as the column ``name``."""
    return balanced_join(
        df, mapping_df.withColumnRenamed(LABEL, name), LABEL_INDEX, "left"
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Compute balanced class weights as n_rows / (n_classes * class_count)."""
    class_counts_df = count_rows_per_class(df, LABEL)
    mean_count = class_counts_df.agg(F.avg(CLASS_ROWS)).scalar()
    return class_counts_df.withColumn("weight", mean_count / F.col(CLASS_ROWS))


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each non-empty column, breaking ties by the lowest value."""
    summary_df = summarize_frequencies(value_frequencies(df, columns))
    return {columns[row.column]: row.top_value for row in summary_df.collect()}


def fill_text_nulls(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to string and replace nulls with their fill values."""
    return df.withColumns(
        {
            k: F.coalesce(col_by_name(k).cast("string"), F.lit(v))
            for k, v in values.items()
        }
    )


def one_hot_encode(train_df: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Add one-hot ``indicators`` over the sorted training categories; all 0 for null or unseen."""
    distinct_df = train_df.select(col_by_name(column)).dropna().distinct()
    categories_df = with_index(distinct_df, [col_by_name(column)], "_slot")
    size = categories_df.count()
    index = F.col("_slot").cast("int")
    one_hot = F.concat(_zeros(index), F.array(F.lit(1)), _zeros(size - 1 - index))
    indexed_df = balanced_join(df, categories_df, column, "left")
    return indexed_df.withColumn("indicators", F.coalesce(one_hot, _zeros(size))).drop(
        "_slot"
    )


def _zeros(count: Column | int) -> Column:
    return F.array_repeat(F.lit(0), count)


def sparse_vector(vector_struct: Column) -> Column:
    """Convert the ``features`` struct of :meth:`FeaturePreprocessor.cells` to a sparse MLlib vector."""
    for name in ("indices", "values"):
        vector_struct = vector_struct.withField(
            name, F.array_compact(vector_struct[name])
        )
    # Spark has no built-in function to construct a sparse vector, so round-trip through JSON.
    vector_json = F.to_json(F.struct(vector_struct.alias("features")))
    return F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted preprocessor that outputs imputed numeric features followed by one-hot categories.

    ``vocabulary`` maps each categorical ``column`` (by position) and ``value`` to its one-hot
    index, ``slot``.
    """

    medians: dict[str, float]
    categorical: list[str]
    modes: dict[str, str]
    n_indicators: int
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeaturePreprocessor:
        """Fit on the training data. Columns with no values are excluded from the feature vector."""

        def build_vocabulary() -> tuple[DataFrame, list]:
            frequencies_df = value_frequencies(train_df, categorical)
            indexed_df = with_index(frequencies_df, ["column", "value"], "slot")
            return indexed_df, summarize_frequencies(indexed_df).collect()

        medians, (vocabulary_df, summary_rows) = run_concurrently(
            train_df.sparkSession,
            lambda: quantiles.medians(train_df, numeric),
            build_vocabulary,
        )
        return cls(
            medians={
                name: median for name, median in medians.items() if median is not None
            },
            categorical=list(categorical),
            modes={
                categorical[row.column]: row.top_value for row in sorted(summary_rows)
            },
            n_indicators=sum(row.n_distinct for row in summary_rows),
            vocabulary=vocabulary_df,
        )

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return len(self.medians) + self.n_indicators

    def sparse(self, df: DataFrame) -> DataFrame:
        """Add each row's feature vector as ``size`` and non-zero ``indices`` and ``entries``."""
        vector_exprs = (
            f"{self.size} AS size",
            "_cells.index AS indices",
            "_cells.entry AS entries",
        )
        return self._cells(df).selectExpr("_row.*", *vector_exprs)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a sparse MLlib vector."""
        return self.cells(df).withColumn("features", sparse_vector(F.col("features")))

    def cells(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a struct of sparse vector fields, with nulls in place of zeros.

        The struct is much cheaper to build than the vector and has the same hash.
        """
        # The JVM does not JIT-compile methods above this size, which this many columns would reach.
        set_default_conf(df.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000")
        encoded_df, numeric_cols, slot_cols = self._encode(df)
        index_exprs = [f"if({x} <> 0, {i}, NULL)" for i, x in enumerate(numeric_cols)]
        index_exprs += [f"{slot} + {len(numeric_cols)}" for slot in slot_cols]
        value_exprs = [f"if({x} <> 0, {x}, NULL)" for x in numeric_cols]
        value_exprs += [f"if({slot} IS NULL, NULL, 1D)" for slot in slot_cols]
        struct_fields = (
            f"0Y AS type, {self.size} AS size, "
            f"CAST(array({', '.join(index_exprs)}) AS array<int>) AS indices, "
            f"CAST(array({', '.join(value_exprs)}) AS array<double>) AS values"
        )
        return encoded_df.select(
            *map(col_by_name, df.columns),
            F.expr(f"struct({struct_fields}) AS features"),
        )

    def _cells(self, df: DataFrame) -> DataFrame:
        """Return each original ``_row`` with the ``index`` and ``entry`` of its non-zero features."""
        numeric_entries = (
            "transform(_numbers, (x, at) -> struct(at AS index, x AS entry))"
        )
        one_hot_entry = f"struct(slot + {len(self.medians)} AS index, 1D AS entry)"
        one_hot_entries = f"transform(array_compact(_slots), slot -> {one_hot_entry})"
        nonzero_entries = f"filter(concat({numeric_entries}, {one_hot_entries}), cell -> cell.entry <> 0) AS _cells"
        encoded_df, numeric_cols, slot_cols = self._encode(df)
        return encoded_df.select(
            F.struct(*map(col_by_name, df.columns)).alias("_row"),
            F.array(*numeric_cols).cast("array<double>").alias("_numbers"),
            F.array(*slot_cols).cast("array<int>").alias("_slots"),
        ).selectExpr("_row", nonzero_entries)

    def _encode(self, df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
        """Add imputed numeric and category index columns; return the result and both name lists.

        Columns missing from ``df`` are treated as all null.
        """

        def col_or_null(name: str) -> Column:
            return col_by_name(name) if name in df.columns else F.lit(None)

        encoded_df, slot_cols = df, []
        for name, mode in self.modes.items():
            position = self.categorical.index(name)
            slot_cols.append(f"_slot_{position}")
            lookup_df = self.vocabulary.filter(F.col("column") == position).select(
                "value", "slot"
            )
            keyed_df = fill_text_nulls(
                encoded_df.withColumn("_category", col_or_null(name)),
                {"_category": mode},
            )
            encoded_df = balanced_join(
                keyed_df,
                lookup_df.toDF("_category", slot_cols[-1]),
                "_category",
                "left",
            )
        # Add the numeric columns last to avoid copying them through the joins.
        numeric_exprs = {
            f"_number_{i}": col_or_null(name) for i, name in enumerate(self.medians)
        }
        fill_values = dict(zip(numeric_exprs, self.medians.values()))
        return (
            fill_numeric_nulls(encoded_df.withColumns(numeric_exprs), fill_values),
            list(numeric_exprs),
            slot_cols,
        )

    def save(self, folder: str) -> None:
        """Save the fitted preprocessor to ``folder``, overwriting any previous version."""
        tables.write_table(self.vocabulary, files.join_path(folder, "vocabulary"))
        params = {
            name: value for name, value in vars(self).items() if name != "vocabulary"
        }
        files.write_json(
            self.vocabulary.sparkSession, files.join_path(folder, "fills.json"), params
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeaturePreprocessor:
        """Load a preprocessor written by :meth:`save`, raising an error if an artifact is missing."""
        params = files.read_json(
            spark, files.join_path(folder, "fills.json"), "the fitted preparation"
        )
        vocabulary_df = tables.read_table(
            spark, files.join_path(folder, "vocabulary"), _VOCABULARY_SCHEMA
        )
        return cls(**params, vocabulary=vocabulary_df)
