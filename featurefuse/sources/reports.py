"""Read and write metric reports: JSON objects that map model names to their metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.runtime.scratch import materialize
from featurefuse.sources import tables

# Metrics reported for each model.
METRICS = ("accuracy", "f1_weighted", "loss")

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_REPORTS_SCHEMA = (
    f"array<map<string, struct<{', '.join(f'{name}: variant' for name in METRICS)}>>>"
)


def parse_reports(reports_df: DataFrame) -> tables.ValidationResult:
    """Parse report files into one row per file and model, rejecting malformed files.

    Missing, NaN and non-numeric metrics become null. For duplicate keys, the last value wins.
    """
    # Spark ignores trailing content after a JSON value. To detect it, wrap the report in an array
    # and append a sentinel that the report cannot contain (its own hash). The sentinel is the
    # second element only if the report is exactly one JSON value.
    content = F.col("content").cast("string")
    sentinel = F.sha2(content, 256)
    wrapped_json = F.concat(
        F.lit("["), content, F.lit(',{"'), sentinel, F.lit('":{}}]')
    )
    values = F.explode(
        F.array(F.from_json(wrapped_json, _REPORTS_SCHEMA, _JSON_OPTIONS))
    )
    parsed_df = reports_df.withColumn("values", values).withColumn(
        "report", F.get("values", 0)
    )
    is_single_value = F.map_contains_key(F.get("values", 1), sentinel)
    all_objects = F.forall(F.map_values("report"), F.isnotnull)
    is_valid = (is_single_value & all_objects).eqNullSafe(True)

    model_names = F.when(
        F.isnull(tables.ERROR_COLUMN), F.array_distinct(F.map_keys("report"))
    )
    metric_cols = [
        _variant_to_double(F.col("metrics")[name]).alias(name) for name in METRICS
    ]
    metrics_df = (
        parsed_df.withColumn(
            tables.ERROR_COLUMN,
            F.when(~is_valid, "not a JSON object of metric objects"),
        )
        .withColumn("model", F.explode_outer(model_names))
        .withColumn("metrics", _get_last_map_value(F.col("report"), F.col("model")))
        .select("source_path", "model", *metric_cols, tables.ERROR_COLUMN)
    )
    accepted_df, rejected_df = tables.split_rejects(
        materialize(metrics_df, "reports"), ["source_path"]
    )
    return tables.ValidationResult(
        accepted_df.filter(F.isnotnull("model")), rejected_df
    )


def _get_last_map_value(map_col: Column, key: Column) -> Column:
    keys = F.map_keys(map_col)
    position_from_end = F.array_position(F.reverse(keys), key).cast("int")
    return F.get(F.map_values(map_col), F.size(keys) - position_from_end)


def _variant_to_double(value: Column) -> Column:
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, F.nanvl(value.try_cast("double"), F.lit(None)))


def write_reports(metrics_df: DataFrame, path: str) -> None:
    """Write one JSON line per run, with its ``source_path`` and the report as ``content``."""
    entries = F.sort_array(F.collect_list(F.struct("model", F.struct(*METRICS))))
    reports_df = metrics_df.groupBy("source_path").agg(
        F.map_from_entries(entries).alias("content")
    )
    tables.safe_overwrite_writer(reports_df, path).json(path, ignoreNullFields=False)


def read_written_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_reports` as a table of report files."""
    return spark.read.json(path, "source_path string, content string")
