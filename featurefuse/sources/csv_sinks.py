"""CSV writers and readers that round-trip data unchanged."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse import jvm
from featurefuse.errors import SchemaError
from featurefuse.functions.delimited import leading_fields, split_fields
from featurefuse.runtime import files
from featurefuse.runtime.shipping import ship_package
from featurefuse.sources import csv_ranges, tables

# Header of an exported face feature table: the label columns, then <prefix><index> per feature.
LABEL_COLUMNS = ("member_id", "source_path", "augmentation")
FEATURE_PREFIX = "img_f_"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_RECORDS_PER_BATCH = 16


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with headers, overwriting any previous output, and return the rows read back."""
    options = {**_CSV_OPTIONS, "header": "true", "lineSep": "\n"}
    tables.safe_overwrite_writer(df, path).options(**options).csv(path)
    return df.sparkSession.read.options(**options).csv(path, df.schema, multiLine=True)


def write_wide_csv(
    features_df: DataFrame, path: str, num_features: int, compress: bool = False
) -> None:
    """Write a feature table as CSV with one column per vector element.

    Each line is built as a single string, because planning thousands of columns costs Spark more
    than writing them. Executors commit the part files under their final names. With ``compress``
    they write Zstandard files (``.csv.zst``), and no uncompressed text is written to disk.
    """
    header = ",".join(
        [*LABEL_COLUMNS, *(f"{FEATURE_PREFIX}{index}" for index in range(num_features))]
    )
    labels_csv = F.to_csv(F.struct(*LABEL_COLUMNS), _CSV_OPTIONS)
    features_csv = F.array_join(F.col("features").cast("array<string>"), ",", "")
    lines_df = features_df.select(
        F.concat(labels_csv, F.lit(","), features_csv).alias("line")
    )
    output_format = jvm.csv_lines_format(features_df.sparkSession)
    writer = tables.safe_overwrite_writer(lines_df, path)
    writer.save(path, output_format, header=header, lineSep="\n", zstandard=compress)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_wide_csv` output into the label columns and a ``features`` array."""
    files.require_exists(spark, path, "an exported feature table")
    header_prefix = ",".join([*LABEL_COLUMNS, FEATURE_PREFIX])
    header = spark.read.text(path).first()
    if not (header and header.value.startswith(header_prefix)):
        raise SchemaError(f"The header at {path} does not start with {header_prefix}0")
    lines_df = csv_ranges.read_pieces(
        csv_ranges.list_csv_files(spark, path), piece_bytes=1
    )
    line = F.col("line")
    trimmed = F.rtrim(F.col("body").cast("string"), F.lit("\r\n"))
    records_df = lines_df.select(trimmed.alias("line")).filter(line != "")
    split_df = records_df.withColumn(
        "labels", leading_fields(line, len(LABEL_COLUMNS))
    ).select(
        split_fields(F.col("labels")).alias("labels"),
        F.substr(line, F.length("labels") + 2).alias("numbers"),
    )
    ship_package(spark)
    schema = "labels array<string>, numbers string, features array<float>"
    fallback_features = F.split("numbers", ",").try_cast("array<float>")
    return split_df.mapInArrow(_parse_feature_batches, schema).select(
        *[
            F.get("labels", index).alias(name)
            for index, name in enumerate(LABEL_COLUMNS)
        ],
        F.coalesce("features", fallback_features).alias("features"),
    )


def _parse_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse ``features`` with Arrow. Chunks that fail keep their raw text for Spark to cast."""
    features_type = pa.list_(pa.float32())

    def parse_floats(text: pa.Array) -> pa.Array:
        try:
            return pc.split_pattern(text, ",").cast(features_type)
        except pa.ArrowInvalid:
            return pa.nulls(len(text), features_type)

    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            chunk = batch[start : start + _RECORDS_PER_BATCH]
            features = parse_floats(chunk["numbers"])
            text = (
                chunk["numbers"]
                if features.null_count
                else pa.nulls(len(chunk), pa.string())
            )
            yield pa.record_batch(
                {"labels": chunk["labels"], "numbers": text, "features": features}
            )
