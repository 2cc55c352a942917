"""Queries over file collections: CSV exports, metric reports and media corpus listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.operators import inventory
from featurefuse.plans import diagnostics
from featurefuse.runtime.concurrency import run_concurrently
from featurefuse.runtime.scratch import new_scratch_path
from featurefuse.sources import csv_exports, schemas
from featurefuse.sources.corpus import AUDIO, IMAGE, require_media
from featurefuse.sources.tables import ERROR_COLUMN, load


def load_corpora(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the enrolment photos and recordings from ``data_dir``."""
    return load(spark, data_dir, "face_files"), load(spark, data_dir, "voice_files")


def captures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the face and voice sign-in captures from ``data_dir``."""
    return load(spark, data_dir, "face_captures"), load(
        spark, data_dir, "voice_captures"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase exports into a typed table, quarantining bad records."""
    records = csv_exports.exports_under(
        load(spark, data_dir, "csv_files"), "raw/transactions/"
    )
    typed_df = csv_exports.read_typed(
        records, schemas.PURCHASES_SCHEMA, new_scratch_path(spark, "quarantine")
    )
    return typed_df.withColumnRenamed(csv_exports.EXPORT_PATH, "source_path")


_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
TYPED_PURCHASE_EXPORTS_SQL = f"""
WITH split AS (
    SELECT source_path, [
        [
            if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
        IF line != ''
    ] AS lines
    FROM csv_files WHERE starts_with(source_path, 'raw/transactions/')
), records AS (
    SELECT source_path, lines[1] AS header, unnest(lines[2:]) AS fields FROM split
), named AS (
    SELECT source_path, map(header, list_resize(
        [if(field IN {csv_exports.MISSING_TOKENS}, NULL, field) FOR field IN fields], len(header)
    )) AS cell
    FROM records WHERE len(fields) <= len(header)
)
SELECT source_path,
    TRY_CAST(cell['customer_id_legacy'] AS BIGINT) AS customer_id_legacy,
    TRY_CAST(cell['transaction_id'] AS BIGINT) AS transaction_id,
    TRY_CAST(cell['purchase_amount'] AS BIGINT) AS purchase_amount,
    cell['purchase_date'] AS purchase_date, cell['product_category'] AS product_category,
    TRY_CAST(cell['customer_rating'] AS DOUBLE) AS customer_rating
FROM named
WHERE (cell['customer_rating'] IS NULL OR isfinite(customer_rating)) AND 0 = len([
    whole FOR whole IN [cell['customer_id_legacy'], cell['transaction_id'], cell['purchase_amount']]
    IF TRY_CAST(regexp_extract(whole, '^ *[+-]?[0-9]+ *$') AS BIGINT) IS NULL AND whole IS NOT NULL
])
"""


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected CSV records with their source file, raw text and rejection reason."""
    exports = load(spark, data_dir, "csv_files")

    def get_rejected_records(path_prefix: str, schema: str) -> DataFrame:
        matching_exports = exports.filter(F.col("source_path").startswith(path_prefix))
        return csv_exports.parse(
            csv_exports.records_of_texts(matching_exports), schema
        ).rejected

    rejected_profiles, rejected_purchases = run_concurrently(
        spark,
        lambda: get_rejected_records("raw/profiles/", schemas.PROFILES_SCHEMA),
        lambda: get_rejected_records("raw/transactions/", schemas.PURCHASES_SCHEMA),
    )
    return rejected_profiles.union(rejected_purchases).select(
        F.col(csv_exports.EXPORT_PATH).alias("source_path"),
        F.col(csv_exports.RAW_RECORD).alias("record"),
        F.col(ERROR_COLUMN).alias("reason"),
        "column_name",
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per export file to detect schema drift between files."""
    records = csv_exports.records_of_texts(load(spark, data_dir, "csv_files"))
    return csv_exports.infer_types(records).withColumnRenamed(
        csv_exports.EXPORT_PATH, "source_path"
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON metric reports to one row per run and model, and write cleaned copies."""
    output_path = new_scratch_path(spark, "reports")
    return diagnostics.collect_reports(
        load(spark, data_dir, "metric_files"), output_path
    )


METRICS_REPORT_SQL = """
WITH models AS (
    SELECT source_path, content, unnest(json_keys(if(json_valid(content), content, '{}'))) AS model
    FROM metric_files
)
SELECT source_path, model,
       nullif((content -> model ->> 'accuracy')::DOUBLE, 'NaN'::DOUBLE) AS accuracy,
       nullif((content -> model ->> 'f1_weighted')::DOUBLE, 'NaN'::DOUBLE) AS f1_weighted,
       nullif((content -> model ->> 'loss')::DOUBLE, 'NaN'::DOUBLE) AS loss
FROM models
"""


def media_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the media files in both corpora, taking the member ID from each parent directory."""
    photos, recordings = load_corpora(spark, data_dir)
    run_concurrently(
        spark,
        lambda: require_media(photos, IMAGE),
        lambda: require_media(recordings, AUDIO),
    )
    return inventory.list_media_files(photos, recordings)


MEDIA_SCAN_SQL = r"""
SELECT modality, source_path, regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS member_id,
       lower(regexp_extract(source_path, '\.([^./]*)$', 1)) AS extension,
       octet_length(content) AS n_bytes
FROM (SELECT 'image' AS modality, * FROM face_files UNION ALL SELECT 'audio', * FROM voice_files)
WHERE if(modality = 'image', extension IN ('jpg', 'jpeg', 'png'),
         extension IN ('wav', 'mp3', 'flac', 'ogg'))
"""


def unreadable_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every enrolment photo and recording that cannot be decoded, with the reason."""
    return diagnostics.find_unreadable_media(*load_corpora(spark, data_dir))


def media_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the media files per member, per modality and in total."""
    return inventory.count_files(
        inventory.list_media_files(*load_corpora(spark, data_dir))
    )


MEDIA_INVENTORY_SQL = f"""
SELECT CASE grouping(modality, member_id) WHEN 0 THEN 'member' WHEN 1 THEN 'modality'
            ELSE 'total' END AS level,
       modality, member_id, count(*) AS n_files
FROM ({MEDIA_SCAN_SQL}) GROUP BY ROLLUP (modality, member_id)
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first 12 photos and 6 recordings by path as a report's preview files."""
    return inventory.select_preview_files(*load_corpora(spark, data_dir))


PREVIEW_ROWS_SQL = f"""
SELECT modality, row_number() OVER (PARTITION BY modality ORDER BY source_path)::INT AS position,
       source_path, member_id, split_part(source_path, '/', -1) AS file_name
FROM ({MEDIA_SCAN_SQL}) QUALIFY position <= if(modality = 'image', 12, 6)
"""
