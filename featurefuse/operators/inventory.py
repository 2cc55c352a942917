"""File inventory of the photo and recording corpora. No files are decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.functions import paths
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.sources.corpus import (
    AUDIO,
    IMAGE,
    Modality,
    file_size,
    filter_media_files,
)

PREVIEW_IMAGES = 12
PREVIEW_RECORDINGS = 6


def list_media_files(photos: DataFrame, recordings: DataFrame) -> DataFrame:
    """List the media files of both corpora with their member, extension and size."""

    def select_metadata(corpus: DataFrame, modality: Modality) -> DataFrame:
        return filter_media_files(corpus, modality).select(
            F.lit(modality.name).alias("modality"),
            "source_path",
            MEMBER_ID_COLUMN,
            paths.extension(F.col("source_path")).alias("extension"),
            file_size(corpus),
        )

    return select_metadata(photos, IMAGE).union(select_metadata(recordings, AUDIO))


def count_files(media_files: DataFrame) -> DataFrame:
    """Count the files from :func:`list_media_files` per member, per modality and in total."""
    member_counts = media_files.groupBy("modality", MEMBER_ID_COLUMN).agg(
        F.count("*").alias("n_files")
    )
    n_files = F.zeroifnull(F.sum("n_files")).alias("n_files")
    levels = [
        member_counts.select(F.lit("member").alias("level"), "*"),
        member_counts.groupBy("modality").agg(
            n_files, F.lit("modality").alias("level")
        ),
        member_counts.agg(n_files, F.lit("total").alias("level")),
    ]
    return levels[0].unionByName(levels[1], True).unionByName(levels[2], True)


def select_first_files(corpus: DataFrame, modality: Modality, count: int) -> DataFrame:
    """Select the first ``count`` files in path order, numbered from 1."""
    first_files = (
        filter_media_files(corpus, modality)
        .select("source_path")
        .orderBy("source_path")
        .limit(count)
    )
    sorted_paths = first_files.agg(
        F.sort_array(F.collect_list("source_path")).alias("paths")
    )
    path = F.col("source_path")
    return sorted_paths.select(
        F.posexplode("paths").alias("index", "source_path")
    ).select(
        F.lit(modality.name).alias("modality"),
        (F.col("index") + 1).alias("position"),
        path,
        paths.parent_folder(path).alias(MEMBER_ID_COLUMN),
        paths.file_name(path).alias("file_name"),
    )


def select_preview_files(photos: DataFrame, recordings: DataFrame) -> DataFrame:
    """Select the sample photos and recordings for a report."""
    images = select_first_files(photos, IMAGE, PREVIEW_IMAGES)
    return images.union(select_first_files(recordings, AUDIO, PREVIEW_RECORDINGS))


def enrolment_coverage(media_files: DataFrame, merge_coverage: DataFrame) -> DataFrame:
    """Report whether each member folder has photos, recordings and merged customer rows."""
    file_counts = media_files.groupBy(MEMBER_ID_COLUMN).agg(
        *[
            F.count_if(F.col("modality") == m.name).alias(f"{m.name}_files")
            for m in (IMAGE, AUDIO)
        ]
    )
    customers = merge_coverage.select(MEMBER_ID_COLUMN, "merged_rows")
    counts = file_counts.join(customers, MEMBER_ID_COLUMN, "left").fillna(
        0, "merged_rows"
    )
    return counts.withColumn(
        "complete", F.least("image_files", "audio_files", "merged_rows") > 0
    )
