"""Incrementally refresh the voice feature store, processing only new and modified recordings.

Rows are bucketed by a hash of their path, and a run rewrites only the buckets that changed. Each
bucket has two partitions (slots). A run writes to the inactive slots and then publishes the list of
active slots, so an interrupted run has no visible effect and is safe to retry. The inactive slot
retains the bucket's previous state, including rows of deleted files, until the bucket next changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefuse.errors import MissingInputError
from featurefuse.operators import audio
from featurefuse.operators.roles import MEMBER_ID_COLUMN
from featurefuse.runtime import files, versions
from featurefuse.runtime.scratch import temporary_tables
from featurefuse.sources import tables
from featurefuse.sources.corpus import AUDIO, select_decoder_input, require_media

DEFAULT_NUM_BUCKETS = 16

_METADATA_COLUMNS = (MEMBER_ID_COLUMN, "source_path", "modified_at", "loaded_in")


def get_last_run_number(spark: SparkSession, store_path: str) -> int:
    """Return the number of the last run that changed the store, or 0 if there was none."""
    return versions.read_current_version(spark, store_path)["version"]


def read_store(spark: SparkSession, store_path: str) -> tables.ValidationResult:
    """Return the current feature rows and undecodable files."""
    state = versions.read_current_version(spark, store_path)
    if not state["version"]:
        raise MissingInputError(f"Cannot find a voice feature store at {store_path}")
    return tables.split_rejects(
        _read_slots(spark, store_path, state, state["slots"]), _METADATA_COLUMNS
    )


def refresh_audio_features(
    recordings: DataFrame,
    store_path: str,
    modified_before: str | None = None,
    decoder: audio.Decoder | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> tables.ValidationResult:
    """Sync the store with the corpus. ``loaded_in`` holds the number of the run that loaded each row.

    Changes are detected by path and ``modified_at``. Files modified at or after
    ``modified_before`` (UTC) may still be uploading and are deferred to a later run. The first run
    fixes the number of ``buckets``, which should exceed the typical number of changes per run.
    """
    spark = recordings.sparkSession
    state = {"buckets": buckets, "slots": []} | versions.read_current_version(
        spark, store_path
    )
    versioned_df = require_media(recordings, AUDIO).withColumn(
        "loaded_in", F.lit(state["version"] + 1)
    )
    corpus_df = select_decoder_input(versioned_df, *_METADATA_COLUMNS)
    cutoff = F.lit(modified_before).cast("timestamp_ntz")
    is_before_cutoff = cutoff.isNull() | (F.col("modified_at") < cutoff)
    if not state["version"]:
        _commit(
            audio.extract_augmented_features(
                corpus_df.filter(is_before_cutoff), decoder=decoder
            ),
            store_path,
            state,
            [],
        )
        return read_store(spark, store_path)

    stored_df = _read_slots(spark, store_path, state, state["slots"])
    stored_files_df = stored_df.select(
        "source_path", F.col("modified_at").alias("stored_at")
    ).distinct()
    joined_df = corpus_df.select("source_path", "modified_at").join(
        stored_files_df, "source_path", "full"
    )
    is_changed = F.isnull("modified_at") | (
        is_before_cutoff & ~F.equal_null("modified_at", "stored_at")
    )
    with temporary_tables(spark) as materialize:
        changes_df = materialize(joined_df.filter(is_changed))
        min_modified_at = F.min("modified_at").cast("string")
        changed_buckets, since = changes_df.agg(
            F.collect_set(_bucket_id(state)), min_modified_at
        ).first()
        if changed_buckets:
            # The timestamp filter is pushed down to the scan, which skips most unchanged content.
            recent_df = corpus_df.filter(
                F.col("modified_at") >= F.lit(since).cast("timestamp_ntz")
            )
            pending_df = recent_df.join(changes_df, "source_path", "semi")
            stale_slots = [
                slot for slot in state["slots"] if slot // 2 in changed_buckets
            ]
            unchanged_df = _read_slots(spark, store_path, state, stale_slots).join(
                changes_df, "source_path", "anti"
            )
            refreshed_df = audio.extract_augmented_features(
                pending_df, decoder=decoder
            ).unionByName(unchanged_df)
            _commit(refreshed_df, store_path, state, stale_slots)
    return read_store(spark, store_path)


def _bucket_id(state: dict) -> Column:
    return F.pmod(F.hash("source_path"), F.lit(state["buckets"]))


def _read_slots(
    spark: SparkSession, store_path: str, state: dict, slots: list[int]
) -> DataFrame:
    partition_paths = [
        files.join_path(store_path, "rows", f"slot={slot}") for slot in slots
    ]
    return spark.read.schema(StructType.fromJson(state["schema"])).parquet(
        *partition_paths
    )


def _commit(
    df: DataFrame, store_path: str, state: dict, stale_slots: list[int]
) -> None:
    """Write ``df`` and publish it in place of ``stale_slots``. Bucket b uses slots 2b and 2b + 1."""
    base_slot = 2 * _bucket_id(state)
    slotted_df = df.withColumn(
        "slot", base_slot + base_slot.isin(stale_slots).cast("int")
    )
    observation = Observation()
    writer = slotted_df.observe(
        observation, F.collect_set("slot").alias("slots")
    ).write.partitionBy("slot")
    overwrite_writer = writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    overwrite_writer.parquet(files.join_path(store_path, "rows"))
    active_slots = sorted(
        set(state["slots"]).difference(stale_slots).union(observation.get["slots"])
    )
    metadata = {
        "buckets": state["buckets"],
        "slots": active_slots,
        "schema": df.schema.jsonValue(),
    }
    versions.publish_version(
        df.sparkSession, store_path, state["version"] + 1, **metadata
    )
