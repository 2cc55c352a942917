"""Version pointers for outputs that must stay readable while they are being replaced.

New data is staged next to the current version and then published. Version records alternate
between two files, so a crash at any point leaves the last complete record in effect.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import SparkSession

from featurefuse.errors import MissingInputError
from featurefuse.runtime import files


def read_current_version(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the latest version record in a folder. Its ``version`` is 0 if none was published."""
    records = [{"version": 0}]
    for slot in (0, 1):
        with suppress(MissingInputError):
            records.append(
                files.read_json(spark, _version_record_path(folder, slot), "a version")
            )
    return max(records, key=lambda record: record["version"])


def publish_version(
    spark: SparkSession, folder: str, version: int, **metadata: Any
) -> None:
    """Mark ``version`` as current. It must directly follow the current version."""
    files.write_json(
        spark, _version_record_path(folder, version), {"version": version, **metadata}
    )


@contextmanager
def staged_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path under ``folder`` and publish it if the block succeeds.

    Previous versions are retained for jobs that are still reading them.
    """
    version = read_current_version(spark, folder)["version"] + 1
    name = f"v{version}-{uuid.uuid4().hex[:8]}"
    yield files.join_path(folder, name)
    publish_version(spark, folder, version, name=name)


def resolve_published_path(spark: SparkSession, folder: str) -> str:
    """Return the latest path published by :func:`staged_version`, or ``folder`` if unversioned."""
    name = read_current_version(spark, folder).get("name")
    return files.join_path(folder, name) if name else folder


def _version_record_path(folder: str, version: int) -> str:
    return files.join_path(folder, f"version-{version % 2}.json")
