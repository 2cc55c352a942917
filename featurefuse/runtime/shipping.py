"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from featurefuse.runtime import files, scratch

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application.

    This is a no-op if the package was imported from an archive, as with ``--py-files``.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE_DIR.is_dir():
            return
        archive_path = scratch.new_scratch_path(spark, "sources") + ".zip"
        files.write_bytes(spark, archive_path, _zip_sources())
        sc.addPyFile(files.uri(spark, archive_path))
        _shipped_applications.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
