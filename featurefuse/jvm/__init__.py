"""Wrappers for JVM-only functionality: image codecs, Hadoop file systems and compiled loops.

The Java sources in this package are compiled on first use by Janino, the compiler that Spark ships
for code generation, so no build step or JDK is needed. Janino does not support lambdas or generics.
"""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefuse.runtime import files, scratch

_lock = threading.RLock()
_registered: set[tuple[str, str]] = set()


def decode_image(
    spark: SparkSession, content: Column, upright: bool, band_pixels: int, band: Column
) -> Column:
    """Decode one horizontal ``band`` of a PNG or JPEG, or the whole image if ``band`` is null.

    Returns a struct with the full image's ``orientation``, ``height``, ``width`` and number of
    ``bands`` plus the requested ``pixels``, or an ``error`` if decoding fails.
    """
    return_type = (
        "orientation int, height int, width int, pixels binary, error string, bands int"
    )
    udf_name = _register_udf(spark, "DecodeImage", return_type)
    return F.call_function(udf_name, content, F.lit(upright), F.lit(band_pixels), band)


def read_file(spark: SparkSession, uri: Column) -> Column:
    """Return a file's ``content``, or an ``error`` if it is missing, inaccessible or corrupt."""
    return_type = "content binary, error string"
    return F.call_function(
        _register_udf(spark, "ReadFile", return_type, _get_hadoop_conf(spark)), uri
    )


def list_folders(folders: DataFrame) -> DataFrame:
    """Lazily list the entries of each ``uri``, even hidden or empty ones. A file yields itself."""
    schema = "uri string, is_folder boolean, size long, modified_millis long"
    return _flat_map(folders.select("uri"), "ListFolder", schema)


def find_entry(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Page through a directory listing and return the first path whose name matches a regex."""
    return _new_instance(spark, "ListFolder", _get_hadoop_conf(spark)).find(
        folder, pattern
    )


def scan_quote_states(ranges: DataFrame) -> DataFrame:
    """Compute ``exits`` for each CSV byte range: the final quote state for each initial state."""
    input_df = ranges.select("uri", "start", "end", "number")
    return _flat_map(
        input_df, "CsvRange$Scan", "uri string, number long, exits array<int>"
    )


def split_csv_records(ranges: DataFrame, piece_bytes: int) -> DataFrame:
    """Read the records that follow the line breaks in each byte range, given its quote ``state``.

    Returns them in ``body`` as chunks of about ``piece_bytes``, each with the file's ``header``.
    """
    input_df = ranges.select("uri", "start", "end", "state", "source_path")
    schema = "source_path string, header binary, body binary"
    return _flat_map(input_df, "CsvRange$Cut", schema, piece_bytes)


def csv_lines_format(spark: SparkSession) -> str:
    """Return the name of a data source that writes preformatted lines as ``.csv`` part files.

    The header line is set with the ``header`` option.
    """
    _distribute_jar(spark, "CsvLines")
    # Spark resolves formats via the context class loader, but only sets it on the ADD JAR thread.
    jar_class_loader = spark._jsparkSession.sharedState().jarClassLoader()
    spark._jvm.Thread.currentThread().setContextClassLoader(jar_class_loader)
    return f"{__name__}.CsvLines"


def update_hash(spark: SparkSession, so_far: Column, value: Column) -> Column:
    """Update a running ``xxhash64`` with a string, or with packed floats hashed as an array."""
    return F.call_function(_register_udf(spark, "ExtendHash", "long"), so_far, value)


@contextmanager
def range_counts(
    rows: DataFrame, saplings: DataFrame, *sizes: int
) -> Iterator[DataFrame]:
    """Compute per-partition histograms for the open tree nodes of each row's forest (``team``).

    ``sizes`` are the numbers of labels, candidate features, bins, bits per bin and rows buffered
    per task. ``saplings`` has one row per partial tree and is broadcast until the context exits.
    """
    spark = rows.sparkSession
    node_cols = "features", "cuts", "lefts", "slots", "n_open", "candidates"
    java_trees = saplings.select("team", "tree", *node_cols)._jdf.collectAsList()
    broadcast_trees = spark.sparkContext._jsc.broadcast(java_trees)
    try:
        schema = "tree int, pairs binary, counts binary, size long"
        examples = rows.select("team", "index", "draws", "ranges")
        yield _map_partitions(examples, "CountRanges", schema, broadcast_trees, *sizes)
    finally:
        broadcast_trees.destroy()
        # Release the Java list now; Py4J would otherwise hold it until Python's next GC cycle.
        spark.sparkContext._gateway.detach(java_trees)


def leading_counts(
    counts: DataFrame, weights: bytes, choices: int, bins: int
) -> DataFrame:
    """Merge :func:`range_counts` histograms, keeping those of each node's best candidate feature.

    The input must be sorted by tree. Each output row has a tree's ``pairs``, the best candidate per
    node in ``leaders``, and its ``counts``. If no candidate is clearly best, the ``leaders`` entry
    is -1 and ``rivals`` has the compressed counts of all candidates. These columns all hold 64-bit
    integers. The class ``weights`` are passed as 64-bit floats.
    """
    schema = "tree int, pairs binary, leaders binary, counts binary, rivals binary"
    return _map_partitions(
        counts, "CountRanges$Leaders", schema, weights, choices, bins
    )


def sum_packed_vectors(rows: DataFrame, max_buffered_keys: int) -> DataFrame:
    """Partially aggregate packed float vectors by string ``key`` into ``n_rows`` and ``total``."""
    schema = "key string, n_rows long, total array<double>"
    return _map_partitions(rows, "SumPacked", schema, max_buffered_keys)


def _get_hadoop_conf(spark: SparkSession) -> Any:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.spark.util.SerializableConfiguration(hadoop_conf)


def _register_udf(
    spark: SparkSession, class_name: str, return_type: str, *arguments: Any
) -> str:
    """Register a Java class as a UDF, once per session, and return the UDF's name."""
    session = spark._jsparkSession
    udf_name = f"featurefuse_{class_name.lower()}"
    with _lock:
        if (session.sessionUUID(), udf_name) not in _registered:
            _distribute_jar(spark, class_name)
            data_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_type
            )
            session.udf().register(
                udf_name, _new_instance(spark, class_name, *arguments), data_type
            )
            _registered.add((session.sessionUUID(), udf_name))
    return udf_name


def _flat_map(
    df: DataFrame, class_name: str, schema: str, *arguments: Any
) -> DataFrame:
    """Expand each row lazily with a Java flatMap. A UDF would have to buffer all output rows."""
    spark = df.sparkSession
    sql = df.sparkSession._jvm.org.apache.spark.sql
    _distribute_jar(spark, class_name.partition("$")[0])
    function = _new_instance(spark, class_name, _get_hadoop_conf(spark), *arguments)
    encoder = sql.Encoders.row(sql.types.StructType.fromDDL(schema))
    return DataFrame(df._jdf.flatMap(function, encoder), spark)


def _map_partitions(
    df: DataFrame, class_name: str, schema: str, *arguments: Any
) -> DataFrame:
    spark = df.sparkSession
    sql = df.sparkSession._jvm.org.apache.spark.sql
    _distribute_jar(spark, class_name.partition("$")[0])
    function = _new_instance(spark, class_name, *arguments)
    encoder = sql.Encoders.row(sql.types.StructType.fromDDL(schema))
    return DataFrame(df._jdf.mapPartitions(function, encoder), spark)


def _new_instance(spark: SparkSession, class_name: str, *arguments: Any) -> Any:
    with _lock:
        class_loader, _ = _compile(spark._jvm, class_name.partition("$")[0])
    constructor = class_loader.loadClass(f"{__name__}.{class_name}").getConstructors()[
        0
    ]
    return constructor.newInstance(
        spark._jvm.java.util.ArrayList(list(arguments)).toArray()
    )


def _distribute_jar(spark: SparkSession, source: str) -> None:
    """Distribute a Java source's compiled classes to the executors, once per session."""
    key = spark._jsparkSession.sessionUUID(), source
    with _lock:
        if key not in _registered:
            jar_path = scratch.new_scratch_path(spark, source) + ".jar"
            files.write_bytes(spark, jar_path, _compile(spark._jvm, source)[1])
            spark.sql(f"ADD JAR '{files.uri(spark, jar_path)}'")
            _registered.add(key)


@cache
def _compile(jvm: Any, source: str) -> tuple[Any, bytes]:
    """Compile a Java source file and return its class loader and JAR bytes."""
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__name__).joinpath(f"{source}.java").read_text())
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for name, bytecode in compiler.getBytecodes().items():
            jar.writestr(name.replace(".", "/") + ".class", bytecode)
    return compiler.getClassLoader(), buffer.getvalue()
