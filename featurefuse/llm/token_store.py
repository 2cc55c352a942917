"""Compressed token id storage with random access to individual documents.

A token store is a directory containing:

- ``tokens/*.zst``: shards in the seekable Zstandard format. In file name order, they contain the
  token ids of all documents sorted by ``doc_id``, as little-endian uint16 if all ids fit and uint32
  otherwise. Each shard's metadata records that byte width and its document ids and lengths;
- ``documents``: a Parquet table mapping each document to its shard;
- ``shards``: a Parquet table with the starting token offset of each shard, written last.

Executors read and write shards directly, so the directory must be accessible to PyArrow from every
executor: a mounted file system, HDFS or an object store.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurefuse.errors import StorageError
from featurefuse.llm.batches import batch_rows, map_partitions
from featurefuse.llm.seekable import SeekableReader, SeekableWriter
from featurefuse.llm.tables import deduplicate_by_key, text_bytes
from featurefuse.llm.tokenizer import TextTokenizer, broadcast_tokenizer
from featurefuse.runtime import files
from featurefuse.sources.tables import read_table

FRAME_BYTES = 128 * 1024
SHARD_TOKENS = 2**28

_MAX_SHARD_DOCUMENTS = 2**19


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document in full, append ``end_id`` and write the token ids to a new store.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents never span
    shards. Shards are renamed into place only when complete and task retries write identical bytes,
    so losing an executor cannot leave a corrupt shard.

    Null or empty text is stored as just ``end_id``. Rows are deduplicated by ``doc_id``, null ids
    are dropped and other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, store_dir):
        raise StorageError(
            f"Will not write a token store to {store_dir}: it exists already"
        )
    tokens_uri = files.qualify_path(spark, files.join_path(store_dir, "tokens"))
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        documents = _encode_documents(rows, get_tokenizer(), end_id)
        for shard_index, first_doc in enumerate(documents):
            shard = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}.zst"
            remaining_docs = itertools.chain([first_doc], documents)
            lengths = _write_shard(
                tokens_uri, shard, remaining_docs, frame_bytes, shard_tokens
            )
            yield from ((doc_id, shard, length) for doc_id, length in lengths.items())

    texts = (
        deduplicate_by_key(docs).select("doc_id", "text").repartitionByRange("doc_id")
    )
    sorted_df = texts.sortWithinPartitions("doc_id").select("doc_id", text_bytes())
    schema = "doc_id long, shard string, n_tokens long"
    map_partitions(sorted_df, write_partition, schema).write.parquet(
        files.join_path(store_dir, "documents")
    )

    index = read_table(spark, files.join_path(store_dir, "documents"), schema)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    # An unpartitioned window is safe here: there is one row per shard, not per document.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(
        files.join_path(store_dir, "shards")
    )


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``doc_ids_df`` is given, only the frames for its ``doc_id`` values are read; unknown, null
    and duplicate ids add no rows. Token ids are returned as an array or, if ``packed``, as one
    binary value of little-endian 32-bit integers. A corrupt frame fails the job.
    """
    shards = read_table(
        spark, files.join_path(store_dir, "shards"), "shard string, start long"
    )
    tokens_uri = files.qualify_path(spark, files.join_path(store_dir, "tokens"))
    n_partitions = max(1, shards.count())
    if doc_ids_df is None:
        requests = shards.withColumn("doc_ids", F.lit(None).cast("array<long>"))
    else:
        index = read_table(
            spark, files.join_path(store_dir, "documents"), "doc_id long, shard string"
        )
        matched_df = index.join(
            doc_ids_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        requests = shards.join(
            matched_df.groupBy("shard").agg(F.collect_list("doc_id")), "shard"
        )

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_start, doc_ids in rows:
            for doc_id, start, ids in _read_shard(tokens_uri, shard, doc_ids):
                yield doc_id, shard_start + start, len(ids), (
                    ids.tobytes() if packed else ids
                )

    id_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {id_type}"
    return map_partitions(requests.repartition(n_partitions), read_partition, schema)


def _encode_documents(
    rows: Iterator[tuple], tokenizer: TextTokenizer, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    dtype = "<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4"
    for batch in batch_rows(rows):
        doc_ids, texts = zip(*batch)
        for doc_id, ids in zip(doc_ids, tokenizer.ids(texts)):
            yield doc_id, np.append(ids, end_id).astype(dtype)


def _write_shard(
    tokens_uri: str,
    shard: str,
    documents: Iterator[tuple[int, np.ndarray]],
    frame_bytes: int,
    shard_tokens: int,
) -> dict[int, int]:
    """Write documents until the shard is full and return their token counts by ``doc_id``."""
    filesystem, tokens_dir = _resolve_file_system(tokens_uri)
    filesystem.create_dir(tokens_dir)
    temp_path = f"{tokens_dir}/.{uuid.uuid4().hex}.partial"
    lengths = {}
    n_tokens = 0
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        writer = SeekableWriter(sink, frame_bytes)
        for doc_id, ids in documents:
            writer.write(ids.tobytes())
            lengths[doc_id], n_tokens = len(ids), n_tokens + len(ids)
            if n_tokens >= shard_tokens or len(lengths) == _MAX_SHARD_DOCUMENTS:
                break
        writer.finish(
            np.array([ids.itemsize, *lengths, *lengths.values()], "<i8").tobytes()
        )
    filesystem.move(temp_path, f"{tokens_dir}/{shard}")
    return lengths


def _read_shard(
    tokens_uri: str, shard: str, requested_ids: np.ndarray | None
) -> Iterator[tuple[int, int, np.ndarray]]:
    filesystem, tokens_dir = _resolve_file_system(tokens_uri)
    with filesystem.open_input_file(f"{tokens_dir}/{shard}") as source:
        reader = SeekableReader(source, shard)
        metadata = np.frombuffer(reader.metadata(), "<i8")
        width, (doc_ids, lengths) = metadata[0], metadata[1:].reshape(2, -1)
        spans = np.column_stack([doc_ids, lengths.cumsum() - lengths, lengths.cumsum()])
        for doc_id, start, end in (
            spans if requested_ids is None else spans[np.isin(doc_ids, requested_ids)]
        ):
            ids = np.frombuffer(reader.read(start * width, end * width), f"<u{width}")
            yield doc_id, start, ids.astype("<i4")


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
