"""The token store round-trips token ids in doc_id order and supports random access by document."""

import io
import random
import struct
import zlib

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from featurefuse.errors import DataError, MissingInputError, StorageError
from featurefuse.llm import queries, recipe
from featurefuse.llm.seekable import SeekableReader, SeekableWriter
from featurefuse.llm.token_store import (
    _write_shard,
    read_token_store,
    write_token_store,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_words

TEXTS = [" ".join(random_words(random.Random(seed), seed % 40)) for seed in range(120)]


def tokenize_sequentially(tokenizer_path, texts, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    rows = []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        rows.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return rows


def test_seek_table_follows_zstd_seekable_format():
    sink, data = io.BytesIO(), bytes(range(250))
    writer = SeekableWriter(sink, frame_bytes=100)
    writer.write(data)
    writer.finish(b"note")
    content = sink.getvalue()
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", content[-65:-57]) == (0x184D2A5E, 57)
    compressed_sizes, raw_sizes, checksums = zip(
        *struct.iter_unpack("<III", content[-57:-9])
    )
    assert (sum(compressed_sizes), raw_sizes) == (len(content) - 65, (100, 100, 50, 0))
    assert (
        zstandard.decompress(content[compressed_sizes[0] : sum(compressed_sizes[:2])])
        == data[100:200]
    )
    assert checksums[1] == xxhash.xxh64_intdigest(data[100:200]) % 2**32

    reader = SeekableReader(sink, "file")
    assert (reader.metadata(), reader.read(95, 205)) == (b"note", data[95:205])
    with pytest.raises(DataError, match="seek table"):
        SeekableReader(io.BytesIO(content[:-1]), "file")


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_sorted_by_name_contain_all_token_ids(
    spark, documents, tokenizer_path, tmp_path, no_coalescing, end_id, id_type
):
    store_dir = tmp_path / "a store"
    write_token_store(
        documents(TEXTS), str(store_dir), tokenizer_path, end_id, 300, shard_tokens=900
    )
    expected = tokenize_sequentially(tokenizer_path, dict(enumerate(TEXTS)), end_id)
    assert_rows_equal(read_token_store(spark, str(store_dir)), expected)

    shards = [path.read_bytes() for path in sorted((store_dir / "tokens").iterdir())]
    reader = zstandard.ZstdDecompressor().stream_reader(
        b"".join(shards), read_across_frames=True
    )
    assert len(shards) > 8
    assert np.frombuffer(reader.read(), id_type).tolist() == [
        n for row in expected for n in row[3]
    ]


def test_reads_only_frames_of_requested_documents(
    spark, table, documents, tokenizer_path, tmp_path
):
    store_dir = tmp_path / "store"
    write_token_store(
        documents(TEXTS), str(store_dir), tokenizer_path, end_id=2, frame_bytes=200
    )
    # Corrupt the first frame so that any read of it fails.
    shard = min((store_dir / "tokens").iterdir())
    content = bytearray(shard.read_bytes())
    content[40] ^= 1
    shard.write_bytes(content)

    doc_ids_df = table("doc_id long", [(25,), (25,), (119,), (500,), (None,)])
    expected = tokenize_sequentially(tokenizer_path, dict(enumerate(TEXTS)))
    assert_rows_equal(
        read_token_store(spark, str(store_dir), doc_ids_df),
        [expected[25], expected[119]],
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_token_store(spark, str(store_dir)).collect()


def test_interrupted_write_leaves_no_partial_shard(tmp_path):
    rows = [(doc_id, np.arange(doc_id, dtype="<u2")) for doc_id in range(1, 200)]
    shard = tmp_path / "0.zst"

    def write(records):
        return _write_shard(f"file:{tmp_path}", shard.name, records, 100, 10**6)

    def interrupted_rows():
        yield from rows[:150]
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write(interrupted_rows())
    assert not shard.exists()

    lengths = write(iter(rows))
    expected_bytes = shard.read_bytes()
    with pytest.raises(InterruptedError):
        write(interrupted_rows())
    assert shard.read_bytes() == expected_bytes
    assert (write(iter(rows)), shard.read_bytes()) == (lengths, expected_bytes)


def test_edge_case_rows_are_deduplicated_by_doc_id(
    spark, odd_documents, tokenizer_path, tmp_path
):
    write_token_store(odd_documents, str(tmp_path / "store"), tokenizer_path, end_id=2)
    stored_df = read_token_store(spark, str(tmp_path / "store"))
    assert_rows_equal(stored_df, tokenize_sequentially(tokenizer_path, EDGE_CASE_TEXTS))


def test_empty_missing_and_existing_stores(
    spark, no_documents, tokenizer_path, tmp_path
):
    with pytest.raises(MissingInputError):
        read_token_store(spark, str(tmp_path / "store"))
    write_token_store(no_documents, str(tmp_path / "store"), tokenizer_path, end_id=2)
    assert read_token_store(spark, str(tmp_path / "store")).isEmpty()
    with pytest.raises(StorageError, match="exists"):
        write_token_store(
            no_documents, str(tmp_path / "store"), tokenizer_path, end_id=2
        )


def test_round_trip_query_returns_token_checksums(spark, tiny_dir, tokenizer_path):
    texts = dict(
        collect_rows(recipe.read_documents(spark, tiny_dir).select("doc_id", "text"))
    )
    reference_rows = tokenize_sequentially(tokenizer_path, texts)
    expected = [
        (*index_entry, zlib.crc32(np.array(ids, "<u4")))
        for *index_entry, ids in reference_rows
    ]
    assert_rows_equal(queries.token_store_round_trip(spark, tiny_dir), expected)
