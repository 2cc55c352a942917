"""Byte-level BPE tokenisation from a merge-rank file, backed by sentencepiece.

No training is involved. Each byte is mapped to a unique character, and each token becomes a piece
made of those characters, scored by its negative rank. The pieces are serialised as a sentencepiece
BPE model with normalisation disabled, so merging by highest score equals merging by lowest rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from featurefuse.errors import DataError
from featurefuse.llm.batches import with_arrow_columns
from featurefuse.llm.chunks import SPLIT_PATTERN, ChunkEncoder, concat_pieces
from featurefuse.llm.tables import repartition_if_small, text_bytes

# Map bytes to U+0100..U+01FF, a range with no whitespace or sentencepiece special characters.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the round-tripped ``decoded`` bytes if ``decode``.

    The rank file has one base64 token and its rank per line, and is only read on the driver. Each
    match of ``pattern`` is encoded independently, with no special tokens. Null or empty texts
    produce no ids, and long texts are not truncated. Ties between merges go to the leftmost.

    Returns one row per input row, including duplicates and rows without an id; empty input gives
    empty output. Existing columns are preserved unless an output column has the same name.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> list:
        codec = _get_codec(ranks_broadcast.value, pattern)
        ids = pa.array(codec.encode(texts.to_pylist()), pa.list_(pa.int32()))
        return [ids, ids.value_lengths(), *([codec.decode(ids)] if decode else [])]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if decode else ""
    )
    return with_arrow_columns(
        repartition_if_small(docs), [text_bytes()], encode_batch, schema
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, treating a null list as empty.

    The result is null if any id is null or out of vocabulary. Returns one row per input row,
    including duplicates; empty input gives empty output. Existing columns are preserved, except
    that an existing ``decoded`` column is overwritten.
    """
    ranks_broadcast = encoded.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )
    return with_arrow_columns(
        encoded,
        [F.col("token_ids")],
        lambda ids: [_get_codec(ranks_broadcast.value, SPLIT_PATTERN).decode(ids)],
        "decoded binary",
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. All 256 single-byte tokens are required."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise DataError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return {token: rank for token, rank in ranks.items() if token}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece ModelProto with the tokens in input order, then ``<unk>``."""
    # Field numbers and constants come from the public sentencepiece_model.proto.
    pieces = [
        _encode_proto_field(1, _to_piece(token))
        + _encode_proto_field(2, -float(ranks[token]))
        for token in ranks
    ]
    unknown_piece = _encode_proto_field(1, "<unk>") + _encode_proto_field(3, 2)
    bpe_model_type = _encode_proto_field(3, 2)
    no_dummy_prefix = _encode_proto_field(3, 0)
    keep_spaces = _encode_proto_field(4, 0)
    no_space_escape = _encode_proto_field(5, 0)
    normalizer = (
        _encode_proto_field(1, "identity")
        + no_dummy_prefix
        + keep_spaces
        + no_space_escape
    )
    vocabulary = b"".join(
        _encode_proto_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        vocabulary
        + _encode_proto_field(2, bpe_model_type)
        + _encode_proto_field(3, normalizer)
    )


class BpeCodec:
    """Worker-side BPE encoder and decoder for a single vocabulary."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._rank_of_piece = list(ranks.values())
        # This regex engine classifies the same code points as letters and numbers as tiktoken.
        self._split = Split(Regex(pattern), "removed", invert=True)
        self._processor = SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._chunked = ChunkEncoder(self._encode) if pattern == SPLIT_PATTERN else None
        tokens = [None] * (max(self._rank_of_piece) + 1)
        for piece_id, rank in enumerate(self._rank_of_piece):
            tokens[rank] = _from_piece(self._processor.id_to_piece(piece_id))
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: list[bytes]) -> list:
        """Return the token ids for each UTF-8 text."""
        if self._chunked:
            return self._chunked(texts)
        return list(self._encode([text.decode() for text in texts]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        end_offsets = ids.value_lengths().fill_null(0).to_numpy().cumsum()
        return concat_pieces(self._tokens, indices, np.append(0, end_offsets))

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            ids = []
            for match, _ in self._split.pre_tokenize_str(text):
                pre_token = match.encode()
                # A pre-token found in the vocabulary is one token, even if no merges produce it.
                if pre_token in self._ranks:
                    ids.append(self._ranks[pre_token])
                else:
                    piece_ids = self._processor.encode(_to_piece(pre_token))
                    ids += [self._rank_of_piece[piece_id] for piece_id in piece_ids]
            yield ids


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, pattern: str) -> BpeCodec:
    return BpeCodec(parse_ranks(rank_file), pattern)


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _from_piece(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _encode_proto_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
