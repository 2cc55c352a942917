"""Executor-side wrapper around ``tokenizers`` that computes token ids and character spans."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from featurefuse.llm.chunks import ChunkEncoder

_CHUNKS_PER_CALL = 256


class TextTokenizer:
    """Encodes texts as ``tokenizers`` does, without padding, truncation or adding special tokens.

    Plain byte-level BPE tokenizers use a fast path that caches encoded chunks. Other tokenizers,
    and texts that contain an added token, fall back to encoding the full text with the library.
    """

    def __init__(self, definition: str) -> None:
        self._is_plain = _is_plain_byte_level(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._chunked = ChunkEncoder(self._encode_chunks)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary uses one character per byte, so token length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 encoded text."""
        return [
            np.array(self._encode(text).ids, np.int32) if ids is None else ids
            for text, ids in zip(texts, self._chunked_ids(texts))
        ]

    def spans(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return a (2, n_tokens) array of start and end offsets per text, in code points.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        return [
            (
                np.array(self._encode(text).offsets, np.int64).reshape(-1, 2).T
                if ids is None
                else self._spans_from_bytes(text, ids)
            )
            for text, ids in zip(texts, self._chunked_ids(texts))
        ]

    def _chunked_ids(self, texts: Sequence[bytes]) -> list[np.ndarray | None]:
        """Encode the texts eligible for the chunked fast path, returning None for the rest."""
        chunkable = [
            self._is_plain and not any(t in text for t in self._added) for text in texts
        ]
        encoded = self._chunked(
            [text if eligible else b"" for text, eligible in zip(texts, chunkable)]
        )
        return [ids if eligible else None for ids, eligible in zip(encoded, chunkable)]

    def _encode(self, text: bytes) -> Encoding:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            ).tolist()
            ids = encoding.ids
            yield from (ids[lo:hi] for lo, hi in zip(bounds, bounds[1:]))

    def _spans_from_bytes(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        cumulative_chars = ((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).cumsum()
        lengths = self._token_bytes[ids]
        ends = lengths.cumsum()
        return np.array(
            [cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]]
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], TextTokenizer]:
    """Broadcast a ``tokenizer.json`` and return a function that loads it once per worker."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _load_tokenizer(definition.value)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> TextTokenizer:
    return TextTokenizer(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the default regex and no extra steps."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
