"""Speed up byte-level BPE by caching the encoding of distinct text chunks on each worker.

Merges never cross the boundaries of split-pattern matches. Texts are therefore split into chunks
at positions where ``SPLIT_PATTERN`` ends a match regardless of context, so concatenating the token
ids of the chunks gives exactly the token ids of the full text.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurefuse.llm.batches import compute_offsets

# The standard pre-tokenisation pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_REMEMBERED = 600_000
MAX_CACHED_CHUNK_BYTES = 48

_ASCII_LETTERS = string.ascii_letters.encode()
# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f\x20\xc2\xe1\xe2\xe3"


def concat_pieces(pieces: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the pieces at ``indices`` between consecutive ``offsets``. Nulls propagate."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(indices)), b"")


class ChunkEncoder:
    """Wrap an encode function that uses ``SPLIT_PATTERN`` with a cache for short chunks."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids for each UTF-8 text."""
        joined = b"".join(texts)
        offsets = compute_offsets(texts)
        split_points = _find_safe_split_points(joined, offsets).astype(np.int32)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(
            pa.binary(), len(split_points) - 1, buffers
        ).dictionary_encode()
        packed = self._packed_ids(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = concat_pieces(
            pa.array(packed, pa.binary()),
            chunks.indices,
            split_points.searchsorted(offsets),
        )
        return [np.frombuffer(row, np.int32) for row in ids.to_pylist()]

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_REMEMBERED:
            # Frequent chunks tend to be cached early, so evict the newer half.
            while len(self._known) > MAX_REMEMBERED // 2:
                self._known.popitem()
        packed = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([chunks[i].decode() for i in cache_misses])
        ):
            packed[i] = array("i", ids).tobytes()
            if len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES:
                self._known[chunks[i]] = packed[i]
        return packed


def _find_safe_split_points(joined: bytes, offsets: np.ndarray) -> np.ndarray:
    """Find splits between texts, before the space preceding a word, and after ASCII letter runs."""
    data = np.frombuffer(joined, np.uint8)
    is_letter = _byte_mask(joined, _ASCII_LETTERS)
    maybe_whitespace = _byte_mask(joined, _WHITESPACE_LEAD_BYTES)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & ~maybe_whitespace[1:]
    # A trailing space does not precede a word, regardless of how the next text starts.
    is_split[offsets[1:] - 1] = False
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _byte_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )
