"""A minimal acyclic finite-state transducer (FST) that maps sorted terms to their ordinals.

The FST is built in a single pass over the terms (Daciuk, Mihov, Watson and Watson, 2000). Each arc
outputs the number of terms skipped by following it, so the outputs along a term's path sum to its
rank in byte order (Lucchesi and Kowaltowski, 1993).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ABSENT = -1

# Every term's path ends with an _END arc, whose label sorts before the 256 byte values.
_END, _LABELS = 0, 257


@dataclass(frozen=True)
class Transducer:
    """An FST stored as a (3, n_arcs) array of sorted (state, label) keys, targets and outputs.

    States are numbered as they are frozen, so the final state is 0 and the start state is last.
    """

    arcs: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Build a transducer from one or more distinct terms in ascending byte order."""
        registry, term_counts, arcs = {(): 0}, [1], []
        # Unfrozen states along the previous term, each a list of its completed (label, target) arcs.
        path, previous = [[]], b""

        def freeze_state(state: tuple) -> int:
            """Assign an id to a finished state, reusing the id of an equivalent state if any."""
            state_id = registry.setdefault(state, len(term_counts))
            if state_id == len(term_counts):
                n_skipped = 0
                for label, target in state:
                    arcs.extend((state_id * _LABELS + label, target, n_skipped))
                    n_skipped += term_counts[target]
                term_counts.append(n_skipped)
            return state_id

        def freeze_suffix(depth: int) -> None:
            for byte in reversed(previous[depth:]):
                target = freeze_state(tuple(path.pop()))
                path[-1].append((byte + 1, target))

        for term in terms:
            if term <= previous and path[-1]:
                raise ValueError(
                    f"Terms must ascend, but {term!r} follows {previous!r}"
                )
            prefix_len = next(
                (i for i, byte in enumerate(previous) if term[i] != byte), len(previous)
            )
            freeze_suffix(prefix_len)
            path += [[] for _ in term[prefix_len:]]
            path[-1].append((_END, 0))
            previous = term
        freeze_suffix(0)
        freeze_state(tuple(path.pop()))
        return cls(np.array(arcs, np.int64).reshape(-1, 3).T.copy())

    @classmethod
    def from_bytes(cls, packed: bytes) -> Transducer:
        """Deserialize the output of :meth:`to_bytes` without copying."""
        return cls(np.frombuffer(packed, "<i8").reshape(3, -1))

    def to_bytes(self) -> bytes:
        """Serialize the arcs for storage in a binary column."""
        return self.arcs.astype("<i8").tobytes()

    @property
    def n_states(self) -> int:
        """The number of states. No two states accept the same set of suffixes."""
        return int(self.arcs[0, -1]) // _LABELS + 1

    def ordinals(self, terms: pa.BinaryArray) -> np.ndarray:
        """Return each term's ordinal, or ABSENT. All terms advance together, one byte per step."""
        keys, targets, outputs = self.arcs
        _, offsets, data = terms.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(terms) + 1, 4 * terms.offset)
        labels = np.append(
            np.frombuffer(data, np.uint8).astype(np.int16) + 1, np.int16(_END)
        )
        result = np.full(len(terms), ABSENT)
        rows = np.arange(len(terms))
        positions = bounds[:-1]
        ends = bounds[1:]
        states = np.full(len(terms), self.n_states - 1)
        totals = np.zeros(len(terms), np.int64)
        while len(rows):
            has_next = positions < ends
            lookup_keys = states * _LABELS + labels[positions] * has_next
            arc_ids = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
            has_arc = keys[arc_ids] == lookup_keys
            totals = totals + outputs[arc_ids]
            accepted = has_arc & ~has_next
            active = np.flatnonzero(has_arc & has_next)
            result[rows[accepted]] = totals[accepted]
            rows = rows[active]
            positions = positions[active] + 1
            ends = ends[active]
            states = targets[arc_ids[active]]
            totals = totals[active]
        return result
