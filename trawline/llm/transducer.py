"""Minimal acyclic finite-state transducer (FST) mapping byte strings to their sorted ordinals.

The FST is built in one pass over sorted keys (Daciuk et al., 2000). Keys share prefixes as in a
trie, and equivalent states are merged, so suffixes are shared too. Each arc outputs the number of
keys that sort before those following it, and a key's ordinal is the sum of outputs along its path.
"""

import io
from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trawline.llm.batches import to_utf8_buffers

ABSENT = -1


class Transducer(NamedTuple):
    """An FST with arcs sorted by `state * 256 + byte`. The last state is the start state."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    is_final: np.ndarray

    @classmethod
    def of_sorted(cls, keys: Iterable[bytes]) -> "Transducer":
        """Build a transducer from one or more non-empty keys in strictly ascending order."""
        arcs = []
        targets = []
        outputs = []
        is_final = []
        key_counts = []
        registry = {}
        # States along the previous key, each stored as [is_final, byte, target, byte, target, ...].
        path, previous_key = [[False]], b""

        def register_state(state: list) -> int:
            state_id = registry.setdefault(tuple(state), len(is_final))
            if state_id == len(is_final):
                num_keys = int(state[0])
                for byte, target in zip(state[1::2], state[2::2]):
                    arcs.append(state_id << 8 | byte)
                    targets.append(target)
                    outputs.append(num_keys)
                    num_keys += key_counts[target]
                is_final.append(state[0])
                key_counts.append(num_keys)
            return state_id

        def freeze_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                target = register_state(path.pop())
                path[-1] += previous_key[len(path) - 1], target

        for key in keys:
            if key <= previous_key:
                raise ValueError(
                    "keys must come in strictly rising order, and not be empty"
                )
            freeze_suffix(prefix_length := len(commonprefix([previous_key, key])))
            path.extend([False] for _ in key[prefix_length:])
            path[-1][0], previous_key = True, key
        freeze_suffix(0)
        register_state(path[0])
        return cls(
            np.array(arcs), *np.array([targets, outputs], np.int32), np.array(is_final)
        )

    @classmethod
    def load(cls, serialized: bytes) -> "Transducer":
        """Deserialize a transducer from the output of `dump`."""
        return cls(*np.load(io.BytesIO(serialized)).values())

    def dump(self) -> bytes:
        """Serialize the transducer uncompressed, so the size reflects its memory footprint."""
        buffer = io.BytesIO()
        np.savez(buffer, *self)
        return buffer.getvalue()

    def ordinals(self, keys: pa.Array) -> np.ndarray:
        """Return each key's ordinal, or `ABSENT`. Vectorized across keys, one byte per step."""
        data, offsets = to_utf8_buffers(keys)
        ordinals = np.full(len(keys), ABSENT)
        active = np.flatnonzero(np.diff(offsets))
        positions = offsets[active]
        ends = offsets[active + 1]
        states = np.full(len(active), len(self.is_final) - 1)
        output_sums = np.zeros_like(active)
        while len(active):
            arc_keys = states << 8 | data[positions]
            arc_indices = np.searchsorted(self.arcs, arc_keys).clip(
                max=len(self.arcs) - 1
            )
            has_arc = self.arcs[arc_indices] == arc_keys
            positions = positions + 1
            states = self.targets[arc_indices].astype(np.int64)
            output_sums = output_sums + self.outputs[arc_indices]
            is_accepted = has_arc & (positions == ends) & self.is_final[states]
            ordinals[active[is_accepted]] = output_sums[is_accepted]
            remaining = np.flatnonzero(has_arc & (positions < ends))
            active = active[remaining]
            positions = positions[remaining]
            ends = ends[remaining]
            states = states[remaining]
            output_sums = output_sums[remaining]
        return ordinals
