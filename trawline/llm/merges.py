"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array. Each iteration merges the lowest-ranked pair
in every word, looks up the resulting pairs by binary search over the sorted pair keys, and removes
finished words from the working arrays.
"""

import numpy as np

from trawline.llm.batches import filter_offsets

_NO_PAIR = np.iinfo(np.int32).max


class MergeRules:
    """BPE merge rules, given as (left id, right id, merged id) rows in rank order.

    `reach` must be at least the number of symbols in the longest token.
    """

    def __init__(self, rules: np.ndarray, reach: int) -> None:
        left, right, merged = rules.T
        # Reverse so that the last rule takes precedence when a pair is duplicated.
        keys, reversed_indices = np.unique(
            _pair_keys(left, right)[::-1], return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(len(rules) - 1 - reversed_indices, _NO_PAIR).astype(
            np.int32
        )
        self._merged = merged.astype(np.int32)
        self._reach = reach
        ranks = np.arange(len(rules))
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merged, ranks)
        self._ranks_only_rise = bool(
            np.all(np.maximum(creation_ranks[left], creation_ranks[right]) < ranks)
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words delimited by `offsets`; return the tokens and their offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        is_word_start = np.zeros(len(symbols), bool)
        is_word_start[offsets[offsets < len(symbols)]] = True
        symbols, ranks = symbols.copy(), np.full(len(symbols), _NO_PAIR, np.int32)
        self._look_up(symbols, is_word_start, ranks, positions)

        while len(symbols):
            starts = np.flatnonzero(is_word_start)
            is_done = np.minimum.reduceat(ranks, starts) == _NO_PAIR
            drop_mask = np.repeat(is_done, np.diff(starts, append=len(symbols)))
            tokens[positions[drop_mask]] = symbols[drop_mask]

            merge_idx = self._due_pairs(ranks, is_word_start)
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = _NO_PAIR
            drop_mask[merge_idx + 1] = True
            keep_idx = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_idx]
            is_word_start = is_word_start[keep_idx]
            ranks = ranks[keep_idx]
            positions = positions[keep_idx]
            new_idx = np.searchsorted(keep_idx, merge_idx)
            self._look_up(
                symbols, is_word_start, ranks, np.concatenate([new_idx - 1, new_idx])
            )

        is_token = tokens >= 0
        return tokens[is_token], filter_offsets(offsets, is_token)

    def _look_up(
        self,
        symbols: np.ndarray,
        is_word_start: np.ndarray,
        ranks: np.ndarray,
        indices: np.ndarray,
    ) -> None:
        """Update `ranks` in place for pairs starting at `indices`, skipping cross-word pairs."""
        indices = indices[(indices >= 0) & (indices < len(symbols) - 1)]
        indices = indices[~is_word_start[indices + 1]]
        keys = _pair_keys(symbols[indices], symbols[indices + 1])
        key_idx = np.searchsorted(self._keys, keys)
        ranks[indices] = np.where(
            self._keys[key_idx] == keys, self._ranks[key_idx], _NO_PAIR
        )

    def _due_pairs(self, ranks: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the indices of the non-overlapping pairs to merge in this iteration.

        In a trained merge table, a merge only creates pairs of higher rank. A pair can then only
        be preempted by a lower-ranked pair within one token length, so segments of a very long
        word merge in parallel. Otherwise, each word merges only its leftmost lowest-ranked pair.
        """
        is_segment_start = is_word_start.copy()
        if self._ranks_only_rise:
            is_segment_start[:: self._reach] = True
        starts = np.flatnonzero(is_segment_start)
        segment_min = np.minimum.reduceat(ranks, starts)
        window_min = segment_min.copy()
        midword_idx = np.flatnonzero(~is_word_start[starts])
        window_min[midword_idx] = np.minimum(
            window_min[midword_idx], segment_min[midword_idx - 1]
        )
        window_min[midword_idx - 1] = np.minimum(
            window_min[midword_idx - 1], segment_min[midword_idx]
        )
        window_min[window_min == _NO_PAIR] = -1
        merge_idx = np.flatnonzero(
            ranks == np.repeat(window_min, np.diff(starts, append=len(ranks)))
        )
        if not self._ranks_only_rise:
            return merge_idx[
                np.diff(np.searchsorted(starts, merge_idx, "right"), prepend=0) > 0
            ]

        # Runs of one symbol merge pairwise from the left, so defer until the first pair is ready.
        run_start = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
        )
        return merge_idx[
            ((merge_idx - run_start) % 2 == 0)
            & (ranks[run_start - 1] != ranks[merge_idx])
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
