"""A suffix array for batched exact matching of short patterns."""

from __future__ import annotations

import numpy as np

from waybill.llm.batches import concat_ranges


class SuffixArray:
    """Suffix array over positive symbols, sorted by the first ``depth`` symbols of each suffix. Zero never matches.

    Each sort pass packs a suffix's current rank and its next few symbols into one integer key. The keys are
    retained so that a lookup can narrow a pattern's range pass by pass using binary search.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._symbol_bits = int(symbols.max(initial=1)).bit_length()
        self._step = (62 - len(symbols).bit_length()) // self._symbol_bits
        padded = np.pad(symbols, (0, depth + self._step))
        packed = self._packed(
            np.lib.stride_tricks.sliding_window_view(padded, self._step)
        )
        self.order = np.arange(len(symbols))
        rank = np.zeros(len(symbols), np.int64)
        self._sort_keys = []
        for offset in range(0, depth, self._step):
            keys = rank << self._step * self._symbol_bits | packed[self.order + offset]
            # After the first pass the keys are nearly sorted, which favours merge sort.
            sort_indices = np.argsort(keys, kind="stable" if offset else "quicksort")
            self.order = self.order[sort_indices]
            keys = keys[sort_indices]
            self._sort_keys.append(keys)
            rank = np.maximum.accumulate(
                np.arange(len(keys)) * (np.diff(keys, prepend=0) > 0)
            )

    def _packed(self, rows: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(rows), np.int64)
        for column in rows.T:
            packed <<= self._symbol_bits
            packed |= column
        return packed

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match, as two parallel arrays.

        Each row of ``patterns`` must be zero-padded, be no longer than ``depth``, and contain no symbol greater
        than the largest in the indexed sequence.
        """
        patterns = np.pad(
            patterns,
            ((0, 0), (0, len(self._sort_keys) * self._step - patterns.shape[1])),
        )
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        for keys, chunk in zip(
            self._sort_keys, np.split(patterns, len(self._sort_keys), axis=1)
        ):
            active = (chunk[:, 0] > 0) & (low < high)
            min_key = low[active] << self._step * self._symbol_bits | self._packed(
                chunk[active]
            )
            key_span = 1 << (chunk[active] == 0).sum(axis=1) * self._symbol_bits
            low[active], high[active] = np.searchsorted(keys, min_key), np.searchsorted(
                keys, min_key + key_span
            )
        return (
            np.repeat(np.arange(len(patterns)), high - low),
            self.order[concat_ranges(low, high - low)],
        )
