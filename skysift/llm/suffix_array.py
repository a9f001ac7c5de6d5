"""A suffix array over word ids, with vectorized search for many suffixes of a pattern."""

import numpy as np

from skysift.llm.arrays import concat_ranges, run_start_mask

NO_SYMBOL = -1


class SuffixArray:
    """The suffixes of ``symbols``, sorted on their first ``depth`` symbols by prefix doubling.

    Symbols must be integers in ``[0, len(symbols))``, and the last one must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        ranks = symbols.astype(np.int64)
        tied = np.arange(size)
        prefix_length = 1
        while len(tied) and prefix_length < max(depth, 2):
            starts = self.order[tied]
            keys = ranks[starts] * size + ranks.take(
                starts + prefix_length, mode="clip"
            )
            sort_order = np.argsort(keys)
            starts = starts[sort_order]
            is_run_start = run_start_mask(keys[sort_order])
            self.order[tied] = starts
            ranks[starts] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            prefix_length *= 2

    def maximal_matches(
        self, pattern: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return one (offset in pattern, offset in symbols, length) row per maximal match.

        A match is maximal if it cannot be extended in either direction. Only the pattern suffixes
        at ``starts`` are searched, each with its own minimum in ``min_lengths``. ``NO_SYMBOL``
        never matches; it must end the pattern and follow every start within ``depth`` symbols.

        Each suffix's search range is narrowed one symbol at a time. Entries that drop out of the
        range are matches of exactly the current length.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        matches, length = [np.empty((0, 3), np.int64)], 0
        while len(starts):
            targets = pattern[starts + length]
            next_low = self._first_reaching(targets, length, low, high)
            next_high = self._first_reaching(targets + 1, length, next_low, high)
            for first, stop in ((low, next_low), (next_high, high)):
                counts = (stop - first) * (length >= min_lengths)
                pat_pos = np.repeat(starts, counts)
                sym_pos = self.order[concat_ranges(first, counts)]
                candidates = np.column_stack(
                    [pat_pos, sym_pos, np.full_like(pat_pos, length)]
                )
                matches.append(
                    candidates[pattern[pat_pos - 1] != self.symbols[sym_pos - 1]]
                )
            is_active = next_low < next_high
            starts = starts[is_active]
            min_lengths = min_lengths[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1
        return np.concatenate(matches)

    def _first_reaching(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``offset`` is >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + offset] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low
