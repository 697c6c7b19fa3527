"""A suffix array over the word ids of one shard, with vectorized search for many probe suffixes at once."""

from collections.abc import Iterator

import numpy as np

from cohortline.llm.batches import iter_slices, expand_runs

# Word ids start at 1. These sentinels terminate a shard segment and a probe respectively, and never match.
SEPARATOR_ID = 0
PROBE_END = -1

_MAX_PAIRS_PER_BATCH = 1 << 20


def sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Return the suffix positions of ``ids``, sorted by their words up to the next separator.

    ``ids`` must end in ``SEPARATOR_ID``. Uses prefix doubling, where each round sorts only the
    suffixes that are still tied.
    """
    order = np.argsort(ids.astype(np.min_scalar_type(ids.max())), kind="stable")
    first_words = ids[order]
    is_group_start = (np.diff(first_words, prepend=-1) != 0) | (
        first_words == SEPARATOR_ID
    )
    rank = np.empty(len(ids), np.int64)
    tied = np.arange(len(ids))
    suffixes = order
    depth = 1
    while True:
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not tied.size:
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * len(ids) + rank[suffixes + depth]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        depth *= 2


class SuffixArray:
    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.order = sort_suffixes(ids)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, target_ids: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word id at ``depth`` is at least its target id."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while active.size:
            mid = (low[active] + high[active]) // 2
            is_below = self.ids[self.order[mid] + depth] < target_ids[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def maximal_matches(
        self, probes: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (position, probe start, length) rows for matches that cannot be extended at either end.

        The suffix array range for each ``probes[start:]`` is narrowed one word at a time. Suffixes that
        leave the range after at least ``min_lengths`` words are matches of exactly that many words.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.ids))
        depth = 0
        while starts.size:
            target_ids = probes[starts + depth]
            next_low = self._first_at_least(low, high, depth, target_ids)
            next_high = self._first_at_least(next_low, high, depth, target_ids + 1)
            for range_start, range_end in ((low, next_low), (next_high, high)):
                has_match = (min_lengths <= depth) & (range_start < range_end)
                if has_match.any():
                    yield from self._locate(
                        probes,
                        starts[has_match],
                        range_start[has_match],
                        range_end[has_match],
                        depth,
                    )
            active = next_low < next_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            depth += 1

    def _locate(
        self,
        probes: np.ndarray,
        starts: np.ndarray,
        range_start: np.ndarray,
        range_end: np.ndarray,
        length: int,
    ) -> Iterator[np.ndarray]:
        for batch in iter_slices(range_end - range_start, _MAX_PAIRS_PER_BATCH):
            probe_idx, offset = expand_runs(range_end[batch] - range_start[batch])
            position = self.order[range_start[batch][probe_idx] + offset]
            start = starts[batch][probe_idx]
            is_maximal = self.ids[position - 1] != probes[start - 1]
            yield np.column_stack(
                [
                    position[is_maximal],
                    start[is_maximal],
                    np.full(is_maximal.sum(), length),
                ]
            )
