"""Bucketed suffix sorting, based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting".

Only suffixes at difference cover positions are ranked up front. For any two positions, there is a common shift smaller
than the period that moves both into the cover. Two suffixes that share a prefix of one full period can therefore be
compared with two rank lookups, however long their common prefix is.
"""

from collections.abc import Iterator

import numpy as np

from tillstar.llm.arrays import run_start_mask, sliding_uint64

# A perfect difference set: every remainder modulo the period is the difference of two members.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

BUCKET_SUFFIXES = 2**15

_CANDIDATES_PER_SPLITTER = 32
_COVERED = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SLOTS = np.cumsum(_COVERED[:PERIOD]) - 1
_REACHES_COVER = np.lib.stride_tricks.sliding_window_view(_COVERED, PERIOD)[:PERIOD]
_SHIFTS = np.argmax(_REACHES_COVER[:, None] & _REACHES_COVER[None, :], axis=2)


class _RankRefiner:
    """Sorts positions by successive keys. ``ranks`` holds the start index of each position's tie group."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.ranks = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions))

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using ``keys``, which may be up to 64 bits wide on the first call and 32 bits on later calls."""
        tied = self.tied
        keys = keys.astype(np.uint64) + (self.ranks[tied] << 32).view(np.uint64)
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        self.positions[tied] = self.positions[tied[order]]
        self.ranks[tied] = np.maximum.accumulate(tied * is_run_start)
        self.tied = tied[np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))]


class SuffixSorter:
    """Sorts the suffixes of a byte array smaller than 2 GiB."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._eight = sliding_uint64(data, ">", padding=PERIOD + 1)
        self._random = np.random.default_rng(0)
        self._ranks = self._ranked_cover()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets of about ``bucket_size``."""
        n_candidates = min(
            len(positions), _CANDIDATES_PER_SPLITTER * (len(positions) // bucket_size)
        )
        candidates = self._sorted(
            self._random.choice(positions, n_candidates, replace=False)
        )
        splitters = candidates[:: min(bucket_size, _CANDIDATES_PER_SPLITTER)]
        chunks = np.array_split(positions, len(positions) // bucket_size + 1)
        bucket_ids = np.concatenate(
            [self._bucket_numbers(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(len(splitters) + 1):
            if len(bucket := positions[bucket_ids == bucket_id]):
                yield self._sorted(bucket)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix pair shares a ``length``-byte prefix. Both must be at least that long."""
        match_indices = np.arange(len(left))
        for offset in range(0, length, 8):
            diff_bits = (
                self._eight[left[match_indices] + offset]
                ^ self._eight[right[match_indices] + offset]
            )
            match_indices = match_indices[
                np.flatnonzero(diff_bits >> 8 * max(0, offset + 8 - length) == 0)
            ]
        is_match = np.zeros(len(left), bool)
        is_match[match_indices] = True
        return is_match

    def _ranked_cover(self) -> np.ndarray:
        """Rank the cover's suffixes by prefix doubling. Positions past the end sort first, in descending order."""
        cover = (np.arange(self._size // PERIOD + 3)[:, None] * PERIOD + COVER).ravel()
        n_past_end = np.count_nonzero(cover >= self._size)
        ranks = np.arange(len(cover), dtype=np.int32)[::-1].copy()
        refiner = self._by_first_period(cover[:-n_past_end])
        changed, depth = slice(None), PERIOD
        while True:
            ranks[_cover_index(refiner.positions[changed])] = (
                refiner.ranks[changed] + n_past_end
            )
            changed = refiner.tied
            if not len(changed):
                return ranks
            refiner.refine(ranks[_cover_index(refiner.positions[changed] + depth)])
            depth *= 2

    def _by_first_period(self, positions: np.ndarray) -> _RankRefiner:
        refiner = _RankRefiner(positions)
        refiner.refine(self._eight[positions])
        for offset in range(8, PERIOD, 4):
            refiner.refine(self._eight[refiner.positions[refiner.tied] + offset] >> 32)
        return refiner

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first period, then break all ties with a vectorized quicksort on cover ranks."""
        refiner = self._by_first_period(positions)
        while len(tied := refiner.tied):
            run_starts = np.flatnonzero(run_start_mask(refiner.ranks[tied]))
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(
                refiner.positions[
                    tied[run_starts + self._random.integers(run_lengths)]
                ],
                run_lengths,
            )
            refiner.refine(1 + self._compared_by_rank(refiner.positions[tied], pivots))
        return refiner.positions

    def _bucket_numbers(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the splitters before each suffix, comparing 8-byte prefixes and resolving ties by binary search."""
        prefixes = self._eight[positions].astype(np.uint64)
        splitter_prefixes = self._eight[splitters].astype(np.uint64)
        low, high = (
            np.searchsorted(splitter_prefixes, prefixes, side)
            for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            middle = (low[unresolved] + high[unresolved]) // 2
            is_greater = self._follows(positions[unresolved], splitters[middle])
            low[unresolved[is_greater]], high[unresolved[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
        return low.astype(np.min_scalar_type(len(splitters)))

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_greater = self._compared_by_rank(left, right) > 0
        for offset in reversed(range(0, PERIOD, 8)):
            left_bytes = self._eight[left + offset]
            right_bytes = self._eight[right + offset]
            is_greater = np.where(
                left_bytes == right_bytes, is_greater, left_bytes > right_bytes
            )
        return is_greater

    def _compared_by_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share a prefix of one period, returning -1, 0 or 1 for each."""
        shifts = _SHIFTS[left % PERIOD, right % PERIOD]
        return np.sign(
            self._ranks[_cover_index(left + shifts)]
            - self._ranks[_cover_index(right + shifts)]
        )


def _cover_index(positions: np.ndarray) -> np.ndarray:
    """Return the index of each position within the difference cover sample."""
    periods = positions // PERIOD
    return periods * len(COVER) + _SLOTS[positions - periods * PERIOD]
