"""Locality-sensitive hashing for edit distance: the CGK embedding followed by coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the current
symbol and advances by a random bit that depends on the step and the symbol. Walks over similar sequences resynchronise
after an edit, so a small edit distance maps to a small Hamming distance and sampled coordinates often match.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

# Windows starting up to this many words before or after a passage are also checked, and count towards recall.
SLACK = 2

_SAMPLED_COORDINATES = 3
_REPETITIONS_PER_STEP = 16
_TARGET_MISS_COUNT = 10
_WALK_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Walks:
    """CGK hash parameters for windows of ``length`` symbols, with one row per step and one column per repetition.

    ``coins`` seeds the random bit that advances the walk. ``weights`` is nonzero only at sampled coordinates.
    """

    length: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def drawn(
        cls, length: int, n_repetitions: int, rng: np.random.Generator
    ) -> "Walks":
        """Generate random walks, sampling one coordinate per equal segment. A walk averages two steps per symbol."""
        n_steps = 2 * length
        coins, multipliers = (
            rng.integers(2**32, size=(2, n_steps, n_repetitions), dtype=np.uint32) | 1
        )
        sample_points = np.arange(_SAMPLED_COORDINATES)[:, None] + rng.random(
            (_SAMPLED_COORDINATES, n_repetitions)
        )
        is_sampled = np.zeros((n_steps, n_repetitions), bool)
        is_sampled[
            (sample_points * n_steps / _SAMPLED_COORDINATES).astype(int),
            np.arange(n_repetitions),
        ] = True
        return cls(length, coins, multipliers * is_sampled)

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute one hash key per repetition (rows) and window (columns). Each window is truncated at its limit."""
        n_batches = len(starts) * self.coins.shape[1] // _WALK_BATCH_SIZE + 1
        batches = zip(
            np.array_split(starts, n_batches), np.array_split(limits, n_batches)
        )
        return np.concatenate(
            [self._walked(symbols, *batch) for batch in batches], axis=1
        )

    def _walked(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        # Each window ends with the sentinel 0, which pads the embedding and stops the walk from advancing.
        indices = starts[:, None] + np.arange(self.length + 1)
        in_bounds = indices < np.minimum(limits, starts + self.length)[:, None]
        windows = (
            symbols.take(indices, mode="clip").astype(np.uint32) * in_bounds
        ).ravel()
        positions = np.tile(
            np.arange(len(starts)) * (self.length + 1), (self.coins.shape[1], 1)
        )
        keys = np.zeros(positions.shape, np.uint32)
        for coins, weights in zip(self.coins, self.weights):
            emitted = windows.take(positions)
            sampled_reps = np.flatnonzero(weights)
            keys[sampled_reps] += emitted[sampled_reps] * weights[sampled_reps, None]
            positions += emitted * coins[:, None] >> 31
        return keys


def calibrate_walks(length: int, n_edits: int, recall: float, seed: int) -> Walks:
    """Add hash repetitions until they reach the target ``recall`` on simulated passages with ``n_edits`` random edits.

    The embedding's theoretical bound is too loose for choosing the repetition count. Half the allowed misses are
    reserved as a margin for sampling error. Exact matches are always found.
    """
    rng = np.random.default_rng([seed, length])
    n_trials = ceil(_TARGET_MISS_COUNT / (1 - recall))
    originals = rng.integers(1, 2**32, (n_trials, length + n_edits + 2 * SLACK))
    edited = _apply_random_edits(originals, SLACK, length, n_edits, rng)
    batches = []
    while len(originals) > _TARGET_MISS_COUNT / 2:
        walks = Walks.drawn(length, _REPETITIONS_PER_STEP, rng)
        starts = np.arange(len(originals)) * originals.shape[1] + SLACK
        expected = walks.keys(originals.ravel(), starts, starts + length)
        shifted = (starts + shift for shift in range(-SLACK, SLACK + 1))
        missed = ~np.any(
            [
                walks.keys(edited.ravel(), pos, pos + length) == expected
                for pos in shifted
            ],
            axis=(0, 1),
        )
        originals, edited = originals[missed], edited[missed]
        batches.append(walks)
    return Walks(
        length,
        np.hstack([walks.coins for walks in batches]),
        np.hstack([walks.weights for walks in batches]),
    )


def _apply_random_edits(
    rows: np.ndarray, start: int, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions (-1), substitutions (0) and deletions (1) to each row in ``[start, start + length)``."""
    columns = np.arange(rows.shape[1])
    for _ in range(n_edits):
        pos = start + rng.integers(length, size=(len(rows), 1))
        edit_type = rng.integers(-1, 2, (len(rows), 1))
        shifted = np.take_along_axis(
            rows,
            np.minimum(columns + edit_type * (columns >= pos), columns[-1]),
            axis=1,
        )
        rows = np.where(
            (columns == pos) & (edit_type < 1),
            rng.integers(1, 2**32, (len(rows), 1)),
            shifted,
        )
    return rows
