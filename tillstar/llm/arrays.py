"""Small NumPy and Arrow helpers that the operators use inside their tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values mapped one to one onto random-looking ones."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive unsigned symbols."""

    def combine(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
        return left * np.uint64(pow(_MIX_1, covered, 2**64)) + right

    return _sliding_reduce(symbols * np.uint64(_GOLDEN), length, combine)


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` consecutive values."""
    return _sliding_reduce(
        values, length, lambda left, right, _: np.minimum(left, right)
    )


def sliding_uint64(data: np.ndarray, order: str, padding: int = 0) -> np.ndarray:
    """The number in the eight bytes from each position, and from ``padding`` more. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{order}u8", padded, strides=(1,))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces of these sizes starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every member of the given integer ranges, as the index of its range and its value."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - sizes_to_offsets(sizes)[:-1])[owners],
    )


def find_matching_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The index pairs at which the two arrays hold the same value."""
    first = np.searchsorted(sorted_keys, keys)
    return expand_ranges(first, np.searchsorted(sorted_keys, keys, "right") - first)


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each owner's overlapping or touching spans joined into maximal ones, in order. Offsets fit in 31 bits."""
    base = owners.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[apart[:-1]], ends[apart[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def collect_lists_by_key(
    key: str, keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    """One row per distinct key with a list per column, which is far cheaper to shuffle than a row per value."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = pa.array(np.append(firsts, len(keys)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in columns.items()
    }
    return {key: pa.array(keys[order[firsts]].astype(np.int64)), **lists}


def flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of list columns laid end to end. A plain column is repeated to match the first, which is a list."""
    columns = [table[name].combine_chunks() for name in names]
    sizes = columns[0].value_lengths().to_numpy()
    return [
        (
            np.asarray(column.flatten())
            if pa.types.is_list(column.type)
            else np.repeat(column.to_numpy(), sizes)
        )
        for column in columns
    ]


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Fold windows by doubling their width, so that the cost grows with the logarithm of ``length``."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values
