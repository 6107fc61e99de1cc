"""Text batches stored as one UTF-8 byte array, for vectorized processing without per-character loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import run_start_mask, sliding_uint64, mix64

# Intermediate arrays are many times larger than their text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**17

_CODE_POINTS = 0x110000
_UNSEEN = 255


@dataclass(frozen=True)
class Texts:
    """A batch of texts in which text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from an Arrow string or binary column. Nulls become empty texts."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, "Texts"]]:
        """Yield slices of about ``size`` bytes, each with the index of its first text.

        Texts are never split across slices, and there is always at least one slice.
        """
        slice_starts = np.flatnonzero(
            run_start_mask((self.bounds[:-1] + np.arange(len(self))) // size)
        )
        for start, end in pairwise([0, *slice_starts[1:], len(self)]):
            bounds = self.bounds[start : end + 1]
            yield start, Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def words(self, word_mask: np.ndarray | None = None) -> "Words":
        """Split into maximal runs of bytes selected by ``word_mask``. By default, split on ASCII whitespace."""
        word_mask = ~_is_space(self.data) if word_mask is None else word_mask
        is_boundary = np.append(run_start_mask(word_mask), True)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(word_mask[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self.data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )

    def single_spaced(self) -> "Texts":
        """Collapse the whitespace between words to a single space."""
        space_mask = _is_space(self.data)
        extra_spaces = np.flatnonzero(space_mask[1:] & space_mask[:-1]) + 1
        data = np.maximum(self.data, space_mask * np.uint8(ord(" ")))
        return Texts(
            np.delete(data, extra_spaces),
            self.bounds - np.searchsorted(extra_spaces, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return a fast 64-bit hash of each word's length and its first and last eight bytes.

        Hashes can collide, so use them for partitioning and statistics, not to test equality.
        """
        lengths = (self.ends - self.starts).astype(np.uint64)
        uint64_view = sliding_uint64(self.data, "<")
        hashes = (
            mix64(uint64_view[self.starts] << (64 - 8 * np.minimum(lengths, 8)))
            + lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] = mix64(
            hashes[long_words] + uint64_view[self.ends[long_words] - 8]
        )
        return hashes

    def byte_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word spans to byte offsets in ``data``."""
        return self.starts[span_starts], self.ends[span_ends - 1]

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the bytes of each word from index ``start`` to ``end`` (exclusive)."""
        return list(
            iter_byte_ranges(self.data, self.starts[start:end], self.ends[start:end])
        )


@dataclass(frozen=True)
class Bytes:
    """The counterpart of ``Words`` for byte-level operators."""

    data: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        return self.data

    def byte_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return span_starts, span_ends


class CharacterClassifier:
    """Maps characters to small integer categories, calling ``classify`` once per character and caching the result."""

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256)
        self._others = np.full(_CODE_POINTS, _UNSEEN, np.uint8)

    def of(self, data: np.ndarray) -> np.ndarray:
        """Return the category of the character each byte belongs to. ``data`` must be valid UTF-8."""
        categories = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in np.unique(code_points[self._others[code_points] == _UNSEEN]):
            self._others[code_point] = self._kind_of(chr(code_point))
        categories[non_ascii] = self._others[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return categories


def iter_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield the given byte ranges, materializing them in batches to limit memory use."""
    for batch_offset in range(0, len(starts), 2**14):
        batch_starts, batch_ends = (
            starts[batch_offset : batch_offset + 2**14],
            ends[batch_offset : batch_offset + 2**14],
        )
        base = batch_starts.min()
        buffer = data[base : batch_ends.max()].tobytes()
        yield from [
            buffer[start:end]
            for start, end in zip(
                (batch_starts - base).tolist(), (batch_ends - base).tolist()
            )
        ]


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
