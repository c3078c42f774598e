"""Store a batch of texts in one contiguous byte buffer for vectorized NumPy operations."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BLOCK_BYTES = 8 << 20

_WORD_END_PATTERN = re.compile(rb"[!-~](?=[ \n])")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKERS = (0x80, 0x81, 0x9A, 0xC2)


class Words(NamedTuple):
    """Dictionary-encoded words of a block of ``Texts``. Text ``i`` spans ``indices[bounds[i]:bounds[i + 1]]``."""

    distinct: np.ndarray
    indices: np.ndarray
    bounds: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each text, given one value per distinct word."""
        return np.diff(sizes_to_offsets(word_values[self.indices])[self.bounds])


class Texts(NamedTuple):
    """A byte buffer with offsets, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, end: int) -> "Texts":
        bounds = self.bounds[start : end + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def words(self, block_bytes: int = WORD_BLOCK_BYTES) -> Iterator[Words]:
        """Split all texts into words, one block at a time, preserving every byte.

        A word begins at the start of a text, or at a space or line feed that follows a non-whitespace character.
        """
        start = 0
        while start < len(self.data):
            end = self._next_cut(min(start + block_bytes, len(self.data)))
            yield _split_words(
                self.data[start:end], self.bounds.clip(start, end) - start
            )
            start = end

    def _next_cut(self, position: int) -> int:
        text_end = int(self.bounds[np.searchsorted(self.bounds, position)])
        match = _WORD_END_PATTERN.search(self.data.data, position, text_end)
        return match.end() if match else text_end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given consecutive segment sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def _split_words(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    separators = (
        np.flatnonzero(
            ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (data[:-1] > ord(" "))
        )
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators] = (data[separators - 1] < 0x80) | ~np.isin(
        data[separators - 2], _UNICODE_SPACE_MARKERS
    )
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Words(
        distinct, encoded.indices.to_numpy(), np.searchsorted(offsets, text_bounds)
    )
