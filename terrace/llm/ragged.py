"""Variable-length sequences stored in one flat array, for vectorised NumPy text processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    @classmethod
    def of_binaries(
        cls, array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> Self:
        """Create a view of an Arrow string or binary array's bytes. Nulls are not supported."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per sequence. ``weights`` must have one entry per value."""
        return np.bincount(self.owners, weights, len(self)).astype(np.float64)

    def spaced(
        self, pad_width: int, fill_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``pad_width`` fill values before, between and after the sequences.

        Returns the padded values and the new start offset of each sequence.
        """
        starts = self.starts + pad_width * np.arange(1, len(self) + 1)
        padded = np.full(
            len(self.values) + pad_width * (len(self) + 1),
            fill_value,
            self.values.dtype,
        )
        padded[concat_ranges(starts, self.lengths)] = self.values
        return padded, starts

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binaries(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        array = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
        return array.cast(pa.binary())
