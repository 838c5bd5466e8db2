"""Vectorized word splitting on the bytes of an Arrow array, without creating Python strings."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


class Buffer(NamedTuple):
    """Concatenated byte strings with offsets: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Buffer":
        """Create a buffer from a string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def strings(self) -> list[bytes]:
        """Return the strings as Python ``bytes``. Converting via NumPy is many times faster than Arrow's conversion."""
        return (
            binary_array(self.data, self.bounds).to_numpy(zero_copy_only=False).tolist()
        )

    def slices(self, size: int = SLICE_BYTES) -> Iterator["Buffer"]:
        """Yield chunks of about ``size`` bytes, split at string boundaries, to keep intermediate arrays small."""
        start, count = 0, len(self.bounds) - 1
        while start < count:
            end = min(
                count, int(np.searchsorted(self.bounds, self.bounds[start] + size))
            )
            bounds = self.bounds[start : end + 1]
            yield Buffer(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            start = end


class Words(NamedTuple):
    """The dictionary-encoded words of a buffer. Text ``i`` has word indices ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    starts: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per segment ``values[bounds[i]:bounds[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def dictionary_encode_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ascending, non-overlapping byte segments, returning their codes and the dictionary."""
    with_gaps = binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: Buffer) -> Words:
    """Split each text into words on ASCII whitespace."""
    data = texts.data
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return Words(
        starts,
        np.searchsorted(starts, texts.bounds),
        *dictionary_encode_segments(data, starts, ends)
    )


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])
