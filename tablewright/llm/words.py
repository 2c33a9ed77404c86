"""Vectorized tokenization and word hashing on the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The odd 64-bit constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def is_any_of(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of a small set of ``characters``."""
        mask = np.zeros(len(self.data), dtype=bool)
        for character in characters:
            mask |= self.data == character
        return mask

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, without crossing text boundaries."""
        continues_run = np.zeros(len(mask) + 1, dtype=bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace and return the word spans."""
        return self.runs(~self.is_space())

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each range as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span."""
        lengths = spans.ends - spans.starts
        sums = mix64(self.eight_bytes(spans.starts, lengths))
        long_span_ids = np.flatnonzero(lengths > 8)
        chunk_offsets = lengths_to_offsets((lengths[long_span_ids] - 1) // 8)
        span_ids = long_span_ids[offsets_to_group_ids(chunk_offsets)]
        byte_offsets = 8 * (positions_in_group(chunk_offsets) + 1)
        tail_chunks = self.eight_bytes(
            spans.starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        sums[long_span_ids] += segment_sum(
            combine(mix64(tail_chunks), byte_offsets.view(np.uint64)), chunk_offsets
        )
        return combine(sums, lengths.view(np.uint64))

    def character_offsets(
        self, positions: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the texts given by ``text_ids``."""
        continuations = np.flatnonzero(self.is_continuation())
        text_char_starts = self.offsets - np.searchsorted(continuations, self.offsets)
        return (
            positions
            - np.searchsorted(continuations, positions)
            - text_char_starts[text_ids]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hash of its prefix, ``head``, with its last element, ``tail``."""
    return mix64(head * GOLDEN_GAMMA + tail)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes a plain sort is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive groups to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_group(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of integers, followed by the total. Unsigned sums wrap on overflow."""
    sums = np.cumsum(values)
    return np.concatenate([np.zeros(1, dtype=sums.dtype), sums])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each group. Empty groups sum to 0."""
    return np.diff(prefix_sums(values)[offsets])


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), buffers).cast(
        pa.binary()
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``matrix_to_binary``. Requires at least one row."""
    return Texts.of(values).data.view(dtype).reshape(len(values), -1)
