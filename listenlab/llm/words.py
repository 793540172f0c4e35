"""Vectorized word splitting and hashing for batches of texts, backed by flat arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listenlab.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LANE_BYTES = 8


class Words:
    """The words in a batch of UTF-8 texts, split on ASCII whitespace.

    Words are indexed consecutively across all texts. Text ``i`` spans the indices from
    ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        joined = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(
            _WHITE_SPACE_TO_SPACE
        )
        self.data = np.frombuffer(joined, np.uint8)
        in_word = self.data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``, which must not be empty."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, size: int, step: int = 1) -> np.ndarray:
        """Return the start index of each window of ``size`` words that fits within one text."""
        window_counts = np.maximum(0, (self.counts - size) // step + 1)
        return (
            np.repeat(self.bounds[:-1], window_counts)
            + concat_ranges(0, window_counts) * step
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes, in 8-byte lanes."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=1
        )

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(0, _LANE_BYTES - remaining_bytes)).view(
                np.uint64
            )
            return mix64(mix64(remaining_bytes) ^ (lanes[starts] << unused_bits))

        lengths = self.ends - self.starts
        hashes = hash_lanes(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lane_counts = (lengths[long_indices] - 1) // _LANE_BYTES
        word_indices = np.repeat(long_indices, extra_lane_counts)
        byte_offsets = concat_ranges(1, extra_lane_counts) * _LANE_BYTES
        extra_hashes = hash_lanes(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(hashes, word_indices, extra_hashes)
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.BinaryArray:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        deltas = np.zeros(len(self.data), np.int8)
        deltas[self.starts[keep_mask]] += 1
        deltas[self.ends[keep_mask] + 1] -= 1
        data = self.data[np.cumsum(deltas, dtype=np.int8).view(bool)]
        offsets = lengths_to_offsets((self.ends - self.starts + 1) * keep_mask)[
            self.bounds
        ].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        texts = pa.Array.from_buffers(pa.string(), len(self.counts), buffers)
        return pc.ascii_rtrim(texts, " ").view(pa.binary())


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` words by recursively combining its halves' hashes."""
    if size == 1:
        return hashes
    half_hashes = window_hashes(hashes, (size + 1) // 2)
    shift = size // 2
    return mix64(half_hashes[:-shift]) + half_hashes[shift:]
