"""Vectorized word, line and character operations on batches of texts stored as flat arrays."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.llm.arrays import Ragged, combine_hashes, splitmix64, concat_ranges

LINE_FEED = 0x0A

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes, with a trailing line feed to separate adjacent texts."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def from_utf8_bytes(encoded: Ragged) -> pa.Array:
    """Convert each row of UTF-8 bytes to a string."""
    offsets = pa.py_buffer(encoded.offsets.astype(np.int32))
    data = pa.py_buffer(encoded.values)
    return pa.StringArray.from_buffers(len(encoded), offsets, data)


def to_code_points(texts: pa.Array) -> Ragged:
    """Return each text's code points, with a trailing line feed."""
    utf32_bytes = to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.from_counts(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy() + 1
    )


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@dataclass(frozen=True)
class Words:
    """The start and stop byte offsets of the words in each text."""

    encoded: Ragged
    starts: Ragged
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        return cls.of_bytes(to_utf8_bytes(texts))

    @classmethod
    def of_bytes(cls, encoded: Ragged) -> "Words":
        """Split texts encoded by `to_utf8_bytes` into words."""
        boundaries = np.flatnonzero(
            np.diff(is_whitespace(encoded.values), prepend=True)
        )
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2].copy()
        return cls(
            encoded, Ragged(starts, np.searchsorted(starts, encoded.offsets)), stops
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.starts.counts

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word in each text."""
        hashes = span_hashes(self.encoded.values, self.starts.values, self.stops)
        return Ragged(hashes, self.starts.offsets)


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | (codes - 0x09 <= 0x0D - 0x09)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            splitmix64(uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)]),
            remaining,
        )

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = Ragged.from_counts(8 * concat_ranges(1, n_extra_chunks), n_extra_chunks)
    positions = offsets.spread(starts[long_spans]) + offsets.values
    hashes[long_spans] += offsets.sums(
        hash_chunks(positions, offsets.spread(stops[long_spans]) - positions), np.uint64
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes. Results are indexed by window start."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length += step
    return hashes


def window_starts(items: Ragged, length: int) -> Ragged:
    """Return, for each row, the flat start indices of its sliding windows of `length` values."""
    counts = np.maximum(items.counts - length + 1, 0)
    return Ragged.from_counts(concat_ranges(items.offsets[:-1], counts), counts)


def word_ngrams(word_hashes: Ragged, length: int) -> Ragged:
    """Hash each text's n-grams of `length` words, given its word hashes."""
    starts = window_starts(word_hashes, length)
    return Ragged(
        window_hashes(word_hashes.values, length)[starts.values], starts.offsets
    )


def character_ngrams(codes: Ragged, lengths: range, bits: int) -> Iterator[Ragged]:
    """For each n in `lengths`, yield each text's character n-grams, hashed to `bits` bits."""
    hashes = np.zeros(len(codes.values), np.uint32)
    in_bounds = np.ones(len(codes.values), bool)
    for length in range(1, lengths.stop):
        last_codes = codes.values[length - 1 :]
        hashes = hashes[: len(last_codes)]
        in_bounds = in_bounds[: len(last_codes)]
        hashes ^= hashes >> 15
        hashes += last_codes
        hashes *= np.uint32(0x9E3779B1)
        if length in lengths:
            counts = np.maximum(codes.counts - length + 1, 0)
            yield Ragged.from_counts(hashes[in_bounds] >> (32 - bits), counts)
        in_bounds[(codes.offsets[1:] - length)[codes.counts >= length]] = False
