"""NumPy building blocks for work inside a task: hashing, runs and lists of unequal length."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one (SplitMix64)."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of a hash and an integer."""
    return splitmix64(left * _GOLDEN_GAMMA + right.astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive integers from `starts[i]`, for every i in turn."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    later = np.flatnonzero(~is_run_start(values[order]))
    repeated = np.zeros(len(values), bool)
    repeated[order[later]] = repeated[order[later - 1]] = True
    return repeated


@dataclass(frozen=True)
class Ragged:
    """Lists laid end to end: list i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_counts(cls, values: np.ndarray, counts: np.ndarray) -> "Ragged":
        """Cut the values into lists of the given lengths."""
        return cls(values, counts_to_offsets(counts))

    @classmethod
    def from_starts(cls, values: np.ndarray, is_start: np.ndarray) -> "Ragged":
        """Cut the values before each one that is marked."""
        return cls(values, np.append(np.flatnonzero(is_start), len(values)))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Arrow lists of numbers. A null list is empty."""
        counts = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_counts(lists.flatten().to_numpy(), counts)

    @classmethod
    def join(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """The lists of all parts, in turn."""
        values, counts = zip(
            *((part.values, part.counts) for part in parts), strict=True
        )
        return cls.from_counts(np.concatenate(values), np.concatenate(counts))

    def to_arrow(self) -> pa.ListArray:
        """The lists as an Arrow array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def counts(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The number of the list that each value is in."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_list: np.ndarray) -> np.ndarray:
        """Repeat one entry for each list once for each of its values."""
        return np.repeat(per_list, self.counts)

    def sums(self, per_value: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Add up one entry for each value, list by list."""
        totals = np.zeros(len(self), dtype)
        filled = self.counts > 0
        totals[filled] = np.add.reduceat(
            per_value, self.offsets[:-1][filled], dtype=dtype
        )
        return totals

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same lists with only the marked values."""
        return self.from_counts(self.values[wanted], self.sums(wanted))

    def take(self, lists: np.ndarray) -> "Ragged":
        """The lists with the given numbers."""
        starts = self.offsets[lists]
        counts = self.offsets[lists + 1] - starts
        return self.from_counts(self.values[concat_ranges(starts, counts)], counts)

    def histograms(self, bins: int) -> np.ndarray:
        """How often each list holds each integer below `bins`, as one row per list."""
        cells = self.spread(np.arange(len(self)) * bins) + self.values
        return np.bincount(cells, minlength=len(self) * bins).reshape(-1, bins)
