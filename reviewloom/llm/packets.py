"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

Each task packs all of its records for a group into one compressed row (a packet), and Spark groups
those rows. This costs about six bytes per text window, with no per-record work in the JVM. With
very many groups, packets would shrink to single records, so the shuffle then runs in several steps,
as in a radix sort. Each step partitions its input at most `MAX_FAN_OUT` ways.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewloom.llm.arrays import Ragged, splitmix64, is_run_start

PACKET_SCHEMA = "group long, size int, records binary"

MAX_FAN_OUT = 4096


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles records by the group id from `group_of`, expecting about `groups` distinct ids."""

    record: np.dtype
    group_of: Callable[[np.ndarray], np.ndarray]
    groups: int
    max_fan_out: int = MAX_FAN_OUT

    ascending: Sequence[str] = ()
    """Integer fields that mostly increase from record to record. These are delta-encoded."""

    @property
    def steps(self) -> int:
        """The number of shuffles that a record goes through."""
        return max(math.ceil(math.log(self.groups, self.max_fan_out)), 1)

    def pack(self, records: np.ndarray, sender: int, step: int = 0) -> pa.Table:
        """Pack records into `PACKET_SCHEMA` rows. `sender` is any integer that differs per call."""
        group_ids = self._next_groups(records, sender, step)
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))),
            kind="stable",
        )
        is_start = is_run_start(group_ids[order])
        packets = Ragged.from_starts(records.take(order), is_start)
        for name in self.ascending:
            field = packets.values[name]
            field[:] = np.where(is_start, field, np.diff(field, prepend=0))
        return pa.table(
            {
                "group": pa.array(group_ids[order[is_start]], pa.int64()),
                "size": pa.array(packets.counts, pa.int32()),
                "records": pa.array(map(compress, packets), pa.binary()),
            }
        )

    def apply(
        self, packets: DataFrame, func: Callable[[int, np.ndarray], pa.Table], ddl: str
    ) -> DataFrame:
        """Shuffle the packets and call `func` with each group's id and records."""
        for step in range(1, self.steps):
            packets = self._per_group(
                packets,
                lambda group_id, records, step=step: self.pack(records, group_id, step),
                PACKET_SCHEMA,
            )
        return self._per_group(packets, func, ddl)

    def _per_group(self, packets: DataFrame, func: Callable, ddl: str) -> DataFrame:
        def unpack_and_apply(rows: pa.Table) -> pa.Table:
            payloads = zip(
                rows["records"].to_pylist(), rows["size"].to_pylist(), strict=True
            )
            records = concatenate([self._unpack(data, size) for data, size in payloads])
            return func(rows["group"][0].as_py(), records)

        return packets.groupBy("group").applyInArrow(unpack_and_apply, ddl)

    def _unpack(self, data: bytes, size: int) -> np.ndarray:
        records = decompress(data, self.record, size)
        for name in self.ascending:
            records[name] = records[name].cumsum()
        return records

    def _next_groups(self, records: np.ndarray, sender: int, step: int) -> np.ndarray:
        """Return group ids for `step`. Intermediate steps shift in a digit of the final id's hash."""
        final_ids = self.group_of(records).astype(np.int64)
        if step == self.steps - 1:
            return final_ids
        base = math.ceil(self.groups ** (1 / self.steps))
        digit = (splitmix64(final_ids) // base**step % base).astype(np.int64)
        prefix = sender if step else int(splitmix64(np.array([sender]))[0])
        return prefix % base ** (self.steps - 1) * base + digit


def compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd, byte-shuffling it first to improve the compression ratio."""
    byte_planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(byte_planes.flatten(), "zstd", asbytes=True)


def decompress(data: bytes, dtype: np.dtype, size: int) -> np.ndarray:
    """Restore an array of `size` items from the output of `compress`."""
    byte_planes = np.frombuffer(
        pa.decompress(data, size * dtype.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(dtype.itemsize, size).T.flatten().view(dtype)


def concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate same-dtype record arrays as raw bytes, which is much faster than by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
