"""Find which of each document's hashed keys also occur elsewhere in the corpus.

Keys are hash-partitioned into buckets and counted there. Only shared keys are shuffled back to
their source batch, along with their count and the minimum `doc_id` containing them. Batches and
buckets have a fixed size, so their number scales with the corpus while task memory stays bounded.

To avoid skew, keys are pre-aggregated within each batch and only the first occurrence is sent to
the key's bucket. The rest are scattered across all buckets and look up the response on return. Even
a hot key shared by a third of the corpus sends at most one counted record per batch to any task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reviewloom.llm.arrays import Ragged, is_duplicated, splitmix64, is_run_start
from reviewloom.llm.frames import ROW_KEY, Columns, arrow_schema, split_batches
from reviewloom.llm.packets import (
    MAX_FAN_OUT,
    PACKET_SCHEMA,
    RecordShuffle,
    concatenate,
)

_COMMON_FIELDS = [("key", "u8"), ("doc_id", "i8"), ("holder", "i8"), ("value", "i4")]
_REQUEST_DTYPE = np.dtype([*_COMMON_FIELDS, ("count", "u4"), ("bucket", "u4")])
_RESPONSE_DTYPE = np.dtype([*_COMMON_FIELDS, ("count", "i8"), ("first_doc_id", "i8")])

_HOLDER_BITS, _BATCH_BITS = 22, 18
"""A key list id (`holder`) packs the partition id, batch index and position within the batch."""

_HEADER_MARKER = -1
"""Sentinel `value` for each key list's header record, which stores `text_hash` in its key field."""

_SCATTER_CHUNK_SIZE = 32


@dataclass(frozen=True)
class TaskSizing:
    """Controls how much data a task processes at a time. Does not affect the results."""

    batch_keys: int = 2**20
    bucket_keys: int = 2**19
    max_fan_out: int = MAX_FAN_OUT


@dataclass(frozen=True)
class KeyLists:
    """Lists of 64-bit keys. An input row may have any number of key lists."""

    rows: np.ndarray
    """The row index of each key list, in ascending order."""

    keys: Ragged

    routes: np.ndarray
    """A second hash of each key's source data, used for routing. Both must agree for a match."""

    values: np.ndarray
    """A non-negative integer payload for each key, returned with the result."""


@dataclass(frozen=True)
class SharedKeys:
    """The key lists in one batch that contain shared keys."""

    doc_id: np.ndarray
    text_hash: np.ndarray

    records: Ragged
    """Records per key list, sorted by `value`: `key`, its `count` of key lists, `first_doc_id`."""


def find_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyLists],
    finalize: Callable[[SharedKeys], Columns],
    ddl: str,
    expected_keys: int,
    exact: bool,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Find keys that occur in two or more key lists and convert them to rows with `finalize`.

    `df` must have a non-null `ROW_KEY`, and its last column must be the text or bytes that keys are
    extracted from. There are no false negatives. Unless `exact` is set, keys are truncated, giving
    a false positive rate of about 1 in 10,000.
    """
    n_buckets = max(math.ceil(expected_keys / sizing.bucket_keys), 1)
    layout = (n_buckets, sizing.max_fan_out, ("doc_id", "holder"))
    request_shuffle = RecordShuffle(
        _REQUEST_DTYPE, lambda records: records["bucket"], *layout
    )
    response_shuffle = RecordShuffle(
        _RESPONSE_DTYPE, lambda records: records["holder"] >> _HOLDER_BITS, *layout
    )
    schema = arrow_schema(ddl)
    source_col = df.columns[-1]

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches(batches, column=source_col)
        chunks = (
            _build_requests(batch, extract_keys(batch), n_buckets, exact)
            for batch in sub_batches
        )
        first_batch_id = TaskContext.get().partitionId() << _BATCH_BITS
        for batch_id, requests in enumerate(
            _batch_requests(chunks, sizing.batch_keys), first_batch_id
        ):
            requests["holder"] += batch_id << _HOLDER_BITS
            _preaggregate_counts(requests, n_buckets)
            yield from request_shuffle.pack(requests, batch_id).to_batches()

    # Sort so that task retries form identical batches and each key's lowest doc_id comes first.
    requests_df = df.sortWithinPartitions(ROW_KEY).mapInArrow(
        emit_requests, PACKET_SCHEMA
    )
    responses_df = request_shuffle.apply(
        requests_df,
        lambda bucket, requests: response_shuffle.pack(
            _build_responses(requests), bucket
        ),
        PACKET_SCHEMA,
    )
    return response_shuffle.apply(
        responses_df,
        lambda _, responses: pa.table(finalize(_group_by_key_list(responses)), schema),
        ddl,
    )


def _build_requests(
    batch: pa.RecordBatch, key_lists: KeyLists, n_buckets: int, exact: bool
) -> np.ndarray:
    """Build one request per key, followed by one header record per non-empty key list."""
    has_keys = key_lists.keys.counts > 0
    row_indices = key_lists.rows[has_keys]
    counts = key_lists.keys.counts[has_keys]
    records = np.zeros(len(key_lists.values) + len(counts), _REQUEST_DTYPE)
    requests = records[: len(key_lists.values)]
    headers = records[len(key_lists.values) :]
    headers["key"] = batch["text_hash"].to_numpy()[row_indices].view(np.uint64)
    headers["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
    headers["holder"] = np.arange(len(headers))
    headers["value"] = _HEADER_MARKER

    bucket = (key_lists.routes >> 32) * n_buckets >> 32
    requests["key"] = (
        key_lists.keys.values
        if exact
        else key_lists.keys.values & 0xFFFFFFFF | bucket << 32
    )
    requests["doc_id"] = np.repeat(headers["doc_id"], counts)
    requests["holder"] = np.repeat(headers["holder"], counts)
    requests["value"], requests["count"], requests["bucket"] = (
        key_lists.values,
        1,
        bucket,
    )
    return records


def _batch_requests(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate chunks until they reach `batch_size` records, renumbering key lists per batch."""
    pending, n_records, n_lists = [], 0, 0
    for chunk in filter(len, chunks):
        chunk["holder"] += n_lists
        pending.append(chunk)
        n_records = n_records + len(chunk)
        n_lists = chunk["holder"][-1] + 1
        if n_records >= batch_size:
            batch = concatenate(pending)
            pending = []
            n_records = 0
            n_lists = 0
            yield batch
    if pending:
        yield concatenate(pending)


def _preaggregate_counts(requests: np.ndarray, n_buckets: int) -> None:
    """Store each key's list count on its first record and scatter the rest with a count of 0."""
    keys = requests["key"].copy()
    list_ids = requests["holder"]
    counts = requests["count"]
    duplicates = np.flatnonzero(is_duplicated(keys) & (counts > 0))
    duplicates = duplicates[np.argsort(keys[duplicates], kind="stable")]
    is_first = is_run_start(keys[duplicates])
    is_new_list = is_first | is_run_start(list_ids[duplicates])
    counts[duplicates] = 0
    counts[duplicates[is_first]] = Ragged.from_starts(duplicates, is_first).sums(
        is_new_list
    )
    scattered = np.flatnonzero(counts == 0)
    requests["bucket"][scattered] = (
        splitmix64(list_ids[0] + scattered // _SCATTER_CHUNK_SIZE) % n_buckets
    )


def _build_responses(requests: np.ndarray) -> np.ndarray:
    """Build responses for one bucket's shared keys and pass scattered records through."""
    keys = requests["key"].copy()
    counts = requests["count"].copy()
    counted = np.flatnonzero(counts)
    shared = counted[is_duplicated(keys[counted]) | (counts[counted] > 1)]
    shared = shared[np.argsort(keys[shared])]
    by_key = Ragged.from_starts(shared, is_run_start(keys[shared]))

    indices = np.concatenate([shared, np.flatnonzero(counts == 0)])
    selected = requests.take(indices)
    responses = np.zeros(len(selected), _RESPONSE_DTYPE)
    for name, _ in _COMMON_FIELDS:
        responses[name] = selected[name]
    resolved = responses[: len(shared)]
    resolved["count"] = by_key.spread(by_key.sums(counts[shared]))
    resolved["first_doc_id"] = by_key.spread(
        np.minimum.reduceat(resolved["doc_id"], by_key.offsets[:-1])
    )
    return responses.take(np.argsort(indices))


def _group_by_key_list(responses: np.ndarray) -> SharedKeys:
    """Copy each key's result to its scattered records, then group shared keys by key list."""
    headers = responses[responses["value"] == _HEADER_MARKER]
    resolved = np.flatnonzero(responses["count"])
    scattered = np.flatnonzero(
        (responses["count"] == 0) & (responses["value"] != _HEADER_MARKER)
    )
    scattered = scattered[
        np.isin(responses["key"][scattered], responses["key"][resolved])
    ]
    source = resolved[
        _find_indices(responses["key"][scattered], responses["key"][resolved])
    ]
    for name in ("count", "first_doc_id"):
        responses[name][scattered] = responses[name][source]

    shared = np.flatnonzero(responses["count"])
    sort_key = (
        responses["holder"][shared] % 2**_HOLDER_BITS << 32 | responses["value"][shared]
    )
    records = responses.take(shared[np.argsort(sort_key)])
    is_start = is_run_start(records["holder"])
    headers = headers[_find_indices(records["holder"][is_start], headers["holder"])]
    text_hash = headers["key"].astype(np.int64)
    return SharedKeys(
        headers["doc_id"].copy(), text_hash, Ragged.from_starts(records, is_start)
    )


def _find_indices(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each target in the unsorted `values`, which must contain every target."""
    order = np.argsort(values)
    return order[np.searchsorted(values[order], targets)]
