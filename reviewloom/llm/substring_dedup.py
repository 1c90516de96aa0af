"""Cross-document substring deduplication by iteratively doubling the window length.

A word window can occur in two documents only if all of its subwindows do. The first level therefore
checks every window of half the minimum length. Each later level doubles the length and checks only
windows whose subwindows all matched, until no candidates remain. The minimum-length level
determines what is removed; later levels only measure the length of the repeats.

Only the first level scans the full corpus, using short fingerprints as a prefilter. The second
reads only texts with candidates. Later levels derive each window's fingerprint from those of its
two halves and read no text.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged, combine_hashes, concat_ranges, is_run_start
from reviewloom.llm.frames import (
    ROW_KEY,
    TYPICAL_WORD_BYTES,
    Columns,
    broadcast_if_small,
    corpus_size,
    with_text_hash,
    with_text_metrics,
)
from reviewloom.llm.shared_keys import (
    KeyLists,
    SharedKeys,
    TaskSizing,
    find_shared_keys,
)
from reviewloom.llm.texts import Words, from_utf8_bytes, window_hashes
from reviewloom.sources.scratch import Scratch, materialize

WINDOW_WORDS = 50

_ANY_POSITION = 2**31 - 1

# Word ranges are stored as flat arrays: [start, stop, start, stop, ...].
_LEVEL_SCHEMA = (
    "doc_id long, text_hash long, copied array<int>,"
    " n_candidates long, candidates array<int>, fingerprints binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    measure: bool = True,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Remove from `text` every run of `window` words also found in a row with a smaller `doc_id`.

    Windows are matched against the original input, and repeats within a single document are kept.
    Each passage is removed with its trailing whitespace; all other text is unchanged. Adds:

    - `n_words` and `n_removed`: the original and removed word counts;
    - `removed_spans`: the `start` and exclusive `stop` of each passage, as zero-based word indices;
    - `longest_repeat`: the largest of `window`, `2 * window`, `4 * window`, ... for which the
      document shares that many consecutive words with another row, or 0. If `measure` is false,
      doubling stops at `window`; the same words are removed either way.

    Returns one row per input row. Null, empty and short texts are unchanged. Rows with the same
    `doc_id` are not deduplicated against each other, and rows with a null `doc_id` never match.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word: {window}.")
    with Scratch(documents.sparkSession) as scratch:
        texts = with_text_hash(documents).where(F.col("doc_id").isNotNull())
        repeats = materialize(_find_repeats(texts, window, measure, sizing, scratch))

    repeats = broadcast_if_small(repeats, "copied").select(
        F.struct(*repeats.columns).alias("__found")
    )
    join_condition = F.expr(
        "doc_id = __found.doc_id AND xxhash64(text) = __found.text_hash"
    )
    deduplicated = with_text_metrics(
        documents.join(repeats, join_condition, "left"),
        _remove_word_ranges,
        "__kept string, n_words long, n_removed long,"
        " removed_spans array<struct<start: int, stop: int>>",
        F.col("__found.copied"),
    )
    return deduplicated.withColumns(
        {
            "text": F.when(F.col("n_removed") > 0, F.col("__kept")).otherwise(
                F.col("text")
            ),
            "longest_repeat": F.coalesce("__found.longest_repeat", F.lit(0)),
        }
    ).drop("__found", "__kept")


def _find_repeats(
    texts: DataFrame, window: int, measure: bool, sizing: TaskSizing, scratch: Scratch
) -> DataFrame:
    """Return the `copied` ranges and `longest_repeat` for each row that shares a window."""
    full_range = F.array(F.lit(0), F.lit(_ANY_POSITION)).alias("candidates")
    candidate_docs = texts.select(*ROW_KEY, full_range, "text")
    length = (window + 1) // 2
    n_candidates = corpus_size(texts)[1] // TYPICAL_WORD_BYTES
    levels = []
    while True:
        repeats = find_shared_keys(
            candidate_docs,
            (
                partial(_hash_candidate_windows, length=length)
                if length <= window
                else _unpack_fingerprints
            ),
            partial(_extend_matches, length=length, window=window),
            _LEVEL_SCHEMA,
            n_candidates,
            exact=length >= window,
            sizing=sizing,
        )
        is_last = length == window and not measure
        level = scratch.materialize(
            repeats.drop("fingerprints") if is_last else repeats
        )
        levels.append(level.select(*ROW_KEY, "copied", F.lit(length).alias("length")))
        if is_last or not (n_candidates := level.agg(F.sum("n_candidates")).first()[0]):
            break
        next_candidates = level.where("n_candidates > 0").select(
            *ROW_KEY, "candidates", "fingerprints"
        )
        if length < window:
            candidate_ranges = broadcast_if_small(
                next_candidates.drop("fingerprints").distinct(), "candidates"
            )
            candidate_docs = texts.join(candidate_ranges, ROW_KEY).select(
                *ROW_KEY, "candidates", "text"
            )
            length = window
        else:
            candidate_docs = next_candidates
            length = 2 * length

    return (
        reduce(DataFrame.union, levels)
        .where(F.col("length") >= window)
        .groupBy(ROW_KEY)
        .agg(
            F.min_by("copied", "length").alias("copied"),
            F.max("length").alias("longest_repeat"),
        )
    )


def _hash_candidate_windows(rows: pa.RecordBatch, length: int) -> KeyLists:
    """Compute two independent hashes for each window that starts in a `candidates` range."""
    word_hashes = Words.of(rows["text"]).hashes()
    ranges = Ragged.from_arrow(rows["candidates"])
    n_windows = np.maximum(word_hashes.counts - length + 1, 0)
    starts = _ranges_to_positions(
        Ragged(np.minimum(ranges.values, ranges.spread(n_windows)), ranges.offsets)
    )
    indices = starts.spread(word_hashes.offsets[:-1]) + starts.values
    half_hashes = window_hashes(word_hashes.values, (length + 1) // 2)
    left = half_hashes[indices]
    right = half_hashes[indices + length // 2]
    keys = Ragged(combine_hashes(left, right), starts.offsets)
    return KeyLists(
        np.arange(len(rows)), keys, combine_hashes(right, left), starts.values
    )


def _unpack_fingerprints(rows: pa.RecordBatch) -> KeyLists:
    """Unpack the `fingerprints` that the previous level computed for the `candidates`."""
    starts = _ranges_to_positions(Ragged.from_arrow(rows["candidates"]))
    keys = np.frombuffer(b"".join(rows["fingerprints"].to_pylist()), np.uint64)
    return KeyLists(
        np.arange(len(rows)), Ragged(keys, starts.offsets), keys, starts.values
    )


def _extend_matches(shared: SharedKeys, length: int, window: int) -> Columns:
    """Derive the duplicate word ranges and next-level candidates from one level's matches."""
    records = shared.records.values
    extension = window - length if length < window else length
    positions = Ragged(records["value"], shared.records.offsets)
    candidates = _positions_to_ranges(positions, max_step=1, reach=1 - extension)
    is_duplicate = records["first_doc_id"] < records["doc_id"]

    fingerprints = pa.nulls(len(positions), pa.binary())
    if length >= window:
        starts = _ranges_to_positions(candidates)
        indices = np.searchsorted(
            *(pos.rows << 32 | pos.values for pos in (positions, starts))
        )
        next_keys = Ragged(
            combine_hashes(records["key"][indices], records["key"][indices + length]),
            starts.offsets,
        )
        fingerprints = pa.array(map(bytes, next_keys), pa.binary())
    return {
        "doc_id": shared.doc_id,
        "text_hash": shared.text_hash,
        "copied": _positions_to_ranges(
            positions.where(is_duplicate), max_step=length, reach=length
        ).to_arrow(),
        "n_candidates": _count_covered_positions(candidates),
        "candidates": candidates.to_arrow(),
        "fingerprints": fingerprints,
    }


def _positions_to_ranges(positions: Ragged, max_step: int, reach: int) -> Ragged:
    """Merge positions up to `max_step` apart into `[first, last + reach)`, dropping empty ranges."""
    rows, values = positions.rows, positions.values
    is_start = is_run_start(rows) | (np.diff(values, prepend=0) > max_step)
    start = values[is_start]
    stop = values[np.roll(is_start, -1)] + reach
    is_nonempty = stop > start
    counts = np.bincount(rows[is_start][is_nonempty], minlength=len(positions))
    return Ragged.from_counts(
        np.column_stack([start, stop])[is_nonempty].ravel(), 2 * counts
    )


def _count_covered_positions(ranges: Ragged) -> np.ndarray:
    """Count the positions covered by each row's ranges."""
    widths = ranges.values[1::2] - ranges.values[0::2]
    return Ragged(widths, ranges.offsets // 2).sums(widths)


def _ranges_to_positions(ranges: Ragged) -> Ragged:
    """Expand each row's ranges into individual positions."""
    start = ranges.values[0::2]
    stop = ranges.values[1::2]
    return Ragged.from_counts(
        concat_ranges(start, stop - start), _count_covered_positions(ranges)
    )


def _remove_word_ranges(texts: pa.Array, copied: pa.Array) -> Columns:
    """Count words and remove the `copied` ranges. `__kept` is empty for unchanged texts."""
    words = Words.of(texts)
    ranges = Ragged.from_arrow(copied)
    row = ranges.rows[0::2]
    start = ranges.values[0::2]
    stop = ranges.values[1::2]
    word_offsets = words.starts.offsets[row]
    text_end = words.encoded.offsets[1:] - 1
    byte_start = words.starts.values[word_offsets + start]
    byte_stop = np.append(words.starts.values, text_end[-1])[word_offsets + stop]

    keep_mask = words.encoded.spread(ranges.counts > 0)
    keep_mask[text_end] = False
    keep_mask[
        concat_ranges(byte_start, np.minimum(byte_stop, text_end[row]) - byte_start)
    ] = False
    spans = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
    return {
        "__kept": from_utf8_bytes(words.encoded.where(keep_mask)),
        "n_words": words.counts,
        "n_removed": _count_covered_positions(ranges),
        "removed_spans": pa.ListArray.from_arrays(ranges.offsets // 2, spans),
    }
