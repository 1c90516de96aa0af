"""Pack documents into training sequences using constrained best-fit-decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are hash-partitioned into groups of bounded size, regardless of source
or cluster, and each group is packed independently, largest piece first. Open bins are sorted by
remaining capacity, and each tracks its sources and duplicate clusters in bitmaps. Each piece goes
into the first compatible bin with enough capacity.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged, concat_ranges
from reviewloom.llm.frames import (
    TYPICAL_WORD_BYTES,
    Columns,
    corpus_size,
    with_text_metrics,
)
from reviewloom.llm.texts import Words

GROUP_PIECES = 4096
GROUP_BYTES = 2**25


@dataclass(frozen=True)
class BinConstraints:
    """Per-bin limits. In addition, a bin never holds two pieces of the same duplicate cluster."""

    capacity: int = 2048
    """Maximum number of words per bin."""

    max_sources: int = 3

    keep_apart: Sequence[tuple[str | None, str | None]] = ()
    """Source pairs that must not share a bin. A self-pair limits a source to one piece per bin."""

    def __post_init__(self):
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("A bin needs room for one word of one source.")


def pack_documents(
    documents: DataFrame,
    constraints: BinConstraints = BinConstraints(),
    cluster: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack documents into bins, assigning every word to exactly one bin.

    Rows with the same non-null value in the column named by `cluster` are duplicates; pass the
    `component_id` of a similarity join to separate near duplicates too. Returns one row per piece
    with its `bin_id` and `bin_offset`, its document's `doc_id` and `source`, its `word_start` in
    the document, and its `n_words` and `text`. Bin ids are unique but not consecutive.

    A document without words yields one row with 0 words and a null bin. Null is treated as a
    regular source, and duplicate rows are all packed. Ties go to the smaller `doc_id` and the older
    bin.
    """
    n_rows, text_bytes = corpus_size(documents)
    expected_pieces = n_rows + text_bytes / (TYPICAL_WORD_BYTES * constraints.capacity)
    n_groups = max(
        math.ceil(max(expected_pieces / group_pieces, text_bytes / GROUP_BYTES)), 1
    )

    cluster_hash = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster))
    pieces = with_text_metrics(
        documents.select("doc_id", "source", "text", cluster_hash.alias("cluster")),
        partial(_chunk_texts, capacity=constraints.capacity),
        "pieces array<struct<word_start: long, n_words: long, text: string>>",
    ).select("doc_id", "source", "cluster", F.inline("pieces"))
    piece_hash = F.xxhash64("doc_id", "cluster", "word_start")
    columns = ["doc_id", "source", "word_start", "n_words", "text"]
    tie_breakers = [
        (name, "ascending")
        for name in ("doc_id", "word_start", "cluster", "source", "text")
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_words", "descending"), *tie_breakers])
        items = (group[name].to_pylist() for name in ("n_words", "source", "cluster"))
        bins, offsets = np.array(
            pack_best_fit(zip(*items, strict=True), constraints), np.int64
        ).T
        output_cols = {
            "bin_id": pa.array(
                bins * n_groups + group["group"][0].as_py(), mask=bins < 0
            ),
            "bin_offset": pa.array(offsets, mask=bins < 0),
            **{name: group[name] for name in columns},
        }
        return pa.table(output_cols).take(np.lexsort((offsets, bins)))

    ddl = f"bin_id long, bin_offset long, {pieces.select(columns).schema.toNullable().toDDL()}"
    return (
        pieces.withColumn("group", F.pmod(piece_hash, n_groups))
        .groupBy("group")
        .applyInArrow(pack_group, ddl)
    )


def build_sequences(pieces: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Aggregate each bin from `pack_documents` into `doc_ids`, `n_words` and concatenated `text`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("bin_offset", "doc_id", "text"))
    )
    return (
        pieces.where(F.col("bin_id").isNotNull())
        .groupBy("bin_id")
        .agg(
            sorted_pieces["doc_id"].alias("doc_ids"),
            F.sum("n_words").alias("n_words"),
            F.array_join(sorted_pieces["text"], separator).alias("text"),
        )
    )


def pack_best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], constraints: BinConstraints
) -> list[tuple[int, int]]:
    """Return `(bin, offset)` for each `(size, source, cluster)` in order, or `(-1, -1)` if empty."""
    source_bits = _make_bit_allocator()
    cluster_bits = _make_bit_allocator()
    conflict_masks = defaultdict(int)
    for source_a, source_b in constraints.keep_apart:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]

    open_bins = []
    bin_sources = []
    bin_clusters = []
    assignments = []
    for size, source, cluster in items:
        if not size:
            assignments.append((-1, -1))
            continue
        source_bit = source_bits[source]
        conflict_mask = conflict_masks[source]
        cluster_bit = 0 if cluster is None else cluster_bits[cluster]
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_id = open_bins[i]
            conflicts = (
                bin_clusters[bin_id] & cluster_bit
                or bin_sources[bin_id] & conflict_mask
            )
            n_sources = (bin_sources[bin_id] | source_bit).bit_count()
            if not conflicts and n_sources <= constraints.max_sources:
                del open_bins[i]
                break
        else:
            free_space = constraints.capacity
            bin_id = len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bin_sources[bin_id] |= source_bit
        bin_clusters[bin_id] |= cluster_bit
        assignments.append((bin_id, constraints.capacity - free_space))
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return assignments


def _make_bit_allocator() -> defaultdict:
    """Return a mapping that assigns the next unused bit to each new key."""
    bits = defaultdict(lambda: 1 << len(bits))
    return bits


def _chunk_texts(texts: pa.Array, capacity: int) -> Columns:
    """Split each text losslessly into pieces of `capacity` words plus a remainder."""
    words = Words.of(texts)
    n_pieces = np.maximum(-(-words.counts // capacity), 1)
    starts = Ragged.from_counts(concat_ranges(0, n_pieces) * capacity, n_pieces)
    row = starts.rows
    is_continuation = starts.values > 0
    begin = words.encoded.offsets[row]
    end = words.encoded.offsets[row + 1] - 1
    begin[is_continuation] = words.starts.values[
        (words.starts.offsets[row] + starts.values)[is_continuation]
    ]
    end[np.roll(is_continuation, -1)] = begin[is_continuation]
    data = words.encoded.values.tobytes()
    pieces = {
        "word_start": starts.values,
        "n_words": np.minimum(words.counts[row] - starts.values, capacity),
        "text": pa.array(
            [data[a:b] for a, b in zip(begin, end, strict=True)], pa.string()
        ),
    }
    structs = pa.record_batch(pieces).to_struct_array()
    return {"pieces": pa.ListArray.from_arrays(starts.offsets, structs)}
