"""Word shingle sets and lossless candidate generation for set similarity joins.

A set of n shingles differs from a similar set in at most d = n (1 - t) / t shingles. Shingles are
hashed into more than 2d *parts*, and each difference affects one part, so two similar sets have an
identical part. They also share one among their d + 1 rarest parts by corpus frequency, which stops
common boilerplate from making unrelated documents candidates. The minimum `doc_id` containing such
a part is an *anchor* (blocking key) of the set, so similar sets always share an anchor.

This combines the partition filter (Deng, Li, Wen and Feng, "An efficient partition based method for
exact set similarity joins", 2015) with the prefix filter.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.llm.arrays import (
    Ragged,
    combine_hashes,
    splitmix64,
    concat_ranges,
    is_run_start,
)
from reviewloom.llm.frames import Columns
from reviewloom.llm.shared_keys import KeyLists, SharedKeys
from reviewloom.llm.texts import Words, word_ngrams

_MIN_PARTS = 16


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle size in `words` and the minimum Jaccard similarity for two sets to match."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes. A text with too few words is one shingle."""
        words = Words.of(pc.ascii_lower(texts)).hashes()
        ngrams = word_ngrams(words, self.words)
        is_short = (words.counts > 0) & (ngrams.counts == 0)
        short = words.take(np.flatnonzero(is_short))
        short_hashes = short.sums(
            combine_hashes(short.values, concat_ranges(0, short.counts)), np.uint64
        )
        shingles = Ragged.from_counts(
            np.insert(ngrams.values, ngrams.offsets[:-1][is_short], short_hashes),
            ngrams.counts + is_short,
        )
        for text_shingles in shingles:
            text_shingles.sort()
        return shingles.where(is_run_start(shingles.rows, shingles.values))

    def describe(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count and a 128-bit digest that identifies its shingle set."""
        sets = self.sets(texts)
        digest_halves = [
            sets.sums(hashes, np.uint64)
            for hashes in (sets.values, splitmix64(sets.values))
        ]
        digests = [row.tobytes() for row in np.column_stack(digest_halves)]
        return {"n_shingles": sets.counts, "digest": pa.array(digests, pa.binary())}

    def expected_parts(self, n_documents: int, n_shingles: int) -> int:
        """Estimate the number of keys that `parts` generates for a corpus."""
        return int(
            min(
                n_documents * _MIN_PARTS + 3 * n_shingles * (1 / self.threshold - 1),
                n_shingles,
            )
        )

    def parts(self, batch: pa.RecordBatch) -> KeyLists:
        """Hash each set's non-empty parts, with the number of prunable parts as each key's value.

        Two sets are compared using the smaller set's part count, so each set is partitioned once
        per part count, from that of its smallest possible match up to its own.
        """
        sets = self.sets(batch["text"])
        min_match_size = -(
            -sets.counts * self.threshold.numerator // self.threshold.denominator
        )
        min_bits = self._part_bits(min_match_size)
        max_bits = self._part_bits(sets.counts)
        n_levels = np.where(sets.counts > 0, max_bits - min_bits + 1, 0)
        row_indices = np.repeat(np.arange(len(sets)), n_levels)
        n_parts = 2 ** concat_ranges(min_bits, n_levels)

        replicated = sets.take(row_indices)
        parts = Ragged.from_counts(
            np.zeros(n_parts.sum() + len(row_indices), np.uint64), n_parts + 1
        )
        part_ids = replicated.values.view(np.int64) & replicated.spread(n_parts - 1)
        np.add.at(
            parts.values,
            replicated.spread(parts.offsets[:-1]) + part_ids,
            replicated.values,
        )
        # Sets with so few non-empty parts that all could differ match on an extra, constant part.
        max_differences = self._differences(replicated.counts)
        parts.values[parts.offsets[1:] - 1] = (
            parts.sums(parts.values != 0) <= max_differences
        )

        non_empty = parts.where(parts.values != 0)
        keys = combine_hashes(non_empty.values, non_empty.spread(n_parts))
        n_prunable = np.maximum(non_empty.counts - max_differences - 1, 0)
        return KeyLists(
            row_indices,
            Ragged(keys, non_empty.offsets),
            keys,
            non_empty.spread(n_prunable),
        )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        slack = self.threshold.denominator - self.threshold.numerator
        return sizes * slack // self.threshold.numerator

    def _part_bits(self, sizes: np.ndarray) -> np.ndarray:
        required_parts = np.maximum(2 * self._differences(sizes) + 2, _MIN_PARTS)
        return np.ceil(np.log2(required_parts)).astype(np.int64)


def anchors(shared: SharedKeys) -> Columns:
    """Return each document's anchors after the prefix filter prunes its most frequent parts."""
    parts = shared.records.values
    list_ids = shared.records.rows
    by_count_desc = parts.take(np.lexsort((parts["key"], -parts["count"], list_ids)))
    in_prefix = concat_ranges(0, shared.records.counts) >= by_count_desc["value"]
    list_ids = list_ids[in_prefix]
    anchor_ids = by_count_desc["first_doc_id"][in_prefix]
    order = np.lexsort((anchor_ids, list_ids))
    distinct = order[is_run_start(list_ids[order], anchor_ids[order])]
    return {
        "doc_id": shared.doc_id[list_ids[distinct]],
        "text_hash": shared.text_hash[list_ids[distinct]],
        "anchor": anchor_ids[distinct],
    }
