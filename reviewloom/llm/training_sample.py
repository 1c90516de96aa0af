"""Bounded, deterministic sampling of labelled texts for fitting a small model in one process."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged
from reviewloom.llm.frames import iter_text_slices, sanitized_text
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import constant_table

SAMPLE_BYTES = 2**24


def sample_texts(
    labelled_docs: DataFrame,
    max_texts: int,
    max_bytes: int = SAMPLE_BYTES,
    max_per_label: int | None = None,
) -> tuple[pa.Array, np.ndarray]:
    """Return up to `max_texts` untruncated texts totalling at most `max_bytes`, and their labels.

    Distinct (`text`, `label`) pairs are sampled by text hash, so duplicates and row order do not
    affect the result. If `max_per_label` is set, labels are sampled round-robin, up to that many
    texts each. Rows with a null label or a null or empty text are excluded.
    """
    examples = labelled_docs.where(
        F.col("label").isNotNull() & (F.col("text") != "")
    ).select(F.xxhash64("text").alias("draw"), "label", sanitized_text().alias("text"))
    sizes = examples.select(
        "draw", "label", F.octet_length("text").alias("size")
    ).distinct()
    with Scratch(labelled_docs.sparkSession) as scratch:
        sizes = scratch.materialize(sizes)
        if max_per_label is None:
            candidates = sizes.orderBy("draw", "label").take(max_texts)
        else:
            candidates = _sample_round_robin(sizes, max_texts, max_per_label)

    selected_keys, remaining_bytes = [], max_bytes
    for row in candidates:
        if row.size <= remaining_bytes:
            selected_keys.append((row.draw, row.label))
            remaining_bytes -= row.size
    key_table = constant_table(
        labelled_docs.sparkSession, selected_keys, sizes.select("draw", "label").schema
    )
    sampled_examples = examples.join(
        F.broadcast(key_table), ["draw", "label"], "left_semi"
    ).distinct()
    sample = sampled_examples.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _sample_round_robin(
    sizes: DataFrame, max_texts: int, max_per_label: int
) -> list[Row]:
    """Select each label's lowest hashes round-robin, without shuffling a label to one partition."""
    label_counts = (
        sizes.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_texts)
    )
    estimated_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = sizes.join(F.broadcast(label_counts), "label").where(
        estimated_rank <= 2 * max_per_label + 20
    )
    rows_by_label = defaultdict(list)
    for row in candidates.orderBy(estimated_rank, "label").take(2 * max_texts):
        rows_by_label[row.label].append(row)
    rounds = islice(zip_longest(*rows_by_label.values()), max_per_label)
    return [row for round_rows in rounds for row in round_rows if row is not None][
        :max_texts
    ]


def count_features(
    texts: pa.Array, extract_features: Callable[[pa.Array], Iterable[Ragged]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hashed features, across all feature groups, and their counts."""
    for text_slice in iter_text_slices(texts):
        for feature_groups in zip(*extract_features(texts[text_slice]), strict=True):
            features, counts = np.unique(
                np.concatenate(feature_groups), return_counts=True
            )
            yield features.astype(np.int32), counts.astype(np.float32)
