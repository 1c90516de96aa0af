"""Test that mixing meets each source's target and samples uniformly within a source."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewloom.llm import mixing
from tests.builders import collect_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of

WEIGHTS = mixing.cyclic_weights(1, 2, 3)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)
    sources = ["hot"] * 12 + ["a", "a", "B", "é", "", None]
    rows = [
        (n, "word " * rng.randrange(1, 40), rng.choice(sources)) for n in range(600)
    ]
    rows += [(1_000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, rows[0], rows[0], (None, "no id", "a"), (2_000, None, "wordless")]


def test_excess_budget_of_capped_sources_is_redistributed():
    sizes = {"a": 900, "b": 90, "c": 10, None: 0}
    targets = mixing.compute_source_targets(
        sizes, WEIGHTS(list(sizes)), share=1, max_copies=3
    )
    assert targets == {"a": 700, "b": 270, "c": 30, None: 0}
    targets = mixing.compute_source_targets(
        sizes, {"a": 3, "b": 1}, share=0.5, max_copies=3
    )
    assert targets == {"a": 375, "b": 125, "c": 0, None: 0}


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    sizes = np.array([90, 40, 40, 7, 3, 1])
    probabilities = np.array([0.3, 0.9, 0.0, 0.5, 0.3, 0.1])
    rng, outcomes = np.random.default_rng(11), []
    for _ in range(6_000):
        selected, residual = mixing.pivotal_sample(
            sizes, sizes * probabilities, rng.random(len(sizes))
        )
        assert np.count_nonzero(residual) <= 1
        assert selected @ sizes + residual.sum() == pytest.approx(sizes @ probabilities)
        outcomes.append(selected + residual / sizes)
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.02)


def test_deep_sampling_tree_meets_targets_within_half_a_document(spark, corpus):
    def collect_copy_counts(num_partitions):
        sized_df = mixing.with_sizes(documents(spark, corpus, num_partitions))
        return mixing.with_copy_counts(sized_df, WEIGHTS, node_documents=8).collect()

    rows = collect_copy_counts(num_partitions=1)
    by_source = defaultdict(list)
    assert Counter(rows) == Counter(collect_copy_counts(num_partitions=4))
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        corpus
    )
    for row in rows:
        assert row.size == len(words_of(row.text))
        assert row.taken == row.copies * row.size <= 3 * row.size
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        abs_error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
    total_target = sum(source_rows[0].target for source_rows in by_source.values())
    assert total_target == pytest.approx(sum(row.size for row in rows))


def test_mix_repeats_whole_rows_and_preserves_conflicting_columns(spark):
    rows = [(1, "a b", "x"), (2, "c d", "x"), (3, "e f g h", "y"), (4, "", "x")]
    conflicting_cols = dict.fromkeys(
        ("size", "copies", "row", "document", "col"), F.lit("mine")
    )
    docs_df = documents(spark, rows).withColumns(conflicting_cols)
    mixed_df = mixing.mix_sources(docs_df, {"x": 1})
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_multiset(mixed_df, "doc_id", "size", "copies") == {
        (n, "mine", "mine"): 2 for n in (1, 2)
    }


def test_empty_input_produces_empty_mix(spark):
    assert mixing.mix_sources(documents(spark, []), WEIGHTS).collect() == []
