"""Test that the Jaccard similarity join has no false negatives or false positives."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged
from reviewloom.llm.jaccard_join import drop_near_duplicates, find_duplicate_clusters
from reviewloom.llm.shared_keys import TaskSizing
from reviewloom.llm.shingles import ShingleConfig
from reviewloom.llm.signature_tree import Nodes, find_similar_pairs
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    apply_random_edits,
    random_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def as_ragged(sets):
    values = np.array([token for tokens in sets for token in tokens], np.uint64)
    return Ragged.from_counts(values, [len(tokens) for tokens in sets])


@pytest.fixture(scope="module")
def corpus():
    """Build varied near-duplicates, a chain, a large cluster, boilerplate, tiny texts and edge cases."""
    rng, texts = random.Random(4), []
    for size in (4, 7, 12, 25, 60, 75, 150, 290, 600):
        base = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(size // 40 + 2))
            for _ in range(6)
        ]
        texts += [base[: size * twentieths // 20] for twentieths in (16, 17, 18, 19)]
    chain = random_words(rng, 300)
    texts += [chain[start : start + 100] for start in range(0, 200, 5)]
    cluster_base = random_words(rng, 120)
    boilerplate = random_words(rng, 80)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(7)) for _ in range(120)
    ]
    texts += [boilerplate + random_words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [random_words(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(80)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    return [
        *rows,
        *rows[:5],
        (3, " ".join(cluster_base)),
        (None, " ".join(cluster_base)),
        (None, None),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_dual_traversal_finds_exactly_the_similar_pairs(threshold):
    rng = random.Random(5)
    sets = [set(rng.sample(range(9), rng.randint(1, 9))) for _ in range(90)]
    sets += [set(rng.sample(range(200), rng.randint(150, 200))) for _ in range(30)]
    expected = {
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if Fraction(len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        >= threshold
    }

    def find_sorted_pairs(left_mask=None):
        pairs = zip(
            *find_similar_pairs(as_ragged(sets), threshold, left_mask), strict=True
        )
        return sorted(tuple(sorted(pair)) for pair in pairs)

    assert find_sorted_pairs() == sorted(expected)
    left_mask = np.arange(len(sets)) % 7 == 0
    assert find_sorted_pairs(left_mask) == sorted(
        (a, b) for a, b in expected if left_mask[a] != left_mask[b]
    )


def test_signature_trees_prune_most_cross_cluster_pairs(monkeypatch):
    comparison_counts, may_link = [], Nodes.may_link
    monkeypatch.setattr(
        Nodes,
        "may_link",
        lambda self, *args: comparison_counts.append(len(self))
        or may_link(self, *args),
    )
    sets = [
        {n % 16 + 16 * token for token in range(40)} | {10_000 + n} for n in range(256)
    ]
    left, _ = find_similar_pairs(as_ragged(sets), Fraction(4, 5))
    assert len(left) == 16 * (16 * 15 // 2)
    assert sum(comparison_counts) < 0.1 * (256 * 255 // 2)


def test_similar_sets_with_few_nonempty_partitions_share_a_key():
    config = ShingleConfig(1, Fraction(4, 5))
    words = pa.array([f"w{n}" for n in range(400)])
    partition_words = words.filter(config.sets(words).values % 16 == 0).to_pylist()
    batch = pa.record_batch(
        {"text": [" ".join(partition_words[:4]), " ".join(partition_words[:5])]}
    )
    subset_keys, superset_keys = config.parts(batch).keys
    assert set(subset_keys) & set(superset_keys)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (2, 40)])
def test_clusters_and_link_counts_match_brute_force(spark, corpus, length, percent):
    clusters_df = find_duplicate_clusters(
        documents(spark, corpus),
        length,
        percent / 100,
        tile_sets=16,
        sizing=TaskSizing(2_000, 2_000),
    )
    assert collect_multiset(clusters_df, *COLUMNS) == Counter(
        brute_force_components(corpus, length, percent)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, corpus, no_broadcasts):
    conflicting_cols = dict.fromkeys(
        ("component_id", "text_hash", "digest", "count"), F.lit("mine")
    )
    docs_df = documents(spark, corpus).withColumns(conflicting_cols)
    deduped_df = drop_near_duplicates(docs_df, tile_sets=8)
    components = brute_force_components(corpus, 5, 80)
    expected = {
        row
        for row, component in zip(corpus, components, strict=True)
        if component[0] == component[2]
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text", "digest") == Counter(
        (*row, "mine") for row in expected
    )


def test_empty_input_produces_no_clusters(spark):
    assert (
        find_duplicate_clusters(documents(spark, [])).select(*COLUMNS).collect() == []
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_clusters(documents(spark, []), threshold=0)
