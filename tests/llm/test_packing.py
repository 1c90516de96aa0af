"""Test that bin packing preserves all words, satisfies constraints and picks the best-fit bin."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reviewloom.llm.packing import (
    BinConstraints,
    pack_best_fit,
    pack_documents,
    build_sequences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of

CONSTRAINTS = BinConstraints(
    capacity=40, max_sources=2, keep_apart=[("a", "b"), (None, None)]
)


def is_allowed(items):
    """Return whether the `(size, source, cluster)` items can share a bin under `CONSTRAINTS`."""
    sizes, sources, clusters = zip(*items, strict=True)
    clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(sizes) <= 40
        and len(set(sources)) <= 2
        and not {"a", "b"} <= set(sources)
        and sources.count(None) <= 1
        and len(set(clusters)) == len(clusters)
    )


def test_best_fit_assigns_each_item_to_fullest_feasible_bin():
    rng, bins, expected = random.Random(12), [], []
    items = [
        (
            rng.randint(1, 30),
            rng.choice(["a", "b", "c", "d", None]),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(400)
    ]
    for item in items:
        bin_loads = {
            bin_id: sum(size for size, _, _ in bin_items)
            for bin_id, bin_items in enumerate(bins)
            if is_allowed([*bin_items, item])
        }
        best_bin = max(bin_loads, key=bin_loads.get, default=len(bins))
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append(item)
        expected.append((best_bin, bin_loads.get(best_bin, 0)))
    assert pack_best_fit(items, CONSTRAINTS) == expected


def test_all_words_are_packed_within_constraints(spark):
    rng = random.Random(13)
    texts = [" ".join(random_words(rng, rng.randrange(1, 100))) for _ in range(200)]
    texts += ["one very common text"] * 100 + EDGE_CASE_TEXTS
    rows = [
        (n, text, rng.choice(["a", "b", "c", "c", None]))
        for n, text in enumerate(texts)
    ]
    rows.append((None, "no id", "c"))
    conflicting_cols = dict.fromkeys(
        ("bin_id", "cluster", "group", "n_words"), F.lit("mine")
    )

    def collect_chunks(num_partitions):
        docs_df = documents(spark, rows, num_partitions).withColumns(conflicting_cols)
        return pack_documents(docs_df, CONSTRAINTS, group_pieces=250).collect()

    chunks = collect_chunks(num_partitions=1)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert Counter(chunks) == Counter(collect_chunks(num_partitions=4))
    reconstructed = defaultdict(str)
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.word_start):
        assert chunk.n_words == len(words_of(chunk.text))
        assert chunk.word_start == len(words_of(reconstructed[chunk.doc_id]))
        assert chunk.word_start % 40 == 0
        assert (chunk.bin_id is None) == (chunk.n_words == 0)
        reconstructed[chunk.doc_id] += chunk.text
        bins[chunk.bin_id].append(chunk)
    assert reconstructed == {doc_id: text or "" for doc_id, text in text_by_id.items()}
    del bins[None]
    for bin_chunks in bins.values():
        assert is_allowed(
            [
                (chunk.n_words, chunk.source, text_by_id[chunk.doc_id])
                for chunk in bin_chunks
            ]
        )
        positions = [
            pos
            for chunk in bin_chunks
            for pos in range(chunk.bin_offset, 40)[: chunk.n_words]
        ]
        assert sorted(positions) == list(
            range(sum(chunk.n_words for chunk in bin_chunks))
        )


def test_duplicate_rows_and_cluster_members_get_separate_sequences(spark):
    rows = [
        (1, "a b c", "x", "g"),
        (1, "a b c", "x", "g"),
        (2, "d e", "x", "g"),
        (3, "f", "x"),
    ]
    chunks_df = pack_documents(documents(spark, rows), CONSTRAINTS, cluster="lang")
    actual = sorted(
        row[1:] for row in build_sequences(chunks_df, separator=" | ").collect()
    )
    assert actual == [([1], 3, "a b c"), ([1, 3], 4, "a b c | f"), ([2], 2, "d e")]


def test_empty_input_produces_no_bins(spark):
    assert pack_documents(documents(spark, [])).collect() == []
