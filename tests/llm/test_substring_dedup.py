"""Tests that substring deduplication removes exactly the passages found in earlier documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewloom.llm.shared_keys import TaskSizing
from reviewloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_kept_words,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with edge cases and shared passages of varying length, one in a third of the rows."""
    rng = random.Random(6)
    passages = [
        random_words(rng, length) for length in (3, 6, 7, 8, 15, 49, 50, 51, 130)
    ]
    texts = [
        random_words(rng, rng.randrange(3))
        + apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
        for _ in range(90)
    ]
    texts += [rng.choice(texts) + passages[-2] + rng.choice(texts) for _ in range(60)]
    texts += [random_words(rng, 40, vocabulary=2) for _ in range(20)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    shared_passage = " ".join(passages[-1])
    return [
        *rows,
        *rows[:9],
        (-20, shared_passage),
        (70, f"other {shared_passage}"),
        (None, shared_passage),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("window", "may_broadcast"), [(1, True), (7, False), (50, True)]
)
def test_retained_words_match_brute_force(
    spark, corpus, request, window, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("no_broadcasts")
    deduped_df = remove_repeated_passages(
        documents(spark, corpus), window, measure=False, sizing=TaskSizing(3_000, 3_000)
    )
    expected = Counter(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
            *kept_words,
        )
        for (doc_id, text), kept_words in zip(
            corpus, brute_force_kept_words(corpus, window), strict=True
        )
    )
    actual = (
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text))
        for row in deduped_df.collect()
    )
    assert Counter(actual) == expected


def test_preserves_whitespace_and_reports_removed_spans_and_longest_repeat(spark):
    long_passage = " ".join(f"n{n}" for n in range(13))
    rows = [
        (1, "a b c d"),
        (2, " x\n\na b\tc y  b c d\n"),
        (3, "p q r  p q r"),
        (4, None),
        (5, long_passage),
        (6, f"{long_passage} end"),
        *((n, f"{long_passage} " + "more " * 11) for n in (7, 8)),
        *((n, "same " * 11) for n in (9, 10)),
    ]
    documents_df = documents(spark, rows).withColumns(
        {"n_words": F.lit("old"), "copied": F.lit("mine")}
    )
    deduped_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents_df, window=3).collect()
    }
    expected_changes = {2: " x\n\ny  ", 6: "end", 7: "more " * 11, 8: "", 10: ""}
    assert {n: row.text for n, row in deduped_by_id.items()} == dict(
        rows
    ) | expected_changes
    assert [deduped_by_id[n].longest_repeat for n in range(1, 11)] == [
        3,
        3,
        0,
        0,
        12,
        12,
        24,
        24,
        6,
        6,
    ]
    assert [tuple(span) for span in deduped_by_id[2].removed_spans] == [(1, 4), (5, 8)]
    assert (
        deduped_by_id[2].n_words,
        deduped_by_id[2].n_removed,
        deduped_by_id[2].copied,
    ) == (8, 6, "mine")


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    rng = random.Random(7)
    passage = random_words(rng, 50)
    filler = random_words(rng, 300_000)
    rows = [(1, " ".join(passage)), (2, " ".join(filler + passage))]
    deduped_row = (
        remove_repeated_passages(documents(spark, rows)).where("doc_id = 2").first()
    )
    assert words_of(deduped_row.text) == filler


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
