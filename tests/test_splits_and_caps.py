"""Tests for deterministic dataset splits and row limits."""

import math

import pytest
from pyspark.sql import functions as F

from reviewloom.operators.sampling import sample_rows, take_first_stored_rows
from reviewloom.operators.splits import find_leaked_products, split_sizes, with_split
from reviewloom.queries.cleaning import cap_reviews
from reviewloom.sources.tables import read_table
from tests.builders import (
    collect_multiset,
    make_df,
    pair,
    raw_reviews,
    make_review,
    stored_pairs,
)


@pytest.fixture
def many_products(spark):
    return spark.range(20_000).select(F.format_string("P%d", "id").alias("product_id"))


@pytest.mark.parametrize(
    "shares", [{"train": 0.8, "val": 0.1, "test": 0.1}, {"a": 1, "b": 3}]
)
def test_split_sizes_match_configured_proportions(many_products, shares):
    sizes = dict(
        with_split(many_products, shares=shares).groupBy("split").count().collect()
    )
    for name, share in shares.items():
        fraction = share / sum(shares.values())
        assert abs(sizes[name] - 20_000 * fraction) < 4 * math.sqrt(
            20_000 * fraction * (1 - fraction)
        )


def test_split_assignment_depends_only_on_id_and_seed(many_products):
    assignments = set(collect_multiset(with_split(many_products)))
    assert (
        set(
            collect_multiset(
                with_split(many_products.union(many_products).repartition(3))
            )
        )
        == assignments
    )
    assert set(collect_multiset(with_split(many_products, seed=7))) != assignments


def test_split_sizes_include_empty_splits(spark):
    rows = [pair(1, text="t"), pair(2, product_id="P1"), pair(3, product_id=None)]
    rows.append(pair(folder="val"))
    assert set(collect_multiset(split_sizes(stored_pairs(spark, rows)))) == {
        ("train", 3, 1, 1, 75.0),
        ("val", 1, 1, 0, 25.0),
        ("test", 0, 0, 0, 0.0),
    }
    assert split_sizes(stored_pairs(spark, []), ["val"]).collect() == [
        ("val", 0, 0, 0, 0.0)
    ]


def test_only_products_in_multiple_splits_are_reported_as_leaked(spark):
    rows = [pair(1), pair(1), pair(1, folder="test"), pair(2), pair(2)]
    rows += [pair(product_id=None), pair(product_id=None, folder="val")]
    assert find_leaked_products(stored_pairs(spark, rows)).collect() == [
        ("P1", 2, 0, 1)
    ]


@pytest.mark.parametrize("count", [0, 1, 150, 420, 599, 600, 601])
def test_sample_rows_returns_deterministic_subset_of_exact_size(spark, count):
    rows = [
        *(make_review(f"No. {n}") for n in range(300)),
        *[make_review()] * 200,
        *[{}] * 100,
    ]
    reviews = raw_reviews(spark, rows)
    sampled = collect_multiset(sample_rows(reviews, count))
    assert sampled.total() == min(count, 600)
    assert sampled <= collect_multiset(reviews)
    assert sampled == collect_multiset(
        sample_rows(raw_reviews(spark, rows[::-1]).repartition(3), count)
    )


def test_cap_reviews_keeps_all_rows_when_under_limit(spark, awkward_data):
    assert collect_multiset(cap_reviews(spark, awkward_data)) == collect_multiset(
        read_table(spark, awkward_data, "reviews")
    )


@pytest.mark.parametrize("count", [0, 3, 4, 4_098, 9_004, 20_000])
def test_first_stored_rows_are_selected_by_file_name_then_row_number(spark, count):
    row_counts = {"a9": 5, "a10": 9_000, "B": 3}
    positions = [
        (name, row_no)
        for name, size in row_counts.items()
        for row_no in range(size, 0, -1)
    ]
    actual = take_first_stored_rows(
        make_df(spark, positions, "file_name string, row_no long"), count
    )
    assert sorted(actual.collect()) == sorted(positions)[:count]
