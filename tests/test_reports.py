"""Tests for report cases not covered by the comparison with their reference SQL."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.operators.listings import clean_listings
from reviewloom.operators.reviews import filter_reviews_with_product_id, with_clean_text
from reviewloom.queries import audits, profiles
from reviewloom.reports import advice, phrases, profile, quality, sketches
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import read_table
from tests.builders import (
    collect_multiset,
    make_df,
    make_listing,
    raw_listings,
    raw_reviews,
    make_review,
    make_reviews,
)


@pytest.mark.parametrize(
    "values",
    [
        [n / 10 for n in range(10, 51)],
        [4.2] * 3,
        [n / 7 for n in range(700)],
        [1.0, 99.0, 500.0],
    ],
    ids=["on the edges", "all equal", "sevenths", "above the ceiling"],
)
def test_histograms_match_numpy(spark, values):
    counts = profile.value_counts(make_df(spark, zip(values), "size double"), ["size"])
    bins = (
        profile.histograms(counts, {"size": profile.Binning(40, 100)})
        .orderBy("bin")
        .collect()
    )
    expected_counts, edges = np.histogram(np.minimum(values, 100), bins=40)
    assert [row.row_count for row in bins] == list(expected_counts)
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == list(edges)


def test_alternatives_match_brute_force_search(spark):
    choice = random.Random(5).choice
    prices = [None, float("inf"), *(n / 4 for n in range(1, 60)), *[20.0] * 30, 1e6]
    # These prices are so large that their differences from many or all others round to one value.
    prices += [2.0**55, 2.0**67] * 2
    skin_types = ["dry"] * 20 + ["oily"] * 2 + [f"rare {n}" for n in range(3)]
    ratings = [1.0, 3.5, 4.5]
    rows = [
        (f"P{n}", choice(skin_types), "spf", choice(prices), choice(ratings), n % 3)
        for n in range(400)
    ]
    rows += [(f"Q{n}", "dear", "spf", n + 1.0, 4.5, 50 - n) for n in range(40)]
    rows += [
        (f"R{exponent}", "dear", "spf", 2.0**exponent, 1.0, 5)
        for exponent in (30, 54, 57, 67)
    ]
    schema = "product_id string, skin string, problem string, price_num float, avg_rating double"
    actual = advice.find_better_alternatives(
        make_df(spark, rows, f"{schema}, review_count long")
    )

    priced = [row for row in rows if row[3] not in (None, float("inf"))]
    expected = set()
    for product, skin, _, price, rating, _ in priced:
        candidates = [
            (abs(price - r[3]), -r[5], r[0])
            for r in priced
            if r[1] == skin and r[4] == 4.5
        ]
        for rank, (price_diff, _, alternative) in enumerate(
            sorted(candidates)[:3] if rating == 1.0 else [], 1
        ):
            expected.add((product, rank, alternative, price_diff))
    assert collect_multiset(actual) == Counter(expected)


def test_rejected_reviews_keep_raw_columns_and_include_all_but_one_duplicate(spark):
    rows = [
        *make_reviews("P1", [5.0] * 4),
        *[make_review("Twin", title="tied")] * 3,
        make_review(product="P2", title="lonely"),
        make_review(product="P3", title="unlisted"),
        make_review(text="Short", title="terse"),
        make_review(text="<br>", title="blank"),
        {},
    ]
    listings = clean_listings(
        raw_listings(spark, [make_listing("P1"), make_listing("P2")])
    )
    rejected = quality.find_rejected_reviews(
        raw_reviews(spark, rows), listings, Scratch(spark)
    )
    assert set(schemas.RAW_REVIEW.names) < set(rejected.columns)
    assert collect_multiset(rejected, "title", "reason") == {
        ("tied", "duplicate"): 2,
        ("lonely", "few_reviews"): 1,
        ("unlisted", "no_listing"): 1,
        ("terse", "too_short"): 1,
        ("blank", "no_text"): 1,
        (None, "no_product"): 1,
    }


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (audits.field_completeness, 24),
        (audits.keyword_overmatch, 43),
        (profiles.threshold_sweep, 25),
        (profiles.stage_funnel, 9),
        (profiles.output_length_profile, 0),
        (profiles.pair_distributions, 0),
        (profiles.approx_heavy_products, 0),
    ],
)
def test_reports_return_expected_rows_for_empty_input(spark, empty_data, query, rows):
    report = query(spark, empty_data).collect()
    assert len(report) == rows
    assert not any(row[-1] for row in report)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approx_distinct_reviewers_match_exact_count_within_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    users_by_product = defaultdict(list)
    for row in filter_reviews_with_product_id(
        read_table(spark, data_dir, "reviews")
    ).collect():
        users_by_product[row.product_id].append(row.user_id)
    estimates = profiles.approx_distinct_reviewers(spark, data_dir).collect()
    assert len(estimates) == len(users_by_product)
    for product, review_count, reviewer_count in estimates:
        assert review_count == len(users_by_product[product])
        assert reviewer_count == pytest.approx(
            len(set(users_by_product[product]) - {None}), rel=0.02
        )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approx_length_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lengths = defaultdict(list)
    reviews = with_clean_text(read_table(spark, data_dir, "reviews"))
    for row in reviews.where("word_count > 0").collect():
        rating = 3 if row.rating is None else row.rating
        polarity = (
            "positive" if rating >= 4 else "negative" if rating <= 2 else "neutral"
        )
        lengths[polarity].append(row.word_count)
    quantiles = profiles.approx_length_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 18
    for polarity, pct, word_count in quantiles:
        observed = np.array(lengths[polarity])
        assert word_count in observed
        assert (
            np.mean(observed < word_count) - 0.001
            <= pct / 100
            <= np.mean(observed <= word_count) + 0.001
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'at the limit' "
        "WHEN id % 600 IN (5, 7) THEN 'below it' ELSE string(id) END"
    )
    reviews = spark.range(600_000).select(F.expr(product_expr).alias("parent_asin"))
    heavy_hitters = dict(
        sketches.find_heavy_hitter_products(reviews.to(schemas.RAW_REVIEW)).collect()
    )
    assert heavy_hitters == pytest.approx(
        {"third": 200_000, "at the limit": 3_000}, abs=300
    )


def test_phrases_end_at_punctuation_and_count_once_per_review(spark):
    rows = [
        ("P1", "A CRASH, didn’t work - didn’t work", 1.0),
        ("P1", "crash didn’t", 2.0),
        ("P2", "a crash. Didn’t work", 0.0),
        ("P3", "didn’t work", 3.0),
        ("P3", "a work of art", 4.0),
        ("P3", "fine", 5.0),
    ]
    reviews = make_df(spark, rows, "product_id string, clean_text string, rating float")
    assert sorted(
        phrases.extract_complaint_phrases(reviews, min_products=2).collect()
    ) == [
        ("a crash", 2, 0, 2, 2.0, True),
        ("crash", 3, 0, 2, 3.0, True),
        ("didn’t", 3, 0, 2, 3.0, False),
        ("didn’t work", 2, 0, 2, 2.0, False),
    ]
    assert (
        phrases.extract_complaint_phrases(reviews.where("rating > 2"), 0, 0).collect()
        == []
    )
