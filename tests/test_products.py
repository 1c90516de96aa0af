"""Tests for per-product aggregates, labels and quotes."""

import random
from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest

from reviewloom.lexicons import PERSONAL_CARE
from reviewloom.operators import products, quotes
from reviewloom.operators.ledger import (
    build_product_aggregates,
    products_from_aggregates,
)
from reviewloom.operators.listings import clean_listings
from reviewloom.operators.phrase_tags import count_phrase_votes
from reviewloom.operators.reviews import clean_reviews
from reviewloom.queries.inputs import QueryInputs
from reviewloom.settings import DatasetSettings
from tests.builders import (
    collect_multiset,
    make_df,
    make_listing,
    extract_prefix,
    raw_listings,
    raw_reviews,
    make_review,
    make_reviews,
)


@pytest.fixture
def cleaned(spark):
    return lambda rows: clean_reviews(raw_reviews(spark, rows))


def collect_quote_prefixes(quotes_df):
    rows = quotes_df.orderBy("product_id", "polarity", "place").collect()
    return [(row.polarity, extract_prefix(row.clean_text)) for row in rows]


def test_only_listed_products_with_at_least_five_clean_reviews_are_summarized(
    spark, cleaned
):
    rows = [
        *make_reviews("P1", [5.0, 4.0, 3.5, 2.0, 1.0]),
        make_review("Unrated", rating=None, verified_purchase=None),
        *make_reviews("few", [5.0] * 4) * 2,
        *make_reviews("unlisted", [5.0] * 5),
    ]
    listings = clean_listings(
        raw_listings(spark, [make_listing("P1"), make_listing("few")])
    )
    summary_df = products.summarize_products(cleaned(rows), listings)
    assert summary_df.select(*products.PRODUCT_COLUMNS).collect() == [
        ("P1", "Night Cream", "12.50", "low", 18.5 / 6, 6, 5, 2, 2, 83, 33)
    ]


def test_selects_most_voted_label_and_breaks_ties_by_lexicon_order(cleaned):
    rows = [
        make_review("dry face, vegan", "tie"),
        make_review("OILY SKIN, unscented", "tie"),
        make_review("oily skin with wrinkles", "majority"),
        make_review("fine lines", "majority"),
        make_review(product="silent"),
    ]
    labeled = products.label_products(cleaned(rows), None, min_reviews=1)
    assert set(
        collect_multiset(
            labeled, "product_id", "skin_type", "concern", "skin", "problem"
        )
    ) == {
        ("tie", "oily", "fragrance_free", "oily skin", "fragrance free"),
        ("majority", "aging", "anti_aging", "aging skin", "anti aging"),
        ("silent", None, None, "all skin", "general skincare"),
    }


def test_label_products_accepts_custom_lexicons(cleaned):
    lexicons = replace(
        PERSONAL_CARE, skin_types={"very_pale": ["Freckles"]}, concerns={}
    )
    labeled = products.label_products(
        cleaned([make_review("freckles and dry skin")]),
        None,
        min_reviews=1,
        lexicons=lexicons,
    )
    assert labeled.select("skin", "concern").collect() == [("very pale skin", None)]


def test_complaint_filter_applies_only_to_positive_quotes(cleaned):
    rows = [
        make_review("Whatever", helpful_vote=99),
        make_review("Lovely", helpful_vote=-5),
        *(make_review(f"Awful {n}", rating=1.0, helpful_vote=n // 2) for n in range(4)),
    ]
    assert collect_quote_prefixes(quotes.top_quotes(cleaned(rows), None)) == [
        ("negative", "Awful 2"),
        ("negative", "Awful 3"),
        ("negative", "Awful 0"),
        ("positive", "Lovely"),
    ]


def test_positive_quote_with_complaint_is_kept_as_fallback(cleaned):
    rows = [make_review("A rash"), *make_reviews("P1", [3.0] * 4)]
    rows += make_reviews("few", [5.0, 5.0, 1.0, 3.0])
    assert collect_quote_prefixes(quotes.top_quotes(cleaned(rows), None)) == [
        ("positive", "A rash")
    ]


def test_quotes_require_ten_words_even_when_min_words_is_lower(spark):
    rows = [
        make_review(text="word " * word_count, helpful_vote=-word_count)
        for word_count in (9, 10)
    ]
    reviews = clean_reviews(raw_reviews(spark, rows), min_words=1)
    (quote,) = quotes.top_quotes(reviews, None, min_reviews=2).collect()
    features = products.build_product_features(reviews, None, min_reviews=2).first()
    assert quote.clean_text == features.pos_quote == " ".join(["word"] * 10)


def test_products_from_aggregates_match_staged_pipeline(spark, awkward_data):
    inputs = QueryInputs(spark, awkward_data)
    settings = DatasetSettings()
    aggregates = build_product_aggregates(
        inputs.raw_reviews(), inputs.raw_listings(), settings
    )
    expected = inputs.described_products()
    assert collect_multiset(
        products_from_aggregates(aggregates, settings), *expected.columns
    ) == collect_multiset(expected)


@pytest.mark.parametrize("size", [0, 50, 5_000])
def test_phrase_votes_match_naive_substring_search(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("abÉé.😀 ", k=12)) for _ in range(60)]
    phrases = [
        (
            f"list {n % 3}",
            rng.randrange(4),
            f"label {n % 40}",
            rng.choice(texts)[n % 13 :][:5],
        )
        for n in range(size)
    ]
    mentions, votes = Counter(), Counter()
    for text in texts:
        matches = sorted(row[:3] for row in phrases if row[3].lower() in text.lower())
        mentions.update({(lexicon, label) for lexicon, _, label in matches})
        votes.update(
            (lexicon, next(group)[2])
            for lexicon, group in groupby(matches, lambda row: row[0])
        )

    reviews = make_df(
        spark, [("P", text) for text in texts], "product_id string, clean_text string"
    )
    phrases_df = make_df(
        spark, phrases, "lexicon string, priority int, tag_label string, phrase string"
    )
    expected = Counter(("P", *tag, mentions[tag], votes[tag]) for tag in mentions)
    assert collect_multiset(count_phrase_votes(reviews, phrases_df)) == expected


def test_rejects_phrase_table_too_large_to_broadcast(spark, cleaned):
    phrases_df = spark.range(10_000).selectExpr(
        "'list' AS lexicon",
        "1 AS priority",
        "'label' AS tag_label",
        "repeat('x', 999) AS phrase",
    )
    with pytest.raises(ValueError, match="at most"):
        count_phrase_votes(cleaned([make_review()]), phrases_df)
