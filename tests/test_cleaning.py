"""Tests for cleaning and joining reviews and listings."""

import random
from itertools import pairwise

from reviewloom.operators.enrich import enrich_reviews
from reviewloom.operators.listings import with_listing_validity, clean_listings
from reviewloom.operators.reviews import (
    DEDUP_ORDER,
    clean_reviews,
    with_clean_text,
    with_product_id,
)
from reviewloom.queries.cleaning import clean_review_text
from reviewloom.queries.statements import build_statement
from tests.builders import (
    FILLER,
    collect_multiset,
    make_listing,
    raw_listings,
    raw_reviews,
    make_review,
    make_reviews,
    write_data_folder,
)
from tests.comparison import assert_matches_sql


def test_product_id_falls_back_to_variant_asin(spark):
    expected = {("P", "A"): "P", (None, "A"): "A", ("", "A"): "A"}
    expected |= {(" ", "A"): " ", ("", None): None}
    reviews_df = raw_reviews(
        spark,
        [{"parent_asin": parent_asin, "asin": asin} for parent_asin, asin in expected],
    )
    resolved_rows = with_product_id(reviews_df).collect()
    assert {
        (row.parent_asin, row.asin): row.product_id for row in resolved_rows
    } == expected


def test_cleaning_steps_run_once_and_in_order(spark):
    expected = {
        None: (None, 0),
        " <br/> &nbsp;": (None, 0),
        "a &lt;br&gt; b": ("a b", 2),
        "&amp;lt;": ("&lt;", 1),
        "x<p\nclass=y>y [[VIDEOID:ab1]] z [IMG:1] q": ("x y z q", 4),
        "keep [a:1] [ABC] <> 1 < 2": ("keep [a:1] [ABC] <> 1 < 2", 7),
        "&#91;IMG:<b]>1&rsqb; end": ("end", 1),
        "a\x1cb\xa0c\u200bd": ("a b c\u200bd", 3),
    }
    cleaned_rows = with_clean_text(
        raw_reviews(spark, [{"text": text} for text in expected])
    ).collect()
    assert {
        row.text: (row.clean_text, row.word_count) for row in cleaned_rows
    } == expected


def test_cleaning_random_markup_matches_reference_sql(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "<",
        ">",
        "[",
        "]",
        "]]",
        "[A:",
        "[[B:",
        "x",
        "A",
        ":",
        " ",
        "\n",
        "$1",
        "&lt;",
    ]
    rows = [
        {"text": "".join(rng.choices(fragments, k=n % 14)), "timestamp": n}
        for n in range(20_000)
    ]
    data_dir = write_data_folder(tmp_path, {"reviews": rows})
    assert_matches_sql(
        clean_review_text(spark, data_dir),
        build_statement("clean_review_text"),
        data_dir,
    )


def test_unclosed_markup_does_not_take_quadratic_time(spark):
    # Synthetic spam. Scanning from every opening delimiter to the end would take hours.
    texts = ["<3 " * 300_000, "[A: " * 300_000, "[[A: " * 300_000 + "] end"]
    cleaned_df = with_clean_text(raw_reviews(spark, [{"text": text} for text in texts]))
    assert collect_multiset(cleaned_df, "word_count") == {(300_000,): 2, (2,): 1}


def test_drops_invalid_reviews(spark):
    nineteen_words = FILLER.removesuffix(" word")
    rows = [
        make_review(text=FILLER),
        make_review(text=f"{nineteen_words} <b> [IMG:1]"),
        make_review(text=None),
        make_review(product="", asin=""),
        {},
    ]
    assert collect_multiset(clean_reviews(raw_reviews(spark, rows)), "word_count") == {
        (20,): 1
    }
    assert clean_reviews(raw_reviews(spark, rows), min_words=0).count() == 2


def test_dedup_keeps_highest_ranked_record_then_fills_nulls(spark):
    ascending_keys = [
        (None, 9, "z", 5.0, True),
        (-1, None, "z", 5.0, True),
        (-1, 0, None, 5.0, True),
        (-1, 0, "\uff5e", 5.0, True),
        (-1, 0, "\U0001f600", None, True),
        (-1, 0, "\U0001f600", 1.0, None),
        (-1, 0, "\U0001f600", 1.0, True),
    ]
    rows = [
        make_review(product=f"P{i}", **dict(zip(DEDUP_ORDER, sort_key)))
        for i, key_pair in enumerate(pairwise(ascending_keys))
        for sort_key in key_pair
    ]
    deduped_df = (
        clean_reviews(raw_reviews(spark, rows))
        .orderBy("product_id")
        .select(*DEDUP_ORDER)
    )
    assert deduped_df.collect() == [
        *ascending_keys[1:4],
        (-1, 0, "\U0001f600", 3.0, True),
        (-1, 0, "\U0001f600", 1.0, False),
        ascending_keys[6],
    ]


def test_dedup_is_per_product_and_case_sensitive_but_ignores_markup(spark):
    rows = [
        make_review("Good"),
        make_review("<b>Good</b>"),
        make_review("good"),
        make_review("Good", product="P2"),
    ]
    assert collect_multiset(clean_reviews(raw_reviews(spark, rows)), "product_id") == {
        ("P1",): 2,
        ("P2",): 1,
    }


def test_domain_keywords_match_inside_words_and_across_title_and_categories(spark):
    expected = {
        ("Folding CHAIR", None): True,
        ("Body", "wash"): True,
        ("Body  wash", None): False,
        (None, '["Beauty"]'): True,
        (None, None): False,
    }
    listings_df = raw_listings(
        spark,
        [{"title": title, "categories": categories} for title, categories in expected],
    )
    flagged_rows = with_listing_validity(listings_df).collect()
    assert {
        (row.product_title, row.categories_raw): row.in_domain for row in flagged_rows
    } == expected


def test_dedup_never_prefers_invalid_listing_over_valid_one(spark):
    rows = [
        make_listing(title="A lamp", price="1"),
        make_listing(title="", categories="Beauty"),
        make_listing(price="40"),
        make_listing(price=None, store="Shop"),
        make_listing(product=None),
        make_listing(product="", title=" ", categories="Beauty"),
    ]
    cleaned_df = clean_listings(raw_listings(spark, rows))
    assert collect_multiset(cleaned_df, "product_id", "store", "budget_tier") == {
        ("P1", "Shop", "unknown"): 1,
        ("", None, "low"): 1,
    }


def test_sharding_hot_product_preserves_enriched_rows(spark):
    rows = [
        *make_reviews("P1", [5.0] * 40),
        make_review(product="P2"),
        make_review(product="P3"),
    ]
    reviews_df = raw_reviews(spark, rows)
    listings_df = raw_listings(
        spark,
        [
            make_listing("P1"),
            make_listing("P1"),
            make_listing("P2"),
            make_listing("P4"),
        ],
    )
    sharded_df = enrich_reviews(reviews_df, listings_df)
    assert collect_multiset(sharded_df) == collect_multiset(
        enrich_reviews(reviews_df, listings_df)
    )
    assert collect_multiset(sharded_df, "product_id") == {("P1",): 40, ("P2",): 1}


def test_enrichment_uses_placeholders_without_listings(spark):
    enriched_df = enrich_reviews(raw_reviews(spark, [make_review()]), None)
    details = collect_multiset(
        enriched_df, "product_title", "price_raw", "price_num", "store", "budget_tier"
    )
    assert details == {("Unknown Product", None, None, None, "unknown"): 1}
