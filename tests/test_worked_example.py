"""Test queries on a small synthetic dataset against results hand-computed from their requirements.

Products A, B and C have 6, 5 and 5 clean reviews. D is a lamp, E has no title, F has no listing,
and G, a chair, has no review.
"""

from collections import Counter
from datetime import date, datetime, timezone

import pytest

from reviewloom.queries.catalog import QUERIES
from reviewloom.wording import RECOMMENDATION, SPECIFIC, SUMMARY
from tests.builders import FILLER, make_listing, pair, make_review, write_data_folder

JANUARY, MARCH = (
    int(datetime(2023, month, 31, 23, tzinfo=timezone.utc).timestamp() * 1000)
    for month in (1, 3)
)


def make_user_review(
    product_id, prefix, rating, user_id, votes=0, verified=True, when=JANUARY
):
    columns = {"helpful_vote": votes, "verified_purchase": verified, "timestamp": when}
    return make_review(prefix, product_id, rating=rating, user_id=user_id, **columns)


def text(prefix):
    return f"{prefix} {FILLER}"


REVIEWS = [
    make_user_review("A", "Dry skin", 5, "U1", votes=4),
    make_user_review("A", "Dry skin", 1, "U9", votes=3),
    make_user_review("A", "Dry skin, acne", 4, "U2", votes=2),
    make_user_review("A", "Rash, glow", 5, "U3", votes=9),
    make_user_review("A", "Awful rash", 1, "U4", votes=1, verified=False),
    make_user_review("A", "Shared", 2, "U5", verified=False, when=MARCH),
    make_user_review("A", "Plain", None, "U6", votes=-1, verified=None, when=MARCH),
    make_review(product="A", text="Too short to say very much", rating=4),
    make_user_review("B", "Shared", 5, "U5", votes=1),
    *(make_user_review("B", f"Fine {n}", 4, "U7", when=0) for n in range(4)),
    *(
        make_user_review("C", f"Okay {n}", 3, "U7", verified=False, when=None)
        for n in range(5)
    ),
    make_user_review("D", "Acne, oily skin", 5, "U8", when=None),
    make_user_review("E", "Unnamed", 5, "U8", when=None),
    make_user_review("F", "Unlisted", 5, "U8", when=None),
]
LISTINGS = [
    make_listing(
        "A",
        store="S",
        categories='["Skin","Face"]',
        details='{"Skin Type":"Oily, DRY,"}',
    ),
    make_listing("A", title=None, average_rating=4.5, rating_number=90),
    make_listing("A", title=None, average_rating=3.0, rating_number=9),
    make_listing(
        "B", store="S", price="$10.50", categories='["Skin",""]', average_rating=4.0
    ),
    make_listing("C", price="9", categories="not JSON", details='{"Skin Type":"All"}'),
    make_listing("D", title="Lamp"),
    make_listing("E", title=""),
    make_listing("G", title="Chair", categories='["Home"]'),
]
TEMPLATES = [
    *(
        (qa_type, "instruction", "any", "Is {title} good?")
        for qa_type in (RECOMMENDATION, SUMMARY)
    ),
    (RECOMMENDATION, "output", "any", "Rated {rating}."),
    (RECOMMENDATION, "output", "mixed", " {pos:2} {pos:20}"),
    (SUMMARY, "output", "any", "{pos:30} but {neg:3}"),
    (SPECIFIC, "output", "any", "Without a question: {pos:1}"),
]
PHRASE_ROWS = [
    ("tone", "bad", 2, "RASH"),
    ("tone", "bad", 3, "awful"),
    ("tone", "good", 1, "h, gl"),
    ("signs", "comma", 1, ","),
    ("signs", "any", 0, ".*"),
]
PAIR_ROWS = [
    pair(1, skin_type="acne_prone", budget="low"),
    pair(2, skin_type="acne_prone", budget="low"),
    pair(3, skin_type="Dry", budget="low"),
    pair(4, type=None),
]

REVIEW_STATS_SCHEMA = "review_count:bigint avg_rating:double"
DEFAULT_NEED = ("all skin", "general skincare", "low")

# Query name -> (filter condition, expected schema, expected rows after filtering).
EXPECTED_TABLES = {
    "tag_votes": (
        "true",
        "product_id:string kind:string label:string votes:bigint",
        [
            ("A", "skin_type", "dry", 2),
            ("A", "skin_type", "acne", 1),
            ("A", "concern", "hydration", 2),
            ("A", "concern", "brightening", 1),
            ("D", "skin_type", "oily", 1),
            ("D", "skin_type", "acne", 1),
        ],
    ),
    "label_margins": (
        "true",
        "product_id:string kind:string label:string votes:bigint runner_up_votes:bigint"
        " is_trusted:boolean",
        [
            ("A", "skin_type", "dry", 2, 1, True),
            ("A", "concern", "hydration", 2, 1, True),
            ("D", "skin_type", "oily", 1, 1, False),
        ],
    ),
    "verified_rating_gap": (
        "true",
        "product_id:string review_count:bigint verified_count:bigint avg_rating:double"
        " verified_rating:double answer_class:string verified_class:string",
        [
            ("A", 6, 3, 20 / 6, 14 / 3, "mixed", "positive"),
            ("B", 5, 5, 4.2, 4.2, "positive", "positive"),
            ("C", 5, 0, 3.0, None, "mixed", None),
        ],
    ),
    "shared_review_texts": (
        "true",
        "clean_text:string products:bigint reviewers:bigint avg_rating:double",
        [(text("Shared"), 2, 1, 3.5)],
    ),
    "tag_by_phrase_table": (
        "true",
        "product_id:string lexicon:string tag_label:string any_votes:bigint first_votes:bigint",
        [
            ("A", "tone", "bad", 2, 1),
            ("A", "tone", "good", 1, 1),
            ("A", "signs", "comma", 2, 2),
            ("D", "signs", "comma", 1, 1),
        ],
    ),
    "product_rating_kpis": (
        "true",
        f"product_id:string {REVIEW_STATS_SCHEMA} verified_count:bigint pos_count:bigint neg_count:bigint"
        " helpful_votes:bigint",
        [
            ("A", 8, 25 / 8, 5, 4, 3, 18),
            ("B", 5, 4.2, 5, 5, 0, 1),
            ("C", 5, 3.0, 0, 0, 0, 0),
        ],
    ),
    "product_json_export": (
        "product_id != 'B'",
        "product_id:string title:string avg_rating:double review_count:bigint"
        " pos_quotes:array<struct<helpful_vote:int,clean_text:string>>"
        " neg_quotes:array<struct<helpful_vote:int,clean_text:string>>",
        [
            (
                *("A", "Night Cream", 20 / 6, 6),
                [(4, text("Dry skin")), (2, text("Dry skin, acne"))],
                [(1, text("Awful rash")), (0, text("Shared"))],
            ),
            ("C", "Night Cream", 3.0, 5, [], []),
        ],
    ),
    "category_rollup": (
        "true",
        f"depth:int path:string products:bigint {REVIEW_STATS_SCHEMA}",
        [
            (1, "Skin", 2, 11, 41 / 11),
            (2, "Skin > Face", 1, 6, 20 / 6),
            (1, "(none)", 1, 5, 3.0),
            (1, "Home", 1, 0, None),
        ],
    ),
    "store_scorecard": (
        "true",
        f"store:string products:bigint {REVIEW_STATS_SCHEMA} verified_share:double median_price:double"
        " top_product_id:string",
        [
            ("S", 2, 11, 41 / 11, 8 / 11, 11.5, "A"),
            ("(none)", 1, 5, 3.0, 0.0, 9.0, "C"),
        ],
    ),
    "segment_subtotals": (
        "budget_tier = '(all)' AND concern != 'brightening'",
        "budget_tier:string concern:string verified:string review_count:bigint products:bigint"
        " avg_rating:double pos_count:bigint",
        [
            ("(all)", "(all)", "(all)", 16, 3, 3.5, 8),
            ("(all)", "(all)", "yes", 8, 2, 35 / 8, 8),
            ("(all)", "(all)", "no", 8, 2, 21 / 8, 0),
            ("(all)", "hydration", "(all)", 2, 1, 4.5, 2),
            ("(all)", "hydration", "yes", 2, 1, 4.5, 2),
            ("(all)", "(none)", "(all)", 13, 3, 42 / 13, 5),
            ("(all)", "(none)", "yes", 5, 1, 4.2, 5),
            ("(all)", "(none)", "no", 8, 2, 21 / 8, 0),
        ],
    ),
    "declared_skin_types": (
        "true",
        "product_id:string declared:string voted:string agrees:boolean",
        [("A", "dry,oily", "dry", True), ("C", "all", None, None)],
    ),
    "listed_vs_observed_rating": (
        "true",
        "product_id:string avg_rating:double review_count:bigint listed_rating:float"
        " listed_count:int differs:boolean",
        [
            ("A", 20 / 6, 6, 4.5, 90, True),
            ("B", 4.2, 5, 4.0, None, False),
            ("C", 3.0, 5, None, None, None),
        ],
    ),
    "best_products_by_need": (
        "true",
        "skin:string problem:string budget_tier:string place:int product_id:string"
        " avg_rating:double review_count:bigint",
        [
            ("dry skin", "hydration", "low", 1, "A", 20 / 6, 6),
            (*DEFAULT_NEED, 1, "B", 4.2, 5),
            (*DEFAULT_NEED, 2, "C", 3.0, 5),
        ],
    ),
    "rating_by_skin_type": (
        "true",
        "product_id:string skin_type:string mentions:bigint avg_rating:double neg_count:bigint"
        " others_rating:double",
        [("A", "dry", 2, 4.5, 0, 11 / 4), ("A", "acne", 1, 4.0, 0, 16 / 5)],
    ),
    "complaint_rates": (
        "true",
        "product_id:string phrase:string mentions:bigint positive_mentions:bigint share:double",
        [("A", "rash", 2, 1, 2 / 6), ("A", "awful", 1, 0, 1 / 6)],
    ),
    "monthly_rating_trend": (
        "true",
        f"product_id:string month_start:date {REVIEW_STATS_SCHEMA} running_count:bigint running_rating:double"
        " qualifies:boolean",
        [
            ("A", date(2023, 1, 1), 4, 15 / 4, 4, 15 / 4, False),
            ("A", date(2023, 3, 1), 2, 2.5, 6, 20 / 6, True),
            ("B", date(2023, 1, 1), 1, 5.0, 1, 5.0, False),
        ],
    ),
    "duplicate_conflicts": (
        "true",
        "product_id:string clean_text:string copies:bigint reviewers:bigint min_rating:float"
        " max_rating:float kept_rating:float",
        [("A", text("Dry skin"), 2, 2, 1.0, 5.0, 5.0)],
    ),
    "unmatched_products": (
        "true",
        "product_id:string reason:string lost_reviews:bigint",
        [
            ("D", "off_domain", 1),
            ("E", "no_title", 1),
            ("F", "no_listing", 1),
            ("G", "no_reviews", 0),
        ],
    ),
    "keyword_overmatch": (
        "substring_hits > 0 OR keyword = 'soap'",
        "keyword:string substring_hits:bigint word_hits:bigint sole_hits:bigint"
        " doubtful_hits:bigint",
        [
            ("cream", 3, 3, 1, 0),
            ("skin", 2, 2, 0, 0),
            ("hair", 1, 0, 1, 1),
            ("soap", 0, 0, 0, 0),
        ],
    ),
    "field_completeness": (
        "column_name IN ('rating', 'title')",
        "table_name:string column_name:string total_rows:bigint null_rows:bigint"
        " empty_rows:bigint distinct_values:bigint",
        [
            ("reviews", "rating", 21, 1, 0, 5),
            ("reviews", "title", 21, 21, 0, 0),
            ("product_meta", "title", 8, 2, 1, 4),
        ],
    ),
    "threshold_sweep": (
        "min_words IN (5, 20, 30) AND min_reviews IN (5, 10)",
        "min_words:int min_reviews:int products:bigint review_count:bigint",
        [
            (5, 5, 3, 17),
            (20, 5, 3, 16),
            (30, 5, 0, 0),
            *((n, 10, 0, 0) for n in (5, 20, 30)),
        ],
    ),
    "pair_distributions": (
        "true",
        "measure:string label:string display:string pairs:bigint share_pct:double",
        [
            ("type", SPECIFIC, SPECIFIC, 3, 75.0),
            ("type", "(none)", "(none)", 1, 25.0),
            ("budget", "low", "low", 3, 75.0),
            ("budget", "(none)", "(none)", 1, 25.0),
            ("skin_type", "acne_prone", "Acne Prone", 2, 50.0),
            ("skin_type", "Dry", "Dry", 1, 25.0),
        ],
    ),
    "capitalized_slots": (
        "product_id = 'B'",
        "product_id:string sentence:string",
        [
            (
                "B",
                "All skin and Night Cream: rated 4.2/5. General skincare is the main topic,"
                " so judge it on general skincare.",
            )
        ],
    ),
    "trace_answer_quotes": (
        "true",
        "product_id:string type:string polarity:string user_id:string timestamp:bigint"
        " rating:float verified_purchase:boolean cut_words:int same_skin:boolean"
        " same_concern:boolean",
        [
            ("A", RECOMMENDATION, "positive", "U1", JANUARY, 5.0, True, 2, True, True),
            ("A", SUMMARY, "positive", "U1", JANUARY, 5.0, True, 0, True, True),
            ("A", SUMMARY, "negative", "U4", JANUARY, 1.0, False, 19, False, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    def to_indexed_records(rows, columns, *index_columns):
        return [
            dict(zip(columns, row)) | dict.fromkeys(index_columns, n)
            for n, row in enumerate(rows)
        ]

    template_columns = ("qa_type", "pair_field", "answer_class", "wording")
    phrase_columns = ("lexicon", "tag_label", "priority", "phrase")
    tables = {
        "reviews": REVIEWS,
        "product_meta": LISTINGS,
        "stored_pairs": PAIR_ROWS,
        "qa_templates": to_indexed_records(
            TEMPLATES, template_columns, "template_id", "seq"
        ),
        "tag_phrases": to_indexed_records(PHRASE_ROWS, phrase_columns, "phrase_id"),
    }
    return write_data_folder(tmp_path_factory.mktemp("shop"), tables)


def comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_query_returns_expected_schema_and_rows(spark, shop, name):
    condition, expected_schema, expected_rows = EXPECTED_TABLES[name]
    result_df = QUERIES[name](spark, shop).where(condition)
    assert [":".join(column) for column in result_df.dtypes] == expected_schema.split()
    assert Counter(comparable(result_df.collect())) == Counter(
        comparable(expected_rows)
    )
