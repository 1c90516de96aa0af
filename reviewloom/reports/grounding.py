"""Grounding checks that trace each quote in an answer to its source review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.matching import first_matching_label, match_labels
from reviewloom.functions.text import word_count
from reviewloom.lexicons import PERSONAL_CARE, Lexicons
from reviewloom.operators.pairs import PAIR_KEY, quote_word_limit, with_pairs
from reviewloom.operators.products import label_products
from reviewloom.operators.quotes import top_review_aggregates
from reviewloom.settings import MIN_REVIEWS
from reviewloom.wording import DEFAULT_TEMPLATES, Template

_PROVENANCE_COLUMNS = ("user_id", "timestamp", "rating", "verified_purchase")
_POLARITIES = {"pos": "positive", "neg": "negative"}


def trace_quotes(
    reviews: DataFrame,
    listings: DataFrame | None,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_reviews: int = MIN_REVIEWS,
    lexicons: Lexicons = PERSONAL_CARE,
) -> DataFrame:
    """Return the source review and label agreement for each pair and quoted `polarity`.

    `cut_words` counts the words truncated from the review. `same_skin` and `same_concern` indicate
    whether the full review matches the product's label, and are null if the product has none.
    Provenance columns are carried through the product aggregation to avoid a join back to reviews.
    """
    top_reviews = top_review_aggregates(*_PROVENANCE_COLUMNS)
    source_columns = [
        review.alias(f"{prefix}_source") for prefix, review in top_reviews.items()
    ]
    products = label_products(
        reviews, listings, *source_columns, min_reviews=min_reviews, lexicons=lexicons
    ).withColumns(
        {
            f"{prefix}_quote": F.col(f"{prefix}_source.clean_text")
            for prefix in top_reviews
        }
    )
    quotes = [
        F.struct(
            F.lit(polarity).alias("polarity"),
            quote_word_limit(prefix, templates).alias("printed_words"),
            *(
                f"{prefix}_source.{name}"
                for name in ("clean_text", *_PROVENANCE_COLUMNS)
            ),
        )
        for prefix, polarity in _POLARITIES.items()
    ]
    skin_types = F.array_compact(F.array(*match_labels("lowered", lexicons.skin_types)))
    same_concern = first_matching_label("lowered", lexicons.concerns).eqNullSafe(
        F.col("concern")
    )
    truncated_words = word_count(F.col("clean_text")) - F.col("printed_words")
    return (
        with_pairs(products, templates)
        .select(*PAIR_KEY, "skin_type", "concern", F.inline(F.array(*quotes)))
        .where(F.col("printed_words").isNotNull())
        .withColumn("lowered", F.lower("clean_text"))
        .select(
            *PAIR_KEY,
            "polarity",
            *_PROVENANCE_COLUMNS,
            F.greatest(truncated_words, F.lit(0)).alias("cut_words"),
            F.array_contains(skin_types, F.col("skin_type")).alias("same_skin"),
            F.when(F.col("concern").isNotNull(), same_concern).alias("same_concern"),
        )
    )
