"""Tag reviews with skin types and concerns, and label each product by plurality vote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.literals import collection_literal
from reviewloom.functions.matching import (
    all_matching_labels,
    contains_any,
    first_matching_label,
    match_labels,
)
from reviewloom.functions.ratings import is_positive
from reviewloom.lexicons import CONCERNS, PERSONAL_CARE, SKIN_TYPES, Lexicon, Lexicons

ANY_SKIN = "all"
ANY_PROBLEM = "general skincare"


def with_lowered_text(reviews: DataFrame) -> DataFrame:
    """Add `lowered`, the lowercased `clean_text` used for phrase matching."""
    return reviews.withColumn("lowered", F.lower("clean_text"))


def with_skin_types(reviews: DataFrame, lexicon: Lexicon = SKIN_TYPES) -> DataFrame:
    """Add `skin_types`: the comma-separated skin types the review mentions, or null if none."""
    labels = all_matching_labels("lowered", lexicon)
    return with_lowered_text(reviews).withColumn("skin_types", labels).drop("lowered")


def with_concern(reviews: DataFrame, lexicon: Lexicon = CONCERNS) -> DataFrame:
    """Add `concern`: the first matching concern in lexicon order, or null if none match."""
    label = first_matching_label("lowered", lexicon)
    return with_lowered_text(reviews).withColumn("concern", label).drop("lowered")


def with_vote_columns(
    reviews: DataFrame, lexicons: Lexicons = PERSONAL_CARE
) -> DataFrame:
    """Add all phrase-match columns up front, so aggregations need no second copy of the text.

    `mentions` has one entry per skin type, null if it is not mentioned. `concern` is the first
    matching concern, and `complains` flags positive reviews that contain a complaint phrase.
    Unused columns are pruned and never computed.
    """
    is_positive_with_complaint = is_positive(F.col("rating")) & contains_any(
        "lowered", lexicons.complaints
    )
    vote_columns = {
        "mentions": F.array(*match_labels("lowered", lexicons.skin_types)),
        "concern": first_matching_label("lowered", lexicons.concerns),
        "complains": is_positive_with_complaint,
    }
    return with_lowered_text(reviews).withColumns(vote_columns).drop("lowered")


def tag_votes(reviews: DataFrame, lexicons: Lexicons = PERSONAL_CARE) -> DataFrame:
    """Count review votes by product, `kind` and `label`.

    A review votes for every skin type it mentions, but for at most one concern.
    """
    label_columns = [
        ("skin_type", F.col("mentions")[i]) for i in range(len(lexicons.skin_types))
    ]
    label_columns.append(("concern", F.col("concern")))
    votes = [
        F.struct(F.lit(kind).alias("kind"), label.alias("label"))
        for kind, label in label_columns
    ]
    return (
        with_vote_columns(reviews, lexicons)
        .select("product_id", F.inline(F.array(*votes)))
        .where(F.col("label").isNotNull())
        .groupBy("product_id", "kind", "label")
        .agg(F.count("*").alias("votes"))
    )


def vote_count_aggregates(
    lexicons: Lexicons = PERSONAL_CARE,
) -> dict[str, list[Column]]:
    """Return per-label `skin_votes` and `concern_votes` counts over `with_vote_columns` output."""
    return {
        "skin_votes": [
            F.count(F.col("mentions")[i]) for i in range(len(lexicons.skin_types))
        ],
        "concern_votes": [
            F.count_if(F.col("concern") == label) for label in lexicons.concerns
        ],
    }


def top_voted_labels(
    skin_votes: Column, concern_votes: Column, lexicons: Lexicons = PERSONAL_CARE
) -> list[Column]:
    """Return the top-voted `skin_type` and `concern`, given arrays of `vote_count_aggregates`."""
    return [
        _top_voted_label(list(lexicons.skin_types), skin_votes).alias("skin_type"),
        _top_voted_label(list(lexicons.concerns), concern_votes).alias("concern"),
    ]


def label_aggregates(lexicons: Lexicons = PERSONAL_CARE) -> list[Column]:
    """Return aggregates for a product's `skin_type` and `concern` over `with_vote_columns` output.

    The aggregation state is one counter per label, regardless of the product's review count.
    """
    votes = {
        name: F.array(*counters)
        for name, counters in vote_count_aggregates(lexicons).items()
    }
    return top_voted_labels(**votes, lexicons=lexicons)


def _top_voted_label(labels: list[str], votes: Column) -> Column:
    """Return the label with the most votes, breaking ties by label order.

    A leading sentinel entry makes the result null when there are no votes.
    """
    vote_counts = F.concat(F.array(F.lit(0)), votes)
    max_position = F.array_position(vote_counts, F.array_max(vote_counts)).cast("int")
    return F.element_at(
        collection_literal([None, *labels], "array<string>"), max_position
    )


def with_display_labels(products: DataFrame) -> DataFrame:
    """Add `skin` and `problem`, the product's labels formatted for use in sentences."""
    skin_type = F.translate(F.coalesce("skin_type", F.lit(ANY_SKIN)), "_", " ")
    problem = F.translate(F.coalesce("concern", F.lit(ANY_PROBLEM)), "_", " ")
    return products.withColumns(
        {"skin": F.concat(skin_type, F.lit(" skin")), "problem": problem}
    )
