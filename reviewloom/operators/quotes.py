"""Select the top positive and negative review quotes for each product.

Quotes are ranked by helpful votes, then by text. Positive reviews that contain a complaint phrase
are used only for products that have no other positive quote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.functions.matching import contains_any
from reviewloom.functions.ratings import polarity
from reviewloom.functions.text import has_min_words
from reviewloom.lexicons import COMPLAINTS, Phrase
from reviewloom.operators.tags import with_lowered_text
from reviewloom.settings import MIN_REVIEWS

QUOTES_PER_POLARITY = 3
MIN_QUOTE_WORDS = 10

QUOTE_COLUMNS = ("product_id", "polarity", "place", "helpful_vote", "clean_text")


def select_quote_candidates(reviews: DataFrame) -> DataFrame:
    """Select the columns needed to rank clean reviews, and add their `polarity`."""
    return reviews.select(
        "product_id", _quote_polarity().alias("polarity"), "helpful_vote", "clean_text"
    )


def _quote_polarity() -> Column:
    """Return the review's polarity, or neutral if it is too short to quote."""
    is_quotable = has_min_words(F.col("clean_text"), MIN_QUOTE_WORDS)
    return F.when(is_quotable, polarity(F.col("rating"))).otherwise("neutral")


def rank_quotes(
    candidates: DataFrame, complaints: Sequence[Phrase] = COMPLAINTS
) -> DataFrame:
    """Return each product's top positive and negative candidates, with their rank in `place`."""
    return _filter_quotable(
        _select_top_candidates(candidates, complaints, QUOTES_PER_POLARITY)
    )


def top_quotes(
    reviews: DataFrame,
    listings: DataFrame | None,
    min_reviews: int = MIN_REVIEWS,
    complaints: Sequence[Phrase] = COMPLAINTS,
) -> DataFrame:
    """Return the ranked quotes of each listed product with at least `min_reviews` clean reviews.

    The limit per polarity is at least `min_reviews`, so a product meets the threshold if and only
    if its top candidates across polarities do. This avoids a second pass to count the reviews.
    """
    top_n = max(QUOTES_PER_POLARITY, min_reviews)
    quotes = _filter_quotable(
        _select_top_candidates(select_quote_candidates(reviews), complaints, top_n)
        .withColumn("shortlisted", F.count("*").over(Window.partitionBy("product_id")))
        .where(F.col("shortlisted") >= min_reviews)
    )
    return (
        quotes if listings is None else quotes.join(listings, "product_id", "left_semi")
    )


def _select_top_candidates(
    candidates: DataFrame, complaints: Sequence[Phrase], length: int
) -> DataFrame:
    """Keep the top `length` candidates per product and polarity.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most that many
    rows for a hot key.
    """
    has_complaint = (F.col("polarity") == "positive") & contains_any(
        "lowered", complaints
    )
    rank_window = Window.partitionBy("product_id", "polarity").orderBy(
        "complains", F.desc("helpful_vote"), "clean_text"
    )
    return (
        with_lowered_text(candidates)
        .withColumn("complains", has_complaint)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= length)
        .withColumn("all_complain", F.first("complains").over(rank_window))
    )


def _filter_quotable(top_candidates: DataFrame) -> DataFrame:
    return (
        top_candidates.where(
            "polarity != 'neutral' AND (all_complain OR NOT complains)"
        )
        .where(F.col("place") <= QUOTES_PER_POLARITY)
        .select(*QUOTE_COLUMNS)
    )


def top_review_aggregates(*extra_cols: str) -> dict[str, Column]:
    """Return `pos` and `neg` aggregates that select the reviews `rank_quotes` would rank first.

    They apply to the output of `tags.with_vote_columns`. Each yields a struct with the review's
    `clean_text` and `extra_cols`. Using `min` finds it in the same pass as other product metrics.
    """
    fields = [
        (-F.col("helpful_vote").cast("long")).alias("by_votes"),
        "clean_text",
        *extra_cols,
    ]
    return {
        "pos": F.min(
            F.when(_quote_polarity() == "positive", F.struct("complains", *fields))
        ),
        "neg": F.min(F.when(_quote_polarity() == "negative", F.struct(*fields))),
    }


def quote_aggregates() -> list[Column]:
    """Return the texts of `top_review_aggregates` as `pos_quote` and `neg_quote` for answers."""
    top_reviews = top_review_aggregates()
    return [
        review["clean_text"].alias(f"{prefix}_quote")
        for prefix, review in top_reviews.items()
    ]


def build_product_documents(
    reviews: DataFrame, products: DataFrame, complaints: Sequence[Phrase] = COMPLAINTS
) -> DataFrame:
    """Return each product with its ranked quotes nested in `pos_quotes` and `neg_quotes`."""
    ranked_quote = F.struct(
        "place", F.struct("helpful_vote", "clean_text").alias("quote")
    )

    def collect_quotes(sentiment: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("polarity") == sentiment, ranked_quote))
        )["quote"]

    nested_quotes = (
        rank_quotes(select_quote_candidates(reviews), complaints)
        .groupBy("product_id")
        .agg(
            collect_quotes("positive").alias("pos_quotes"),
            collect_quotes("negative").alias("neg_quotes"),
        )
    )
    empty_array = F.array().cast(schemas.QUOTES)
    return (
        products.join(nested_quotes, "product_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, empty_array)
                for name in ("pos_quotes", "neg_quotes")
            }
        )
        .select(*schemas.PRODUCT_DOCUMENT.names)
    )
