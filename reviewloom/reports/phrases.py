"""N-gram mining for phrases associated with negative reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.matching import contains_any
from reviewloom.functions.ratings import is_negative, is_positive
from reviewloom.lexicons import COMPLAINTS, Phrase
from reviewloom.operators.columns import with_column_once
from reviewloom.sources.scratch import materialize

MAX_PHRASE_WORDS = 3
MIN_PRODUCTS = 5
MIN_LIFT = 2.0

# Any character other than a letter, mark, number, apostrophe or space ends a phrase.
_PHRASE_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}'’ ]+"


def extract_complaint_phrases(
    reviews: DataFrame,
    min_products: int = MIN_PRODUCTS,
    min_lift: float = MIN_LIFT,
    complaints: Sequence[Phrase] = COMPLAINTS,
) -> DataFrame:
    """Find phrases of up to three words overrepresented in negative reviews across many products.

    `neg_reviews` and `pos_reviews` count the clean reviews containing the phrase, and `products`
    counts the distinct products among the negative ones. `lift` is the phrase's share of negative
    reviews divided by its share of positive reviews, with add-one smoothing on both positive
    counts. `known` is true if the phrase contains one of the `complaints`.
    """
    rating = F.col("rating")
    is_negative_group = F.col("blamed").isNotNull()
    non_neutral_reviews = reviews.where(is_negative(rating) | is_positive(rating))
    # Positive reviews get a null product ID, so each task shuffles each of their phrases only once.
    negative_product_id = F.when(is_negative(rating), F.col("product_id")).alias(
        "blamed"
    )
    phrase_counts = materialize(
        _with_phrases(non_neutral_reviews)
        .groupBy("phrase", negative_product_id)
        .count()
        .groupBy("phrase")
        .agg(
            F.sum(F.when(is_negative_group, F.col("count")).otherwise(0)).alias(
                "neg_reviews"
            ),
            F.sum(F.when(is_negative_group, 0).otherwise(F.col("count"))).alias(
                "pos_reviews"
            ),
            F.count("blamed").alias("products"),
        )
        .where((F.col("products") >= min_products) | (F.col("phrase") == ""))
    )
    _, negative_total, positive_total, _ = phrase_counts.where(
        "phrase = ''"
    ).first() or ("", 0, 0, 0)
    lift_numerator = F.col("neg_reviews") * float(positive_total + 1)
    lift = F.try_divide(
        lift_numerator, (F.col("pos_reviews") + 1) * float(negative_total)
    )
    return (
        phrase_counts.withColumn("lift", lift)
        .where((F.col("phrase") != "") & (F.col("lift") >= min_lift))
        .withColumn("known", contains_any("phrase", complaints))
    )


def _with_phrases(reviews: DataFrame) -> DataFrame:
    """Explode each review into its distinct phrases, plus an empty `phrase` for review totals."""
    # Delimiters become empty tokens, which no n-gram may span.
    words = F.split(
        F.regexp_replace(F.lower("clean_text"), _PHRASE_DELIMITER_PATTERN, "  "), " "
    )
    ngrams_by_length = [F.transform("words", lambda word: F.when(word != "", word))]
    for length in range(2, MAX_PHRASE_WORDS + 1):
        last_words = F.slice(ngrams_by_length[0], length, F.size("words"))
        ngrams_by_length.append(
            F.zip_with(
                ngrams_by_length[-1],
                last_words,
                lambda prefix, word: F.concat(prefix, F.lit(" "), word),
            )
        )
    phrases = F.array_distinct(F.concat(F.array(F.lit("")), *ngrams_by_length))
    return (
        with_column_once(reviews, "words", words)
        .withColumn("phrase", F.explode(phrases))
        .where(F.col("phrase").isNotNull())
    )
