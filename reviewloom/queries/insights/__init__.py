"""Product analytics queries over the reviews and listings."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.queries.inputs import QueryInputs
from reviewloom.reports import advice, catalog, opinions, phrases


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts, review counts and mean rating at every level of the category tree."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.category_rollup(inputs.reviews(), inputs.listings())


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's size, rating, verified share, median price and best-seller."""
    return catalog.store_scorecard(QueryInputs(spark, data_dir).products())


def segment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by budget tier, concern and verified purchase, with all subtotals."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.segment_subtotals(inputs.reviews(), inputs.listings())


def declared_skin_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skin types in each product's listings with the top-voted type in its reviews."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.declared_skin_types(
        inputs.labelled_products(), inputs.raw_listings()
    )


def listed_vs_observed_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating used in each product's answers with the rating on its listing."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.listed_vs_observed_rating(inputs.products(), inputs.raw_listings())


def best_products_by_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated products for each skin type, concern and budget tier."""
    return advice.best_products_by_need(
        QueryInputs(spark, data_dir).labelled_products()
    )


def better_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each low-rated product to the three closest-priced well-rated ones in its segment."""
    return advice.find_better_alternatives(
        QueryInputs(spark, data_dir).labelled_products()
    )


def rating_by_skin_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's rating in reviews that mention a skin type with its other reviews."""
    inputs = QueryInputs(spark, data_dir)
    return opinions.rating_by_skin_type(inputs.reviews(), inputs.listings())


def complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint phrase's frequency per product, overall and in positive reviews."""
    inputs = QueryInputs(spark, data_dir)
    return opinions.complaint_rates(inputs.reviews(), inputs.listings())


def label_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote margins of each product's skin type and concern labels."""
    return opinions.label_margins(QueryInputs(spark, data_dir).reviews())


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each product's rating and answer class change with verified purchases only."""
    inputs = QueryInputs(spark, data_dir)
    return opinions.verified_rating_gap(inputs.reviews(), inputs.listings())


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's monthly rating and when it has enough reviews to generate pairs."""
    return opinions.monthly_rating_trend(QueryInputs(spark, data_dir).reviews())


def mine_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract phrases typical of negative reviews and flag those in the complaint lexicon."""
    return phrases.extract_complaint_phrases(QueryInputs(spark, data_dir).reviews())
