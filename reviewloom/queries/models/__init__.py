"""Graph and machine learning queries. Trained models log evaluation metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.models import centrality, debias, families, recommend, text_models
from reviewloom.operators.reviews import deduplicate_reviews, filter_usable_reviews
from reviewloom.queries.inputs import QueryInputs


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product and variant ids into families (connected components over shared variants)."""
    return families.find_product_families(QueryInputs(spark, data_dir).table("reviews"))


def bought_together_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    edges = centrality.build_copurchase_edges(
        QueryInputs(spark, data_dir).raw_listings()
    )
    return centrality.page_rank(edges)


def debiased_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each product's rating for reviewer bias and low review counts."""
    return debias.debias_ratings(QueryInputs(spark, data_dir).reviews())


def learn_review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment from text alone for reviews with a clearly positive or negative rating."""
    return text_models.train_sentiment_classifier(
        QueryInputs(spark, data_dir).reviews()
    ).predictions


def learn_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating from each cleaned review's text and impute missing ratings."""
    deduplicated = deduplicate_reviews(
        filter_usable_reviews(QueryInputs(spark, data_dir).raw_reviews())
    )
    return text_models.train_rating_imputer(deduplicated).predictions


def learn_budget_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's budget tier from its title, store and categories."""
    return text_models.train_budget_tier_classifier(
        QueryInputs(spark, data_dir).listings()
    ).predictions


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each user with a positive review, using collaborative filtering."""
    return recommend.recommend_products(
        QueryInputs(spark, data_dir).table("reviews")
    ).predictions
