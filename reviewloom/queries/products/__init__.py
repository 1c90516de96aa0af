"""Queries for per-product metrics, labels and quotes."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import products, quotes
from reviewloom.queries.inputs import QueryInputs, resolve_output_folder
from reviewloom.sources import exports
from reviewloom.sources.scratch import Scratch


def product_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, counts and percentages per listed product with at least five clean reviews."""
    return QueryInputs(spark, data_dir).products().select(*products.PRODUCT_COLUMNS)


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top-voted skin type and concern, with their display text."""
    labelled_products = QueryInputs(spark, data_dir).labelled_products()
    return labelled_products.select(
        "product_id", "skin_type", "concern", "skin", "problem"
    )


def top_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three most helpful positive and negative reviews."""
    inputs = QueryInputs(spark, data_dir)
    return quotes.top_quotes(inputs.reviews(), inputs.listings())


def product_rating_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-product rating metrics on all raw reviews, including short and duplicate ones."""
    return products.compute_raw_rating_stats(
        QueryInputs(spark, data_dir).table("reviews")
    )


def product_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each product with its quotes as nested JSONL, and read it back."""
    inputs = QueryInputs(spark, data_dir)
    with Scratch(spark) as scratch:
        # Clean once. The totals then read no text, and quotes are truncated before their shuffle.
        reviews = scratch.materialize(
            inputs.reviews().drop("word_count", "user_id", "timestamp")
        )
        product_summary = products.summarize_products(reviews, inputs.listings())
        documents = quotes.build_product_documents(reviews, product_summary)
        folder = exports.write_product_documents(
            documents, resolve_output_folder(spark, output)
        )
    return exports.read_product_documents(spark, folder)
