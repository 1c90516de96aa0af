"""Queries that profile the input and the dataset: counts, proportions, histograms and estimates."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators.ledger import (
    build_product_aggregates,
    products_from_aggregates,
)
from reviewloom.operators.pairs import build_pairs
from reviewloom.plans import preview
from reviewloom.plans.reporting import publish_report
from reviewloom.queries.inputs import QueryInputs, resolve_output_folder
from reviewloom.reports import funnel, profile, sketches
from reviewloom.sources.scratch import Scratch, materialize


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and removed at each stage of the main job."""
    inputs = QueryInputs(spark, data_dir)
    settings = inputs.settings()
    aggregates = materialize(
        build_product_aggregates(inputs.raw_reviews(), inputs.raw_listings(), settings)
    )
    products = products_from_aggregates(aggregates, settings)
    return funnel.stage_funnel(
        aggregates, products, build_pairs(products, settings.templates)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and reviews retained at different minimum word and review counts."""
    inputs = QueryInputs(spark, data_dir)
    return funnel.threshold_sweep(inputs.raw_reviews(), inputs.listings())


def dataset_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the pairs, write the main job's final profile report, and read it back."""
    inputs = QueryInputs(spark, data_dir)
    with Scratch(spark) as scratch:
        products = scratch.materialize(inputs.described_products())
        pairs = scratch.materialize(build_pairs(products, inputs.settings().templates))
        report = profile.dataset_profile(pairs, products)
        return publish_report(report, resolve_output_folder(spark, output), "profile")


def preview_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the preview, and count its pair types, skin types and budget tiers."""
    stored_pairs = QueryInputs(spark, data_dir).stored_pairs()
    preview_file = preview.export_preview(
        stored_pairs, resolve_output_folder(spark, output)
    )
    return preview.explore_preview(spark, preview_file).labels


def pair_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored pairs by type, by budget tier and for the six most common skin types."""
    return profile.label_distributions(QueryInputs(spark, data_dir).stored_pairs())


def output_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and exact median of the stored answers' word counts."""
    return profile.answer_length_profile(QueryInputs(spark, data_dir).stored_pairs())


def product_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of per-product mean rating, review count and verified percentage."""
    return profile.product_histograms(QueryInputs(spark, data_dir).products())


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per product to detect counts inflated by a few accounts."""
    return sketches.estimate_distinct_reviewers(
        QueryInputs(spark, data_dir).table("reviews")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length percentiles by polarity to show what the word threshold excludes."""
    return sketches.estimate_length_quantiles(
        QueryInputs(spark, data_dir).raw_reviews()
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for products with at least 0.5% of the raw reviews."""
    return sketches.find_heavy_hitter_products(
        QueryInputs(spark, data_dir).table("reviews")
    )
