"""Data quality checks on the raw input and the records that the main job drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.plans.audit_deliveries import audit_lines
from reviewloom.queries.inputs import QueryInputs, resolve_output_folder
from reviewloom.reports import quality
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import replace_table


def ingest_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid input lines and count each file's lines by validation status."""
    inputs = QueryInputs(spark, data_dir)
    lines_by_source = {
        "reviews": inputs.table("review_lines"),
        "meta": inputs.table("meta_lines"),
    }
    return audit_lines(lines_by_source, resolve_output_folder(spark, output)).files


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values in every column of the two raw tables."""
    inputs = QueryInputs(spark, data_dir)
    tables = {"reviews": inputs.raw_reviews(), "product_meta": inputs.raw_listings()}
    review_stats, listing_stats = (
        quality.field_completeness(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return review_stats.union(listing_stats)


def review_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw reviews excluded from the product table and return them with the reason."""
    inputs = QueryInputs(spark, data_dir)
    with Scratch(spark) as scratch:
        rejected = quality.find_rejected_reviews(
            inputs.raw_reviews(), inputs.listings(), scratch
        )
        quarantine = replace_table(
            rejected, resolve_output_folder(spark, output), "rejected_reviews"
        )
    return quarantine.select(
        "product_id", "user_id", "timestamp", "word_count", "reason"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews with conflicting ratings or authors."""
    return quality.duplicate_conflicts(QueryInputs(spark, data_dir).raw_reviews())


def shared_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review texts duplicated across products; cleaning keeps one copy per product."""
    return quality.find_cross_product_duplicates(QueryInputs(spark, data_dir).reviews())


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products dropped by the review-listing join, with the reason and the reviews lost."""
    inputs = QueryInputs(spark, data_dir)
    return quality.unmatched_products(inputs.reviews(), inputs.raw_listings())


def keyword_overmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total matches and substring-only matches for each domain keyword."""
    return quality.keyword_overmatch(QueryInputs(spark, data_dir).raw_listings())
