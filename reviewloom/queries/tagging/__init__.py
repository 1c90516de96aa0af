"""Queries that tag clean reviews by phrase matching."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import phrase_tags, tags
from reviewloom.operators.reviews import REVIEW_KEY
from reviewloom.queries.inputs import QueryInputs


def tag_skin_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each clean review with every skin type it mentions."""
    return tags.with_skin_types(QueryInputs(spark, data_dir).reviews()).select(
        *REVIEW_KEY, "skin_types"
    )


def tag_concern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each clean review with the first matching concern."""
    return tags.with_concern(QueryInputs(spark, data_dir).reviews()).select(
        *REVIEW_KEY, "concern"
    )


def tag_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews tagged with each skin type and concern, per product."""
    return tags.tag_votes(QueryInputs(spark, data_dir).reviews())


def tag_by_phrase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching reviews per product and label, using the phrase table in `data_dir`."""
    inputs = QueryInputs(spark, data_dir)
    return phrase_tags.count_phrase_votes(inputs.reviews(), inputs.table("tag_phrases"))
