"""Queries that build, split and preview question/answer pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.operators import pairs, splits
from reviewloom.operators.reviews import filter_reviews_with_product_id
from reviewloom.plans import preview, split_pairs
from reviewloom.queries.inputs import QueryInputs, resolve_output_folder
from reviewloom.reports import grounding
from reviewloom.sources.exports import read_preview

SENTENCE_TEMPLATE = "{Skin} and {title}: rated {rating}/5. {Problem} is the main topic, so judge it on {problem}."


def answer_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's answer class and template slot values."""
    return pairs.compute_answer_slots(QueryInputs(spark, data_dir).described_products())


def qa_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two or three pairs per product from the templates configured for `data_dir`."""
    inputs = QueryInputs(spark, data_dir)
    return pairs.build_pairs(inputs.described_products(), inputs.settings().templates)


def capitalized_slots(
    spark: SparkSession, data_dir: str, wording: str = SENTENCE_TEMPLATE
) -> DataFrame:
    """Render a template for every product, allowing capitalized slots to start a sentence."""
    sentence = F.coalesce(pairs.render(wording, capitalized_slots=True), F.lit(""))
    return answer_slots(spark, data_dir).select(
        "product_id", sentence.alias("sentence")
    )


def trace_answer_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each answer quote to its source review and check that the labels match the pair's."""
    inputs = QueryInputs(spark, data_dir)
    return grounding.trace_quotes(
        inputs.reviews(), inputs.listings(), inputs.settings().templates
    )


def chat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored pair as chat text."""
    formatted_df = pairs.with_chat_text(QueryInputs(spark, data_dir).stored_pairs())
    return formatted_df.select(*schemas.PAIR_LOCATION.names, "text")


def split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every reviewed product to the train, val or test split (80/10/10)."""
    reviews = filter_reviews_with_product_id(
        QueryInputs(spark, data_dir).table("reviews")
    )
    return splits.with_split(reviews.select("product_id").distinct())


def split_and_save(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-split the stored pairs by product, write the three split folders and read them back."""
    stored_pairs = QueryInputs(spark, data_dir).stored_pairs()
    saved = split_pairs.split_and_save(
        stored_pairs, resolve_output_folder(spark, output)
    )
    return saved.pairs.selectExpr(*schemas.PAIR.names, "folder AS split")


def split_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stored pairs appear in more than one split."""
    return splits.find_leaked_products(QueryInputs(spark, data_dir).stored_pairs())


def preview_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first 100 train pairs as one JSONL file, and read it back."""
    stored_pairs = QueryInputs(spark, data_dir).stored_pairs()
    return read_preview(
        spark,
        preview.export_preview(stored_pairs, resolve_output_folder(spark, output)),
    )
