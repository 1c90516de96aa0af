"""Shared query inputs: the raw, cleaned and aggregated tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators.listings import clean_listings
from reviewloom.operators.products import (
    build_product_features,
    label_products,
    summarize_products,
)
from reviewloom.operators.reviews import clean_reviews
from reviewloom.settings import DatasetSettings
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import read_table, spread
from reviewloom.wording import templates_from_table


class QueryInputs:
    """Lazy views of one data folder, using the default thresholds and lexicons."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a stored table without transforming it."""
        return read_table(self._spark, self._data_dir, name)

    def raw_reviews(self) -> DataFrame:
        """Read the raw reviews, partitioned for parallel text processing."""
        return spread(self.table("reviews"))

    def raw_listings(self) -> DataFrame:
        """Read the raw listings."""
        return self.table("product_meta")

    def stored_pairs(self) -> DataFrame:
        """Read the pairs that previous runs wrote to the split folders."""
        return self.table("stored_pairs")

    def reviews(self) -> DataFrame:
        """Return the cleaned reviews."""
        return clean_reviews(self.raw_reviews())

    def listings(self) -> DataFrame:
        """Return the cleaned listings."""
        return clean_listings(self.raw_listings())

    def products(self) -> DataFrame:
        """Return the product table."""
        return summarize_products(self.reviews(), self.listings())

    def labelled_products(self) -> DataFrame:
        """Return the product table with skin type and concern labels."""
        return label_products(self.reviews(), self.listings())

    def described_products(self) -> DataFrame:
        """Return the product table with labels and review quotes."""
        return build_product_features(self.reviews(), self.listings())

    def settings(self) -> DatasetSettings:
        """Return the default settings with templates from the folder's `qa_templates` table."""
        return DatasetSettings(
            templates=templates_from_table(self.table("qa_templates"))
        )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output`, defaulting to a scratch folder kept for the application's lifetime."""
    return Scratch(spark).new_path("output") if output is None else output
