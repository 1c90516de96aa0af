"""The main job: build a question/answer dataset from raw reviews and listings, and split it.

    <output>/train, val, test        the pairs as Snappy-compressed Parquet
    <output>/sample_preview.jsonl    the first train pairs, for manual inspection
    <output>/report/<name>           stage_funnel, split_sizes and profile, as Parquet
    <output>/ledger                  staging table with one row per product; source of all the above

The input is scanned once to build the staging table. Every output is overwritten and none depends
on row order, so an interrupted job can safely be rerun.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators.ledger import (
    build_product_aggregates,
    products_from_aggregates,
)
from reviewloom.operators.pairs import build_pairs, with_chat_text
from reviewloom.operators.sampling import sample_rows
from reviewloom.plans.preview import export_preview
from reviewloom.plans.reporting import publish_report
from reviewloom.plans.split_pairs import split_and_save
from reviewloom.reports.funnel import stage_funnel
from reviewloom.reports.profile import dataset_profile
from reviewloom.settings import DatasetSettings
from reviewloom.sources.deliveries import read_listings_if_any, read_reviews
from reviewloom.sources.filesystem import (
    FileSystem,
    escape_glob,
    files_digest,
    join_path,
)
from reviewloom.sources.split_folders import is_unfinished
from reviewloom.sources.tables import replace_table

log = logging.getLogger(__name__)

_STAGING_TABLE = "ledger"


@dataclass(frozen=True)
class DatasetResult:
    """The outputs of a run, read back from storage."""

    pairs: DataFrame
    preview_file: str
    stage_funnel: DataFrame
    split_sizes: DataFrame
    profile: DataFrame


def build_dataset_from_files(
    spark: SparkSession,
    reviews_folder: str,
    listings_folder: str | None,
    output: str,
    settings: DatasetSettings = DatasetSettings(),
    *,
    resume: bool = False,
) -> DatasetResult:
    """Build the dataset from folders of JSONL files. Reviews are required; listings are optional."""
    raw_reviews = read_reviews(spark, reviews_folder)
    if not raw_reviews.inputFiles():
        raise FileNotFoundError(f"No review files in {reviews_folder}.")
    raw_listings = read_listings_if_any(spark, listings_folder)
    if raw_listings is None:
        log.warning(
            "No listings in %s: every product gets placeholder details.",
            listings_folder,
        )
    return build_dataset(raw_reviews, raw_listings, output, settings, resume=resume)


def build_dataset(
    raw_reviews: DataFrame,
    raw_listings: DataFrame | None,
    output: str,
    settings: DatasetSettings = DatasetSettings(),
    *,
    resume: bool = False,
    on_split_written: Callable[[str], None] | None = None,
) -> DatasetResult:
    """Build the dataset from raw DataFrames, calling `on_split_written` after writing each split.

    With `resume`, the input is not rescanned if the last run was interrupted while writing the
    splits and used the same settings and files (by name, size and modification time). Only use it
    with plain file scans; a DataFrame with no input files is always read again.
    """
    aggregates = _write_staging_table(
        raw_reviews, raw_listings, output, settings, resume
    )
    products = products_from_aggregates(aggregates, settings)
    pairs = with_chat_text(
        build_pairs(products, settings.templates, settings.capitalized_slots)
    )
    stored_pairs, sizes = split_and_save(pairs, output, settings.seed, on_split_written)
    profile = dataset_profile(stored_pairs, products)
    return DatasetResult(
        pairs=stored_pairs,
        preview_file=export_preview(stored_pairs, output, settings.preview_rows),
        stage_funnel=publish_report(
            stage_funnel(aggregates, products, stored_pairs), output, "stage_funnel"
        ),
        split_sizes=sizes,
        profile=publish_report(
            profile, output, "profile", logged="measure IN ('type', 'summary')"
        ),
    )


def _write_staging_table(
    raw_reviews: DataFrame,
    raw_listings: DataFrame | None,
    output: str,
    settings: DatasetSettings,
    resume: bool,
) -> DataFrame:
    spark = raw_reviews.sparkSession
    fs = FileSystem(spark)
    staging_path = join_path(output, _STAGING_TABLE)
    fingerprint_file = join_path(staging_path, "_STAMP")
    input_files = [
        sorted(df.inputFiles()) for df in (raw_reviews, raw_listings) if df is not None
    ]
    fingerprint = (
        settings.fingerprint(input_files, files_digest(spark, sum(input_files, [])))
        if all(input_files)
        else ""
    )
    if (
        resume
        and fingerprint
        and is_unfinished(spark, output)
        and fs.read_text(fingerprint_file) == fingerprint
    ):
        log.info("Resuming from %s.", staging_path)
        return spark.read.parquet(escape_glob(staging_path))

    if settings.max_reviews is not None:
        raw_reviews = sample_rows(raw_reviews, settings.max_reviews)
    aggregates = replace_table(
        build_product_aggregates(raw_reviews, raw_listings, settings),
        output,
        _STAGING_TABLE,
    )
    fs.write_text(fingerprint_file, fingerprint)
    return aggregates
