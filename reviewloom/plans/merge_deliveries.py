"""Merge incremental input files into the stored tables. All merges are idempotent."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.sources.deliveries import Locations, read_listings, read_reviews
from reviewloom.sources.filesystem import scanned_file_name
from reviewloom.stores.listings import ListingStore
from reviewloom.stores.pairs import PairStore
from reviewloom.stores.reviews import ReviewStore

log = logging.getLogger(__name__)


def merge_review_files(store: ReviewStore, files: Locations) -> tuple[int, int]:
    """Merge JSONL review files and return the inserted and updated review counts."""
    version = store.merge(read_reviews(store.table.spark, files))
    upserted = store.winners(version - 1, version)
    inserted, updated = upserted.agg(
        F.count_if(F.col("beaten").isNull()), F.count("beaten")
    ).first()
    log.info(
        "Inserted %d and updated %d reviews in %s.", inserted, updated, store.table.path
    )
    return inserted, updated


def merge_listing_files(store: ListingStore, files: Locations) -> int:
    """Upsert JSONL listing files and return the number of listings written."""
    listings = read_listings(store.table.spark, files)
    version = store.merge(listings.withColumn("source_file", scanned_file_name()))
    rows_written = store.table.written(version - 1, version).count()
    log.info("Wrote %d listings to %s.", rows_written, store.table.path)
    return rows_written


def refresh_pairs(
    review_store: ReviewStore, pair_store: PairStore, files: Locations
) -> DataFrame:
    """Merge review files, refresh the pairs and return every pair with its `change` type."""
    previous_version = pair_store.table.version()
    merge_review_files(review_store, files)
    pair_store.catch_up()
    return pair_store.changes_since(previous_version)
