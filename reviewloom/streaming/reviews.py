"""Streaming upserts into the review store, with incremental updates to its derived tables.

A higher-priority duplicate of a review may arrive years late, so no watermark could safely evict a
text from Spark's state store. The stored table serves as the deduplication state instead, so the
texts are stored only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reviewloom.stores.derived import DerivedStore
from reviewloom.stores.reviews import ReviewStore


def upsert_review_stream(
    raw_reviews: DataFrame,
    store: ReviewStore,
    checkpoint_dir: str,
    derived_stores: Sequence[DerivedStore] = (),
) -> DataStreamWriter:
    """Merge each micro-batch into the store, then update `derived_stores`.

    The merge is idempotent and each derived store resumes from its last commit, so nothing is lost
    or double-counted when Spark replays a batch after a failure.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df)
        for derived_store in derived_stores:
            derived_store.catch_up()

    return raw_reviews.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", checkpoint_dir
    )
