"""Export a few train pairs to a single JSONL preview file, and profile its contents."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.operators.sampling import take_first_stored_rows
from reviewloom.reports.profile import label_shares
from reviewloom.settings import PREVIEW_ROWS
from reviewloom.sources.exports import write_preview
from reviewloom.sources.filesystem import escape_glob

log = logging.getLogger(__name__)

_SHOWN_FIELDS = ("instruction", "output", "skin_type", "budget")


class PreviewProfile(NamedTuple):
    """A preview's row count, columns, first record and label distribution."""

    row_count: int
    columns: list[str]
    first_record: dict | None
    labels: DataFrame


def export_preview(
    stored_pairs: DataFrame, output: str, rows: int = PREVIEW_ROWS
) -> str:
    """Write the first train pairs to the preview file in `output` and return its path."""
    train = stored_pairs.where(F.col("folder") == "train")
    return write_preview(take_first_stored_rows(train, rows), output)


def explore_preview(spark: SparkSession, path: str) -> PreviewProfile:
    """Profile a preview file, inferring its schema as an external consumer would."""
    preview = spark.read.json(escape_glob(path))
    pairs = preview.to(schemas.PAIR)
    first_row = pairs.select(*_SHOWN_FIELDS).first()
    profile = PreviewProfile(
        preview.count(),
        preview.columns,
        first_row.asDict() if first_row else None,
        label_shares(pairs),
    )
    log.info(
        "The preview has %d rows and the columns %s.",
        profile.row_count,
        profile.columns,
    )
    log.info("Its first record is %s.", profile.first_record)
    return profile
