"""Training results and evaluation metric logging."""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """Predictions, evaluation metric and optional fitted model from a training run."""

    predictions: DataFrame
    """Predictions for all rows, including the holdout set."""

    quality: float | None
    """Evaluation metric on the holdout set, or None if that set is empty."""

    model: PipelineModel | None = None
    """Fitted pipeline that can be saved and applied to new cleaned rows (text models only)."""


def evaluate_metric(name: str, metric_df: DataFrame) -> float | None:
    """Compute, log and return the single value in `metric_df`."""
    (value,) = metric_df.first()
    log.info("%s, on held-out data: %s", name, value)
    return value
