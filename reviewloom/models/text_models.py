"""Text models for sentiment classification, rating imputation and budget tier prediction.

Feature hashing maps words to a fixed-size vector, so there is no vocabulary to collect and model
size does not grow with the data. The holdout split is by product, and each model is evaluated on
the holdout set. If the training set has fewer than two distinct labels, no model is fitted and the
prediction is a constant.
"""

import logging

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.hashing import is_held_out
from reviewloom.functions.ratings import NEUTRAL_RATING, is_negative, is_positive
from reviewloom.models.evaluation import TrainingResult, evaluate_metric
from reviewloom.operators.reviews import REVIEW_KEY
from reviewloom.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_FEATURES = 2**16
TIERS = ("low", "mid", "high")

# Disabling standardization keeps the penalty strong on rare words, which would otherwise overfit.
# Training runs until the loss converges to within `tol`, with effectively no iteration limit.
_RIDGE_PARAMS = {
    "regParam": 0.01,
    "standardization": False,
    "tol": 1e-4,
    "maxIter": 2**31 - 1,
}


def train_sentiment_classifier(reviews: DataFrame) -> TrainingResult:
    """Score the sentiment of non-neutral reviews to find text that contradicts its rating.

    Uses naive Bayes with balanced class weights. The evaluation metric is balanced accuracy.
    """
    rating, label = F.col("rating"), F.col("label")
    non_neutral = reviews.where(is_positive(rating) | is_negative(rating))
    labelled = non_neutral.select(
        *REVIEW_KEY, is_positive(rating).cast("int").alias("label")
    )
    dataset = _FeatureDataset(labelled, "clean_text")
    class_counts = dict(dataset.training.groupBy("label").count().collect())
    if len(class_counts) == 2:
        weight = (
            sum(class_counts.values())
            / 2
            / F.when(label == 1, class_counts[1]).otherwise(class_counts[0])
        )
        model = NaiveBayes(weightCol="weight").fit(
            dataset.training.withColumn("weight", weight)
        )
        score = vector_to_array("probability")[1]
    else:
        model = None
        score = F.lit(float(next(iter(class_counts), 0.5)))

    predicted = (score >= 0.5).cast("int")
    predictions = dataset.scored_by(model).select(
        *REVIEW_KEY,
        "label",
        "held_out",
        score.alias("score"),
        predicted.alias("predicted"),
    )
    is_correct = (F.col("predicted") == label).cast("int")
    accuracy = (
        sum(F.avg(F.when(label == class_id, is_correct)) for class_id in (0, 1)) / 2
    )
    return dataset.outcome(
        model, predictions, "Balanced accuracy of review polarity", accuracy
    )


def train_rating_imputer(deduplicated_reviews: DataFrame) -> TrainingResult:
    """Predict ratings from text and impute missing ones in `reviews.deduplicate_reviews` output.

    Uses ridge regression. The evaluation metric is root mean squared error (RMSE).
    """
    dataset = _FeatureDataset(
        deduplicated_reviews.select(*REVIEW_KEY, "rating"), "clean_text"
    )
    training = dataset.training.select("rating", "features").dropna()
    min_rating, max_rating = training.agg(F.min("rating"), F.max("rating")).first()
    if min_rating != max_rating:
        model = _fit_to_convergence(
            LinearRegression(labelCol="rating", **_RIDGE_PARAMS), training
        )
        estimate = F.col("prediction")
    else:
        model = None
        estimate = F.lit(NEUTRAL_RATING if min_rating is None else min_rating)

    clipped_rating = F.least(F.greatest(estimate, F.lit(1.0)), F.lit(5.0))
    predictions = (
        dataset.scored_by(model)
        .select(
            *REVIEW_KEY, "rating", "held_out", clipped_rating.alias("predicted_rating")
        )
        .withColumn("filled_rating", F.coalesce("rating", "predicted_rating"))
    )
    rmse = F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2))
    return dataset.outcome(
        model, predictions, "Root mean squared error of ratings", rmse
    )


def train_budget_tier_classifier(listings: DataFrame) -> TrainingResult:
    """Predict each cleaned listing's budget tier from its title, store and categories.

    Uses logistic regression with indices into `TIERS` as class labels. The evaluation metric is
    accuracy on listings with a known tier.
    """
    has_known_tier = F.col("budget_tier").isin(*TIERS)
    tiers = F.lit(list(TIERS))
    dataset = _FeatureDataset(
        listings, "concat_ws(' ', product_title, store, categories_raw)"
    )
    training = dataset.training.where(has_known_tier).select(
        "features", (F.array_position(tiers, F.col("budget_tier")) - 1).alias("label")
    )
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        model = _fit_to_convergence(LogisticRegression(**_RIDGE_PARAMS), training)
        tier_index = F.col("prediction")
    else:
        model = None
        tier_index = F.lit(TIERS.index("mid") if min_label is None else min_label)

    tier = F.get(tiers, tier_index.cast("int")).alias("predicted_tier")
    predictions = dataset.scored_by(model).select(
        "product_id", "budget_tier", "held_out", tier
    )
    is_correct = (F.col("predicted_tier") == F.col("budget_tier")).cast("int")
    return dataset.outcome(
        model,
        predictions,
        "Accuracy of tiers",
        F.avg(F.when(has_known_tier, is_correct)),
    )


def _fit_to_convergence(estimator: Estimator, training: DataFrame) -> Model:
    model = estimator.fit(training)
    name = type(estimator).__name__
    iterations = model.summary.totalIterations
    log.info("%s converged after %d iterations.", name, iterations)
    return model


class _FeatureDataset:
    """Materialized rows with `held_out` and hashed `features` from the SQL expression `text`."""

    def __init__(self, rows: DataFrame, text: str):
        self._stages = [
            SQLTransformer(statement=f"SELECT *, {text} AS prose FROM __THIS__"),
            RegexTokenizer(inputCol="prose", outputCol="words", pattern=r"\P{LD}+"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
        ]
        featurized = PipelineModel(self._stages).transform(rows)
        held_out = is_held_out(F.col("product_id")).alias("held_out")
        self._rows = materialize(featurized.select(*rows.columns, held_out, "features"))
        self.training = self._rows.where("NOT held_out")

    def scored_by(self, model: Model | None) -> DataFrame:
        """Return all rows, adding the model's output columns if a model is given."""
        return self._rows if model is None else model.transform(self._rows)

    def outcome(
        self,
        model: Model | None,
        predictions: DataFrame,
        metric_name: str,
        metric: Column,
    ) -> TrainingResult:
        """Evaluate predictions on the holdout set and bundle the model with its feature stages."""
        pipeline = None if model is None else PipelineModel([*self._stages, model])
        metric_df = predictions.where("held_out").agg(metric)
        return TrainingResult(
            predictions, evaluate_metric(metric_name, metric_df), pipeline
        )
