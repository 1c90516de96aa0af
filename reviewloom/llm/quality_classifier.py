"""A fastText-style quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer classifies. Both are trained by
stochastic gradient descent (Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient
text classification", 2016). Case and punctuation are preserved, as they often signal low quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged, combine_hashes
from reviewloom.llm.frames import Columns, with_text_metrics
from reviewloom.llm.texts import Words, character_ngrams, to_code_points, window_starts
from reviewloom.llm.training_sample import SAMPLE_BYTES, count_features, sample_texts

HASH_BITS = 18
CHARACTER_NGRAMS = range(2, 5)

SAMPLE_DOCUMENTS = 4_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Embedding size and training schedule. The learning rate decays linearly to 0."""

    dimensions: int = 8
    epochs: int = 6
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding for each hashed feature, and the softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Samples full texts, capped at `max_documents` and `max_bytes` in total. Other labels, null ids
    and empty texts are ignored. With no training examples, every score is 0.5.
    """
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_documents)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return train_classifier(*sample_texts(labelled, max_documents, max_bytes), config)


def with_quality_scores(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`: 1 if `score >= threshold`, else 0.

    A score depends only on the full text. Null and empty texts are scored from the bias alone.
    """
    # The model is linear up to the softmax, so executors need only one weight per feature.
    logit_weights = model.output[:, 1] - model.output[:, 0]
    feature_weights = documents.sparkSession.sparkContext.broadcast(
        model.embeddings @ logit_weights
    )
    intercept = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> Columns:
        total = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for features in _extract_features(texts):
            total += features.sums(
                feature_weights.value.take(features.values), np.float64
            )
            count += features.counts
        return {
            "score": (1 + np.tanh((total / np.maximum(count, 1) + intercept) / 2)) / 2
        }

    scored = with_text_metrics(documents, score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_classifier(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Minimize cross-entropy loss by stochastic gradient descent, one text per step."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**HASH_BITS, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype("f4")
    bias = np.zeros(2, np.float32)
    examples = [
        (feature_ids, counts / counts.sum())
        for feature_ids, counts in count_features(texts, _extract_features)
    ]

    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, example_idx in enumerate(example_order):
        lr = config.learning_rate * (1 - step / len(example_order))
        feature_ids, freqs = examples[example_idx]
        vectors = embeddings.take(feature_ids, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output + bias)
        error[labels[example_idx]] -= 1
        # Scale the update so that the mean embedding's step size is independent of text length.
        embeddings[feature_ids] = vectors - np.outer(
            freqs, output @ error * (lr / (freqs @ freqs))
        )
        output -= lr * np.outer(mean, error)
        bias -= lr * error
    return QualityModel(embeddings, output, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


def _extract_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the hashed words, word bigrams and character n-grams of each text."""
    words = Words.of(texts).hashes()
    starts = window_starts(words, 2)
    first = words.values[starts.values]
    second = words.values[starts.values + 1]
    # Map all repeated-word bigrams to one feature, so repetition is detected even in unseen words.
    bigrams = Ragged(
        np.where(first == second, 0, combine_hashes(first, second)), starts.offsets
    )
    for hashes in (words, bigrams):
        yield Ragged(
            (hashes.values >> (64 - HASH_BITS)).astype(np.uint32), hashes.offsets
        )
    yield from character_ngrams(to_code_points(texts), CHARACTER_NGRAMS, HASH_BITS)
