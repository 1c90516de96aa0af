"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-versus-one linear support vector machines (SVMs) on hashed character n-grams.
Each second-stage SVM is trained on just two related languages, so its weights concentrate on the
few n-grams that distinguish them. A text is scored only by those of its predicted family.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged
from reviewloom.llm.frames import Columns, with_text_metrics
from reviewloom.llm.svm import OneVersusOne
from reviewloom.llm.texts import all_characters, character_ngrams, to_code_points
from reviewloom.llm.training_sample import SAMPLE_BYTES, count_features, sample_texts

# ISO 639-1 codes of related languages. A language that is not listed is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

UNDETERMINED = "und"

HASH_BITS = 18
CHARACTER_NGRAMS = range(1, 5)

SAMPLE_DOCUMENTS = 20_000
SAMPLE_PER_LANGUAGE = 500
MIN_SCORE = 0.25

MAX_MACHINES = 512
"""Caps the model sent to every executor, at 1 MiB per SVM. Exceeding it raises an error."""

_EXCERPT_WORDS = 3
_LOG_ODDS_PER_MARGIN = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """The family classifier, per-family language classifiers, and n-grams seen per language."""

    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]
    seen: Mapping[str, np.ndarray]
    is_letter: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return `lang_pred`, `score` and `family_pred` for each text."""
        ngrams_by_text = zip(*_extract_features(texts, self.is_letter), strict=True)
        features = [np.concatenate(ngrams) for ngrams in ngrams_by_text]
        language = np.full(len(texts), UNDETERMINED, object)
        family = language.copy()
        score = np.zeros(len(texts))
        valid_rows = np.flatnonzero([len(text_features) for text_features in features])
        for name, family_rows, family_score in _predict_classes(
            self.families, features, valid_rows
        ):
            family[family_rows], score[family_rows] = name, family_score
            for code, rows, lang_score in _predict_classes(
                self.languages[name], features, family_rows
            ):
                seen_masks = (self.seen[code].take(features[row]) for row in rows)
                language[rows] = code
                score[rows] *= lang_score * [
                    np.count_nonzero(mask) / len(mask) for mask in seen_masks
                ]
        return {"lang_pred": language, "score": score, "family_pred": family}


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = SAMPLE_PER_LANGUAGE,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train on the documents that have a `lang` label and at least one letter in `text`.

    Samples `per_language` full texts per language, capped at `max_documents` and `max_bytes` in
    total. Long texts are easy to classify, so a short excerpt of each is added as an extra example.
    """
    labelled = documents.where(F.col("text").rlike(r"\p{L}")).selectExpr(
        "text", "lang AS label"
    )
    texts, labels = sample_texts(labelled, max_documents, max_bytes, per_language)
    texts, labels = pa.concat_arrays([texts, _extract_excerpts(texts)]), np.tile(
        labels, 2
    )
    is_letter = np.strings.isalpha(all_characters())
    # L2-normalize so that training converges quickly, even if long texts have conflicting labels.
    examples = [
        (features, counts / np.linalg.norm(counts))
        for features, counts in count_features(
            texts, partial(_extract_features, is_letter=is_letter)
        )
    ]

    family_by_lang = {code: name for name, codes in families.items() for code in codes}
    family_labels = np.array(
        [family_by_lang.get(code, code) for code in labels], object
    )
    family_sizes = Counter(family_by_lang.get(code, code) for code in set(labels))
    if (
        sum(math.comb(size, 2) for size in (len(family_sizes), *family_sizes.values()))
        > MAX_MACHINES
    ):
        raise ValueError(
            f"These families and languages need over {MAX_MACHINES} machines."
        )
    family_model = OneVersusOne.fit(examples, family_labels, 2**HASH_BITS)
    lang_models = {}
    for name in family_model.classes:
        rows = np.flatnonzero(family_labels == name)
        lang_models[name] = OneVersusOne.fit(
            [examples[row] for row in rows], labels[rows], 2**HASH_BITS
        )
    seen = {code: np.zeros(2**HASH_BITS, bool) for code in set(labels)}
    for (features, _), code in zip(examples, labels, strict=True):
        seen[code][features] = True
    return LanguageModel(family_model, lang_models, seen, is_letter)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, a `score` from 0 to 1, and `family_pred`, based only on the full text.

    The score is the product of the family confidence, the language confidence and the fraction of
    the text's n-grams seen in that language during training, so unseen scripts score low. Null
    texts and texts without letters get `und` with a score of 0, as does every text if the model had
    no training data.
    """
    ddl = "lang_pred string, score double, family_pred string"
    return with_text_metrics(documents, model.predict, ddl)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return unchanged rows in `languages` (default: all trained) scoring at least `min_score`."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    allowed_langs = list(model.seen if languages is None else languages)
    is_accepted = F.col("lang_pred").isin(allowed_langs) & (F.col("score") >= min_score)
    return with_language(rows, model).where(is_accepted).select("row.*")


def _extract_features(texts: pa.Array, is_letter: np.ndarray) -> Iterator[Ragged]:
    """Return hashed n-grams of each text's lowercased letter runs, with a space around each run."""
    code_points = to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), " ")
    )
    letter_mask = is_letter.take(code_points.values)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[code_points.offsets[:-1]] = code_points.sums(letter_mask, bool)
    normalized = Ragged(
        np.where(letter_mask, code_points.values, ord(" ")), code_points.offsets
    ).where(keep_mask)
    return character_ngrams(normalized, CHARACTER_NGRAMS, HASH_BITS)


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    """Return a few words from the middle of each text."""
    second_halves = (
        words[len(words) // 2 :] for words in map(str.split, texts.to_pylist())
    )
    return pa.array(
        [" ".join(words[:_EXCERPT_WORDS]) for words in second_halves], texts.type
    )


def _predict_classes(
    classifier: OneVersusOne, features: Sequence[np.ndarray], rows: np.ndarray
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Classify `rows` and yield each predicted class with its row indices and confidences."""
    if not classifier.classes:
        return
    margins = np.empty((len(classifier.weights), len(rows)))
    for svm_margins, weights in zip(margins, classifier.weights, strict=True):
        svm_margins[:] = [weights.take(features[row]).sum() for row in rows]
    # This matches L2 normalization for short texts, and gives long ones with more evidence a
    # larger margin.
    predictions, min_margins = classifier.elect(
        margins / np.sqrt([len(features[row]) for row in rows])
    )
    confidence = (1 + np.tanh(min_margins * _LOG_ODDS_PER_MARGIN / 2)) / 2
    for class_idx in np.unique(predictions):
        yield classifier.classes[class_idx], rows[predictions == class_idx], confidence[
            predictions == class_idx
        ]
