"""Test hierarchical language identification (family first) and filtering of undetermined texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewloom.llm.language_id import (
    fit_language_model,
    filter_by_language,
    with_language,
)
from reviewloom.llm.svm import OneVersusOne, fit_svm
from tests.builders import collect_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_sentences


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(20)
    rows = [
        (n, generate_sentences(rng, lang), None, lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    rows += [
        rows[0],
        (None, None, None, "en"),
        (90, "123", None, "xx"),
        (91, "unlabelled"),
    ]
    return fit_language_model(documents(spark, rows).withColumn("label", F.lit("mine")))


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(21)
    features = rng.normal(size=(60, 5)).astype(np.float32)
    labels = np.sign(features[:, 0] + rng.normal(size=60))
    weights = fit_svm(
        [(np.arange(5), vector) for vector in features], labels, 5, tolerance=1e-4
    )
    hinge_loss = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * (hinge_loss * labels) @ features, abs=0.01)


def test_one_vs_one_tie_is_broken_by_smallest_losing_margin():
    classifier = OneVersusOne(["a", "b", "c"], np.zeros((3, 1)))
    predictions, margins = classifier.elect(
        np.array([[1.0, -1.0], [-2.0, -1.0], [0.5, 3.0]])
    )
    assert (predictions.tolist(), margins.tolist()) == ([2, 1], [-0.5, 1.0])


def test_fits_one_classifier_per_language_family(model):
    assert model.families.classes == ["germanic", "romance"]
    langs_by_family = {
        family: classifier.classes for family, classifier in model.languages.items()
    }
    assert langs_by_family == {"germanic": ["de", "en"], "romance": ["es", "fr"]}


def test_model_is_robust_to_near_duplicates_with_conflicting_labels(spark):
    rng = random.Random(25)
    rows = [
        (n, generate_sentences(rng, lang), None, lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    rows += [
        (n, f"{rows[0][1] * 9} {n}", None, lang)
        for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    model = fit_language_model(documents(spark, rows))
    unseen_df = documents(
        spark, [(0, generate_sentences(rng, lang), lang) for lang in SYLLABLES]
    )
    assert all(
        row.lang_pred == row.source for row in with_language(unseen_df, model).collect()
    )


def test_predicts_language_of_unseen_short_texts(spark, model):
    rng = random.Random(22)
    rows = [
        (n, generate_sentences(rng, lang, 6), lang, "xx")
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    rows.append(
        (
            999,
            generate_sentences(rng, "en", 2_000)
            + generate_sentences(rng, "fr", 60_000),
            "fr",
        )
    )
    predictions = with_language(documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.source and 0.25 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "²½ Ⅷ _ ́", "ª"]), (None, "er"), (None, "er")]
    predictions = with_language(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_unknown_scripts_and_leaves_rows_unchanged(spark, model):
    rng = random.Random(23)
    texts = [
        generate_sentences(rng, "en"),
        generate_sentences(rng, "fr"),
        "совсем другой язык " * 30,
        "42",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts))).withColumn(
        "score", F.lit("mine")
    )
    assert collect_multiset(filter_by_language(docs_df, model)) == collect_multiset(
        docs_df.where("doc_id < 2")
    )
    assert collect_multiset(filter_by_language(docs_df, model, ["fr"]), "doc_id") == {
        (1,): 1
    }


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "bai", None, "eu")], "eu")]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    assert (
        with_language(documents(spark, [(1, "text")]), model).first().lang_pred
        == expected
    )
    assert with_language(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_send_to_executors(spark):
    with pytest.raises(ValueError, match="machines"):
        fit_language_model(
            documents(spark, [(n, "text", None, f"x{n}") for n in range(40)])
        )
