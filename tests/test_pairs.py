"""Tests for rendering question/answer pairs from templates."""

import pytest

from reviewloom import schemas, wording
from reviewloom.operators.listings import clean_listings
from reviewloom.operators.pairs import compute_answer_slots, build_pairs
from reviewloom.operators.products import build_product_features
from reviewloom.operators.reviews import clean_reviews
from reviewloom.operators.training import validate_pairs
from reviewloom.sources.scratch import materialize
from reviewloom.wording import RECOMMENDATION, SPECIFIC, SUMMARY, Template
from tests.builders import (
    collect_multiset,
    make_df,
    make_listing,
    raw_listings,
    raw_reviews,
    make_reviews,
)


@pytest.fixture(scope="module")
def products(spark):
    reviews = [
        *make_reviews("loved", [5.0] * 5, "Kind to dry skin"),
        *make_reviews("divisive", [5.0, 5.0, 3.0, 3.0, 1.0]),
        *make_reviews("loathed", [1.0] * 5),
        *make_reviews("bland", [3.0] * 5),
        *make_reviews("borderline", [4.0] * 19 + [3.0]),
    ]
    listings = [
        make_listing("loved", title="  Cream {skin} $1 \\ "),
        make_listing("divisive", price=" None "),
        make_listing("loathed"),
        make_listing("bland", title="\U0001f600" * 59 + " Soap"),
        make_listing("borderline"),
    ]
    cleaned = clean_reviews(raw_reviews(spark, reviews))
    return materialize(
        build_product_features(cleaned, clean_listings(raw_listings(spark, listings)))
    )


def render_answers(products, *fragments):
    templates = [Template(SPECIFIC, "instruction", "any", "Well?")]
    templates += [
        Template(SPECIFIC, "output", "any", fragment) for fragment in fragments
    ]
    return dict(
        build_pairs(products, templates).select("product_id", "output").collect()
    )


def test_computes_answer_slots(products):
    slots = {row.product_id: row for row in compute_answer_slots(products).collect()}
    assert (slots["borderline"].rating, slots["borderline"].answer_class) == (
        "4.0",
        "positive",
    )
    assert (slots["divisive"].price, slots["divisive"].liked_pct) == (None, 40)
    assert slots["bland"].title == "\U0001f600" * 59 + " "


def test_capitalized_slots_are_filled_only_when_enabled(products):
    sentence = "{Skin}, {Title}, {Pos:2} {SKIN}"
    templates = [
        Template(SPECIFIC, field, "any", sentence)
        for field in ("instruction", "output")
    ]
    product_df = products.where("product_id = 'loved'")
    assert build_pairs(product_df, templates).first().output == sentence
    rendered = build_pairs(product_df, templates, capitalized_slots=True).first()
    assert (
        rendered.instruction
        == rendered.output
        == "Dry skin, Cream {skin} $1 \\, Kind to... {SKIN}"
    )


def test_substituted_text_and_unknown_placeholders_are_preserved(products):
    rendered = render_answers(products, "{title} for {skin} {colour} {pos:} {{rating}}")
    assert rendered["loved"] == "Cream {skin} $1 \\ for dry skin {colour} {pos:} {5.0}"


def test_drops_fragments_with_null_slots_and_pairs_with_empty_answers(products):
    rendered = render_answers(products, " +{pos:2} ", "-{neg:22}\n")
    assert rendered["loved"] == "+Kind to..."
    assert rendered["loathed"] == "-Plain 0" + " word" * 20
    assert "bland" not in rendered


def test_empty_template_list_produces_no_pairs(products):
    assert build_pairs(products, []).count() == 0


def test_default_templates_produce_valid_training_pairs(products):
    pairs = validate_pairs(build_pairs(products)).collect()
    assert len(pairs) == 14
    assert {pair.type for pair in pairs if pair.product_id == "bland"} == {
        RECOMMENDATION,
        SPECIFIC,
    }
    assert {pair.verdict for pair in pairs} == {"kept"}
    assert not any(
        "{" in p.instruction + p.output for p in pairs if p.product_id != "loved"
    )


def test_templates_from_table_sorts_rows_and_enforces_size_limit(spark, monkeypatch):
    rows = [
        (2, SUMMARY, "output", "any", 1, "c"),
        (3, SUMMARY, "output", "any", 0, "a"),
    ]
    df = make_df(
        spark, [*rows, (1, SUMMARY, "output", "any", 1, "b")], schemas.TEMPLATE
    )
    assert [template.wording for template in wording.templates_from_table(df)] == [
        "a",
        "b",
        "c",
    ]
    monkeypatch.setattr(wording, "MAX_TEMPLATES", 2)
    with pytest.raises(ValueError, match="at most 2 rows"):
        wording.templates_from_table(df)


def test_instruction_templates_are_selected_by_answer_class(products):
    templates = [
        Template(SPECIFIC, "instruction", "positive", "Why so good?"),
        Template(SPECIFIC, "instruction", "negative", "Why so bad?"),
        Template(SPECIFIC, "output", "any", "Because."),
    ]
    assert set(
        collect_multiset(build_pairs(products, templates), "product_id", "instruction")
    ) == {
        ("loved", "Why so good?"),
        ("borderline", "Why so good?"),
        ("loathed", "Why so bad?"),
    }
