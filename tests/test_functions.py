"""Tests for column expressions against hand-picked values and Python's standard library."""

import hashlib
import html
import sys
import unicodedata
from html.entities import html5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.functions import (
    chat,
    hashing,
    json_text,
    matching,
    prices,
    ratings,
    text,
)
from reviewloom.functions.entities import decode_entities
from reviewloom.lexicons import CONCERNS, SKIN_TYPES, WholeWord
from tests.builders import make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to values and maps each value to its result."""

    def evaluate_column(column_fn, values, data_type="string"):
        df = make_df(spark, zip(values), f"value {data_type}").coalesce(1)
        return dict(
            zip(values, df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist())
        )

    return evaluate_column


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_results(column_fn, expected, data_type="string"):
        assert evaluate(column_fn, list(expected), data_type) == expected

    return assert_results


def test_named_entity_decoding_matches_html_unescape(check):
    texts = [f"a&{name}{suffix}" for name in html5 for suffix in ("", "x;", " &")]
    check(decode_entities, {value: html.unescape(value) for value in texts})


def test_numeric_entity_decoding_matches_html_unescape(check):
    boundaries = (0xD800, 0xE000, 0xFDD0, 0xFDF0, 0xFEFF, 0xFFFE, 0x1FFFE, 0x110000)
    boundaries += (10**7, 2**32, 10**30)
    code_points = [
        *range(300),
        *(boundary + offset for boundary in boundaries for offset in (-2, -1, 0, 1, 2)),
    ]
    templates = ("&#{};", "&#{}z", "&#0000000000{};;", "&#x{:x};", "&#X000000000{:X}g")
    texts = [template.format(code) for code in code_points for template in templates]
    check(decode_entities, {value: html.unescape(value) for value in texts})


ENTITY_PARTS = [*"&&#;x38é \n$\\", "amp", "lt", "not", "in"]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_random_entity_decoding_matches_html_unescape(check, rng):
    texts = [
        "".join(rng.choices(ENTITY_PARTS, k=rng.randrange(12))) for _ in range(1000)
    ]
    check(decode_entities, {value: html.unescape(value) for value in texts})


def test_whitespace_handling_matches_python(check):
    texts = [f"{chr(code)}a{chr(code)} b{chr(code)}" for code in range(0x3100)]
    check(text.collapse_space, {value: " ".join(value.split()) for value in texts})
    check(text.strip, {value: value.strip() for value in texts})


def test_blank_text_collapses_to_null(check):
    check(text.collapse_space, {None: None, "": None, " \t\u3000": None})


def test_to_ascii(check):
    expected = {
        None: "",
        "你好": "",
        " plain ": "plain",
        "a\u061db\u2e5dc": "a b c",
        "Crème “d’or” — a…b\xa0c": "Crme dor a b c",
        "a\x85b\u2028c\x1cd\r\n\U0001f600 e\x00": "abc d e\x00",
    }
    check(text.to_ascii, expected)
    check(text.to_ascii, {value: value for value in expected.values()})


def test_to_ascii_separates_words_at_non_ascii_spaces_dashes_and_punctuation(check):
    legacy_category = unicodedata.ucd_3_2_0.category
    characters = (chr(code) for code in range(128, sys.maxunicode))
    stable_categories = {
        c: legacy_category(c)
        for c in characters
        if legacy_category(c) == unicodedata.category(c)
    }
    expected = {
        f"a{character}b": "a b" if category in {"Zs", "Po", "Pd"} else "ab"
        for character, category in stable_categories.items()
        if category not in {"Cn", "Co", "Cs", "Lo"}
    }
    check(text.to_ascii, expected)


def test_word_count_splits_on_single_spaces(check):
    check(text.word_count, {None: 0, "": 1, "one two": 2, "é \U0001f600  x\ny": 4})


def test_truncate_words(check):
    check(
        lambda value: text.truncate_words(value, 2),
        {"a b c": "a b...", "a b": "a b", None: None},
    )


def test_display_name(check):
    labels = ["acne_prone", "anti-aging", "OILY", "type2b", "très sèche", "", "__"]
    check(
        text.display_name, {label: label.replace("_", " ").title() for label in labels}
    )


def test_parse_price(check):
    parsed_prices = {
        "$1,299.00": 1299.0,
        "12.": 12.0,
        ".5": 0.5,
        "-5": 5.0,
        "9" * 400: float("inf"),
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "None",
        "0",
        "0.00",
        "$5.00 - $7.00",
        "\u0663\u0660",
    ]
    check(prices.parse_price, parsed_prices | dict.fromkeys(invalid_inputs))


def test_budget_tier_uses_float32_price(check):
    tiers = {
        "14.99": "low",
        "14.9999999": "mid",
        "30": "mid",
        "30.01": "high",
        "n/a": "unknown",
    }
    check(lambda value: prices.budget_tier(prices.parse_price(value)), tiers)


def test_printable_price(check):
    null_cases = dict.fromkeys([None, "", "\xa0", " None ", "nan"])
    check(prices.printable_price, {" 12.5 ": " 12.5 ", "NaN": "NaN"} | null_cases)


def test_printed_rating_rounds_stored_value_to_one_decimal(check):
    means = {
        half_stars / 2 / count
        for count in range(1, 61)
        for half_stars in range(1, 10 * count + 1)
    }
    expected = {mean: f"{mean:.1f}" for mean in means | {1234.56}}
    check(ratings.printed_rating, expected | {0.0: "3.0", None: "3.0"}, "double")


def test_answer_class(check):
    classes = {"4.0": "positive", "3.9": "mixed", "3.0": "mixed", "2.9": "negative"}
    check(ratings.answer_class, classes)


def test_polarity(check):
    polarities = {
        4.0: "positive",
        3.5: "neutral",
        2.5: "neutral",
        2.0: "negative",
        None: "neutral",
    }
    check(ratings.polarity, polarities, "float")


def test_percentages(check):
    check(
        lambda count: ratings.truncated_percent(count, F.lit(100)),
        {29: 28, 50: 50},
        "long",
    )
    check(
        lambda count: ratings.rounded_percent(count, F.lit(8)), {1: 12, 3: 38}, "long"
    )
    check(
        lambda total: ratings.truncated_percent(F.lit(2), total),
        {3: 66, 0: None},
        "long",
    )


@pytest.mark.parametrize("choices", [1, 3, 4, 7, 2**31 - 1])
def test_md5_bucket_uses_full_digest(check, choices):
    keys = [f"é{i}rec" for i in range(200)]
    digests = {
        key: int.from_bytes(hashlib.md5(key.encode()).digest(), "big") for key in keys
    }
    check(
        lambda key: hashing.md5_bucket(key, choices),
        {k: d % choices for k, d in digests.items()},
    )


def test_labels_follow_lexicon_order(check):
    check(
        lambda _: matching.all_matching_labels("value", SKIN_TYPES),
        {"wrinkles, oily skin, wrinkles": "oily,aging", "nothing": None, None: None},
    )
    check(
        lambda _: matching.first_matching_label("value", CONCERNS),
        {
            "spf and moisture": "hydration",
            "an afterglow": "brightening",
            "nothing": None,
        },
    )


def test_phrases_are_literal_and_lists_may_be_empty(check):
    check(
        lambda _: matching.contains_any("value", ["A.C", "%"]),
        {"abc": False, "a.c": True},
    )
    check(lambda _: matching.contains_any("value", []), {"abc": False})
    check(lambda _: matching.first_matching_label("value", {}), {"abc": None})


def test_whole_word_matches_only_at_word_boundaries(check):
    phrases = [WholeWord("Hair"), WholeWord("1+1 (x)")]
    expected = {
        "chair, hair-dye": True,
        "chair hair2": False,
        "a 1+1 (x)": True,
        "11 x": False,
    }
    check(lambda _: matching.contains_any("value", phrases), expected)


def test_chat_format(check):
    # Synthetic conversation.
    expected = (
        "<|begin_of_text|><|start_header_id|>system<|end_header_id|>\nBe brief.<|eot_id|>\n"
        "<|start_header_id|>user<|end_header_id|>\n Why? <|eot_id|>\n"
        "<|start_header_id|>assistant<|end_header_id|>\nBecause.<|eot_id|>"
    )
    chats = {" Why? ": expected, None: None}
    check(
        lambda value: chat.format_chat_example(value, F.lit("Because."), "Be brief."),
        chats,
    )


def test_is_json_object_accepts_only_single_well_formed_object(check):
    valid_inputs = [
        "{}",
        ' {"a": [1, {"b": "}"}]} ',
        '{"a": 1, "a": 2}',
        '{"seal": "\\ud83d"}',
    ]
    invalid_inputs = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{},0] x",
        "{}]",
        '{"a": [1,,2]}',
        '{"a": "\t"}',
        '{"a": 01}',
    ]
    check(
        json_text.is_json_object,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_matches_schema(check):
    valid_inputs = [
        "{}",
        '{"rating": 4, "title": [1], "helpful_vote": null, "other": "x"}',
    ]
    invalid_inputs = [
        '{"rating": "4.5"}',
        '{"rating": ""}',
        '{"helpful_vote": 2.5}',
        '{"timestamp": {}}',
    ]
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    check(lambda value: json_text.matches_schema(value, schemas.RAW_REVIEW), expected)


def test_string_array(check):
    long_name = "x\\n" * 50_000
    arrays = {'["a", null, "", "b\\"]"]': ["a", 'b"]'], "[]": []}
    arrays[f'["{long_name}"]'] = ["x\n" * 50_000]
    invalid_inputs = [
        None,
        "n/a",
        '["a", 1]',
        '[["a"]]',
        '["a"',
        '["a"] x',
        '["a" "b"]',
        '["a",]',
        '"a"',
    ]
    check(json_text.string_array, arrays | dict.fromkeys(invalid_inputs))


def test_get_string_field(check):
    invalid_inputs = [
        None,
        "n/a",
        "{}",
        '{"A b": 1}',
        '{"A b": ["x"]}',
        '{"a b": "x"}',
        '[{"A b": "x"}]',
    ]
    expected = {'{"A b": "\\u00e9", "c": 1}': "é"} | dict.fromkeys(invalid_inputs)
    check(lambda value: json_text.get_string_field(value, "A b"), expected)
