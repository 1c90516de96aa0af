"""Build question/answer pairs from the product table.

Templates are compiled to column expressions, so rendering is a projection without a shuffle, and
text substituted into a slot is never expanded recursively.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.chat import DATASET_PROMPT, format_chat_example
from reviewloom.functions.hashing import md5_bucket
from reviewloom.functions.prices import printable_price
from reviewloom.functions.ratings import answer_class, rounded_percent, printed_rating
from reviewloom.functions.reuse import built_once
from reviewloom.functions.text import capitalize, truncate_words, strip
from reviewloom.wording import (
    ANSWER_CLASSES,
    ANY_CLASS,
    DEFAULT_TEMPLATES,
    RECOMMENDATION,
    SPECIFIC,
    SUMMARY,
    Template,
)

TITLE_LENGTH = 60

# Appended to the product id before hashing, so each pair type selects its question independently.
QUESTION_SALTS = {RECOMMENDATION: "rec", SUMMARY: "sum", SPECIFIC: "spec"}

SLOT_COLUMNS = (
    "product_id",
    "title",
    "skin_type",
    "skin",
    "problem",
    "budget",
    "price",
    "rating",
    "answer_class",
    "review_count",
    "verified_pct",
    "liked_pct",
    "pos_quote",
    "neg_quote",
)

PAIR_KEY = ("product_id", "type")
PAIR_VALUES = ("instruction", "input", "output", "skin_type", "problem", "budget")

_SLOT_NAMES = (*SLOT_COLUMNS, "pos:[0-9]+", "neg:[0-9]+")
_SLOT = re.compile(rf"\{{({'|'.join(_SLOT_NAMES)})\}}")
_ANY_SLOT = re.compile(
    rf"\{{({'|'.join([*_SLOT_NAMES, *map(str.capitalize, _SLOT_NAMES)])})\}}"
)
_MAX_INT = 2**31 - 1


def compute_answer_slots(products: DataFrame) -> DataFrame:
    """Compute the template slot values for each row of `products.build_product_features`."""
    return _with_slots(products).select(*SLOT_COLUMNS)


def _with_slots(products: DataFrame) -> DataFrame:
    formatted = products.withColumns(
        {
            "title": F.substring(strip(F.col("title")), 1, TITLE_LENGTH),
            "budget": F.col("budget_tier"),
            "price": printable_price(F.col("price_raw")),
            "rating": printed_rating(F.col("avg_rating")),
            "liked_pct": rounded_percent(F.col("pos_count"), F.col("review_count")),
        }
    )
    return formatted.withColumn("answer_class", answer_class(F.col("rating")))


def build_pairs(
    products: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    capitalized_slots: bool = False,
) -> DataFrame:
    """Build up to three pairs for each row of `products.build_product_features`.

    Summary pairs require a quote. Pairs with an empty question or answer are dropped.
    """
    return with_pairs(products, templates, capitalized_slots).select(
        *PAIR_KEY, *PAIR_VALUES
    )


def with_pairs(
    products: DataFrame, templates: Sequence[Template], capitalized_slots: bool = False
) -> DataFrame:
    """Return the rows of `build_pairs`, keeping the slot columns and other product columns."""
    has_quote = F.coalesce("pos_quote", "neg_quote").isNotNull()
    pairs = F.array(
        *(
            _build_pair(qa_type, capitalized_slots, *templates)
            for qa_type in QUESTION_SALTS
        )
    )
    return (
        _with_slots(products)
        .select("*", F.inline(pairs), F.lit("").alias("input"))
        .where(has_quote | (F.col("type") != SUMMARY))
        .where((F.col("instruction") != "") & (F.col("output") != ""))
    )


def quote_word_limit(polarity: str, templates: Sequence[Template]) -> Column:
    """Return the largest word limit on a `with_pairs` row's `pos` or `neg` quote, or null."""
    limit_exprs = [F.lit(None).cast("int")]
    for template in templates:
        slots = (slot.partition(":") for slot in _SLOT.findall(template.wording))
        word_limits = [
            min(int(limit), _MAX_INT) for name, _, limit in slots if name == polarity
        ]
        if word_limits and template.pair_field == "output":
            matches_class = F.lit(template.answer_class).isin(
                ANY_CLASS, F.col("answer_class")
            )
            is_rendered = (
                matches_class
                & (F.col("type") == template.qa_type)
                & render(template.wording).isNotNull()
            )
            limit_exprs.append(F.when(is_rendered, max(word_limits)))
    return F.array_max(F.array(*limit_exprs))


def with_chat_text(pairs: DataFrame, system_prompt: str = DATASET_PROMPT) -> DataFrame:
    """Set `text` to the pair's question and answer in the chat format."""
    return pairs.withColumn(
        "text",
        format_chat_example(F.col("instruction"), F.col("output"), system_prompt),
    )


@built_once
def _build_pair(qa_type: str, capitalized_slots: bool, *templates: Template) -> Column:
    render_fn = partial(render, capitalized_slots=capitalized_slots)
    type_templates = [template for template in templates if template.qa_type == qa_type]
    variants = [
        template for template in type_templates if template.pair_field == "instruction"
    ]
    fragments = [
        template for template in type_templates if template.pair_field == "output"
    ]
    return F.struct(
        F.lit(qa_type).alias("type"),
        _render_question(variants, QUESTION_SALTS[qa_type], render_fn).alias(
            "instruction"
        ),
        _render_answer(fragments, render_fn).alias("output"),
    )


def _render_question(
    variants: Sequence[Template], salt: str, render_fn: Callable[[str], Column]
) -> Column:
    """Render one variant for the product's answer class, selected by a hash of its salted id."""
    classes_by_wordings: dict[tuple[str, ...], list[str]] = {}
    for name in ANSWER_CLASSES:
        if wordings := tuple(
            v.wording for v in variants if v.answer_class in (name, ANY_CLASS)
        ):
            classes_by_wordings.setdefault(wordings, []).append(name)

    key = F.concat("product_id", F.lit(salt))
    question = F.lit(None).cast("string")
    for wordings, classes in classes_by_wordings.items():
        selected = F.elt(md5_bucket(key, len(wordings)) + 1, *map(render_fn, wordings))
        question = F.when(F.col("answer_class").isin(classes), selected).otherwise(
            question
        )
    return question


def _render_answer(
    fragments: Sequence[Template], render_fn: Callable[[str], Column]
) -> Column:
    """Concatenate the fragments for the product's answer class, skipping any with a null slot."""
    class_conditions = {name: F.col("answer_class") == name for name in ANSWER_CLASSES}
    class_conditions[ANY_CLASS] = F.lit(True)
    rendered = [
        F.when(class_conditions[fragment.answer_class], render_fn(fragment.wording))
        for fragment in fragments
        if fragment.answer_class in class_conditions
    ]
    return strip(F.concat_ws("", *rendered))


def render(wording: str, capitalized_slots: bool = False) -> Column:
    """Render a template string from a row of `compute_answer_slots`; null if any slot is null.

    With `capitalized_slots`, `{Skin}` renders the value of `{skin}` with an initial capital.
    """
    parts = enumerate((_ANY_SLOT if capitalized_slots else _SLOT).split(wording))
    return F.concat(
        *(_render_slot(part) if index % 2 else F.lit(part) for index, part in parts)
    )


def _render_slot(slot: str) -> Column:
    if slot[0].isupper():
        return capitalize(_render_slot(slot.lower()))
    polarity, _, word_limit = slot.partition(":")
    if word_limit:
        return truncate_words(
            F.col(f"{polarity}_quote"), min(int(word_limit), _MAX_INT)
        )
    return F.expr(f"cast({slot} AS string)")
