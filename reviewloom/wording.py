"""Question and answer templates: built-in defaults, or custom templates loaded from a table.

A template's `wording` is text with placeholder slots. `{title}` renders that column of
`pairs.compute_answer_slots`, and `{pos:35}` or `{neg:30}` renders the product's top quote truncated
to that many words. Other braces are literal text. With `capitalized_slots` enabled, `{Skin}` renders
`{skin}` capitalized, and likewise for any other slot.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

RECOMMENDATION = "user_aware_recommendation"
SUMMARY = "reasoned_sentiment_summary"
SPECIFIC = "specific_reasoned_qa"

ANSWER_CLASSES = ("positive", "mixed", "negative")
ANY_CLASS = "any"

MAX_TEMPLATES = 5_000


class Template(NamedTuple):
    """A question variant (`pair_field` 'instruction') or an answer fragment ('output')."""

    qa_type: str
    pair_field: str
    answer_class: str
    wording: str


def templates_from_table(df: DataFrame) -> list[Template]:
    """Collect templates from a config table, ordered by `seq` and `template_id`.

    Templates are embedded in the query plan, so at most `MAX_TEMPLATES` are allowed.
    """
    sorted_df = df.orderBy("seq", "template_id").limit(MAX_TEMPLATES + 1)
    rows = sorted_df.select(*Template._fields).collect()
    if len(rows) > MAX_TEMPLATES:
        raise ValueError(f"A template table may have at most {MAX_TEMPLATES:,} rows.")
    return [Template(*row) for row in rows]


def _build_templates(
    qa_type: str, questions: list[str], answer: list[tuple[str, str]]
) -> list[Template]:
    return [
        *(
            Template(qa_type, "instruction", ANY_CLASS, wording)
            for wording in questions
        ),
        *(
            Template(qa_type, "output", answer_class, wording)
            for answer_class, wording in answer
        ),
    ]


DEFAULT_TEMPLATES = (
    *_build_templates(
        RECOMMENDATION,
        questions=[
            "My priority is {problem} and I shop for {skin}. Does {title} belong in my basket?",
            "Is {title} the right call for {skin} if {problem} matters most?",
            "I am weighing up {title} for {problem}. What is your advice for {skin}?",
            "Going by its reviews, who should pick {title} for {problem} and {skin}?",
        ],
        answer=[
            (
                "positive",
                "Go ahead: on {problem}, owners with {skin} rate {title} highly. ",
            ),
            ("positive", 'The most useful praise reads: "{pos:35}" '),
            (
                "mixed",
                "It could go either way: on {problem}, {title} divides owners with {skin}. ",
            ),
            ("mixed", 'On one side: "{pos:30}" '),
            ("mixed", 'On the other: "{neg:30}" '),
            (
                "negative",
                "I would pass: on {problem}, {title} lets down owners with {skin}. ",
            ),
            ("negative", 'The most useful criticism reads: "{neg:35}" '),
            (ANY_CLASS, "Its {review_count} reviews average {rating} stars"),
            ("positive", " and the shop asks {price}"),
            ("positive", ". Your own skin may still respond differently."),
            ("mixed", ". Try it on a small area before daily use."),
            ("negative", ". Look elsewhere, or get a skin doctor's opinion first."),
        ],
    ),
    *_build_templates(
        SUMMARY,
        questions=[
            "Boil down the reviews of {title} for someone with {skin}.",
            "Where does {title} shine or fall short on {problem} for {skin}?",
            "What is the overall mood about {title} among owners with {skin}?",
        ],
        answer=[
            (ANY_CLASS, "Review digest of {title} ({skin}, {problem})\n\n"),
            (ANY_CLASS, "{review_count} reviews average {rating} stars; "),
            (ANY_CLASS, "{verified_pct}% come from confirmed orders.\n\n"),
            (
                "positive",
                'Strengths\n- It reliably delivers on {problem}.\n- "{pos:35}"\n\n',
            ),
            (
                "mixed",
                'Strengths\n- It sometimes delivers on {problem}.\n- "{pos:35}"\n\n',
            ),
            (
                "negative",
                'Strengths\n- It seldom delivers on {problem}.\n- "{pos:35}"\n\n',
            ),
            (
                "positive",
                'Drawbacks\n- Not every skin responds to it.\n- "{neg:35}"\n\n',
            ),
            (
                "mixed",
                'Drawbacks\n- It needs a trial on a small area.\n- "{neg:35}"\n\n',
            ),
            (
                "negative",
                'Drawbacks\n- It calls for medical advice first.\n- "{neg:35}"\n\n',
            ),
            (ANY_CLASS, "Overall, {liked_pct}% gave four stars or more. "),
            ("positive", "For {skin} and {problem}, buy it."),
            ("mixed", "For {skin} and {problem}, try it with care."),
            ("negative", "For {skin} and {problem}, choose something else."),
        ],
    ),
    *_build_templates(
        SPECIFIC,
        questions=[
            "Does {title} make a difference to {problem} on {skin}?",
            "Can {skin} tolerate {title} when it is used for {problem}?",
            "What results does {title} bring for {problem} on {skin}?",
        ],
        answer=[
            (
                "positive",
                "Most owners with {skin} find that {title} delivers on {problem}. ",
            ),
            ("positive", 'In the words of one: "{pos:40}" '),
            ("positive", "Your own skin may still respond differently."),
            (
                "mixed",
                "At {rating} stars, {title} helps only some with {skin} on {problem}. ",
            ),
            ("mixed", 'One who was let down says: "{neg:30}" '),
            ("mixed", "Try it on a small area before daily use."),
            (
                "negative",
                "At {rating} stars, {title} rarely helps {skin} on {problem}. ",
            ),
            ("negative", 'One who was let down says: "{neg:35}" '),
            ("negative", "Get a skin doctor's opinion first."),
        ],
    ),
)
