"""Edge-case test tables. All text is synthetic, including the corrupt lines and chat turns."""

import json
import random

from reviewloom.wording import RECOMMENDATION, SPECIFIC, SUMMARY

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
PRODUCTS = [*(f"P{n}" for n in range(36)), " P1", "p1", "\uff5e", "\U0001f600"]
USERS = [None, "", "U1", "U2", "u1", "\uff5e", "\U0001f600"]
VOTES = [None, 0, 0, 1, 1, 7, -1, -(2**31), 2**31 - 1]
TIMES = [
    None,
    0,
    -1,
    1_700_000_000,
    2**63 - 1,
    -(2**63) + 1,
    946_684_799_999,
    946_684_800_000,
    4_102_444_799_999,
    4_102_444_800_000,
    1_706_745_599_999,
    1_706_745_600_000,
    1_706_918_400_000,
    1_707_350_399_999,
    1_707_350_400_000,
]
RATING_PROFILES = [
    [5.0, 4.0, 4.5],
    [1.0, 2.0, 2.5, 4.0],
    [3.0, None],
    [0.0],
    [5.0, 5.0, 5.0, 3.5, 1.5, None],
]

FRAGMENTS = [
    "OILY SKIN",
    "dry\xa0skin",
    "dry <b>skin</b>",
    "acne-prone",
    "wrin\u212ales",
    "sens\u0130tive skin",
    "\u017fensitive skin",
    "afterglow",
    "SPF50",
    "vegan",
    "whatever",
    "smells awful",
    "breakouts",
    "&amp;lt;",
    "&lt;br&gt;",
    "&copy2024",
    "&notit;",
    "&#146;",
    "&#x1F600;",
    "&#0;",
    "&#1;",
    "&zork;",
    "R&D",
    "&#99999999999;",
    "&Tab;",
    "<a\nhref='x'>",
    "1 < 2",
    "<>",
    "[[VIDEOID:0f3a]]",
    "[IMG:1]",
    "[a:1]",
    "\x1c",
    "\u200b",
    "\u2028",
    "\r\n",
    "{title}",
    "{pos:3}",
    "$1",
    "\\",
    '"',
    "3.4 oz",
    "3x4 oz",
    "CRÈME",
    "\U0001f600",
    "\uff5e",
]

TITLES = [
    None,
    "",
    "   ",
    "Night Cream",
    "night cream",
    "\xa0 Serum {skin} $1 \\ \u2003",
    "Chair",
    "Lamp",
    "Snail toy",
    "Body",
    "Body  wash",
    "\U0001f600" * 58 + "x Soap",
    "SPF50 LIP-GLOSS",
    "Mas\u212a",
]
PRICES = [
    None,
    "",
    " None ",
    "nan",
    ".",
    "0",
    "0.00",
    "-5",
    ".5",
    "12.",
    "14.9999999",
    "15",
    "15",
    "30",
    "30.01",
    "$1,299.00",
    "$5.00 - $7.00",
    "9" * 400,
    "\u0663\u0660",
    "\xa0",
    " 22.50 ",
    "20",
    "25",
]
CATEGORIES = [
    None,
    "",
    "[]",
    "[null]",
    '["Beauty","Face"]',
    '["Beauty",null,"","Face"]',
    '["Beauty > Face"]',
    '["beauty"]',
    '["Beauty", 7]',
    "['Beauty']",
    '["Beauty"',
    '["Beauty"] x',
    '{"a":"Beauty"}',
    '"Beauty"',
    '[["Beauty"]]',
    ' [ "Caf\\u00e9", "a\\"]" ] ',
    "wash",
]
DETAILS = [
    None,
    "n/a",
    "{}",
    '{"Skin Type":null}',
    '{"Skin Type":7}',
    '{"Skin Type":["Dry"]}',
    '{"Skin Type":" Oily , ,DRY,oily"}',
    '{"Skin Type":"All"}',
    '{"skin type":"Dry"}',
    '{"x":{"Skin Type":"Dry"}}',
    '[{"Skin Type":"Acne"}]',
    '{"Skin Type":"Aging"} x',
    "{'Skin Type':'Aging'}",
    '{"Skin Type":"Aging"',
    '{"Skin Type":"S\\u00e8che"}',
]

QUESTIONS = [
    None,
    "",
    " \u2003",
    "Too short",
    " Ten chars! ",
    "\U0001f600" * 9,
    "Is  crème good?\n",
]
ANSWERS = [
    None,
    "",
    "你好",
    "x" * 29,
    "x" * 30,
    "é" + "x" * 29,
    "None\xa0skin " + "x" * 30,
    "None\u2028skin " + "x" * 30,
    "none skin " + "x" * 30,
    "word " * 400,
    '“L’Or” — good…and\x85then\x1f\ta  fine "finish" \\ \U0001f600\r\n',
]
SKIN_LABELS = [
    None,
    "",
    "all",
    "dry",
    "Dry",
    "acne_prone",
    "anti-aging",
    "OILY",
    "sèche",
    "type2b",
]

TEMPLATES = [
    (RECOMMENDATION, "instruction", "any", 1, "Buy {title}?"),
    (RECOMMENDATION, "instruction", "any", 0, " Is {title} worth {price}? "),
    (
        RECOMMENDATION,
        "instruction",
        "positive",
        0,
        "Why {{title}} {unknown} {pos:} {pos:x}?",
    ),
    (
        RECOMMENDATION,
        "output",
        "any",
        0,
        "\u2003{title}: {rating}/{review_count}, 100%s $1 \\",
    ),
    (RECOMMENDATION, "output", "any", 1, " {pos:0}|{pos:1}|{pos:99999999999}"),
    (RECOMMENDATION, "output", "any", 1, ""),
    (RECOMMENDATION, "output", "negative", -1, "{neg:21} and {pos:2} \n"),
    (RECOMMENDATION, "output", "unheard of", 2, "never printed"),
    (SUMMARY, "instruction", "any", 0, "Sum up {skin} and {problem} at {budget}."),
    (SUMMARY, "output", "any", 0, "{verified_pct}/{liked_pct} {"),
    (SPECIFIC, "instruction", "mixed", 0, "{title}"),
    (SPECIFIC, "instruction", "negative", 0, "What is wrong?"),
    (SPECIFIC, "output", "any", 0, "{price}"),
    ("unheard of", "instruction", "any", 0, "Never asked?"),
    ("unheard of", "output", "any", 0, "Never answered."),
]

PHRASES = [
    ("size", "travel", 2, "3.4 oz"),
    ("size", "bulk", 2, "[a:1]"),
    ("size", "travel", 1, "$1"),
    ("size", "any", 3, ""),
    ("mood", "rich", 1, "Crème"),
    ("mood", "rich", 1, "crème"),
    ("mood", "plain", 1, "crème"),
    ("mood", "padded", 0, " vegan "),
    ("mood", "none", 0, "w.*d"),
]

EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "7",
    '"text"',
    "[1]",
    "upstream failed",
    '{"rating": 4',
    '{"text": "cut',
    "{'rating': 4}",
    '{"rating": "4.5", "average_rating": [4]}',
    '{"rating": "NaN", "Rating": 1}',
    '{"helpful_vote": 2.5, "rating_number": 12.5}',
    '{"helpful_vote": 3000000000, "title": 10}',
    '{"verified_purchase": 1, "timestamp": "today"}',
    '{"extra": {"rating": "x"}, "rating": 4}',
]


def generate_edge_case_tables(seed=1):
    """Generate rows for every table by randomly sampling the edge cases above."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text():
        words = rng.sample(FRAGMENTS, 3) + ["word"] * choice(
            [0, 4, 16, 17, 18, 20, 20, 30, 50]
        )
        rng.shuffle(words)
        return " ".join(words)

    texts = [None, "", " \u3000", "<br>", *(random_text() for _ in range(90))]

    def random_review():
        product_idx = choice(
            [0, rng.randrange(len(PRODUCTS)), rng.randrange(len(PRODUCTS))]
        )
        return {
            "parent_asin": choice([None, "", *[PRODUCTS[product_idx]] * 6]),
            "asin": choice(
                [
                    None,
                    "",
                    PRODUCTS[product_idx],
                    PRODUCTS[product_idx],
                    f"V{product_idx // 2}",
                ]
            ),
            "text": choice(texts),
            "title": choice([None, "", "Hm"]),
            "rating": choice(RATING_PROFILES[-1 - product_idx % len(RATING_PROFILES)]),
            "user_id": choice(USERS),
            "timestamp": choice(TIMES),
            "helpful_vote": choice(VOTES),
            "verified_purchase": choice([None, True, False]),
        }

    def random_listing():
        return {
            "parent_asin": choice([None, "", "unreviewed", *PRODUCTS]),
            "title": choice(TITLES),
            "price": choice(PRICES),
            "store": choice([None, "", " ", "(none)", "Shop", "Shop", "shop"]),
            "categories": choice(CATEGORIES),
            "details": choice(DETAILS),
            "average_rating": choice([None, 2.5, 3.5, 4.3]),
            "rating_number": choice([None, 0, 10]),
            "bought_together": json.dumps(
                rng.sample([None, "", *PRODUCTS], rng.randrange(4))
            ),
        }

    def random_pair(row_no):
        file_name = choice(["b.parquet", "B.parquet", "a10.parquet", "a9.parquet"])
        return {
            "instruction": choice(QUESTIONS + QUESTIONS[-1:] * 4),
            "input": choice([None, ""]),
            "output": choice(ANSWERS),
            "type": choice([None, "(none)", SUMMARY, SPECIFIC]),
            "skin_type": choice(SKIN_LABELS),
            "budget": None,
            "product_id": choice([None, "", *PRODUCTS]),
            "text": choice([None, "old"]) if file_name == "b.parquet" else None,
            "folder": choice(["train", "train", "train", "test"]),
            "file_name": file_name,
            "row_no": row_no,
        }

    def make_line_rows(records):
        file_names = [
            "part_1.jsonl",
            "part_10.jsonl",
            "part_2 b+%.jsonl",
            "part_3.jsonl.tmp",
            "old",
        ]
        lines = EDGE_CASE_LINES * 2 + [json.dumps(record) for record in records]
        return [
            (choice(file_names), line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ]

    reviews = [random_review() for _ in range(900)]
    listings = [random_listing() for _ in range(130)]
    turns = [(1, 0, "user", " Hi? "), (1, None, "user", ""), (2, 0, "User", "x")]
    turns += [(2, 1, "user", None), (3, 0, None, "x")]
    return {
        "reviews": [*reviews, *reviews[:40], {}, {}],
        "product_meta": [*listings, *listings[:10], {}],
        "review_lines": make_line_rows(
            [*(random_review() for _ in range(500)), *reviews[:20]]
        ),
        "meta_lines": make_line_rows(random_listing() for _ in range(130)),
        "stored_pairs": [random_pair(row_no) for row_no in range(1, 200)],
        "qa_templates": [(-i, *row) for i, row in enumerate(TEMPLATES)],
        "tag_phrases": [(i, *row) for i, row in enumerate(PHRASES)],
        "conversations": [*turns, turns[0]],
    }
