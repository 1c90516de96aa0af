"""Lexicons for filtering listings and tagging reviews.

Phrases match as substrings of the lowercased text, even inside a longer word, unless they are
wrapped in `WholeWord`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class WholeWord:
    """A phrase that matches only with no adjacent letter or digit: 'hair', but not 'chair'."""

    text: str

    def __str__(self) -> str:
        return self.text


Phrase = str | WholeWord

Lexicon = Mapping[str, Sequence[Phrase]]
"""Maps each label to the phrases that match it. Earlier labels take precedence."""

# Keywords in a title or category path that identify a listing as personal care.
DOMAIN_KEYWORDS = (
    "beauty",
    "skin",
    "hair",
    "makeup",
    "cosmetic",
    "serum",
    "moisturizer",
    "shampoo",
    "conditioner",
    "lotion",
    "cream",
    "cleanser",
    "foundation",
    "lipstick",
    "mascara",
    "blush",
    "eyeshadow",
    "nail",
    "perfume",
    "fragrance",
    "sunscreen",
    "spf",
    "toner",
    "exfoliant",
    "scrub",
    "mask",
    "deodorant",
    "body wash",
    "soap",
    "razor",
    "shaving",
    "lash",
    "brow",
    "concealer",
    "primer",
    "highlighter",
    "contour",
    "bronzer",
    "gloss",
    "liner",
    "pencil",
    "face wash",
    "eye cream",
)

# Phrases used to tag a review with a skin type.
SKIN_TYPES: Lexicon = {
    "oily": ("oily skin", "greasy skin", "shiny skin", "oily t-zone"),
    "dry": ("dry skin", "dry face", "flaky skin", "dehydrated skin"),
    "sensitive": ("sensitive skin", "easily irritated", "reactive skin"),
    "combination": ("combination skin", "mixed skin"),
    "acne": ("acne", "breakouts", "pimples", "blemishes", "acne-prone"),
    "aging": ("anti-aging", "wrinkles", "fine lines", "mature skin"),
}

# Phrases used to tag a review with what the buyer wanted from the product.
CONCERNS: Lexicon = {
    "hydration": ("hydrating", "moisturizing", "moisture", "dry skin"),
    "brightening": ("brightening", "glow", "radiant", "luminous"),
    "anti_aging": ("anti-aging", "wrinkles", "fine lines", "firming"),
    "spf": ("spf", "sunscreen", "sun protection"),
    "fragrance_free": ("fragrance-free", "unscented"),
    "natural": ("natural", "organic", "vegan", "cruelty-free"),
}

# Phrases that exclude a highly rated review from being used as a positive quote.
COMPLAINTS = (
    "terrible",
    "awful",
    "horrible",
    "disgusting",
    "worst",
    "hate",
    "broke out",
    "breakout",
    "rash",
    "burned",
    "burning",
    "irritated",
    "allergic",
    "reaction",
    "returned",
    "refund",
    "waste",
    "scam",
    "disappointed",
    "misleading",
    "fake",
    "counterfeit",
    "smell bad",
    "smells bad",
    "smells awful",
    "made me",
    "made my skin",
)


@dataclass(frozen=True)
class Lexicons:
    """All phrase lists for one product domain."""

    domain_keywords: Sequence[Phrase]
    skin_types: Lexicon
    concerns: Lexicon
    complaints: Sequence[Phrase]


PERSONAL_CARE = Lexicons(DOMAIN_KEYWORDS, SKIN_TYPES, CONCERNS, COMPLAINTS)
