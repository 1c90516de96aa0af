"""Text cleaning, word counting and truncation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewloom.functions.entities import decode_entities

# Unicode whitespace and the four ASCII separator controls. Java's \s matches only a subset.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# An HTML tag, and media tokens such as [[VIDEOID:0f3a]] and [IMG:1].
_TAG_PATTERN = r"<[^>]+>"
_DOUBLE_BRACKET_PATTERN = r"\[\[[A-Z]+:[^\]]*\]\]"
_SINGLE_BRACKET_PATTERN = r"\[[A-Z]+:[^\]]*\]"


def unescape(text: Column) -> Column:
    """Decode HTML entities once."""
    return F.when(text.contains("&"), decode_entities(text)).otherwise(text)


def remove_tags(text: Column) -> Column:
    """Replace each HTML tag with a space."""
    return F.when(
        text.contains("<"), _replace_markup(text, _TAG_PATTERN, ">")
    ).otherwise(text)


def remove_media_tokens(text: Column) -> Column:
    """Replace each video or image placeholder with a space."""
    cleaned = _replace_markup(
        _replace_markup(text, _DOUBLE_BRACKET_PATTERN, r"\]\]"),
        _SINGLE_BRACKET_PATTERN,
        r"\]",
    )
    return F.when(text.contains("["), cleaned).otherwise(text)


def _replace_markup(text: Column, pattern: str, end_delimiter: str) -> Column:
    """Replace each match of a pattern ending in `end_delimiter` with a space, in linear time.

    Unclosed markup is also matched and preserved; otherwise text such as '<3 <3 <3 ...' would be
    rescanned to the end from every opening delimiter. This adds a space at the end of the text or
    inside a token, which later cleaning steps remove.
    """
    return F.regexp_replace(
        text, f"{pattern}|({pattern.removesuffix(end_delimiter)})", "$1 "
    )


def collapse_space(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim; null if the result is empty."""
    collapsed = F.when(_is_normalized_ascii(text), text).otherwise(
        F.regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " ")
    )
    return F.nullif(F.trim(collapsed), F.lit(""))


CLEANING_STEPS = (unescape, remove_tags, remove_media_tokens, collapse_space)
"""Cleaning steps for raw review text, in the order they are applied.

Most texts need no cleaning, so each step runs a cheap check before rewriting. Each step therefore
references its input several times: apply them as successive projections rather than nesting them.
"""


def to_ascii(text: Column) -> Column:
    """Normalize text to a single line of ASCII, treating null as empty.

    Non-ASCII spaces, dashes and punctuation become spaces. Other non-ASCII characters are removed.
    """
    filtered = F.regexp_replace(text, rf"[\P{{ASCII}}&&[^{_separator_ranges()}]]", "")
    collapsed = F.regexp_replace(filtered, r"[\s\x1c-\x1f\P{ASCII}]+", " ")
    return F.coalesce(
        F.trim(F.when(_is_normalized_ascii(text), text).otherwise(collapsed)), F.lit("")
    )


@cache
def _separator_ranges() -> str:
    """Build explicit regex ranges for spaces, dashes and punctuation, as a JVM may lack some."""
    codes = {
        code
        for code in range(0x20000)
        if unicodedata.category(chr(code)) in ("Zs", "Pd", "Po")
    }
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return "".join(
        rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(starts, ends, strict=True)
    )


def _is_normalized_ascii(text: Column) -> Column:
    """Check for single-spaced printable ASCII, the common case that needs no rewriting."""
    return text.rlike(r"\A[ -~]*\z") & ~text.contains("  ")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARACTERS))


def word_count(text: Column) -> Column:
    """Count the words in cleaned text as the number of spaces plus one; 0 for null."""
    num_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return F.coalesce(num_spaces + 1, F.lit(0))


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether cleaned text has at least `min_words` words, scanning only as far as needed."""
    return F.substring_index(text, " ", max(min_words - 1, 0)) != text


def truncate_words(text: Column, max_words: int) -> Column:
    """Truncate cleaned text to `max_words` words, appending '...' if any were removed."""
    prefix = F.substring_index(text, " ", max_words)
    return F.when(prefix == text, text).otherwise(F.concat(prefix, F.lit("...")))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def display_name(label: Column) -> Column:
    """Title-case a label: 'acne_prone' becomes 'Acne Prone', 'anti-aging' becomes 'Anti-Aging'."""
    tokens = F.regexp_extract_all(
        F.translate(label, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
