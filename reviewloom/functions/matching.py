"""Phrase matching on an already lowercased text column, passed by name.

Matching uses plain byte-level substring search. On review text this is several times faster than
a single regex alternation of the phrases.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewloom.functions.reuse import built_once
from reviewloom.lexicons import Lexicon, Phrase, WholeWord


def contains_any(lowered: str, phrases: Iterable[Phrase]) -> Column:
    """Check whether the text contains any of the phrases."""
    return _contains_any(lowered, *phrases)


def contains_word(lowered: str, phrase: Column) -> Column:
    """Check whether the phrase occurs with no letter a-z or digit directly before or after it."""
    escaped = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    return F.regexp_like(
        lowered, F.concat(F.lit("(?<![a-z0-9])"), escaped, F.lit("(?![a-z0-9])"))
    )


def match_labels(lowered: str, lexicon: Lexicon) -> list[Column]:
    """Return one column per label, in lexicon order: the label if it matches, otherwise null."""
    return [
        F.when(contains_any(lowered, phrases), label)
        for label, phrases in lexicon.items()
    ]


def all_matching_labels(lowered: str, lexicon: Lexicon) -> Column:
    """Return all matching labels, comma-separated in lexicon order; null if none match."""
    return F.nullif(F.concat_ws(",", *match_labels(lowered, lexicon)), F.lit(""))


def first_matching_label(lowered: str, lexicon: Lexicon) -> Column:
    """Return the first matching label in lexicon order; null if none match."""
    return F.coalesce(*match_labels(lowered, lexicon), F.lit(None).cast("string"))


@built_once
def _contains_any(lowered: str, *phrases: Phrase) -> Column:
    # IN short-circuits like chained ORs but keeps the expression tree flat for any list length.
    return F.lit(True).isin([_contains(lowered, phrase) for phrase in phrases])


def _contains(lowered: str, phrase: Phrase) -> Column:
    term = F.lit(str(phrase).lower())
    found = F.contains(lowered, term)
    return (
        found & contains_word(lowered, term) if isinstance(phrase, WholeWord) else found
    )
