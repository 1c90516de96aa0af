"""Tag reviews using a custom phrase table (see `schemas.TAG_PHRASE`).

An Aho-Corasick automaton matches all phrases in one pass over each text, so the cost is nearly
independent of the number of phrases. The Python workers need the `pyahocorasick` package.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TABLE_BYTES = 2**23
"""Size limit for the phrase table, which is broadcast. A larger table raises an error."""

_BYTES_PER_ROW = 16


def count_phrase_votes(reviews: DataFrame, phrase_table: DataFrame) -> DataFrame:
    """Count the matching clean reviews per product, lexicon and label.

    `any_votes` counts the reviews that mention the label. `first_votes` counts those in which it
    ranks first within its lexicon, by priority and then by name.
    """
    return (
        reviews.select(
            "product_id",
            F.inline_outer(_build_label_matcher(phrase_table)(F.lower("clean_text"))),
        )
        .where(F.col("is_first").isNotNull())
        .groupBy("product_id", "lexicon", "tag_label")
        .agg(
            F.count("*").alias("any_votes"), F.count_if("is_first").alias("first_votes")
        )
    )


def _build_label_matcher(phrase_table: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF that maps lower-cased text to its matching labels."""
    broadcast_tags = phrase_table.sparkSession.sparkContext.broadcast(
        _tags_by_phrase(phrase_table)
    )
    vote_type = pa.struct(
        {"lexicon": pa.string(), "tag_label": pa.string(), "is_first": pa.bool_()}
    )

    @F.arrow_udf("array<struct<lexicon: string, tag_label: string, is_first: boolean>>")
    def match_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from ahocorasick import Automaton

        automaton = Automaton()
        unconditional_tags = broadcast_tags.value.get("", set())
        for phrase, tags in broadcast_tags.value.items():
            automaton.add_word(phrase, tags)
        automaton.make_automaton()

        def match_text(text: str) -> list[tuple[str, str, bool]]:
            matches = automaton.iter(text) if len(automaton) else ()
            tags = unconditional_tags.union(*(tags for _, tags in matches))
            top_labels = {
                lexicon: label for lexicon, _, label in sorted(tags, reverse=True)
            }
            return [
                *{
                    (lexicon, label, label == top_labels[lexicon])
                    for lexicon, _, label in tags
                }
            ]

        for batch in batches:
            yield pa.array(
                [match_text(text) for text in batch.to_pylist()], pa.list_(vote_type)
            )

    return match_labels


def _tags_by_phrase(phrase_table: DataFrame) -> dict[str, set[tuple[str, int, str]]]:
    """Map lower-cased phrases to (lexicon, priority, label) tags, ignoring rows with a null."""
    tag_cols = ("lexicon", "priority", "tag_label")
    phrases = phrase_table.select(F.lower("phrase").alias("phrase"), *tag_cols).dropna()
    row_bytes = (
        F.octet_length(F.concat("phrase", "lexicon", "tag_label")) + _BYTES_PER_ROW
    )
    if (phrases.agg(F.sum(row_bytes)).first()[0] or 0) > MAX_TABLE_BYTES:
        raise ValueError(f"A phrase table may hold at most {MAX_TABLE_BYTES:,} bytes.")
    tags = defaultdict(set)
    for row in phrases.collect():
        tags[row.phrase].add(row[1:])
    return dict(tags)
