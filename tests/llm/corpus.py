"""Test corpus builders and brute-force reference implementations. All text is synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two",
    "one two\n",
    "a b c\x1cd \x00 \x00\x00",
    "ÉCOLE école İstanbul ß 日本語 😀 é",
    "1234 5678 !!!",
    "x" * 70_000,
    "again " * 3_000,
]

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "en": "th er ing ly wh ea sh ed".split(),
    "de": "sch ung keit ä ü pf tz ein".split(),
    "fr": "eau é è oi eux ç ment ou".split(),
    "es": "ción ñ os ue ll ez rr ado".split(),
}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, count, vocabulary=100_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_sentences(rng, language="en", count=150):
    """Generate `count` words of a synthetic language whose most common words have one syllable."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def apply_random_edits(rng, words, n_edits):
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def documents(spark, rows, num_partitions=3):
    """Build a randomly ordered DataFrame from tuples of the leading `DOCUMENT_SCHEMA` columns."""
    rows = random.Random(0).sample(list(rows), len(rows))
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def shingle_set(text, length):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
    return shingles or ({tuple(words)} if words else set())


def brute_force_components(rows, length, threshold_pct):
    """Compare all `(doc_id, text)` rows; return each ID, shingle count, component ID and degree."""
    sets = [shingle_set(text, length) for _, text in rows]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if sets[i] and doc_id is not None
    ]
    neighbors = defaultdict(set)
    for left, right in combinations(valid_indices, 2):
        overlap = len(sets[left] & sets[right])
        if 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = neighbors[stack.pop()] - visited
            visited |= unvisited
            stack += unvisited
        expected.append(
            (doc_id, len(sets[i]), min(rows[j][0] for j in visited), len(neighbors[i]))
        )
    return expected


def brute_force_kept_words(rows, window):
    """Return each `(doc_id, text)` row's words, excluding n-grams shared with a lower `doc_id`."""

    def iter_ngrams(text):
        words = words_of(text)
        return (
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        )

    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in iter_ngrams(text):
            first_doc_id.setdefault(ngram, doc_id)
    kept_words = []
    for doc_id, text in rows:
        removed_positions = set()
        for pos, ngram in enumerate(iter_ngrams(text) if doc_id is not None else ()):
            if first_doc_id[ngram] < doc_id:
                removed_positions.update(range(pos, pos + window))
        kept_words.append(
            [
                word
                for pos, word in enumerate(words_of(text))
                if pos not in removed_positions
            ]
        )
    return kept_words
