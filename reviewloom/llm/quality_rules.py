"""Rule-based quality filters using text statistics and divergence from reference distributions.

A text's character-class and common-word histograms are compared with per-language reference
histograms by Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). Character
distance detects all-caps and symbol-heavy text; word distance detects keyword lists and tag clouds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged, combine_hashes, is_duplicated
from reviewloom.llm.frames import (
    Columns,
    split_batches,
    sanitized_text,
    with_text_metrics,
)
from reviewloom.llm.texts import (
    LINE_FEED,
    Words,
    all_characters,
    to_code_points,
    from_utf8_bytes,
    span_hashes,
    to_utf8_bytes,
    window_hashes,
    window_starts,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "blank",
    "punctuation",
    "symbol",
    "other",
)

# Members of the three character classes that are not defined by Unicode properties.
WHITESPACE = " \t\n\v\f\r"
PUNCTUATION = ".,;:!?'\"()-"
SYMBOLS = "#*$%&|<>"

COMMON_WORDS = 20
MIN_REFERENCE_DOCUMENTS = 10

MAX_LANGUAGES = 1_000
"""Limits the size of the profiles sent to every executor. Exceeding it raises an error."""

_REPEAT_WINDOW = 3
_WORD_COUNT_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and distance checks, with minimum sample sizes.

    Histograms of small samples are noisy, so a text shorter than `guard_chars` or `guard_words`
    skips the corresponding distance check. For longer texts, the divergence threshold is raised by
    `noise_allowance` times the expected sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    guard_chars: int = 200
    guard_words: int = 40
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language distributions of character classes and common words (plus an "other" bin)."""

    languages: Sequence[str]
    class_shares: Sequence[np.ndarray]
    common_words: Sequence[Sequence[str]]
    word_shares: Sequence[np.ndarray]


def fit_language_profiles(
    documents: DataFrame,
    n_common_words: int = COMMON_WORDS,
    min_documents: int = MIN_REFERENCE_DOCUMENTS,
    min_chars: int = QualityRules.guard_chars,
) -> LanguageProfiles:
    """Fit reference histograms for each `lang` on documents of at least `min_chars` characters.

    Each character class uses its median share across documents, which is robust to outliers. A null
    `lang` maps to `und`. Languages with fewer than `min_documents` eligible documents are skipped.
    """
    texts_df = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), sanitized_text().alias("text")
    ).where(F.length("text") >= min_chars)
    class_shares = _median_class_shares(texts_df, min_documents)
    languages = sorted(class_shares)
    counts = _count_common_words(
        texts_df.where(F.col("lang").isin(languages)), n_common_words
    )
    words, word_shares = [], []
    for language in languages:
        total = counts[language].pop("")
        common = counts[language]
        words.append(list(common))
        word_shares.append(
            _normalize_counts(
                np.array([*common.values(), total - sum(common.values())])
            )
        )
    return LanguageProfiles(
        languages, [class_shares[code] for code in languages], words, word_shares
    )


def with_quality_checks(
    documents: DataFrame,
    profiles: LanguageProfiles,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each document's full text independently and add these columns:

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `SYMBOLS`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words covered by a trigram that repeats within the text;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `reference_lang`: the language with the smallest word distance (the first one on a tie);
    - `char_distance`, `word_distance`: distances to that language, null if the text is too short;
    - `kept`: whether the text passes the base rules and neither distance exceeds its threshold.

    Null and empty texts get zero counts and fail. Without profiles, only the base rules apply.
    """
    class_table = _build_char_class_table()

    def evaluate_batch(texts: pa.Array) -> Columns:
        class_counts = _count_char_classes(texts, class_table)
        metrics = _compute_base_metrics(Words.of(texts), class_counts)
        base_failed = (metrics["n_words"] < rules.min_words) | (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        distances, is_outlier = _check_divergence(texts, class_counts, profiles, rules)
        return {
            **metrics,
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_outlier,
            **distances,
        }

    return with_text_metrics(
        documents,
        evaluate_batch,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean,"
        " reference_lang string, char_distance double, word_distance double",
    )


def jensen_shannon_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the square root of the base-2 Jensen-Shannon divergence along the last axis."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""
    characters = all_characters()
    members = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "blank": [*map(ord, WHITESPACE)],
        "punctuation": [*map(ord, PUNCTUATION)],
        "symbol": [*map(ord, SYMBOLS)],
    }
    table = np.full(len(characters), CHARACTER_CLASSES.index("other"), np.uint8)
    for name, codes in members.items():
        table[codes] = CHARACTER_CLASSES.index(name)
    return table


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    codes = to_code_points(texts)
    counts = Ragged(class_table.take(codes.values), codes.offsets).histograms(
        len(CHARACTER_CLASSES)
    )
    counts[:, class_table[LINE_FEED]] -= 1
    return counts


def _extract_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII non-letters, and return the words with their row indices."""
    byte_map = bytes(
        code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
    ).lower()
    encoded = to_utf8_bytes(texts)
    letters = np.frombuffer(encoded.values.tobytes().translate(byte_map), np.uint8)
    tokens = pc.ascii_split_whitespace(
        from_utf8_bytes(Ragged(letters, encoded.offsets))
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _median_class_shares(
    texts_df: DataFrame, min_documents: int
) -> dict[str, np.ndarray]:
    class_table = _build_char_class_table()

    def compute_class_shares(batch: pa.Array) -> Columns:
        # Rounding caps the median's aggregation state at 1,001 counts, regardless of row count.
        shares = _normalize_counts(_count_char_classes(batch, class_table)).round(3)
        return dict(zip(CHARACTER_CLASSES, shares.T, strict=True))

    ddl = ", ".join(f"{name} double" for name in CHARACTER_CLASSES)
    median_rows = (
        with_text_metrics(texts_df, compute_class_shares, ddl)
        .groupBy("lang")
        .agg(
            F.array(*map(F.median, CHARACTER_CLASSES)).alias("shares"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") >= min_documents)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(median_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    return {row.lang: _normalize_counts(np.array(row.shares)) for row in median_rows}


def _count_common_words(
    texts_df: DataFrame, n_common_words: int
) -> dict[str, dict[str, int]]:
    """Count each language's most frequent words. The empty-string key holds its total word count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _WORD_COUNT_BATCH_BYTES):
            for language in batch["lang"].unique():
                words, _ = _extract_normalized_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for word, n in (words.value_counts().flatten(), ([""], [len(words)])):
                    lang = pa.repeat(language, len(word))
                    yield pa.record_batch({"lang": lang, "word": word, "n": n})

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words_df = (
        texts_df.mapInArrow(count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
        .where(F.col("place") <= n_common_words + 1)
    )
    counts = {}
    for row in sorted(top_words_df.collect(), key=lambda row: row.place):
        counts.setdefault(row.lang, {})[row.word] = row.n
    return counts


def _compute_base_metrics(words: Words, class_counts: np.ndarray) -> Columns:
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("blank")],
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words.hashes()),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    stops = np.flatnonzero(words.encoded.values == LINE_FEED)
    starts = np.append(0, stops[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts.values, stops), prepend=0) > 0
    starts, stops = starts[has_word], stops[has_word]
    lines = Ragged(starts, np.searchsorted(starts, words.encoded.offsets))
    hashes = combine_hashes(
        span_hashes(words.encoded.values, starts, stops), lines.rows
    )
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[np.unique(hashes, return_index=True)[1]] = False
    return lines.sums(is_repeat)


def _count_repeated_words(words: Ragged) -> np.ndarray:
    starts = window_starts(words, _REPEAT_WINDOW)
    windows = window_hashes(words.values, _REPEAT_WINDOW)[starts.values]
    repeated = starts.values[is_duplicated(combine_hashes(windows, starts.rows))]
    covered = np.zeros(len(words.values), bool)
    covered[repeated[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.sums(covered)


def _check_divergence(
    texts: pa.Array,
    class_counts: np.ndarray,
    profiles: LanguageProfiles,
    rules: QualityRules,
) -> tuple[Columns, np.ndarray]:
    """Return distances to the nearest language and a mask of texts exceeding either threshold."""
    is_outlier = np.zeros(len(texts), bool)
    if not profiles.languages:
        names = ("reference_lang", "char_distance", "word_distance")
        return dict.fromkeys(names, pa.nulls(len(texts))), is_outlier

    lang_distances, n_words = _compute_word_distances(texts, profiles)
    nearest = lang_distances.argmin(axis=0)
    word_dist = lang_distances.min(axis=0)
    char_dist = jensen_shannon_distance(
        _normalize_counts(class_counts), np.array(profiles.class_shares)[nearest]
    )
    word_bins = np.array([*map(len, profiles.word_shares)])[nearest]
    n_chars = class_counts.sum(axis=1)
    char_bins = len(CHARACTER_CLASSES)

    columns = {"reference_lang": pa.array(profiles.languages).take(nearest)}
    for name, distance, n_samples, bins, min_samples, threshold in (
        (
            "char_distance",
            char_dist,
            n_chars,
            char_bins,
            rules.guard_chars,
            rules.max_char_distance,
        ),
        (
            "word_distance",
            word_dist,
            n_words,
            word_bins,
            rules.guard_words,
            rules.max_word_distance,
        ),
    ):
        noise = (bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1))
        is_outlier |= (n_samples >= min_samples) & (
            distance**2 > threshold**2 + rules.noise_allowance * noise
        )
        columns[name] = pa.array(distance, mask=n_samples < min_samples)
    return columns, is_outlier


def _compute_word_distances(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word distance to every language, along with its word count."""
    words, row_indices = _extract_normalized_words(texts)
    n_words = np.bincount(row_indices, minlength=len(texts))
    vocab = {
        word: n for n, word in enumerate(sorted(set().union(*profiles.common_words)))
    }
    word_ids = pc.index_in(words, pa.array(list(vocab), words.type)).fill_null(
        len(vocab)
    )
    counts = Ragged.from_counts(word_ids.to_numpy(), n_words).histograms(len(vocab) + 1)
    distances = []
    for common_words, reference in zip(
        profiles.common_words, profiles.word_shares, strict=True
    ):
        common_counts = counts[:, [vocab[word] for word in common_words]]
        histograms = np.column_stack(
            [common_counts, n_words - common_counts.sum(axis=1)]
        )
        distances.append(
            jensen_shannon_distance(_normalize_counts(histograms), reference)
        )
    return np.array(distances), n_words
