"""Tests that vectorized word splitting, hashing and n-grams match plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.arrays import Ragged
from reviewloom.llm.frames import iter_text_slices
from reviewloom.llm.texts import Words, character_ngrams, to_code_points, word_ngrams
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text(" \t\n\r\x0b\x1c\x00aAbé😀", max_size=40), min_size=1, max_size=8
)

no_deadline = settings(deadline=None, database=None)


def assert_one_to_one(hashes: Ragged, expected):
    assert hashes.counts.tolist() == [len(items) for items in expected]
    items = [item for text_items in expected for item in text_items]
    pairs = set(zip(hashes.values.tolist(), items, strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.values.tolist()))


@no_deadline
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    words = Words.of(pa.array(["not this one", *texts])[1:])
    assert_one_to_one(words.hashes(), [words_of(text) for text in texts])


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert_one_to_one(Words.of(pa.array([" ".join(words)])).hashes(), [words])


@no_deadline
@given(TEXTS, st.integers(1, 7))
def test_word_ngrams_do_not_cross_text_boundaries(texts, length):
    expected = [
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in map(words_of, texts)
    ]
    assert_one_to_one(word_ngrams(Words.of(pa.array(texts)).hashes(), length), expected)


@no_deadline
@given(TEXTS)
def test_character_ngrams_do_not_depend_on_neighbouring_texts(texts):
    def compute_ngrams(batch):
        return list(
            character_ngrams(to_code_points(pa.array(batch)), range(1, 5), bits=18)
        )

    for length, batch_ngrams in enumerate(compute_ngrams(texts), 1):
        for text, actual in zip(texts, batch_ngrams, strict=True):
            assert len(actual) == max(len(text) + 2 - length, 0)
            assert np.array_equal(actual, compute_ngrams([text])[length - 1].values)


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size for size in (0, 5, 5, 30, 0, 0, 9, 2)])
    assert [
        (text_slice.start, text_slice.stop)
        for text_slice in iter_text_slices(texts, 10)
    ] == [(0, 3), (3, 4), (4, 8)]
