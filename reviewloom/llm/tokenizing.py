"""Tokenize texts using a `tokenizers` definition, with a per-task cache of each word's token ids."""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reviewloom.llm.arrays import Ragged
from reviewloom.llm.frames import iter_text_slices
from reviewloom.llm.texts import from_utf8_bytes, to_utf8_bytes

REMEMBERED_BYTES = 12 * 2**20
"""Size limit for a task's cached words. The cache is cleared once it exceeds this limit."""

# Punctuation that is split from a preceding letter, so that "word," reuses the cached ids of "word".
_TRAILING_PUNCTUATION = ".,;:!?)#$%&*"

_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = " ".join(
    [
        " Two  wordsÀß\tand\r\nmore\v\f3",
        *map(chr, range(0x21, 0x100)),
        *(f"Ab{punct} c{punct}{punct}d" for punct in _TRAILING_PUNCTUATION),
    ]
)
_WORDS_PER_CALL = 1024


class TextEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` without truncation.

    A byte-level tokenizer that lowercases, drops whitespace and splits letters from punctuation
    encodes each word independently of its context. Most words in a corpus repeat, so their ids are
    cached. Plain alphabetic words also skip the expensive regexes and go directly to the model. A
    probe text checks whether the tokenizer supports this; if not, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = pre_tokenizers.ByteLevel(
            False, use_regex=False
        )
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self.reuses_words = np.array_equal(
            self._by_word(probe).values, self._whole(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._by_word(texts) if self.reuses_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Ragged:
        ids = [
            np.array(encoding.ids, np.uint32)
            for text_slice in iter_text_slices(texts)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
        ]
        return Ragged.from_counts(np.concatenate(ids), [*map(len, ids)])

    def _by_word(self, texts: pa.Array) -> Ragged:
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()[len(self._words) :]
        self._learn(dict_encoded.dictionary)
        return Ragged.join(
            [
                *self._look_up(
                    word_indices, word_lists.offsets.to_numpy(), iter_text_slices(texts)
                )
            ]
        )

    def _look_up(
        self,
        word_indices: np.ndarray,
        word_offsets: np.ndarray,
        text_slices: Iterable[slice],
    ) -> Iterator[Ragged]:
        """Yield the token ids for each slice of texts, given the cache indices of their words."""
        for text_slice in text_slices:
            offsets = word_offsets[text_slice.start : text_slice.stop + 1]
            ids = self._ids.take(word_indices[offsets[0] : offsets[-1]])
            yield Ragged(ids.values, ids.offsets[offsets - offsets[0]])

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. `words` must start with the already cached words."""
        new_words = words[len(self._words) :]
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        grouped_ids = Ragged.join(
            [
                *_encode_words(
                    self._model_alone, pc.utf8_lower(new_words.filter(is_plain))
                ),
                *_encode_words(self._tokenizer, new_words.filter(~is_plain)),
            ]
        )
        ordered_ids = grouped_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))
        self._words, self._ids = words, Ragged.join([self._ids, ordered_ids])

    def _forget(self) -> None:
        self._words = pa.array([""])
        self._ids = Ragged.from_counts(np.zeros(0, np.uint32), [0])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[Ragged]:
    """Yield the token ids of each word in batches. Always yields at least one batch."""
    for start in range(0, len(words) + 1, _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        yield Ragged.from_counts(np.array(encoding.ids, np.uint32), counts)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and any trailing punctuation."""
    encoded = to_utf8_bytes(texts)
    is_punctuation = bytes(chr(code) in _TRAILING_PUNCTUATION for code in range(256))
    positions = np.flatnonzero(
        np.frombuffer(encoded.values.tobytes().translate(is_punctuation), bool)
    )
    positions = positions[(encoded.values[positions - 1] | 0x20) - ord("a") < 26]
    offsets = encoded.offsets + np.searchsorted(positions, encoded.offsets)
    return from_utf8_bytes(
        Ragged(np.insert(encoded.values, positions, ord(" ")), offsets)
    )
