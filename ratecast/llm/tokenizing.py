"""Text encoding with a tokenizer from the ``tokenizers`` library."""

from array import array
from functools import cache, lru_cache, partial
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratecast.llm.batches import split_words, hash_words

# A cached word uses about four times its own size in memory.
REMEMBERED_BYTES = 12 * 2**20
SLOT_BITS = 22
# Detects whether whitespace affects a tokenizer's ids other than by delimiting words.
_SPACING_PROBE = " It's  a\tTest,\r\n\nof 12 spaced\x0b\x0cwords é 字 . "


class Encoder:
    """Produces the same ids as the wrapped tokenizer, without added special tokens, padding or truncation.

    A tokenizer that drops whitespace encodes each word independently. In that case ids are cached per
    word and the library is called only on cache misses, which is several times faster. The cache holds
    the first words seen, which tend to be the most common, up to ``REMEMBERED_BYTES`` of text.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.model = tokenizer.model
        self.ids_of = partial(_encode_without_special_tokens, tokenizer)
        self.spelling_of = cache(partial(_normalize_letter, tokenizer))
        self.ending_of = lru_cache(2**12)(partial(_punctuation_suffix_ids, tokenizer))
        per_word_ids = [
            token_id
            for word in _SPACING_PROBE.split()
            for token_id in self.ids_of(word)
        ]
        self.drops_white_space = self.ids_of(_SPACING_PROBE) == per_word_ids
        self.entries = _WordCache()
        self.slots = np.zeros(2**SLOT_BITS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self.drops_white_space:
            words, word_offsets = split_words(texts)
            id_lists = self._recall(words)
            return (
                id_lists.flatten().to_numpy(),
                id_lists.offsets.to_numpy()[word_offsets],
            )
        id_lists = pa.array(
            map(self.ids_of, texts.to_pylist()), pa.list_(pa.int32()), size=len(texts)
        )
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()

    def _recall(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Return each word's token ids via the cache. Bytes are compared, so a hash collision counts as a miss."""
        slots = hash_words(words) >> (64 - SLOT_BITS)
        indices = self.slots[slots]
        cached_count = len(self.entries)
        misses = np.flatnonzero(
            pc.not_equal(self.entries.words_at(indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        new_words = words.take(misses).dictionary_encode()
        indices[misses] = cached_count + new_words.indices.to_numpy()
        for word in new_words.dictionary.to_pylist():
            self.entries.add(word, self._ids_of_word(word))
        id_lists = self.entries.ids_at(indices)
        if len(self.entries.text) > REMEMBERED_BYTES:
            self.entries.keep_first(cached_count)
        else:
            insertable = misses[self.slots[slots[misses]] == 0]
            self.slots[slots[insertable]] = indices[insertable]
        return id_lists

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode one word. Letters plus trailing punctuation use the model directly, about four times faster."""
        stem = word.rstrip(punctuation)
        letters = list(map(self.spelling_of, stem))
        suffix_ids = self.ending_of(word[len(stem) :])
        if None in letters or suffix_ids is None or not is_normalized("NFKC", stem):
            return self.ids_of(word)
        return [
            token.id for token in self.model.tokenize("".join(letters))
        ] + suffix_ids


class _WordCache:
    """Indexed words and their token ids in growable buffers. Entry 0 is an empty sentinel that matches no word."""

    def __init__(self):
        self.text = bytearray()
        self.text_offsets = array("q", [0, 0])
        self.ids = array("i")
        self.id_offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self.text_offsets) - 1

    def add(self, word: str, ids: list[int]) -> None:
        self.text += word.encode()
        self.text_offsets.append(len(self.text))
        self.ids.fromlist(ids)
        self.id_offsets.append(len(self.ids))

    def keep_first(self, count: int) -> None:
        for values, offsets in (
            (self.text, self.text_offsets),
            (self.ids, self.id_offsets),
        ):
            del values[offsets[count] :], offsets[count + 1 :]

    def words_at(self, indices: np.ndarray) -> pa.LargeStringArray:
        buffers = pa.py_buffer(self.text_offsets), pa.py_buffer(self.text)
        return pa.LargeStringArray.from_buffers(len(self), *buffers).take(indices)

    def ids_at(self, indices: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.asarray(self.id_offsets), np.asarray(self.ids)
        ).take(indices)


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str | None:
    """Return a letter after normalization and pre-tokenization, or None if a word might be split at it."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not letter.isalpha() or any(
        token.content[0].lower() == letter.lower() for token in added_tokens
    ):
        return None
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    probe = f"a{letter}a"
    pieces = (
        pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(probe) if normalizer else probe
        )
        if pre_tokenizer
        else []
    )
    return (
        pieces[0][0][1:-1]
        if len(pieces) == 1 and pieces[0][0][0] == pieces[0][0][-1] == "a"
        else None
    )


def _punctuation_suffix_ids(tokenizer: Tokenizer, marks: str) -> list[int] | None:
    """Return the token ids of punctuation following a letter, or None if the two don't encode independently."""
    ids = _encode_without_special_tokens(tokenizer, marks)
    return (
        ids
        if _encode_without_special_tokens(tokenizer, f"a{marks}")
        == _encode_without_special_tokens(tokenizer, "a") + ids
        else None
    )
